"""Toxicity scoring by weighted lexicon matches per word, with a lexicon learned from labels."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    least,
    length,
    lit,
    log,
    sqrt,
    substring,
    when,
)

from propensity.llm.batches import map_chunks
from propensity.llm.labels import Calibration
from propensity.llm.lexicon import (
    INSULTS,
    STEM_WILDCARD,
    TermMatch,
    Lexicon,
    normalize_texts,
)
from propensity.llm.text import text_or_empty
from propensity.sources.storage import checkpoint_reliably
from propensity.sources.tables import local_table

# Smoothing term added to each word count, so one match in a short text can't inflate the rate.
PRIOR_WORDS = 100

# Used when there are no labels: one full-weight match per 200 words scores 0.5.
_DEFAULT_CALIBRATION = Calibration(-5.0, (5.0 * math.sqrt(200),))
_STEM_LENGTHS = (3, 8)
_MIN_STEM_WORDS = 3
_MAX_WORD_LENGTH = 40
_MIN_PURITY = 0.8
# A term must be about 400 times more likely to be toxic than randomly distributed.
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_VOTES_PER_TEXT = 3
# A term needs half as many distinct contexts as it has votes or texts, clamped to these bounds.
_MIN_SURROUNDINGS, _AMPLE_SURROUNDINGS = 2, 10


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibration curve that maps its match rate to a probability."""

    lexicon: Lexicon = INSULTS
    calibration: Calibration = _DEFAULT_CALIBRATION

    @classmethod
    def fit(
        cls, sample: DataFrame, seed_lexicon: Lexicon = INSULTS, max_terms: int = 20_000
    ) -> ToxicityModel:
        """Extend ``seed_lexicon`` from a ``labelled_sample`` in which label 1 marks toxic text.

        Candidates are words and stems that occur almost exclusively in toxic texts, weighted by
        that fraction. A term must also appear in diverse contexts, either across all its matches
        in distinct toxic texts or where it is one of a text's top terms. This filters out words
        that merely occur in a heavily duplicated toxic text. Words that match a stem but occur
        mostly in clean texts become exceptions. If either label is missing, the seed lexicon is
        used unchanged.
        """
        word_counts = checkpoint_reliably(
            sample.select("label", "text")
            .mapInArrow(_count_words, "word string, toxic long, clean long")
            .where(length("word") <= _MAX_WORD_LENGTH)
            .groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        )
        n_toxic, n_clean, vocab_size = word_counts.agg(
            F.sum("toxic"), F.sum("clean"), count("*")
        ).first()
        if not n_toxic or not n_clean:
            return cls(seed_lexicon)
        word_terms = word_counts.withColumn(
            "term", explode(_word_and_stems(col("word")))
        )
        weights = _select_terms(
            sample,
            _find_candidate_terms(word_terms, n_toxic / (n_toxic + n_clean), max_terms),
            vocab_size,
        )
        terms = local_table(sample.sparkSession, zip(weights), "term string")
        clean_words = word_terms.where("clean > toxic").join(broadcast(terms), "term")
        exceptions = clean_words.orderBy(desc("clean"), "word").take(max_terms)
        lexicon = Lexicon(
            {**seed_lexicon.weights, **weights},
            (*seed_lexicon.exceptions, *(row.word for row in exceptions)),
        )
        return cls(
            lexicon, Calibration.fit(sample, [_rate(_hits(col("text"), lexicon))])
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the toxicity probability as ``score`` and the matched terms as ``toxic_terms``.

        Each text is matched in full and independently, so duplicates get the same score and empty
        input gives empty output. Null and empty texts score the same as any text with no matches.
        """
        match_stats = _hits(text_or_empty(text_col), self.lexicon)
        score = self.calibration.probability([_rate(match_stats)])
        return docs.withColumns({"score": score, "toxic_terms": match_stats["terms"]})

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        rate = _rate(_hits(text_or_empty(text_col), self.lexicon))
        return docs.where(self.calibration.probability([rate]) < threshold)


def _hits(text: Column, lexicon: Lexicon) -> Column:
    def summarize_matches(texts: pa.Array) -> list[tuple]:
        summaries = []
        for n_words, matches in lexicon.matches(texts):
            weight = math.fsum(lexicon.weights[match.term] for match in matches)
            summaries.append(
                (n_words, weight, sorted({match.term for match in matches}))
            )
        return summaries

    return map_chunks(
        text, summarize_matches, "n_words long, weight double, terms array<string>"
    )


def _rate(match_stats: Column) -> Column:
    """Return the square root of the match weight per word, so each extra match counts for less."""
    return sqrt(match_stats["weight"] / (match_stats["n_words"] + PRIOR_WORDS))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in the toxic and clean texts of each batch."""
    for batch in batches:
        for label in (0, 1):
            counts = Counter()
            for words in normalize_texts(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                counts.update(set(words))
            doc_freqs = pa.array(counts.values(), pa.int64())
            yield pa.record_batch(
                {
                    "word": pa.array(counts.keys(), pa.string()),
                    "toxic": pc.multiply(doc_freqs, label),
                    "clean": pc.multiply(doc_freqs, 1 - label),
                }
            )


def _word_and_stems(word: Column) -> Column:
    """Return an array of the word and its wildcard stems."""
    min_length, max_length = _STEM_LENGTHS
    stems = [
        when(length(word) >= n, concat(substring(word, 1, n), lit(STEM_WILDCARD)))
        for n in range(min_length, max_length + 1)
    ]
    return array_compact(array(word, *stems))


def _find_candidate_terms(
    word_terms: DataFrame, base_rate: float, max_terms: int
) -> list[Row]:
    """Return candidate terms with their ``purity`` and ``evidence`` (a log-likelihood ratio).

    When one term subsumes another, only the higher-ranked one is kept.
    """
    toxic, clean = col("toxic"), col("clean")
    purity = (toxic + base_rate / 2) / (toxic + clean + 1 / 2)
    evidence = toxic * log(purity / base_rate) + clean * log(
        (1 - purity) / (1 - base_rate)
    )
    ranked_terms = (
        word_terms.groupBy("term")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            count_if(toxic > 0).alias("n_words"),
        )
        .where(
            ~col("term").endswith(STEM_WILDCARD) | (col("n_words") >= _MIN_STEM_WORDS)
        )
        .select("term", purity.alias("purity"), evidence.alias("evidence"))
        .where(col("purity") >= max(_MIN_PURITY, (1 + base_rate) / 2))
        .where(col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(desc("evidence"), desc(length("term")), "term")
    )
    selected = set()
    selected_prefixes = set()
    candidates = []
    for row in ranked_terms.take(max_terms):
        pattern = (
            row.term.removesuffix(STEM_WILDCARD)
            if row.term.endswith(STEM_WILDCARD)
            else f"{row.term} "
        )
        prefixes = {pattern[:n] for n in range(1, len(pattern) + 1)}
        if pattern not in selected_prefixes and selected.isdisjoint(prefixes):
            selected.add(pattern)
            selected_prefixes |= prefixes
            candidates.append(row)
    return candidates


def _select_terms(
    sample: DataFrame, candidates: list[Row], vocab_size: int
) -> dict[str, float]:
    """Return the weights of candidates with diverse contexts across their votes or all matches.

    Among ``vocab_size`` distinct words, some rare ones occur only in toxic texts by chance. A term
    without enough votes therefore needs odds of ``vocab_size`` to one, from distinct texts alone.
    """
    candidate_lexicon = Lexicon({row.term: row.evidence for row in candidates})
    match_fields = "term: string, before: string, after: string, is_last: boolean, is_vote: boolean"
    matches = map_chunks(
        col("text"),
        partial(_annotate_matches, lexicon=candidate_lexicon),
        f"array<struct<{match_fields}>>",
    )
    toxic_texts = (
        sample.where("label = 1").groupBy("text").agg(count("*").alias("copies"))
    )
    contexts = (
        toxic_texts.select("copies", inline(matches))
        .groupBy("term", "before", "after")
        .agg(
            count("*").alias("texts"),
            count_if("is_last").alias("last_hits"),
            F.sum(col("is_last").cast("int") * col("copies")).alias("copies"),
            F.sum(col("is_vote").cast("int") * col("copies")).alias("votes"),
        )
    )
    n_texts = F.sum("last_hits")
    # Small edits across many near-duplicates can give any word enough distinct contexts, but most
    # copies still share one, so also require that no single context dominates.
    is_widespread = _has_diverse_contexts(lit(True), n_texts) & (
        F.max("texts") <= n_texts / 2
    )
    has_votes = _has_diverse_contexts(col("votes") > 0, F.sum("votes"))
    term_stats = contexts.groupBy("term").agg(
        has_votes, is_widespread, n_texts / F.sum("copies")
    )
    selected_terms = {
        term
        for term, voted, widespread, distinct_ratio in term_stats.collect()
        if voted
        or (
            widespread
            and candidate_lexicon.weights[term] * distinct_ratio >= math.log(vocab_size)
        )
    }
    return {row.term: row.purity for row in candidates if row.term in selected_terms}


def _has_diverse_contexts(condition: Column, n_occurrences: Column) -> Column:
    """Check that enough distinct contexts satisfy ``condition``, relative to ``n_occurrences``."""
    distinct_counts = (
        count_distinct(when(condition, col(side))) for side in ("before", "after")
    )
    n_contexts = least(*distinct_counts)
    n_required = least(n_occurrences / 2, lit(_AMPLE_SURROUNDINGS))
    return (n_contexts >= _MIN_SURROUNDINGS) & (n_contexts >= n_required)


def _annotate_matches(texts: pa.Array, lexicon: Lexicon) -> list[list[tuple]]:
    """Return each text's distinct matches with ``is_last`` and ``is_vote`` flags.

    ``is_last`` marks each term's last match; ``is_vote`` does so only for the text's top terms.
    """

    def sort_key(match: TermMatch) -> tuple[float, str]:
        return lexicon.weights[match.term], match.term

    annotated = []
    for _, matches in lexicon.matches(texts):
        last_by_term = {match.term: match for match in matches}
        top_matches = heapq.nlargest(
            _VOTES_PER_TEXT, last_by_term.values(), key=sort_key
        )
        annotated.append(
            [
                (*match, match == last_by_term[match.term], match in top_matches)
                for match in dict.fromkeys(matches)
            ]
        )
    return annotated
