"""Tests for the PPM model and unigram baseline against per-symbol reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean

import pytest
from pyspark.sql.functions import explode, lit

from propensity.llm import jobs, likelihood
from propensity.llm.likelihood import with_likelihoods
from propensity.llm.ppm import PpmModel
from propensity.llm.unigram import UnigramModel
from tests.llm.support import (
    make_documents_df,
    assert_conflicting_columns_unchanged,
    held_out,
    lowered,
    lowercase_words,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, read_table_records


def count_context_byte_pairs(text, order):
    data = b"\xff" * order + (text or "").encode() + b"\xff"
    return Counter((data[i - order : i], data[i]) for i in range(order, len(data)))


def reference_ppm(train_texts, order):
    """Return a function that computes a text's log10 probability under PPM with exclusion."""
    context_counts = defaultdict(Counter)
    for text in train_texts:
        for (context, byte), n in count_context_byte_pairs(text, order).items():
            for start in range(order + 1):
                context_counts[context[start:]][byte] += n

    @cache
    def compute_probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: math.fsum(
        n * math.log10(compute_probability(*ngram))
        for ngram, n in count_context_byte_pairs(text, order).items()
    )


def reference_unigram(train_texts):
    counts = Counter(
        token for text in train_texts for token in [*lowercase_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        freqs = [counts[token] for token in [*lowercase_words(text), None]]
        log10_prob = math.fsum(math.log10((n + 0.1) / total) for n in freqs)
        return {
            "n_tokens": len(freqs),
            "n_known": sum(map(bool, freqs)),
            "log10_prob": log10_prob,
        }

    return score


def test_job_scores_match_reference_models(spark, odd_corpus):
    train_texts = [
        row["text"] for row in edge_case_documents() if not held_out(row["doc_id"], 10)
    ]
    ppm = reference_ppm(map(lowered, train_texts), 4)
    unigram = reference_unigram(train_texts)
    train_tokens = sum(len(lowercase_words(text)) + 1 for text in train_texts)

    def build_expected_row(row):
        unigram_stats = unigram(row["text"])
        score = ppm(lowered(row["text"]))
        return {
            "doc_id": row["doc_id"],
            "held_out": held_out(row["doc_id"], 10),
            "base_score": unigram_stats.pop("log10_prob"),
            **unigram_stats,
            "train_tokens": train_tokens,
            "score": score,
            "bits_per_byte": -score
            / math.log10(2)
            / (len((row["text"] or "").encode()) + 1),
        }

    actual = collect_records(jobs.language_model_scores(spark, odd_corpus))
    assert_same_rows(actual, list(map(build_expected_row, edge_case_documents())))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("order", "budget"), [(0, 0), (6, 600)])
def test_model_too_large_to_broadcast_matches_reference(
    spark, monkeypatch, order, budget
):
    monkeypatch.setattr(likelihood, "FREQUENT_BYTES", budget)
    train_texts = [prose(1, 600), "", "a\x00a\x00\x00"]
    texts = [prose(1), prose(2), "漢 \x00a", None]
    train_df = make_documents_df(spark, train_texts)
    models = {
        "words": UnigramModel.fit(train_df),
        "bytes": PpmModel.fit(train_df, order=order),
    }
    docs = with_conflicting_columns(make_documents_df(spark, texts), "words")
    actual = collect_records(with_likelihoods(docs, models).orderBy("doc_id"))
    assert_conflicting_columns_unchanged(actual)
    for row, text in zip(actual, texts, strict=True):
        assert row["words"] == pytest.approx(reference_unigram(train_texts)(text))
        assert row["bytes"]["log10_prob"] == pytest.approx(
            reference_ppm(train_texts, order)(text)
        )


def test_byte_probabilities_sum_to_one_per_context(spark):
    model = PpmModel.fit(make_documents_df(spark, [prose(1), "abracadabra"]), order=2)
    contexts = lit(
        [int.from_bytes(pair) for pair in (b"ab", b"?a", b"??", b"\xff\xff")]
    )
    pairs_df = spark.range(256).withColumn("context", explode(contexts))
    totals = Counter()
    for row in model.look_up(
        pairs_df.selectExpr("context * 256 + id AS token")
    ).collect():
        totals[row.token // 256] += 10**row.log10_prob
    assert list(totals.values()) == pytest.approx([1] * 4)


def test_empty_training_set_gives_uniform_byte_distribution(spark):
    empty_df = make_documents_df(spark, [])
    models = {"words": UnigramModel.fit(empty_df), "bytes": PpmModel.fit(empty_df)}
    (row,) = collect_records(with_likelihoods(make_documents_df(spark, ["é"]), models))
    assert row["bytes"]["log10_prob"] == pytest.approx(-3 * math.log10(256))
    assert row["words"] == {"n_tokens": 2, "n_known": 0, "log10_prob": 0}


def test_held_out_text_has_low_bits_per_byte(spark, sample_dir):
    scored = collect_records(jobs.language_model_scores(spark, sample_dir))
    assert len(scored) == len(read_table_records(sample_dir, "documents"))
    assert fmean(row["bits_per_byte"] for row in scored if row["held_out"]) < 3
