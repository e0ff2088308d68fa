"""Detect each file's licence from its own notices, falling back to the nearest licence file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    contains,
    count,
    exists,
    explode,
    flatten,
    inline,
    length,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from propensity.llm.license_templates import ALL_RIGHTS_RESERVED, FULL_TEXTS, TEMPLATES
from propensity.llm.text import let, index_range, text_or_empty
from propensity.operators.joins import left_join
from propensity.sources.storage import checkpoint_reliably
from propensity.sources.tables import constant_table

# Lowercase substrings that identify a line as legal text.
LEGAL_KEYWORDS = (
    "cc by",
    "cc-by",
    "conditions",
    "copyright",
    "disclaim",
    "distribut",
    "licen",
    "merchantab",
    "permi",
    "public domain",
    "rights",
    "software",
    "source code",
    "terms of",
    "warrant",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:\A|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/.]*)?(?:\.(?:txt|md|rst))?\z"
)
_PASSAGE_KEYS = ("wording", "number", "length")


def scan_licenses(
    files: DataFrame,
    key: str = "doc_id",
    path: str = "path",
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
    full_texts: Sequence[tuple[str, str]] = FULL_TEXTS,
) -> DataFrame:
    """Return each file's key, ``path``, ``own_license``, ``license``, ``similarity``, ``found_in``.

    The whole text is scanned for lines with legal keywords. The candidate passages are the legal
    sentences in those lines, all the lines joined as a header, and the full text of a licence
    file. They are compared with the notice ``templates`` and the ``full_texts``, both given as
    (licence, text) pairs, by TF-IDF cosine similarity over unigrams and bigrams. Matches that reach
    ``min_similarity`` are ranked with grants ahead of "all rights reserved", then by longest
    passage, highest similarity and licence name. A match on a whole licence file therefore takes
    precedence over a line in it that mentions another licence.

    A file with no licence of its own inherits from the licence file in its folder or the nearest
    ancestor, with ties broken by path. ``found_in`` is the path of the file the licence came from.
    The licence is null if there is neither a match nor a file to inherit from. Null or empty text
    never matches, and a file with a null path never inherits. Duplicate rows are preserved, other
    columns are ignored, and empty input gives empty output.
    """
    is_license_file = coalesce(col(path).rlike(_LICENSE_FILE_PATTERN), lit(False))
    folder_parts = array_remove(
        split(regexp_replace(path, r"(?:\A|/)[^/]*+\z", ""), "/"), ""
    )
    scanned = checkpoint_reliably(
        files.select(
            col(key).alias("key"),
            col(path).cast("string").alias("path"),
            array_join(folder_parts, "/").alias("folder"),
            is_license_file.alias("is_license_file"),
            _extract_passages(text_or_empty(text), is_license_file).alias("passages"),
        )
    )
    # Deduplicate by content hash so that a header shared by many files is scored only once.
    passages_hash = when(size("passages") > 0, unhex(sha2(to_json("passages"), 256)))
    scanned = scanned.withColumn("wording", passages_hash)
    passage_sets = scanned.where("wording IS NOT NULL").select("wording", "passages")
    passage_sets = passage_sets.dropDuplicates(["wording"])
    matches = _find_best_matches(passage_sets, templates, full_texts, min_similarity)
    file_matches = left_join(scanned.drop("passages"), matches, ["wording"])
    own_match = when(
        col("license").isNotNull(), struct("path", "license", "similarity")
    )
    file_matches = file_matches.withColumn("own", own_match)
    resolved_match = coalesce("own", "inherited")
    return left_join(
        file_matches, _resolve_folder_licenses(file_matches), ["folder"]
    ).select(
        col("key").alias(key),
        "path",
        col("own.license").alias("own_license"),
        resolved_match["license"].alias("license"),
        resolved_match["similarity"].alias("similarity"),
        resolved_match["path"].alias("found_in"),
    )


def _has_legal_keyword(text: Column) -> Column:
    keywords = lit(list(LEGAL_KEYWORDS))
    return let(
        F.lower(text),
        lambda lower: exists(keywords, lambda keyword: contains(lower, keyword)),
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    def build_passages(lines: Column) -> Column:
        sentences = flatten(
            transform(lines, lambda line: split(line, r"(?<=\S\S[.!?])\s"))
        )
        header = array_join(lines, "\n")
        full_text = when(is_license_file, text)
        passages = concat(
            F.filter(sentences, _has_legal_keyword), array(header, full_text)
        )
        return array_distinct(array_compact(passages))

    legal_lines = F.filter(split(text, "\n"), _has_legal_keyword)
    return when(_has_legal_keyword(text), let(legal_lines, build_passages)).otherwise(
        array()
    )


def _terms(passage: Column) -> Column:
    """Return word unigrams and bigrams, normalizing "licence" to "license" and "2.0" to "2"."""

    def append_bigrams(words: Column) -> Column:
        starts = index_range(size(words) - 1)
        bigrams = transform(starts, lambda i: concat_ws(" ", words[i], words[i + 1]))
        return concat(words, bigrams)

    normalized = replace(F.lower(passage), lit("licence"), lit("license"))
    normalized = regexp_replace(normalized, r"(?<=\d)\.0\b", "")
    return let(
        regexp_extract_all(normalized, lit(r"\p{L}++|\d++(?:\.\d++)?"), 0),
        append_bigrams,
    )


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    terms = passages.select(*keys, explode(_terms(col("passage"))).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _find_best_matches(
    passage_sets: DataFrame,
    templates: Sequence[tuple[str, str]],
    full_texts: Sequence[tuple[str, str]],
    min_similarity: float,
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` for each ``wording`` hash with a match.

    IDF is computed separately for notices and full texts. Full texts cite other licences, so a
    shared IDF would down-weight the licence names that distinguish notices.
    """
    passages = passage_sets.select(
        "wording", posexplode("passages").alias("number", "passage")
    )
    term_freqs = _term_frequencies(
        passages.withColumn("length", length("passage")), *_PASSAGE_KEYS
    )
    scores = _cosine_similarities(term_freqs, templates).union(
        _cosine_similarities(term_freqs, full_texts)
    )
    candidates = scores.where(col("similarity") >= min_similarity)
    precedence = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        -col("length"),
        -col("similarity"),
        "license",
    )
    best_match = min_by(struct("license", "similarity"), precedence)
    return (
        candidates.groupBy("wording")
        .agg(best_match.alias("best"))
        .select("wording", "best.*")
    )


def _cosine_similarities(
    term_freqs: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the TF-IDF cosine ``similarity`` of each passage and template that share a term.

    IDF is computed from the templates, treating each licence as one document, so a file's match is
    independent of the rest of the corpus. Out-of-vocabulary terms get a document frequency of 1.
    """
    template_rows = [(i, *template) for i, template in enumerate(templates)]
    schema = "template int, license string, passage string"
    templates_df = constant_table(term_freqs.sparkSession, template_rows, schema)
    n_licenses = len({name for name, _ in templates})

    def idf(n_with_term: Column) -> Column:
        return 1 + log((1 + n_licenses) / (1 + n_with_term))

    weight = col("tf") * col("idf")
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    normalized_weight = weight / sqrt(
        F.sum(weight**2).over(Window.partitionBy("template"))
    )
    postings = (
        _term_frequencies(templates_df, "template", "license")
        .withColumn("idf", idf(doc_freq))
        .withColumn(
            "posting", struct("template", "license", normalized_weight.alias("unit"))
        )
        .groupBy("term", "idf")
        .agg(collect_list("posting").alias("postings"))
    )

    norm = sqrt(F.sum(weight**2).over(Window.partitionBy(*_PASSAGE_KEYS)))
    # Safe to broadcast: the postings are about the size of the templates, which fit on the driver.
    vectors = (
        term_freqs.join(broadcast(postings), "term", "left")
        .withColumn("idf", coalesce("idf", idf(lit(1))))
        .withColumn("share", weight / norm)
    )
    return (
        vectors.select(*_PASSAGE_KEYS, "share", inline("postings"))
        .groupBy(*_PASSAGE_KEYS, "template", "license")
        .agg(F.round(F.sum(col("share") * col("unit")), 9).alias("similarity"))
    )


def _resolve_folder_licenses(file_matches: DataFrame) -> DataFrame:
    """Return the match of the nearest recognised licence file at or above each ``folder``, if any."""
    licensed_folders = (
        file_matches.where("is_license_file AND own IS NOT NULL")
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.min("own").alias("inherited"))
    )
    folders = file_matches.select("folder").where("folder IS NOT NULL").distinct()
    ancestors = let(
        array_remove(split("folder", "/"), ""),
        lambda parts: transform(
            index_range(size(parts) + 1),
            lambda n: array_join(F.slice(parts, 1, n), "/"),
        ),
    )
    folder_ancestors = folders.select(
        "folder", posexplode(ancestors).alias("depth", "ancestor")
    )
    candidates = left_join(folder_ancestors, licensed_folders, ["ancestor"]).where(
        "inherited IS NOT NULL"
    )
    return candidates.groupBy("folder").agg(
        max_by("inherited", "depth").alias("inherited")
    )
