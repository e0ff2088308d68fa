"""Tests for the quality rules, using synthetic lines, reference SQL and the sample labels."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from propensity.llm import jobs, jobs_sql, quality_rules
from propensity.llm.quality_rules import QualityRules
from tests.llm.support import (
    make_documents_df,
    assert_conflicting_columns_unchanged,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    column,
    physical_plan,
    collect_records,
    read_table_records,
)


def test_line_quality_matches_sql_without_shuffle(spark, corpus):
    result_df = jobs.line_quality(spark, corpus)
    assert_matches_sql(result_df, jobs_sql.LINE_QUALITY, corpus)
    assert "Exchange" not in physical_plan(result_df)


def test_removes_bad_lines_and_rejects_documents_with_too_much_removed(spark):
    bad_lines = [
        "Home | News | Sport | Contact us.",
        "This site uses Cookies to serve you.",
        "A heading without an end",
        "BUY!! NOW!! CHEAP!! $$$ pills.",
    ]
    good_text = prose(1, 200)
    quote = 'They said: "It costs $5."'
    texts = [
        "\n".join([*bad_lines[:2], good_text, "", quote, *bad_lines[2:], quote]),
        "\n".join([*bad_lines, quote]),
    ]
    mostly_good, mostly_bad = collect_records(
        QualityRules().apply(make_documents_df(spark, texts))
    )
    assert mostly_good["clean_text"] == f"{good_text}\n{quote}" and mostly_good["kept"]
    expected_removed = {
        "navigation": 1,
        "boilerplate": 1,
        "punctuation": 2,
        "repeated": 1,
    }
    assert mostly_good["lines_removed"] == expected_removed
    assert (mostly_bad["clean_text"], mostly_bad["base_failed"]) == (quote, False)
    assert mostly_bad["lost_share"] > 0.5 and not mostly_bad["kept"]


def test_repeated_word_count_is_exact_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *_: lit(-1).cast("long"))
    rng = random.Random(0)
    word_lists = [
        rng.choices(["a", "b", "ab"], k=rng.randrange(40)) for _ in range(300)
    ]

    def count_repeated_words(words):
        ngrams = [words[i : i + 5] for i in range(len(words) - 4)]
        return len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngrams.count(ngram) > 1
                for k in range(5)
            }
        )

    actual = collect_records(
        QualityRules().apply(make_documents_df(spark, map(" ".join, word_lists)))
    )
    assert column(actual, "n_repeat_words") == list(
        map(count_repeated_words, word_lists)
    )


def test_overwrites_existing_output_columns_and_preserves_others(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [prose(1), None]), "kept", "N_WORDS"
    )
    actual = collect_records(QualityRules().apply(docs))
    assert [(row["n_words"], row["kept"]) for row in actual] == [
        (120, True),
        (0, False),
    ]
    assert_conflicting_columns_unchanged(actual)


def test_quality_filter_agrees_with_sample_labels(spark, sample_dir):
    results = {
        row["doc_id"]: row
        for row in collect_records(jobs.line_quality(spark, sample_dir))
    }
    labels = [
        row
        for row in read_table_records(sample_dir, "labels")
        if row["quality"] is not None
    ]
    eligible = [row for row in labels if results[row["doc_id"]]["n_words"] >= 10]
    misclassified = [
        row for row in eligible if results[row["doc_id"]]["kept"] != row["quality"]
    ]
    assert len(misclassified) < 0.02 * len(eligible)
