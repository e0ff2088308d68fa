"""Tests for source mixing targets and copy counts against iterative redistribution."""

from __future__ import annotations

import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from propensity.llm import jobs
from propensity.llm.mixing import SourceMix
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    with_conflicting_columns,
    words,
)
from tests.support import column, collect_records, read_table_records


def reference_targets(sizes, weight_cycle, total_ratio, max_repeats):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weight_cycle))
    )
    targets = dict.fromkeys(sizes, 0.0)
    excess = total_ratio * sum(sizes.values())
    while excess > 1e-9 and weights:
        share = excess / sum(weights.values())
        excess = 0.0
        for name, weight in list(weights.items()):
            targets[name] += share * weight
            if targets[name] >= max_repeats * sizes[name]:
                excess += targets[name] - max_repeats * sizes[name]
                targets[name] = max_repeats * sizes[name]
                del weights[name]
    return targets


@pytest.fixture
def docs(spark):
    source_expr = "array('big', 'big', 'big', 'small', NULL)[int(id % 5)] AS source"
    return spark.range(10_000).selectExpr(
        "id AS doc_id", source_expr, "1 + id % 7 AS size"
    )


def test_sampled_size_is_close_to_target_for_each_source(spark, corpus):
    sizes = Counter()
    sampled = Counter()
    variance = Counter()
    input_rows = read_table_records(corpus, "documents")
    for row in input_rows:
        sizes[row["source"]] += len(words(row["text"]))
    targets = reference_targets(sizes, (3, 1, 2), 1.5, 2)
    mixed = collect_records(jobs.mix_sources(spark, corpus))
    assert Counter((row["doc_id"], row["size"]) for row in mixed) == Counter(
        (row["doc_id"], len(words(row["text"]))) for row in input_rows
    )
    for row in mixed:
        source = row["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] == row["size"] * row["copies"] and row["copies"] <= 2
        assert abs(row["copies"] - targets[source] / sizes[source]) < 1
        sampled[source] += row["taken"]
        variance[source] += row["size"] ** 2 / 4
    assert all(
        abs(sampled[name] - targets[name]) < 4 * math.sqrt(variance[name])
        for name in sizes
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("total", [0.3, 1.9, 5])
def test_redistributes_excess_across_many_sources(spark, total):
    sizes = {f"s{i}": i**3 for i in range(40)}
    docs = spark.range(40).selectExpr(
        "'s' || id AS source", "nullif(id * id * id, 0) AS size"
    )
    plan_df = SourceMix.fit(docs, col("size"), (3, 1, 2), total, 2).plan
    actual = dict(plan_df.select("source", "target").collect())
    assert actual == pytest.approx(reference_targets(sizes, (3, 1, 2), total, 2))


def test_mix_replicates_whole_rows_regardless_of_partitioning(docs):
    mix = SourceMix.fit(
        with_conflicting_columns(docs), col("size"), {"big": 1, None: 2}, total=0.9
    )
    planned = collect_records(
        mix.with_copies(with_conflicting_columns(docs, "rate", "copies"))
    )
    mixed = collect_records(
        mix.apply(with_conflicting_columns(docs.repartition(3), "rate"))
    )
    assert Counter(column(mixed, "doc_id")) == Counter(
        {r["doc_id"]: r["copies"] for r in planned}
    )
    assert Counter(column(mixed, "source")) == pytest.approx(
        {"big": 3000, None: 6000}, rel=0.04
    )
    assert_conflicting_columns_unchanged(mixed + planned)
    assert set(column(mixed, "rate")) == {"mine"}


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        SourceMix.fit(docs, col("size"), (1, -1))
