"""Check the operators that handle data skew by spreading hot keys and large groups across tasks."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import expr, lit, repeat, spark_partition_id

from propensity.operators import lookup
from propensity.operators.encoding import CodeBook
from propensity.operators.joins import left_join
from propensity.operators.ordered import OrderedGroups
from propensity.sources.tables import local_table
from tests.support import column, physical_plan, collect_records


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so tests can observe how rows are distributed."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_left_join_broadcasts_small_table_and_is_null_safe(spark):
    df = local_table(spark, [(1,), (None,), (3,)], "key bigint")
    joined_df = left_join(
        df, local_table(spark, [(1, "a"), (None, "b")], "key int, x string"), ["key"]
    )
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert [tuple(row) for row in joined_df.collect()] == [
        (1, "a"),
        (None, "b"),
        (3, None),
    ]


@pytest.mark.usefixtures("as_if_large", "fixed_partitions")
@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_left_join_spreads_hot_key_across_partitions_without_losing_matches(
    spark, hot_key
):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(-2, 100).selectExpr(
        f"if(id < 0, {hot_key}, id) AS key", "id AS x"
    )
    joined = collect_records(
        left_join(skewed_df, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
    )
    matched_keys = [key for key in range(100) if key % 3]
    assert Counter(column(joined, "x")) == (
        {-2: 10_000, -1: 10_000, None: 20_000 - len(matched_keys)}
        | dict.fromkeys(matched_keys, 1)
    )
    assert len({row["task"] for row in joined if row["x"] == -1}) >= 4


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_and_next_values_cross_range_boundaries(spark, descending):
    rng = random.Random(1)
    sort_keys = [-math.inf, 0.0, math.inf, *(rng.gauss(0, 5) for _ in range(60))]
    groups = {"all": sort_keys, "sparse": sort_keys[::9], None: sort_keys[:1]}
    rows = [
        (group, x, rng.randint(0, 9)) for group, keys in groups.items() for x in keys
    ]
    df = local_table(spark, rows, "g string, x double, n int")
    ordered = OrderedGroups.by_number(df, ["g"], "x", descending)
    assert ordered.n_ranges > 5
    actual = collect_records(ordered.with_running_totals("n").with_next("n").rows)
    for group in groups:
        group_rows = sorted(
            (row for row in actual if row["g"] == group),
            key=lambda row: row["x"],
            reverse=descending,
        )
        counts = column(group_rows, "n")
        assert len(group_rows) == len(groups[group])
        assert column(group_rows, "running_n") == list(accumulate(counts))
        assert set(column(group_rows, "total_n")) == {sum(counts)}
        assert column(group_rows, "next_n") == [*counts[1:], None]


def test_only_low_cardinality_columns_with_short_values_are_inlined(spark):
    n_values = lookup.MAX_INLINE_ENTRIES + 1
    df = spark.range(n_values).select(
        expr("string(id % 2) AS few"),
        expr("lpad(id, 4, '0') AS many"),
        repeat(lit("x"), lookup.MAX_INLINE_ENTRY_BYTES + 1).alias("long"),
    )
    codebook = CodeBook.fit(df, df.columns)
    assert set(codebook.lookup.inline) == {"few"}
    assert codebook.sizes == {"few": 2, "many": n_values, "long": 1}
    for row in collect_records(codebook.encode(df)):
        assert (row["few_index"], row["many_index"], row["long_index"]) == (
            int(row["few"]),
            int(row["many"]),
            0,
        )
