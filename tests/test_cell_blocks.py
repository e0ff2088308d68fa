"""Check that pre-aggregating cells in blocks trains the same forest while grouping fewer rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from propensity.cli import find_jobs
from propensity.functions.draws import poisson_draw, poisson_draw_matrix, uniform_draw
from propensity.models import cell_blocks, growing
from propensity.models.examples import Examples, TrainingSet
from propensity.models.forest import Forest
from propensity.operators import merging
from propensity.operators.encoding import Features
from tests.odd_tables import write_table
from tests.support import column, collect_records

N_CONTACTS = 6000
FOREST_JOBS = [
    "logistic_study",
    "deploy_response_model",
    "classifier_score_log",
    "project_selected_features",
    "feature_importance",
    "random_forest_scores",
    "compare_classifiers",
]


class FirstLevelReached(Exception):
    """Aborts a job and carries the number of rows to aggregate at the forest's first level."""


@pytest.mark.parametrize("job", FOREST_JOBS)
def test_first_level_aggregates_fewer_rows_than_input(
    spark, tmp_path, monkeypatch, job
):
    def abort_with_row_count(counts_df, *_):
        raise FirstLevelReached(counts_df.select("node", "slot", "value").count())

    rows = [
        {
            "id": i,
            "age": 20 + i % 17,
            "annual_premium": float(i % 19),
            "vintage": i % 23,
        }
        for i in range(N_CONTACTS)
    ]
    write_table(
        tmp_path, "policyholders", [row | {"response": row["id"] % 2} for row in rows]
    )
    monkeypatch.setattr(growing, "_best_splits", abort_with_row_count)
    with pytest.raises(FirstLevelReached) as exc_info:
        find_jobs()[job](spark, str(tmp_path))
    assert 0 < exc_info.value.args[0] < N_CONTACTS


def test_forest_is_independent_of_block_size_and_task_count(spark, monkeypatch):
    df = spark.range(9000).selectExpr(
        "string(least(id, 6000) % 97) AS a",
        "least(id, 6000) % 71 AS b",
        "hash(a, b) & 1 AS label",
    )
    training_set = TrainingSet.of(
        Examples.of(df, Features(("a", "b"), ("a",)), "label")
    )
    params = Forest(n_trees=3, max_depth=3)
    single_block_scores = collect_records(params.fit(training_set).score(df, raw=True))
    monkeypatch.setattr(merging, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(cell_blocks, "CELLS_PER_BLOCK", 150)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        multi_block_model = params.fit(training_set)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert collect_records(multi_block_model.score(df, raw=True)) == single_block_scores


def test_numpy_poisson_draws_match_column_expression(spark):
    means_df = spark.range(30_000).selectExpr(
        "id", "array(1, 2, 7, 64, 65, 9999)[int(id % 6)] AS n"
    )
    draws_df = means_df.withColumn("draw", uniform_draw("test", 1, "id"))
    records = collect_records(
        draws_df.withColumn("times", poisson_draw(col("n"), col("draw")))
    )
    actual = poisson_draw_matrix(
        np.array(column(records, "n")), np.array([column(records, "draw")])
    )
    assert actual.tolist() == [column(records, "times")]


def test_aggregation_keeps_partitions_small_despite_hot_key(spark, monkeypatch):
    monkeypatch.setattr(merging, "ROWS_PER_TASK", 1000)
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 2) AS key"
    )
    aggregated_df = merging.aggregate_by_keys(
        df, ["key"], [count("*").alias("n")], 30_000
    )
    actual = collect_records(aggregated_df.withColumn("task", spark_partition_id()))
    expected = Counter(column(collect_records(df), "key"))
    assert (
        len(actual) == len(expected)
        and {row["key"]: row["n"] for row in actual} == expected
    )
    assert max(Counter(column(actual, "task")).values()) <= 1000
