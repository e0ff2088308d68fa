"""Check that cells pack into few columns and Python tasks recover the same values and draws."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, lit
from pyspark.sql.types import NumericType

from propensity.cli import find_jobs
from propensity.functions.draws import draw_bits, indexed_uniform_draws, uniform_draw
from propensity.models.cells import pack_columns
from propensity.plans.campaign import ALL_FEATURES
from tests.odd_tables import write_table
from tests.support import column, collect_records

FOREST_JOBS = [
    "feature_importance",
    "deploy_response_model",
    "classifier_score_log",
    "project_selected_features",
    "random_forest_scores",
    "compare_classifiers",
]


class SchemaCaptured(Exception):
    """Aborts a job and carries the schema of the first DataFrame passed to Python tasks."""


@pytest.mark.parametrize("job", FOREST_JOBS)
def test_cells_are_packed_into_fewer_numeric_columns_than_features(
    spark, tmp_path, monkeypatch, job
):
    def abort_with_schema(df, *_):
        raise SchemaCaptured(df.schema)

    rows = [
        {
            "id": i,
            "age": 20 + i % 17,
            "annual_premium": i / 4,
            "vintage": i,
            "response": i % 2,
        }
        for i in range(300)
    ]
    write_table(tmp_path, "policyholders", rows)
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", abort_with_schema)
    with pytest.raises(SchemaCaptured) as exc_info:
        find_jobs()[job](spark, str(tmp_path))
    (schema,) = exc_info.value.args
    assert len(schema) < len(ALL_FEATURES.names)
    assert all(isinstance(field.dataType, NumericType) for field in schema)


def test_packed_columns_round_trip(spark):
    max_values = {"a": 2**31 - 1, "b": 0, "c": None, "d": 2**31, "e": 1, "f": 256}
    rows = [
        (2**31 - 1, 0, -0.5, 2**31, 1, 256),
        (0, 0, 1e300, 0, 0, 0),
        (5, 0, 0.0, 7, 0, 255),
    ]
    columns, fields = pack_columns(max_values)
    packed_df = (
        spark.createDataFrame(rows, list(max_values))
        .withColumns(columns)
        .select(*columns)
    )
    assert len(columns) == 3
    assert packed_df.select(*[field.value for field in fields]).collect() == rows
    (batch,) = packed_df.toArrow().combine_chunks().to_batches()
    assert list(zip(*[field.read(batch) for field in fields], strict=True)) == rows


def test_numpy_uniform_draws_match_column_expression(spark):
    draws = array(*[uniform_draw("test", 1, "id", lit(i)) for i in range(20)])
    df = spark.range(2000).select(
        draw_bits("test", 1, "id").alias("bits"), draws.alias("draws")
    )
    actual = indexed_uniform_draws(df.toArrow()["bits"].to_numpy(), 20)
    assert actual.T.tolist() == column(collect_records(df), "draws")
