"""Assertion helpers and brute-force reference implementations of the library's computations."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.odd_tables import SCHEMAS


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS SELECT * FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's, in any row order and with float tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types or _column_types(
        actual
    ) == _column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert row.keys() == expected_row.keys()
        assert all(
            _is_close(row[name], expected_row[name]) for name in expected_row
        ), f"{row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sorted_non_missing(values: Iterable[float | None]) -> list[float]:
    """Return the values in ascending order, excluding None and NaN."""
    return sorted(
        value for value in values if value is not None and not math.isnan(value)
    )


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    if not len(positives) or not len(negatives):
        return None
    doubled_ranks = np.searchsorted(negatives, positives) + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(positives) * len(negatives))


def exact_roc_curve(
    labels: Sequence[int], scores: Sequence[float]
) -> dict[float, tuple[float, float]]:
    """Return the false and true positive rates at each distinct score threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    positives = scores[labels == 1]
    return {
        s: ((negatives >= s).mean(), (positives >= s).mean())
        for s in np.unique(scores)[::-1]
    }


def read_clean_contacts(data_dir: str) -> list[dict]:
    """Return the contacts with a 0/1 response and no missing numeric values or IQR outliers."""
    rows = valid_rows = read_table_records(data_dir, "policyholders")
    for name in ("age", "annual_premium", "vintage"):
        values = sorted_non_missing(row[name] for row in rows)
        q1, q3 = (
            values[math.ceil(len(values) * quantile) - 1] for quantile in (0.25, 0.75)
        )
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        valid_rows = [
            row
            for row in valid_rows
            if row[name] is not None and lower <= row[name] <= upper
        ]
    return [row for row in valid_rows if row["response"] in (0, 1)]


def class_weights(rows: Sequence[dict]) -> np.ndarray:
    class_counts = Counter(row["response"] for row in rows)
    return np.array(
        [max(class_counts.values()) // class_counts[row["response"]] for row in rows]
    )


def encode(
    rows: Sequence[dict], feature_names: Sequence[str], train_rows: Sequence[dict]
) -> np.ndarray:
    """Build a feature matrix, indexing categories by their weighted frequency in ``train_rows``."""
    weights, columns = class_weights(train_rows), []
    for name in feature_names:
        if SCHEMAS["policyholders"].field(name).type != pa.string():
            columns.append([row[name] for row in rows])
            continue
        totals = Counter()
        for row, weight in zip(train_rows, weights, strict=True):
            if row[name] is not None:
                totals[row[name]] += weight
        ranked = sorted((-total, value) for value, total in totals.items())
        codes = {value: code for code, (_, value) in enumerate(ranked)}
        columns.append([codes.get(row[name], len(codes)) for row in rows])
    return np.array(columns, dtype=float).T


def column(rows: Iterable[dict], name: str) -> list:
    return [row[name] for row in rows]


def _column_types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _row_sort_key(row: dict) -> tuple:
    """Return a sort key with exact fields first, so rounding errors cannot affect row pairing."""
    exact_values = [
        repr(v) for _, v in sorted(row.items()) if not isinstance(v, float | list)
    ]
    return exact_values, [_rounded_repr(value) for _, value in sorted(row.items())]


def _rounded_repr(value: object) -> str:
    if isinstance(value, list):
        return ",".join(map(_rounded_repr, value))
    return f"{value + 0.0:.9e}" if isinstance(value, float) else repr(value)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-13)
    return actual == expected
