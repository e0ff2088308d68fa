"""Outlier detection and removal using the interquartile range (IQR) rule."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, lit, when

from propensity.functions.numeric import percentage, nan_to_null
from propensity.operators.joins import left_join
from propensity.operators.profiling import numeric_statistics
from propensity.operators.quantiles import Distributions, quantiles_by_group
from propensity.operators.reshape import summary_rows
from propensity.sources.tables import local_table

# Tukey's fences: the bounds are this many IQRs below Q1 and above Q3.
IQR_FACTOR = 1.5

OUTLIER_COUNT = "outliers"


class Fence(NamedTuple):
    """One column's quartiles and outlier bounds; all None if the column had no values."""

    q1: float | None = None
    q3: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None

    @classmethod
    def from_quartiles(
        cls, q1: float | None, q3: float | None, factor: float = IQR_FACTOR
    ) -> Fence:
        """Compute bounds ``factor`` IQRs below ``q1`` and above ``q3``."""
        if q1 is None or q3 is None:
            return cls()
        return cls(q1, q3, q1 - factor * (q3 - q1), q3 + factor * (q3 - q1))

    def contains(self, value: Column) -> Column:
        """Check whether the value is within the inclusive bounds; false for NaN, null for null."""
        # Two equal infinite quartiles produce NaN bounds, and Spark treats NaN as equal to NaN.
        if self.q1 is None or not self.lower_bound <= self.upper_bound:
            return when(value.isNotNull(), False)
        return value.between(self.lower_bound, self.upper_bound)


@dataclass(frozen=True)
class Fences:
    """Outlier bounds for multiple columns, fitted on one DataFrame and applicable to any other.

    The bounds are literals, so outlier removal is a plain filter that supports predicate pushdown
    and streaming. Null and NaN are treated as outliers unless ``keep_missing`` is set.
    """

    by_column: Mapping[str, Fence]
    keep_missing: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        factor: float = IQR_FACTOR,
        relative_error: float = 0.0,
        keep_missing: bool = False,
    ) -> Fences:
        """Fit using the observed values at ranks ``ceil(n/4)`` and ``ceil(3n/4)`` as quartiles.

        Each rank may be off by up to ``relative_error * n``, which trades accuracy for fewer scans.
        """
        quartiles = Distributions(df, columns).quantiles([0.25, 0.75], relative_error)
        fences = {
            name: Fence.from_quartiles(*quartiles[name], factor) for name in columns
        }
        return cls(fences, keep_missing)

    @classmethod
    def from_table(
        cls, table: DataFrame, columns: Sequence[str], keep_missing: bool = False
    ) -> Fences:
        """Load the fences for the given columns from the output of :meth:`to_table`."""
        filtered = table.where(col("column_name").isin(*columns))
        rows = filtered.select("column_name", *Fence._fields).collect()
        fences = {name: Fence(*values) for name, *values in rows}
        return cls({name: fences[name] for name in columns}, keep_missing)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fences as ``column_name, q1, q3, lower_bound, upper_bound``."""
        return local_table(
            spark,
            [(name, *fence) for name, fence in self.by_column.items()],
            "column_name string, q1 double, q3 double, lower_bound double, upper_bound double",
        )

    def accepts(self, name: str) -> Column:
        """Return true where the column's value is not an outlier; false or null otherwise."""
        value = col(name)
        in_bounds = self.by_column[name].contains(value)
        return (
            in_bounds | nan_to_null(value).isNull() if self.keep_missing else in_bounds
        )

    def is_clean(self) -> Column:
        """Return true where no column contains an outlier; false or null otherwise."""
        return reduce(operator.and_, [self.accepts(name) for name in self.by_column])

    def clean(self, df: DataFrame) -> DataFrame:
        """Filter out rows that contain outliers."""
        return df.where(self.is_clean())

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 flag ``<column>_out`` per column, and their sum as ``outliers``."""
        flags = {
            f"{name}_out": when(self.accepts(name), 0).otherwise(1)
            for name in self.by_column
        }
        return df.withColumns(
            {**flags, OUTLIER_COUNT: reduce(operator.add, flags.values())}
        )


def retention(
    df: DataFrame, fences: Fences, by: Sequence[str] = (), label: str | None = None
) -> DataFrame:
    """Count rows per group before and after outlier removal: ``n_before, n_after, pct_kept``.

    If ``label`` is given, ``positives_before`` and ``positives_after`` count the class 1 rows.
    """
    is_clean = fences.is_clean()
    n_before = count("*")
    n_after = count_if(is_clean)
    count_exprs = [
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        percentage(n_after, n_before).alias("pct_kept"),
    ]
    if label is not None:
        is_positive = col(label) == 1
        count_exprs.append(count_if(is_positive).alias("positives_before"))
        count_exprs.append(count_if(is_positive & is_clean).alias("positives_after"))
    return df.groupBy(*by).agg(*count_exprs)


def profile_outlier_removal(df: DataFrame, fences: Fences) -> DataFrame:
    """Compute row counts and column statistics ``before`` and ``after`` removal in one pass."""
    summaries = []
    for stage, in_stage in {"before": lit(True), "after": col("_is_clean")}.items():
        n_rows = count_if(in_stage)
        counts = {"n_rows": n_rows, "pct_rows": percentage(n_rows, count("*"))}
        for name in fences.by_column:
            id_cols = {"stage": lit(stage), "column_name": lit(name)}
            summaries.append(
                id_cols | counts | numeric_statistics(when(in_stage, col(name)))
            )
    return summary_rows(df.withColumn("_is_clean", fences.is_clean()), summaries)


def removal_report(df: DataFrame, fences: Fences) -> DataFrame:
    """Report each column's fence and ``n_flagged``, plus the overall ``n_rows`` and ``n_kept``."""
    n_rows = count("*")
    counts = {"n_rows": n_rows, "n_kept": count_if(fences.is_clean())}
    summaries = [
        {"column_name": lit(name)}
        | {field: lit(value).cast("double") for field, value in fence._asdict().items()}
        | {"n_flagged": n_rows - count_if(fences.accepts(name))}
        | counts
        for name, fence in fences.by_column.items()
    ]
    return summary_rows(df, summaries)


def fences_by_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], factor: float = IQR_FACTOR
) -> DataFrame:
    """Compute exact fences per group and column.

    The result includes the value count ``n`` and the outlier count ``n_outside``.
    """
    q1, q3 = col("q1"), col("q3")
    margin = factor * (q3 - q1)
    fences = (
        quantiles_by_group(df, columns, by, (25, 75))
        .groupBy(*by, "column_name", "n")
        .agg(F.min("value").alias("q1"), F.max("value").alias("q3"))
        .withColumns({"lower_bound": q1 - margin, "upper_bound": q3 + margin})
    )
    # Pivot each group's fences into <column>_<field> columns so that only one join is needed.
    fields = ["n", *Fence._fields]
    pivoted = (
        fences.groupBy(*by)
        .pivot("column_name", list(columns))
        .agg(*[first(field).alias(field) for field in fields])
    )
    summaries = [
        {"column_name": lit(name)}
        | {field: first(f"{name}_{field}") for field in fields}
        | {
            "n_outside": count_if(
                _is_outside(name, f"{name}_lower_bound", f"{name}_upper_bound")
            )
        }
        for name in columns
    ]
    return summary_rows(left_join(df.select(*by, *columns), pivoted, by), summaries, by)


def _is_outside(value_col: str, lower_col: str, upper_col: str) -> Column:
    value, lower, upper = (
        nan_to_null(col(name)) for name in (value_col, lower_col, upper_col)
    )
    return ~value.between(lower, upper)
