"""Summary statistics for box plots.

Plots use interpolated quartiles while cleaning uses observed values, so a plot's fences can differ
slightly from those in :mod:`propensity.operators.outliers`. Non-finite values are ignored.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, when

from propensity.functions.literals import nested_literal
from propensity.functions.numeric import finite_or_null
from propensity.operators.outliers import Fence
from propensity.operators.quantiles import Distributions
from propensity.operators.reshape import unpivot_columns, summary_rows


class _BoxStats(NamedTuple):
    fence: Fence
    median: float | None


def box_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, q1, median, q3, whisker_low, whisker_high, n_fliers`` per column.

    Whiskers extend to the most extreme values within the fences. Fliers are the values beyond them.
    """
    finite_df = _select_finite_values(df, columns)
    summaries = []
    for name, (fence, median) in _compute_box_stats(finite_df).items():
        q1, median, q3 = (
            lit(value).cast("double") for value in (fence.q1, median, fence.q3)
        )
        is_inlier = fence.contains(col(name))
        inlier_value = when(is_inlier, col(name))
        summaries.append(
            {
                "column_name": lit(name),
                "q1": q1,
                "median": median,
                "q3": q3,
                "whisker_low": least(F.min(inlier_value), q1),
                "whisker_high": greatest(F.max(inlier_value), q3),
                "n_fliers": count_if(~is_inlier),
            }
        )
    return summary_rows(finite_df, summaries)


def fliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, value, side, n`` for each distinct value beyond either whisker."""
    finite_df = _select_finite_values(df, columns)
    box_stats = _compute_box_stats(finite_df)
    outlier_flags = {
        name: ~stats.fence.contains(col(name)) for name, stats in box_stats.items()
    }
    outlier_values = {
        name: when(is_outlier, col(name)) for name, is_outlier in outlier_flags.items()
    }
    counts_df = (
        unpivot_columns(
            finite_df.where(reduce(operator.or_, outlier_flags.values())),
            outlier_values,
        )
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    medians = {name: stats.median for name, stats in box_stats.items()}
    is_low = (
        col("value")
        < nested_literal(medians, "map<string, double>")[col("column_name")]
    )
    side = when(is_low, "low").otherwise("high")
    return counts_df.select("column_name", "value", side.alias("side"), "n")


def _select_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[finite_or_null(col(name)).alias(name) for name in columns])


def _compute_box_stats(finite_df: DataFrame) -> dict[str, _BoxStats]:
    quartiles = Distributions(finite_df, finite_df.columns).interpolated(
        [0.25, 0.5, 0.75]
    )
    return {
        name: _BoxStats(Fence.from_quartiles(q1, q3), median)
        for name, (q1, median, q3) in quartiles.items()
    }
