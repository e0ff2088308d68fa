"""Data profiling: shape, null counts, summary statistics and distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    stddev_samp,
    try_divide,
    zeroifnull,
)

from propensity.functions.literals import nested_literal
from propensity.functions.numeric import finite_or_null, percentage
from propensity.operators.reshape import POSITION, aggregate_columns, summary_rows
from propensity.operators.sampling import filter_valid_labels
from propensity.sources.tables import local_table


def shape(df: DataFrame) -> DataFrame:
    """Return ``column_no, column_name, data_type, n_rows, n_columns`` for each column."""
    columns = [
        {"column_no": position, "column_name": name, "data_type": data_type}
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema_literal = nested_literal(
        columns, "array<struct<column_no: int, column_name: string, data_type: string>>"
    )
    return df.agg(count("*").alias("n_rows")).select(
        inline(schema_literal), "n_rows", lit(len(columns)).alias("n_columns")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name, n_null, n_rows``. NaN and empty strings do not count as null."""
    n_rows = count("*")
    return summary_rows(
        df,
        [
            {"column_name": lit(name), "n_null": n_rows - count(name), "n_rows": n_rows}
            for name in df.columns
        ],
    )


def numeric_statistics(value: Column) -> dict[str, Column]:
    """Build summary statistic aggregates over the finite values of an expression."""
    finite_value = finite_or_null(value)
    return {
        "n": count(finite_value),
        "mean": avg(finite_value),
        "stddev": stddev_samp(finite_value),
        "min_value": F.min(finite_value),
        "max_value": F.max(finite_value),
    }


def profile_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``*by, column_name, n_rows, n_null`` and summary statistics of the finite values.

    Uses a single aggregation, so it also supports streaming DataFrames.
    """
    n_rows = count("*")
    summaries = [
        {"column_name": lit(name), "n_rows": n_rows, "n_null": n_rows - count(name)}
        | numeric_statistics(col(name))
        for name in columns
    ]
    return summary_rows(df, summaries, by)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise finite values as ``column_name, n, mean, stddev, min_value, max_value``."""
    return profile_numeric(df, columns).drop("n_rows", "n_null")


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise non-null values as ``column_name, n, n_levels, min_value, max_value``."""
    zero_counts = local_table(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value string, n bigint",
    )
    return (
        value_counts(df, columns)
        .unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            expr("sum(if(value IS NULL, 0, n)) AS n"),
            count("value").alias("n_levels"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Count the occurrences of each value, including null, for all given columns in one pass.

    Returns ``column_name, *by, value, n``. If the column types differ, values are cast to string.
    """
    col_exprs = {"_weight": lit(1) if weight is None else weight}
    if len({data_type for _, data_type in df.select(*columns).dtypes}) > 1:
        col_exprs |= {name: col(name).cast("string") for name in columns}
    weighted = df.withColumns(col_exprs)
    return aggregate_columns(
        weighted, columns, [*by, "value"], expr("sum(_weight) AS n")
    )


def value_shares(
    df: DataFrame, columns: Sequence[str], label: str | None = None
) -> DataFrame:
    """Compute each column's distribution of non-null values: ``column_name, value, n, pct``.

    If ``label`` is given, percentages are computed separately for class 0 and class 1.
    """
    by = [label] if label else []
    counts = value_counts(filter_valid_labels(df, label) if label else df, columns, by)
    counts = counts.where("value IS NOT NULL")
    # Broadcast the totals (at most two rows per column); a window would sort all of a column's
    # values in a single task.
    totals = counts.groupBy("column_name", *by).agg(F.sum("n").alias("_total"))
    return counts.join(broadcast(totals), ["column_name", *by]).select(
        *counts.columns, percentage(col("n"), col("_total")).alias("pct")
    )


def class_shares(df: DataFrame, label: str) -> DataFrame:
    """Return ``<label>, n, pct`` for each non-null label value, including invalid labels."""
    return value_shares(df, [label]).select(col("value").alias(label), "n", "pct")


def class_balance_by(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Return ``*by, n_negative, n_positive, pct_positive, ratio`` per group. Supports streaming.

    ``ratio`` is the majority-to-minority class ratio, rounded down; null if a class is absent.
    """
    is_positive = col(label) == 1
    grouped = filter_valid_labels(df, label).groupBy(*by)
    counts = grouped.agg(
        count_if(~is_positive).alias("n_negative"),
        count_if(is_positive).alias("n_positive"),
    )
    return counts.selectExpr(
        "*",
        "100D * n_positive / (n_negative + n_positive) AS pct_positive",
        "greatest(n_negative, n_positive) DIV nullif(least(n_negative, n_positive), 0) AS ratio",
    )


def positive_rates(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return ``column_name, value, n, n_positive, response_rate`` over rows labelled 0 or 1."""
    counts = aggregate_columns(
        filter_valid_labels(df, label),
        columns,
        ["value"],
        count("*").alias("n"),
        count_if(col(label) == 1).alias("n_positive"),
    )
    return counts.selectExpr("*", "n_positive / n AS response_rate")


def histograms_by_label(
    df: DataFrame, columns: Sequence[str], label: str, n_bins: int = 20
) -> DataFrame:
    """Compute per-class histograms as a bounded-size alternative to a scatter plot.

    Returns ``column_name, <label>, bin, n, min_value, max_value``. Both classes share equal-width
    bins spanning each column's minimum to maximum finite value.
    """
    finite_df = filter_valid_labels(df, label).select(
        label, *[finite_or_null(col(c)).alias(c) for c in columns]
    )
    min_max = finite_df.agg(
        array(*map(F.min, columns)), array(*map(F.max, columns))
    ).first()
    low, high = (
        get(nested_literal(bounds, "array<double>"), POSITION) for bounds in min_max
    )
    bin_index = zeroifnull(floor(try_divide(n_bins * (col("value") - low), high - low)))
    histograms = aggregate_columns(
        finite_df,
        columns,
        [label, least(bin_index, lit(n_bins - 1)).cast("int").alias("bin")],
        count("value").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return histograms.where("n > 0")
