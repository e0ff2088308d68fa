"""Helpers for casting, projecting, reshaping and previewing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    get,
    inline,
    posexplode,
    row_number,
    struct,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from propensity.functions.literals import nested_literal
from propensity.functions.numeric import format_double

POSITION = "_position"


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in schema order, matching names case-insensitively.

    This turns numeric codes into categories: the double 28.0 becomes the string ``28.0``.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    columns = []
    for field in schema:
        column = col(field.name)
        if (
            source_types.get(field.name.lower()) == DoubleType()
            and field.dataType == StringType()
        ):
            columns.append(format_double(column).alias(field.name))
        else:
            columns.append(column.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def project(df: DataFrame, keep_cols: Sequence[str], **derived: Column) -> DataFrame:
    """Select ``keep_cols`` followed by the derived columns."""
    return df.select(*keep_cols, *[expr.alias(name) for name, expr in derived.items()])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def unpivot_columns(
    df: DataFrame, values: Mapping[str, Column | str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``*keep_cols, column_name, value``, with one row per input row and named value."""
    return _position_to_column_name(
        _explode_with_position(df, list(values.values()), keep_cols), values
    )


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate columns of the same type in one pass into ``column_name, *by, *aggregates``.

    Expressions refer to the current column as ``value`` and to its index as ``POSITION``.
    Grouping by index and resolving names afterwards is a third faster than grouping by name.
    """
    keep_cols = [name for name in df.columns if name.lower() != "value"]
    grouped = _explode_with_position(df, columns, keep_cols).groupBy(POSITION, *by)
    return _position_to_column_name(grouped.agg(*aggregates), columns)


def summary_rows(
    df: DataFrame, summaries: Iterable[Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute several summaries with the same fields in one pass, and return a row for each.

    Without ``by``, the summary rows are returned even if the input is empty.
    """
    structs = [
        struct(*[expr.alias(name) for name, expr in summary.items()])
        for summary in summaries
    ]
    aggregated_df = df.groupBy(*by).agg(array(*structs).alias("_summaries"))
    return aggregated_df.select(*by, inline("_summaries"))


def preview(df: DataFrame, sort_key: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows ordered by ``sort_key``, numbered in ``row_no``.

    The other columns break ties, so the result does not depend on partitioning or input order.
    Each task keeps only its local top ``n`` rows.
    """
    sort_cols = [
        asc_nulls_last(name) for name in dict.fromkeys([sort_key, *df.columns])
    ]
    top_df = df.orderBy(*sort_cols).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    )


def _explode_with_position(
    df: DataFrame, values: Sequence[Column | str], keep_cols: Sequence[str]
) -> DataFrame:
    value_array = array(*values) if values else array().cast("array<string>")
    return df.select(*keep_cols, posexplode(value_array).alias(POSITION, "value"))


def _position_to_column_name(df: DataFrame, names: Iterable[str]) -> DataFrame:
    name_expr = get(nested_literal(list(names), "array<string>"), POSITION)
    return df.withColumn(POSITION, name_expr).withColumnRenamed(POSITION, "column_name")
