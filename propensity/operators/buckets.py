"""Bucketize numeric columns, using binary search when there are many edges."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from propensity.functions.literals import sql_double, sql_name

# Up to this many edges, plain comparisons are faster than Bucketizer.
_MAX_COMPARISONS = 12


def with_bucket(
    df: DataFrame, column: str, edges: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of edges less than or equal to the column's value.

    ``edges`` must be finite and strictly increasing. Nulls stay null; NaN goes in the last bucket.
    """
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
    value_sql = f"double({sql_name(column)}) + 0D"
    if len(edges) <= _MAX_COMPARISONS:
        comparisons = [
            f"int({value_sql} >= {sql_double(edge)})" for edge in [-math.inf, *edges]
        ]
        return df.withColumn(output_col, expr(f"{' + '.join(comparisons)} - 1"))
    splits = [-math.inf, *(edge + 0.0 for edge in edges), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_number", outputCol=output_col, handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(df.withColumn("_number", expr(value_sql))).drop(
        "_number"
    )
    bucket_sql = sql_name(output_col)
    return bucketed_df.withColumn(
        output_col, expr(f"int({bucket_sql}) - int({bucket_sql} > {len(edges)})")
    )
