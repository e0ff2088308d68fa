"""Aggregation on high-cardinality keys, where most rows may be distinct."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from propensity.functions.literals import unique_column_name
from propensity.operators.joins import hot_key_hashes

ROWS_PER_TASK = 250_000


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], n_rows: int
) -> DataFrame:
    """Run ``groupBy(*keys).agg(*aggregates)`` on about ``n_rows`` rows with bounded task memory.

    Map-side partial aggregation holds all of a task's keys in memory and does not shrink the
    shuffle when they are distinct, so rows are repartitioned by key first. Only the few hot keys
    are aggregated map-side, so that no single task receives all of their rows.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows.groupBy(*keys).agg(*aggregates)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_rows / ROWS_PER_TASK / n_cores)
    key_hash = unique_column_name("hash", rows.columns)
    hashed = rows.withColumn(key_hash, xxhash64(*keys))
    is_hot = col(key_hash).isin(hot_key_hashes(rows, keys))
    non_hot_agg, hot_agg = (
        subset.groupBy(key_hash, *keys).agg(*aggregates).drop(key_hash)
        for subset in (
            hashed.where(~is_hot).repartition(n_tasks, key_hash),
            hashed.where(is_hot),
        )
    )
    return non_hot_agg.unionByName(hot_agg)
