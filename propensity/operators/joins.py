"""A left join that handles data skew by broadcasting or salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from propensity.functions.literals import sql_name, unique_column_name
from propensity.sources.storage import checkpoint_reliably

BROADCAST_BYTES = 32 * 1024 * 1024

# A key is hot if its share of the rows exceeds 1 / _MAX_HOT_KEYS, which caps the hot key count.
_MAX_HOT_KEYS = 1000
_PROBE_FRACTION = 0.01
_FIELD_BYTES = 16


def left_join(rows: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join ``rows`` with ``right`` using null-safe equality on the join keys.

    The right side is checkpointed once and broadcast if its estimated size is at most
    ``BROADCAST_BYTES``. Otherwise a salted sort-merge join is used: left rows with a hot key are
    salted by input partition, and the matching right rows are replicated for every salt value.
    """
    cast_keys = {key: col(key).cast(rows.schema[key].dataType) for key in on}
    right = checkpoint_reliably(right.withColumns(cast_keys))
    if _estimate_size_in_bytes(right) <= BROADCAST_BYTES:
        return _null_safe_join(rows, broadcast(right), on)

    salt = unique_column_name("salt", rows.columns + right.columns)
    n_salts = shuffle_partitions(rows.sparkSession)
    salts_per_key = when(
        xxhash64(*on).isin(hot_key_hashes(rows, on)), n_salts
    ).otherwise(1)
    # Salt by partition ID: unlike a row hash, it also spreads exact duplicates, and unlike a
    # random number, it is deterministic across task retries.
    salted = rows.withColumn(salt, spark_partition_id() % salts_per_key)
    replicated = right.withColumn(salt, explode(sequence(lit(0), salts_per_key - 1)))
    return _null_safe_join(salted, replicated.hint("merge"), [*on, salt]).drop(salt)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_join(rows: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    aliases = {
        key: unique_column_name(f"their_{key}", rows.columns + right.columns)
        for key in on
    }
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in aliases.items()
    ]
    return rows.join(right.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    size_exprs = [str(_FIELD_BYTES * len(df.columns))]
    for field in df.schema:
        name = sql_name(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"ifnull(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(
                f"{_FIELD_BYTES} * ifnull(octet_length(string({name})), 0)"
            )
    return df.selectExpr(f"ifnull(sum({' + '.join(size_exprs)}), 0)").first()[0]


def hot_key_hashes(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Find hot key hashes by sampling. They affect only partitioning, never the join result."""
    sample = rows.select(xxhash64(*on).alias("hash")).sample(_PROBE_FRACTION, seed=0)
    counts = (
        sample.rollup("hash").count().orderBy(desc("count")).take(_MAX_HOT_KEYS + 1)
    )
    total = max((n for _, n in counts), default=0)
    return [key for key, n in counts if key is not None and n * _MAX_HOT_KEYS > total]
