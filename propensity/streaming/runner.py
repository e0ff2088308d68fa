"""Helpers for starting streaming queries that checkpoint alongside their output tables."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Unbounded deduplication state outgrows the heap, so use RocksDB with changelog checkpointing.
# Tracking the state row count for progress metrics would cost an extra lookup per write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, base_dir: str, interval: str | None
) -> StreamingQuery:
    """Start the query, resuming from the checkpoint under ``base_dir`` if one exists.

    An ``interval`` such as ``"1 minute"`` sets a processing-time trigger. Without one, the query
    processes all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _start_lock, _temporary_conf_defaults(spark, _STATE_DEFAULTS):
        return (
            writer.option("checkpointLocation", f"{base_dir}/progress")
            .trigger(**trigger)
            .start()
        )


def start_append_stream(
    stream_df: DataFrame, base_dir: str, partition_by: str, interval: str | None = None
) -> StreamingQuery:
    """Append rows exactly once to a partitioned Parquet sink; all partitions commit atomically."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{base_dir}/rows")
    return start(
        stream_df.sparkSession, writer.partitionBy(partition_by), base_dir, interval
    )


def read_committed_rows(stream_df: DataFrame, base_dir: str) -> DataFrame:
    """Read the rows committed by :func:`start_append_stream`, using the schema of ``stream_df``."""
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{base_dir}/rows"
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
