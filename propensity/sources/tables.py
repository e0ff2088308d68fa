"""Helpers for Parquet tables, temporary views and small DataFrames built from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from propensity.functions.literals import nested_literal, sql_name

# Cap micro-batch input per core so that a failure replays one batch rather than the whole backlog.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table as a stream: existing files first, then new files as they arrive."""
    schema = read_table(spark, data_dir, name).schema
    # The file source rejects a single-file path but accepts a glob that matches one.
    return (
        stream_reader(spark).schema(schema).parquet(table_path(data_dir, f"{{{name}}}"))
    )


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader whose micro-batch size scales with cluster parallelism."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def register_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return a DataFrame that selects from it."""
    df.createOrReplaceTempView(sql_name(view_name))
    return df.sparkSession.sql(f"SELECT * FROM {sql_name(view_name)}")


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, such as fitted parameters, and a DDL schema.

    Converting through Arrow produces a local relation, which can be read without Python workers.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame of literals that can be grouped without a shuffle."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    array_literal = nested_literal(records, f"array<{struct.simpleString()}>")
    return spark.range(1, numPartitions=1).select(inline(array_literal))
