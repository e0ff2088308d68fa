"""Helpers for applying vectorized functions to Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Limits memory per task: vectorized code uses tens of bytes of memory per byte of text.
CHUNK_SIZE = 2 * 1024 * 1024


def map_chunks(values: Column, func: Callable, result_type: str) -> Column:
    """Apply ``func`` to a string or array column in chunks, using an Arrow UDF.

    ``func`` takes an Arrow array and returns one result per element, as an Arrow array or a Python
    list matching the DDL ``result_type``.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(chunk), arrow_type) for chunk in iter_chunks(batch)]
        )

    return arrow_udf(apply, spark_type)(values)


def iter_chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or list items, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // size)) + 1), len(values)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield values[start:end]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of non-null strings. Unlike decoding, this tolerates invalid UTF-8."""
    return texts.cast(pa.large_binary()).to_pylist()


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments of these sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, list_offsets: np.ndarray
) -> pa.ListArray:
    """Split flat values into lists at the given :func:`offsets`."""
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)
