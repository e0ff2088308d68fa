"""Deduplication of redelivered messages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_messages(messages_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null key, regardless of how late duplicates arrive.

    Rows that share a key are assumed to be identical. There is no watermark, so the state store
    retains every key indefinitely.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily redelivered message would become a
    hot key. To limit that skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return messages_df.mapInArrow(
        deduplicate_batches, messages_df.schema
    ).dropDuplicates([key])
