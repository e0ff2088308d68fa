"""Deduplicate documents by keeping one canonical row per duplicate group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from propensity.functions.literals import unique_column_name
from propensity.llm.text import text_or_empty
from propensity.operators.joins import left_join
from propensity.sources.storage import checkpoint_reliably


def text_hash(text: str) -> Column:
    """Hash the text to distinguish rows that share a key but have different texts."""
    return xxhash64(text_or_empty(text))


def unique_row_id(key: str, text: str) -> Column:
    """Build a struct that uniquely identifies a row and sorts by key, nulls last.

    The last field only breaks ties between duplicate rows, and is stable once checkpointed.
    """
    return struct(
        col(key).isNull().alias("has_no_key"),
        col(key).alias("key"),
        text_hash(text).alias("text_hash"),
        monotonically_increasing_id().alias("row"),
    )


def filter_kept_documents(
    docs: DataFrame, groups: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the documents that ``groups`` marks as kept, with all their columns.

    ``groups`` holds the key, ``text_hash`` and ``kept`` for every row. Among rows with the same
    key and text, an arbitrary one is kept. The lookup table only covers rows to drop, so no text
    is shuffled as long as it is small enough to broadcast.
    """
    hash_col, keep_one_col = (
        unique_column_name(base_name, docs.columns)
        for base_name in ("text_hash", "stays")
    )
    drop_lookup = checkpoint_reliably(
        groups.groupBy(key, col("text_hash").alias(hash_col))
        .agg(when(~bool_and("kept"), bool_or("kept")).alias(keep_one_col))
        .where(col(keep_one_col).isNotNull())
    )
    flagged_docs = left_join(
        docs.withColumn(hash_col, text_hash(text)), drop_lookup, [key, hash_col]
    )
    deduplicated = flagged_docs.where(col(keep_one_col).isNull())
    if not drop_lookup.where(col(keep_one_col)).isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.where(col(keep_one_col)).dropDuplicates([key, hash_col])
        )
    return deduplicated.drop(hash_col, keep_one_col)
