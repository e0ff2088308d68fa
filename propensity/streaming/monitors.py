"""Streaming aggregations materialized to tables that can be queried at any time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date
from pyspark.sql.streaming import StreamingQuery

from propensity.operators.confusion import (
    compute_confusion_metrics,
    filter_valid_predictions,
)
from propensity.operators.profiling import class_balance_by, profile_numeric
from propensity.streaming.deliveries import deduplicate_messages
from propensity.streaming.upserts import UpsertTable

EVENT_DATE = "event_date"

_BATCH_NO = "batch_no"


class Monitor:
    """A streaming aggregate with one row per key. Each micro-batch upserts only changed rows."""

    def __init__(self, summary_df: DataFrame, keys: Sequence[str], folder: str):
        self._summary = summary_df
        self._table = UpsertTable(summary_df.sparkSession, folder, keys, [_BATCH_NO])

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available input and stop."""
        return self._table.follow(
            self._summary,
            lambda batch_df, batch_id: batch_df.withColumn(
                _BATCH_NO, lit(batch_id).cast("bigint")
            ),
            interval,
        )

    def read(self) -> DataFrame:
        """Return the summary as of the last committed micro-batch."""
        return self._table.read().select(*self._summary.columns)

    def catch_up(self) -> DataFrame:
        """Process all available input and return the summary."""
        self.start().awaitTermination()
        return self.read()


def class_balance_monitor(
    outcomes_df: DataFrame, label: str, group_cols: Sequence[str], folder: str
) -> Monitor:
    """Follow the class balance of each group."""
    return Monitor(class_balance_by(outcomes_df, label, group_cols), group_cols, folder)


def daily_profile_monitor(
    messages_df: DataFrame, key: str, time: str, columns: Sequence[str], folder: str
) -> Monitor:
    """Create a monitor for daily missing values and numeric statistics, deduplicated by ``key``."""
    deduped_df = _deduplicate_with_event_date(messages_df, key, time, columns)
    profile_df = profile_numeric(deduped_df, columns, [EVENT_DATE])
    keys = [EVENT_DATE, "column_name"]
    return Monitor(profile_df.withColumnRenamed("n_rows", "n_messages"), keys, folder)


def daily_confusion_monitor(
    scored_df: DataFrame,
    key: str,
    time: str,
    model: str,
    label: str,
    prediction: str,
    folder: str,
) -> Monitor:
    """Create a monitor for daily confusion matrix metrics per model, deduplicated by ``key``."""
    deduped_df = _deduplicate_with_event_date(
        filter_valid_predictions(scored_df, label, prediction),
        key,
        time,
        [model, label, prediction],
    )
    group_cols = [model, EVENT_DATE]
    return Monitor(
        compute_confusion_metrics(deduped_df, label, prediction, group_cols),
        group_cols,
        folder,
    )


def _deduplicate_with_event_date(
    df: DataFrame, key: str, time: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``event_date`` (null if ``time`` is null) and deduplicate by key, keeping late rows."""
    return deduplicate_messages(
        df.select(key, to_date(time).alias(EVENT_DATE), *columns), key
    )
