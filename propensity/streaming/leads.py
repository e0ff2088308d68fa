"""Streaming outlier detection and scoring using bounds and models fitted on a labelled table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from propensity.models.classifier import PREDICTION, PROBABILITY, Classifier
from propensity.operators.csv_lines import DESTINATION, QUARANTINE
from propensity.operators.outliers import OUTLIER_COUNT, Fences
from propensity.sources.storage import VersionedFolder
from propensity.streaming.deliveries import deduplicate_messages
from propensity.streaming.upserts import UpsertTable, latest_per_key

Model = TypeVar("Model", bound=Classifier)

CLEAN = "clean"


def load_or_fit_fences(
    spark: SparkSession,
    base_dir: str,
    columns: Sequence[str],
    fit_fn: Callable[[], Fences],
) -> Fences:
    """Load the outlier bounds, fitting and saving them on the first run so restarts reuse them."""

    def fit_and_save(path: str) -> None:
        fit_fn().to_table(spark).write.parquet(path)

    fences_df = spark.read.parquet(
        _store_if_absent(spark, f"{base_dir}/fences", fit_and_save)
    )
    return Fences.from_table(fences_df, columns)


def load_or_fit_model(
    spark: SparkSession,
    base_dir: str,
    model_cls: type[Model],
    fit_fn: Callable[[], Model],
) -> Model:
    """Load the model, fitting and saving it on the first run so restarts reuse it."""
    return model_cls.load(
        spark,
        _store_if_absent(spark, f"{base_dir}/model", lambda path: fit_fn().save(path)),
    )


def screen_outliers(messages_df: DataFrame, key: str, fences: Fences) -> DataFrame:
    """Deduplicate, flag outliers and set ``destination`` to ``clean`` or ``quarantine``."""
    destination_col = when(col(OUTLIER_COUNT) == 0, CLEAN).otherwise(QUARANTINE)
    return fences.flag(deduplicate_messages(messages_df, key)).withColumn(
        DESTINATION, destination_col
    )


def start_scoring_stream(
    messages_df: DataFrame,
    model: Classifier,
    score_table: UpsertTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the probability and prediction for each key's latest message into ``score_table``.

    Only the latest message per key in each micro-batch is scored. The query itself is stateless.
    """
    key_and_order_cols = [*score_table.keys, *score_table.order]

    def score_latest(batch_df: DataFrame, _: int) -> DataFrame:
        latest_df = latest_per_key(batch_df, score_table.keys, score_table.order)
        return model.score(latest_df).select(
            *key_and_order_cols, PROBABILITY, PREDICTION
        )

    input_df = messages_df.select(*key_and_order_cols, *model.vectorizer.features.names)
    return score_table.follow(input_df, score_latest, interval)


def _store_if_absent(
    spark: SparkSession, base_dir: str, save_fn: Callable[[str], None]
) -> str:
    versioned_dir = VersionedFolder(spark, base_dir)
    if not versioned_dir.versions():
        with versioned_dir.new_version() as path:
            save_fn(path)
    return versioned_dir.latest()
