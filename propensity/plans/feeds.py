"""Streaming jobs for the campaign data.

Each call processes all available files, then returns the job's cumulative result. Rerunning
with the same ``output_dir`` resumes from the checkpoint, after either a clean stop or a crash.
For long-running queries, pass an ``interval`` to the components in :mod:`propensity.streaming`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from propensity.models.tree import TreeModel
from propensity.operators.csv_lines import DESTINATION, file_ledger, route_lines
from propensity.operators.outliers import OUTLIER_COUNT, Fences
from propensity.plans.campaign import (
    CHANNEL,
    EXPORT_SCHEMA,
    KEY,
    LABEL,
    MODEL_SCORES,
    NEW_LEADS,
    NUMERIC,
    POLICYHOLDERS,
    policyholders,
)
from propensity.plans.training import fit_lead_model
from propensity.sources.csv_files import stream_data_lines
from propensity.sources.storage import resolve_job_dir
from propensity.sources.tables import stream_table
from propensity.streaming import leads, monitors
from propensity.streaming.runner import start_append_stream, read_committed_rows
from propensity.streaming.upserts import UpsertTable


def stream_load_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming CSV exports to typed and quarantine tables and return row counts per file.

    The tables are ``rows/destination=typed`` and ``rows/destination=quarantine``.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_load_csv")
    routed = route_lines(stream_data_lines(spark, data_dir), EXPORT_SCHEMA)
    start_append_stream(routed, job_dir, DESTINATION).awaitTermination()
    return file_ledger(read_committed_rows(routed, job_dir), LABEL)


def stream_class_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Follow each sales channel's class balance while the campaign's outcomes come in."""
    job_dir = resolve_job_dir(spark, output_dir, "stream_class_balance")
    outcomes = stream_table(spark, data_dir, POLICYHOLDERS)
    return monitors.class_balance_monitor(
        outcomes, LABEL, [CHANNEL], job_dir
    ).catch_up()


def stream_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the lead stream's numeric columns by day to detect missing data and drift."""
    monitor = monitors.daily_profile_monitor(
        stream_table(spark, data_dir, NEW_LEADS),
        key="message_id",
        time="updated_at",
        columns=NUMERIC,
        folder=resolve_job_dir(spark, output_dir, "stream_column_profile"),
    )
    return monitor.catch_up()


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each model's daily confusion counts and rates as its scores are logged."""
    monitor = monitors.daily_confusion_monitor(
        stream_table(spark, data_dir, MODEL_SCORES),
        key="score_id",
        time="scored_at",
        model="model_name",
        label=LABEL,
        prediction="prediction",
        folder=resolve_job_dir(spark, output_dir, "stream_daily_confusion"),
    )
    return monitor.catch_up()


def stream_screen_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check incoming leads against the campaign's IQR fences and return outlier flags per message.

    Full messages are written to ``rows/destination=clean`` or ``rows/destination=quarantine``.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_screen_leads")
    fences = leads.load_or_fit_fences(
        spark,
        job_dir,
        NUMERIC,
        lambda: Fences.fit(policyholders(spark, data_dir), NUMERIC),
    )
    screened = leads.screen_outliers(
        stream_table(spark, data_dir, NEW_LEADS), "message_id", fences
    )
    start_append_stream(screened, job_dir, DESTINATION).awaitTermination()
    flag_columns = [f"{name}_out" for name in NUMERIC]
    return read_committed_rows(screened, job_dir).select(
        "message_id", KEY, *flag_columns, OUTLIER_COUNT
    )


def stream_score_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming leads and upsert the score of each lead's latest message."""
    job_dir = resolve_job_dir(spark, output_dir, "stream_score_leads")
    model = leads.load_or_fit_model(
        spark, job_dir, TreeModel, partial(fit_lead_model, spark, data_dir)
    )
    scores = UpsertTable(spark, job_dir, keys=[KEY], order=["updated_at", "message_id"])
    leads.start_scoring_stream(
        stream_table(spark, data_dir, NEW_LEADS), model, scores
    ).awaitTermination()
    return scores.read().drop("updated_at")
