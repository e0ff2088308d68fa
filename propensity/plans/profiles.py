"""Profiling jobs that produce summary statistics and chart data for the campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from propensity.operators import profiling
from propensity.operators.box_plots import box_summary, fliers
from propensity.operators.quantiles import percentile_table
from propensity.operators.reshape import union_all
from propensity.operators.sampling import filter_valid_labels
from propensity.plans.campaign import (
    CATEGORICAL,
    COLUMNS,
    KEY,
    LABEL,
    NUMERIC,
    PAST_CAMPAIGN,
    POLICYHOLDERS,
    PROFILE_COLUMNS,
    clean_policyholders,
    policyholders,
)
from propensity.sources.outputs import job_output
from propensity.sources.tables import register_view, read_table

CLEAN_VIEW = "clean_policyholders"

_PREMIUM_BAND = 1000
_RANK_ERROR = 0.001


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the size and schema of both campaign tables to show where their types differ."""
    shapes = []
    for name in (POLICYHOLDERS, PAST_CAMPAIGN):
        shape = profiling.shape(read_table(spark, data_dir, name))
        shapes.append(shape.select(lit(name).alias("table_name"), "*"))
    return union_all(shapes)


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return profiling.null_counts(policyholders(spark, data_dir))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each numeric column."""
    return profiling.describe_numeric(policyholders(spark, data_dir), NUMERIC)


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and cardinality of each categorical column."""
    return profiling.describe_text(policyholders(spark, data_dir), CATEGORICAL)


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of each numeric column, without interpolation."""
    return percentile_table(policyholders(spark, data_dir), NUMERIC, (25, 50, 75))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1-99 of each numeric column within a relative rank error of 0.001."""
    return percentile_table(
        policyholders(spark, data_dir), NUMERIC, range(1, 100), _RANK_ERROR
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per numeric column: quartiles, whiskers and outlier count."""
    return box_summary(policyholders(spark, data_dir), NUMERIC)


def box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outliers beyond the box plot whiskers for review before cleaning."""
    return fliers(policyholders(spark, data_dir), NUMERIC)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution, including any invalid label values."""
    return profiling.class_shares(policyholders(spark, data_dir), LABEL)


def response_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rate per category value, including regions and sales channels."""
    return profiling.positive_rates(policyholders(spark, data_dir), CATEGORICAL, LABEL)


def numeric_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of each numeric column in the cleaned data."""
    return profiling.histograms_by_label(
        clean_policyholders(spark, data_dir), NUMERIC, LABEL
    )


def column_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean rows as ``clean_policyholders`` and give every column's distribution.

    Premiums are counted in bands of a thousand.
    """
    cleaned = register_view(clean_policyholders(spark, data_dir), CLEAN_VIEW)
    premium_bin = floor(col("annual_premium") / _PREMIUM_BAND) * _PREMIUM_BAND
    columns = [name for name in COLUMNS if name != KEY]
    return profiling.value_shares(
        cleaned.withColumn("annual_premium", premium_bin), columns
    )


def responder_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the category distributions of responders and non-responders in the cleaned data.

    Also reports the class balance of those rows.
    """
    cleaned = filter_valid_labels(clean_policyholders(spark, data_dir), LABEL)
    with job_output(spark, output_dir, "responder_profile") as output:
        output.report("class_balance", profiling.class_shares(cleaned, LABEL))
        return profiling.value_shares(cleaned, PROFILE_COLUMNS, LABEL)
