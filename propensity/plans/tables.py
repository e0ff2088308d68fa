"""Jobs that cast, union, project, filter and preview the campaign tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from propensity.operators.lookup import recode
from propensity.operators.reshape import preview, project, cast_to_schema, union_all
from propensity.operators.sampling import filter_valid_labels
from propensity.plans.campaign import (
    CATEGORICAL,
    SELECTED_FEATURES,
    CODE_NAMES,
    EXPORT_SCHEMA,
    KEY,
    LABEL,
    PAST_CAMPAIGN,
    policyholders,
)
from propensity.sources.outputs import job_output
from propensity.sources.tables import read_table


def apply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the past campaign to the declared schema so that numeric codes become categorical."""
    return cast_to_schema(read_table(spark, data_dir, PAST_CAMPAIGN), EXPORT_SCHEMA)


def union_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both campaigns using the current campaign's schema, keeping duplicates."""
    current_df = policyholders(spark, data_dir)
    return union_all(
        [
            current_df,
            cast_to_schema(
                read_table(spark, data_dir, PAST_CAMPAIGN), current_df.schema
            ),
        ]
    )


def reduced_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the campaign to the customer ID, the three selected features and ``label``."""
    df = policyholders(spark, data_dir)
    return project(df, [KEY, *SELECTED_FEATURES.names], label=col(LABEL))


def filter_by_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store responders as ``subsets/subset=yes`` and non-responders as ``subsets/subset=no``."""
    subset_col = when(col(LABEL) == 1, "yes").otherwise("no")
    df = filter_valid_labels(policyholders(spark, data_dir), LABEL).withColumn(
        "subset", subset_col
    )
    with job_output(spark, output_dir, "filter_by_class") as output:
        return output.write_parts("subsets", df, "subset", ["yes", "no"])


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map category codes to display names for reports, leaving unmapped codes unchanged."""
    categorical_df = policyholders(spark, data_dir).select(KEY, *CATEGORICAL)
    return recode(categorical_df, read_table(spark, data_dir, CODE_NAMES), CATEGORICAL)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 20 contacts by customer ID."""
    return preview(policyholders(spark, data_dir), KEY)
