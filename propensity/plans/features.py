"""Categorical encoding and feature vector assembly for the campaign data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from propensity.models.examples import TrainingSet
from propensity.operators.encoding import (
    CodeBook,
    describe_slots,
    feature_array,
    index_name,
    find_unseen_values,
)
from propensity.operators.outliers import Fences
from propensity.operators.sampling import (
    SPLIT,
    TEST,
    TRAIN,
    ClassCounts,
    filter_valid_labels,
    oversample,
)
from propensity.plans.campaign import (
    ALL_FEATURES,
    CATEGORICAL,
    SELECTED_FEATURES,
    KEY,
    LABEL,
    NEW_LEADS,
    NUMERIC,
    build_examples,
    policyholders,
)
from propensity.sources.outputs import job_output
from propensity.sources.tables import read_table
from propensity.threads import run_concurrently


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the seven categorical columns, indexing values by descending frequency."""
    df = policyholders(spark, data_dir)
    encoded = CodeBook.fit(df, CATEGORICAL).encode(df)
    return encoded.select(KEY, *map(index_name, CATEGORICAL), LABEL)


def balanced_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the codebook with the minority class weighted to match oversampling in training."""
    df = filter_valid_labels(policyholders(spark, data_dir), LABEL)
    return CodeBook.fit(df, CATEGORICAL, ClassCounts.of(df, LABEL).copies(LABEL)).table


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the two categorical columns among the selected features."""
    df = policyholders(spark, data_dir)
    codebook = CodeBook.fit(df, SELECTED_FEATURES.categorical)
    features = [
        (
            codebook.indicators(name).alias(f"{name}_vec")
            if name in codebook.sizes
            else name
        )
        for name in SELECTED_FEATURES.names
    ]
    return codebook.encode(df).select(KEY, *features, LABEL)


def one_hot_encode_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all seven categorical columns into a single sparse vector."""
    df = policyholders(spark, data_dir)
    columns = [name for name in ALL_FEATURES.names if name in CATEGORICAL]
    codebook = CodeBook.fit(df, columns)
    return codebook.encode(df).select(
        KEY,
        lit(sum(codebook.sizes.values())).alias("n_slots"),
        codebook.active_slots(columns).alias("active_slots"),
        LABEL,
    )


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the source column and category levels of each feature vector slot."""
    return describe_slots(
        ALL_FEATURES, CodeBook.fit(policyholders(spark, data_dir), CATEGORICAL)
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each row's ten encoded features into one array."""
    df = policyholders(spark, data_dir)
    encoded = CodeBook.fit(df, CATEGORICAL).encode(df)
    return encoded.select(KEY, feature_array(ALL_FEATURES).alias("features"), LABEL)


def encode_new_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each lead message with the campaign codebook and count its unseen categories."""
    codebook = CodeBook.fit(policyholders(spark, data_dir), CATEGORICAL)
    n_unseen = sum(codebook.is_unseen(name).cast("int") for name in CATEGORICAL)
    # Deduplicate redelivered messages after encoding to shuffle numbers instead of strings.
    encoded = codebook.encode(read_table(spark, data_dir, NEW_LEADS)).select(
        "message_id", KEY, *ALL_FEATURES.encoded_names, n_unseen.alias("n_unseen")
    )
    return encoded.dropDuplicates(["message_id"]).select(
        "message_id", KEY, feature_array(ALL_FEATURES).alias("features"), "n_unseen"
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and new leads for each category value absent from the campaign data."""
    codebook = CodeBook.fit(policyholders(spark, data_dir), CATEGORICAL)
    unseen = find_unseen_values(
        read_table(spark, data_dir, NEW_LEADS), codebook, ["message_id", KEY]
    )
    counts_per_lead = unseen.distinct().groupBy("column_name", "value", KEY).count()
    return counts_per_lead.groupBy("column_name", "value").agg(
        F.sum("count").alias("n_messages"), count("*").alias("n_leads")
    )


def prepare_training_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, split and encode the campaign data, then write the datasets for training.

    Writes ``sets/data_split=train``, ``sets/data_split=test`` and ``train_oversampled``, along
    with the ``fences`` and ``category_codes`` needed to preprocess new rows. Returns the
    training and test rows.
    """
    df = policyholders(spark, data_dir)
    fences = Fences.fit(df, NUMERIC)
    examples = build_examples(fences.clean(df))
    training_set = TrainingSet.of(examples.train)
    copies = when(col(SPLIT) == TRAIN, training_set.counts.copies(LABEL)).otherwise(1)
    prepared = training_set.codes.encode(examples.rows).select(
        KEY,
        LABEL,
        SPLIT,
        copies.alias("copies"),
        feature_array(ALL_FEATURES).alias("features"),
    )
    with job_output(spark, output_dir, "prepare_training_sets") as output:
        write_tasks = {
            "sets": partial(output.write_parts, "sets", prepared, SPLIT, [TRAIN, TEST]),
            "fences": partial(output.write, "fences", fences.to_table(spark)),
            "codes": partial(output.write, "category_codes", training_set.codes.table),
        }
        splits = run_concurrently(spark, write_tasks)["sets"]
        train = splits.where(col(SPLIT) == TRAIN).drop("copies")
        output.write("train_oversampled", oversample(train, LABEL, training_set.counts))
    return splits
