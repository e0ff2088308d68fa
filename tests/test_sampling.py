"""Test the proportions and determinism of train/test splits, folds and resampling."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from propensity.operators import sampling
from propensity.operators.sampling import ClassCounts
from propensity.plans.sampling import (
    assign_folds,
    balanced_campaign_table,
    resampling_balance,
    train_test_split,
    undersample_majority,
)
from propensity.sources.outputs import read_output
from propensity.sources.tables import local_table
from tests.support import (
    assert_same_rows,
    column,
    physical_plan,
    collect_records,
    read_table_records,
    read_clean_contacts,
)


def make_labelled_df(spark, labels):
    return local_table(spark, enumerate(labels), "id bigint, label int")


def test_split_preserves_rows_without_customer_overlap(spark, odd_dir):
    rows = collect_records(train_test_split(spark, odd_dir))
    assignments = {(row["id"], row.pop("data_split")) for row in rows}
    assert len(assignments) == len(set(column(rows, "id")))
    assert_same_rows(rows, read_table_records(odd_dir, "policyholders"))


def test_split_and_folds_have_expected_proportions_and_are_independent(
    spark, sample_dir
):
    split_df = train_test_split(spark, sample_dir)
    folds_df = assign_folds(spark, sample_dir)
    assert "Exchange" not in physical_plan(split_df) + physical_plan(folds_df)
    split_by_id = {row["id"]: row["data_split"] for row in collect_records(split_df)}
    fold_by_id = {row["id"]: row["fold"] for row in collect_records(folds_df)}
    ids = sorted(split_by_id)
    for subset in (ids, ids[:1000], ids[-5000:], [key for key in ids if key % 5 == 0]):
        train_fraction = sum(split_by_id[key] == "train" for key in subset) / len(
            subset
        )
        assert train_fraction == pytest.approx(0.8, abs=2 / math.sqrt(len(subset)))
    for split in ("train", "test"):
        fold_sizes = Counter(
            fold_by_id[key] for key in ids if split_by_id[key] == split
        )
        fold_fractions = [fold_sizes[fold] / fold_sizes.total() for fold in range(5)]
        assert fold_fractions == pytest.approx(
            [0.2] * 5, abs=2 / math.sqrt(fold_sizes.total())
        )


def test_sampling_is_independent_of_partitioning_and_row_order(spark):
    df = make_labelled_df(spark, [0, 0, 0, 1] * 100)

    def collect_sample(input_df):
        undersampled = sampling.undersample(input_df, "label")
        return sorted(
            sampling.with_fold(sampling.with_split(undersampled, "id"), "id").collect()
        )

    assert collect_sample(df) == collect_sample(
        df.repartition(7).sortWithinPartitions(desc("id"))
    )


def test_string_and_numeric_keys_get_same_split(spark):
    numeric_df = sampling.with_split(spark.range(200), "id")
    string_df = sampling.with_split(
        spark.range(200).selectExpr("string(id) AS id"), "id"
    )
    assert column(collect_records(numeric_df), "data_split") == column(
        collect_records(string_df), "data_split"
    )


def test_null_keys_get_same_split(spark):
    df = local_table(spark, [(None,)] * 50, "id string")
    splits = column(collect_records(sampling.with_split(df, "id")), "data_split")
    assert set(splits) in ({"train"}, {"test"})


@pytest.mark.parametrize(
    ("labels", "minority", "ratio", "oversampled"),
    [
        ([0] * 10 + [1] * 3 + [None, 9], 1, 3, {0: 10, 1: 9}),
        ([0] * 3 + [1] * 10, 0, 3, {0: 9, 1: 10}),
        ([0, 0, 1, 1], 1, 1, {0: 2, 1: 2}),
        ([1, 1, 1], 0, None, {1: 3}),
    ],
)
def test_oversampling_detects_minority_class(
    spark, labels, minority, ratio, oversampled
):
    df = make_labelled_df(spark, labels)
    counts = ClassCounts.of(df, "label")
    assert (counts.minority_class, counts.ratio) == (minority, ratio)
    assert (
        Counter(column(collect_records(sampling.oversample(df, "label")), "label"))
        == oversampled
    )
    assert counts.oversampled() == ClassCounts(oversampled.get(0, 0), oversampled[1])


def test_oversampling_with_large_ratio_spreads_copies_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "MAX_COPIES_PER_TASK", 10)
    balanced = sampling.oversample(make_labelled_df(spark, [1] + [0] * 1234), "label")
    copies = balanced.select("label", spark_partition_id().alias("task")).where(
        "label = 1"
    )
    copies_per_task = Counter(column(collect_records(copies), "task"))
    assert copies_per_task.total() == 1234
    assert max(copies_per_task.values()) < 1234 / 4


@pytest.mark.parametrize("labels", [[0, 0, 0, 1, 1], [0, 0, 0]])
def test_undersampling_keeps_all_labelled_rows_unless_ratio_exceeds_one(spark, labels):
    assert sampling.undersample(
        make_labelled_df(spark, [*labels, None]), "label"
    ).count() == len(labels)


def test_undersampling_keeps_minority_and_downsamples_majority(spark, sample_dir):
    input_rows = read_table_records(sample_dir, "policyholders")
    sampled = collect_records(undersample_majority(spark, sample_dir))
    assert Counter(map(repr, sampled)) <= Counter(map(repr, input_rows))
    before = Counter(column(input_rows, "response"))
    after = Counter(column(sampled, "response"))
    expected = before[0] / (before[0] // before[1])
    assert after == {
        1: before[1],
        0: pytest.approx(expected, abs=4 * math.sqrt(expected)),
    }


def test_undersampling_downsamples_duplicates_across_partitions(spark):
    df = spark.range(50_000).selectExpr(
        "least(id, 30000) AS id", "int(id < 5000) AS label"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        undersampled_df = sampling.undersample(df, "label")
        sampled = collect_records(
            undersampled_df.withColumn("task", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter(column(sampled, "label")) == {
        1: 5000,
        0: pytest.approx(5000, abs=4 * 5000**0.5),
    }
    copies_per_task = Counter(row["task"] for row in sampled if row["id"] == 30_000)
    assert (
        copies_per_task.total() == pytest.approx(20_000 / 9, abs=1)
        and len(copies_per_task) > 1
    )
    repartitioned_sample = collect_records(
        sampling.undersample(df.repartition(5), "label")
    )
    assert Counter(column(repartitioned_sample, "id")) == Counter(column(sampled, "id"))


def test_stored_balanced_table_matches_reported_counts(spark, odd_dir, tmp_path):
    stages = collect_records(balanced_campaign_table(spark, odd_dir, str(tmp_path)))
    counts = {(row["stage"], row["response"]): row["n"] for row in stages}
    stored = read_output(spark, str(tmp_path), "balanced")
    assert len(stored.columns) == 12
    assert Counter(column(collect_records(stored), "response")) == {
        0: counts["balanced", 0],
        1: counts["balanced", 1],
    }
    ratio = read_output(spark, str(tmp_path), "reports/ratio").first().ratio
    assert counts["balanced", 1] == ratio * counts["clean", 1]


def test_resampling_balance_uses_clean_training_rows(spark, sample_dir):
    split_by_id = {
        row["id"]: row["data_split"]
        for row in collect_records(train_test_split(spark, sample_dir))
    }
    train = [
        row
        for row in read_clean_contacts(sample_dir)
        if split_by_id[row["id"]] == "train"
    ]
    (_, n_major), (_, n_minor) = Counter(column(train, "response")).most_common()
    ratio = n_major // n_minor
    assert {
        row[:2]: row.n for row in resampling_balance(spark, sample_dir).collect()
    } == {
        ("train", 0): n_major,
        ("train", 1): n_minor,
        ("oversampled", 0): n_major,
        ("oversampled", 1): n_minor * ratio,
        ("undersampled", 0): pytest.approx(
            n_major / ratio, abs=4 * math.sqrt(n_major / ratio)
        ),
        ("undersampled", 1): n_minor,
    }
