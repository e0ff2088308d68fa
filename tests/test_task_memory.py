"""Test jobs whose tasks must not buffer their entire input in a sort or aggregation."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from propensity.cli import find_jobs
from propensity.operators import merging
from propensity.sources.outputs import read_output
from tests.odd_tables import write_table
from tests.support import assert_same_rows, physical_plan, collect_records

JOBS = find_jobs()


@pytest.fixture
def no_sorted_writes(monkeypatch):
    """Fail on `partitionBy`, which makes Spark sort each task's rows before writing."""
    monkeypatch.setattr(
        DataFrameWriter, "partitionBy", lambda *_: pytest.fail("Rows are sorted")
    )


@pytest.mark.usefixtures("no_sorted_writes")
def test_subsets_are_written_unsorted_even_if_one_is_empty(spark, tmp_path):
    write_table(
        tmp_path,
        "policyholders",
        [{"id": 1, "response": label} for label in (0, 0, None)],
    )
    output_dir = str(tmp_path / "output")
    stored = JOBS["filter_by_class"](spark, str(tmp_path), output_dir)
    assert stored.select("id", "subset").collect() == [(1, "no")] * 2
    for subset, n_rows in (("yes", 0), ("no", 2)):
        assert (
            read_output(spark, output_dir, f"subsets/subset={subset}").count() == n_rows
        )


def run_high_cardinality_path(spark, data_dir, monkeypatch, job_name):
    """Return a job's result on the high-cardinality path, asserting it matches the default path."""
    expected = collect_records(JOBS[job_name](spark, data_dir))
    probed_keys = []
    monkeypatch.setattr(merging, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(
        merging, "hot_key_hashes", lambda _, keys: probed_keys.append(keys) or []
    )
    result = JOBS[job_name](spark, data_dir)
    assert any("id" in keys for keys in probed_keys)
    assert_same_rows(collect_records(result), expected)
    return result


def test_undersampling_does_not_aggregate_before_shuffle(spark, odd_dir, monkeypatch):
    plan = physical_plan(
        run_high_cardinality_path(spark, odd_dir, monkeypatch, "undersample_majority")
    )
    scan_stage = plan.rpartition("Exchange")[2]
    assert "FileScan" in scan_stage and "Aggregate" not in scan_stage


def test_compare_resampling_supports_high_cardinality_path(spark, odd_dir, monkeypatch):
    run_high_cardinality_path(spark, odd_dir, monkeypatch, "compare_resampling")


def test_resampling_balance_supports_high_cardinality_path(spark, odd_dir, monkeypatch):
    run_high_cardinality_path(spark, odd_dir, monkeypatch, "resampling_balance")


@pytest.mark.usefixtures("no_sorted_writes")
def test_training_sets_are_written_unsorted(spark, odd_dir, tmp_path):
    sets_df = JOBS["prepare_training_sets"](spark, odd_dir, str(tmp_path))
    for split in ("train", "test"):
        stored = read_output(spark, str(tmp_path), f"sets/data_split={split}")
        assert stored.count() == sets_df.where(sets_df.data_split == split).count() > 0
