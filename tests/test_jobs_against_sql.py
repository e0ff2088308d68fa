"""Check every job that has a reference SQL query against DuckDB's result for that query."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from propensity.cli import find_jobs
from tests.support import assert_matches_sql, physical_plan

JOBS = find_jobs()


def _find_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


REFERENCE_SQL = {name: sql for name in JOBS if (sql := _find_reference_sql(name))}

SIZE_DEPENDENT_JOBS = [
    "recode_values",
    "iqr_bounds_by_channel",
    "balanced_category_codes",
    "one_hot_encode_all",
    "feature_slots",
    "encode_new_leads",
    "unseen_categories",
    "score_auc",
    "roc_curve",
    "roc_curve_area",
    "balanced_threshold",
    "metrics_by_channel",
]

# These jobs return per-column or summary rows even when the input table is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "table_shape": 24,
    "null_report": 12,
    "describe_numeric_columns": 3,
    "describe_text_columns": 7,
    "exact_quantiles": 9,
    "box_stats": 3,
    "iqr_bounds": 3,
    "cleaning_effect": 6,
    "retention_rate": 1,
    "imbalance_ratio": 1,
    "feature_slots": 10,
}


@pytest.fixture(scope="class")
def results(request, spark):
    """Run the selected jobs concurrently on the class's tables, since each uses only one core."""
    data_dir = request.getfixturevalue(request.cls.tables)
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(JOBS[name], spark, data_dir) for name in job_names}


@pytest.mark.parametrize("name", REFERENCE_SQL)
class TestSampleTables:
    tables = "sample_dir"

    def test_result_and_plan(self, results, sample_dir, name):
        result_df = results[name].result()
        assert_matches_sql(result_df, REFERENCE_SQL[name], sample_dir)
        plan = physical_plan(result_df)
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan


@pytest.mark.parametrize("name", REFERENCE_SQL)
class TestOddTables:
    tables = "odd_dir"

    def test_result(self, results, odd_dir, name):
        assert_matches_sql(results[name].result(), REFERENCE_SQL[name], odd_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
class TestEmptyTables:
    tables = "empty_dir"

    def test_row_count(self, results, name):
        assert len(results[name].result().collect()) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_table_code_paths_match_sql(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), REFERENCE_SQL[name], odd_dir)


@pytest.mark.parametrize(
    "name", ["class_balance", "column_distributions", "responder_profile"]
)
def test_proportions_and_totals_use_single_scan(spark, sample_dir, name):
    result_df = JOBS[name](spark, sample_dir)
    result_df.collect()
    assert (
        physical_plan(result_df).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
