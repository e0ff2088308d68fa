"""Tests for exact and approximate quantiles and IQR fences against a sort-based reference."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.operators.box_plots import box_summary
from propensity.operators.buckets import with_bucket
from propensity.operators.outliers import Fence, Fences, fences_by_group, retention
from propensity.operators.quantiles import Distributions
from propensity.plans.campaign import NUMERIC
from propensity.plans.cleaning import approx_outlier_cleaning, remove_outliers
from propensity.plans.profiles import approx_quantiles
from propensity.sources.outputs import read_output
from propensity.sources.tables import local_table
from tests.support import (
    column,
    physical_plan,
    sorted_non_missing,
    collect_records,
    read_table_records,
)

TEN_VALUES = [-4, 1, 2, 3, 4, 5, 5, 6, 12, 13]
PERCENTS = [0, 7, 25, 50, 75, 100]


def make_numeric_df(spark, values):
    return local_table(spark, [(value,) for value in values], "x double")


def rank_error(values, value, rank):
    """Return the distance from `rank` to the nearest rank of `value` in the sorted `values`."""
    min_rank = bisect_left(values, value) + 1
    max_rank = bisect_right(values, value)
    assert min_rank <= max_rank, f"{value} does not occur"
    return max(min_rank - rank, rank - max_rank, 0)


def assert_exact_quantiles(spark, values):
    sorted_values = sorted_non_missing(values)
    actual = Distributions(make_numeric_df(spark, values), ["x"]).quantiles(
        [p / 100 for p in PERCENTS]
    )
    ranks = [max(-(-p * len(sorted_values) // 100), 1) for p in PERCENTS]
    assert actual["x"] == [
        sorted_values[rank - 1] if sorted_values else None for rank in ranks
    ]


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(st.lists(st.one_of(st.none(), st.floats(), st.floats(1000, 1001)), max_size=60))
def test_quantiles_of_arbitrary_doubles(spark, values):
    assert_exact_quantiles(spark, values)


@pytest.mark.parametrize(
    "values",
    [
        pytest.param([1e15 + i for i in range(20_000)], id="all in one bin"),
        pytest.param([i * 5e-324 for i in range(-50, 50)], id="subnormal"),
        pytest.param([2.0**-i for i in range(100)], id="ever closer to zero"),
        pytest.param(
            [100.0] * 5000 + [100 + i * 1e-9 for i in range(-999, 999)], id="hot value"
        ),
        pytest.param(
            [1.7e308 + i * 1e295 for i in range(50)] + [math.inf] * 9, id="largest"
        ),
    ],
)
def test_quantiles_of_tightly_clustered_values(spark, values):
    assert_exact_quantiles(spark, values)


def test_all_percentiles_of_multiple_tightly_clustered_columns(spark):
    rng = random.Random(9)
    data = [(rng.gauss(0, 1e-6), 1e12 + rng.random()) for _ in range(50_000)]
    df = local_table(spark, data, "value double, weight double")
    actual = Distributions(df, df.columns).quantiles([p / 100 for p in range(1, 101)])
    assert list(actual.values()) == [
        sorted(values)[499::500] for values in zip(*data, strict=True)
    ]


@pytest.mark.parametrize("n_edges", [0, 3, 40])
def test_bucket_index_counts_edges_at_or_below_value(spark, n_edges):
    edges = [float(edge) for edge in range(n_edges)]
    values = [-math.inf, -1, -0.0, 0.0, 0.5, 2, 39, math.inf]
    bucketed_df = with_bucket(
        make_numeric_df(spark, [*values, math.nan, None]), "x", edges, "bucket"
    )
    expected = [bisect_right(edges, value) for value in values]
    assert column(collect_records(bucketed_df), "bucket") == [*expected, n_edges, None]


def test_quantiles_treat_weights_as_frequencies(spark):
    df = local_table(
        spark, [(1.0, 1), (1.00001, 5), (1.00002, 1), (9.0, 1)], "x double, w int"
    )
    actual = Distributions(df, ["x"], "w").quantiles([0.25, 0.75, 0.8])
    assert actual == {"x": [1.00001, 1.00001, 1.00002]}


def test_quantiles_reject_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        Distributions(make_numeric_df(spark, [1]), ["x"]).quantiles([25])


def test_cut_points_require_more_distinct_values_than_bins(spark):
    distributions = Distributions(make_numeric_df(spark, range(1, 41)), ["x"])
    assert distributions.cuts(4) == {"x": (10, 20, 30)}
    assert distributions.cuts(40) == {}


def test_dominant_max_value_gets_separate_bin(spark):
    (cut_point,) = Distributions(
        make_numeric_df(spark, [1, 2, 3] + [9] * 100), ["x"]
    ).cuts(2)["x"]
    assert 3 <= cut_point < 9


def test_fence_bounds_are_inclusive(spark):
    df = make_numeric_df(spark, TEN_VALUES)
    fences = Fences.fit(df, ["x"])
    assert fences.by_column == {"x": Fence(2, 6, -4, 12)}
    assert sorted(column(collect_records(fences.clean(df)), "x")) == TEN_VALUES[:-1]
    assert tuple(retention(df, fences).first()) == (10, 9, 90.0)


def test_box_summary_interpolates_quartiles_unlike_fences(spark):
    summary = box_summary(make_numeric_df(spark, TEN_VALUES), ["x"]).first()
    assert tuple(summary) == ("x", 2.25, 4.5, 5.75, 1, 6, 3)


@pytest.mark.parametrize(
    ("keep_missing", "flags"), [(False, [0, 1, 1, 1]), (True, [0, 0, 0, 1])]
)
def test_outlier_flags_respect_keep_missing(spark, keep_missing, flags):
    fences = Fences({"x": Fence.from_quartiles(1, 2)}, keep_missing)
    assert (
        column(
            collect_records(
                fences.flag(make_numeric_df(spark, [1, None, math.nan, 9]))
            ),
            "x_out",
        )
        == flags
    )


@pytest.mark.parametrize("values", [[None, math.nan], [math.inf, math.inf, math.nan]])
def test_undefined_fence_filters_out_all_rows(spark, values):
    fences = Fences.fit(make_numeric_df(spark, values), ["x"])
    assert fences.clean(make_numeric_df(spark, [*values, 1])).isEmpty()


def test_group_with_only_missing_values_has_null_fence(spark):
    df = local_table(
        spark, [("a", None), ("a", math.nan), (None, 3.0)], "g string, x double"
    )
    assert set(map(tuple, fences_by_group(df, ["x"], ["g"]).collect())) == {
        ("a", "x", 0, None, None, None, None, 0),
        (None, "x", 1, 3, 3, 3, 3, 0),
    }


def test_single_group_fences_match_global_fences_for_clustered_values(spark):
    rng = random.Random(3)
    df = make_numeric_df(spark, [1e9 + rng.expovariate(1) for _ in range(3000)])
    grouped = fences_by_group(df.selectExpr("x", "'only' AS g"), ["x"], ["g"]).first()
    assert tuple(grouped)[3:7] == Fences.fit(df, ["x"]).by_column["x"]


def test_outlier_filter_is_pushed_down_without_shuffle(spark, sample_dir):
    plan = physical_plan(remove_outliers(spark, sample_dir))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(age)" in plan


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_quantiles_are_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    contacts = read_table_records(data_dir, "policyholders")
    result = collect_records(approx_quantiles(spark, data_dir))
    for name in NUMERIC:
        values = sorted_non_missing(column(contacts, name))
        rows = [row for row in result if row["column_name"] == name]
        assert [(row["pct"], row["n"]) for row in rows] == [
            (p, len(values)) for p in range(1, 100)
        ]
        if not values:
            assert set(column(rows, "value")) == {None}
            continue
        assert column(rows, "value") == sorted(column(rows, "value"))
        for row in rows:
            rank = math.ceil(row["pct"] * len(values) / 100)
            assert rank_error(values, row["value"], rank) <= 0.001 * len(values)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_outlier_cleaning_output_matches_report(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    contacts = expected = read_table_records(data_dir, "policyholders")
    report = approx_outlier_cleaning(spark, data_dir, str(tmp_path)).collect()
    for name, q1, q3, low, high, n_flagged, *_ in report:
        values = sorted_non_missing(column(contacts, name))
        assert rank_error(values, q1, math.ceil(len(values) / 4)) <= 0.001 * len(values)
        assert rank_error(values, q3, math.ceil(3 * len(values) / 4)) <= 0.001 * len(
            values
        )
        assert (low, high) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert n_flagged == len(contacts) - sum(
            low <= value <= high for value in values
        )
        expected = [
            row
            for row in expected
            if row[name] is not None and low <= row[name] <= high
        ]
    assert {(row.n_rows, row.n_kept) for row in report} == {
        (len(contacts), len(expected))
    }
    actual = collect_records(read_output(spark, str(tmp_path), "clean"))
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
