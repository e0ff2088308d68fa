"""Tests that batched random forest scoring exactly matches MLlib's row-by-row scoring."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array

from propensity.models.examples import Examples, TrainingSet
from propensity.models.forest import Forest, ForestModel
from propensity.models.leaf_masks import MAX_LEAVES, max_leaf_count
from propensity.operators.encoding import Features, GivenCodes
from tests.support import column, physical_plan, collect_records

FEATURES = Features(("a", "b", "c"), ("a",))


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(4000).selectExpr(
        "id",
        "if(id < 3900, nullif(string(id % 97), '5'), 'unseen') AS a",
        "id % 71 - 35 AS b",
        "id / 7 AS c",
        "int(hash(a) % 3 = 0 AND b > 0 OR hash(id) % 3 = 0) AS label",
    )


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.of(Examples.of(rows.where("id < 3900"), FEATURES, "label"))


@pytest.fixture(scope="module")
def forest(training):
    return Forest(n_trees=4, max_depth=6).fit(training)


def assert_scores_match_mllib(forest, rows):
    mllib_df = forest.model.transform(forest.vectorizer.transform(rows))
    scores_df = mllib_df.select(
        vector_to_array("rawPrediction"), vector_to_array("probability")[1]
    )
    raw, probability = map(list, zip(*scores_df.collect(), strict=True))
    assert (
        column(collect_records(forest.score(rows, raw=True)), "raw_prediction") == raw
    )
    assert column(collect_records(forest.score(rows)), "probability") == probability


def test_fitted_and_loaded_forests_score_with_single_arrow_udf(
    spark, tmp_path, forest, rows
):
    forest.save(str(tmp_path / "forest"))
    for model in (forest, ForestModel.load(spark, str(tmp_path / "forest"))):
        plan = physical_plan(model.score(rows))
        assert plan.count("ArrowEvalPython") == plan.count("forest_votes(") == 1
        assert_scores_match_mllib(model, rows)


def test_missing_numeric_feature_yields_null_score(spark, forest):
    data = [("1", None, 1.0), ("1", 1, None), ("1", 1, float("nan"))]
    df = spark.createDataFrame(data, "a string, b int, c double")
    assert column(collect_records(forest.score(df)), "probability") == [None] * 3


def test_scores_for_invalid_precomputed_codes_match_mllib(forest, rows):
    vectorizer = replace(
        forest.vectorizer, codes=GivenCodes(forest.vectorizer.codes.sizes)
    )
    df = rows.selectExpr(
        "b", "c", "array(NULL, -1D, 0.5D, 1e9, 3D)[int(id % 5)] AS a_index"
    )
    assert_scores_match_mllib(replace(forest, vectorizer=vectorizer), df)


@pytest.mark.parametrize(("max_depth", "fits_a_mask"), [(0, True), (9, False)])
def test_single_leaf_and_oversized_trees_match_mllib(
    training, rows, max_depth, fits_a_mask
):
    forest = Forest(n_trees=2, max_depth=max_depth).fit(training)
    assert (max_leaf_count(forest.nodes) <= MAX_LEAVES) == fits_a_mask
    assert_scores_match_mllib(forest, rows)
