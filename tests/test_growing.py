"""Check count-based trees and forests: high cardinality and partition-independent sampling."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from propensity.functions.draws import poisson_draw, uniform_draw
from propensity.models import growing, tree
from propensity.models.examples import Examples, TrainingSet
from propensity.models.forest import Forest
from propensity.models.tree import Tree
from propensity.operators.encoding import Features
from propensity.plans.campaign import (
    SELECTED_FEATURES,
    build_examples,
    clean_policyholders,
)
from propensity.plans.feeds import stream_score_leads
from propensity.plans.training import decision_tree_scores, score_new_leads
from tests.odd_tables import write_table
from tests.support import column, collect_records


def response_for_note(note_id: int) -> int:
    return int(note_id % 7 < 3)


@pytest.fixture(scope="module")
def notes_dir(tmp_path_factory):
    """Write campaign tables where one column with 1,500 distinct values determines the response."""
    data_dir = tmp_path_factory.mktemp("notes")
    base_row = {
        "age": 30,
        "annual_premium": 1.0,
        "vintage": 1,
        "previously_insured": "0",
    }
    rows = [
        base_row | {"id": i, "vehicle_damage": f"note {i % 1500}"}
        for i in range(15_000)
    ]
    write_table(
        data_dir,
        "policyholders",
        [r | {"response": response_for_note(r["id"] % 1500)} for r in rows],
    )
    write_table(
        data_dir, "new_leads", [row | {"message_id": row["id"]} for row in rows[:1500]]
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def examples(spark, sample_dir):
    all_examples = build_examples(clean_policyholders(spark, sample_dir))
    return all_examples.only([*SELECTED_FEATURES.names, "vehicle_age"])


@pytest.mark.parametrize(
    "job", [decision_tree_scores, score_new_leads, stream_score_leads]
)
def test_deep_trees_classify_every_category_correctly(spark, notes_dir, job):
    scored = collect_records(job(spark, notes_dir))
    assert column(scored, "prediction") == [
        response_for_note(row["id"] % 1500) for row in scored
    ]


def test_one_hot_encoding_creates_one_feature_per_category(spark, notes_dir):
    examples = build_examples(clean_policyholders(spark, notes_dir)).only(
        ["vehicle_damage"]
    )
    model = Tree(max_depth=1, one_hot=True).fit(TrainingSet.of(examples))
    assert model.model.numFeatures == 1500


@pytest.mark.parametrize("settings", [Tree(max_depth=30), Forest(n_trees=5)], ids=repr)
def test_models_fit_high_cardinality_text_column(spark, settings):
    df = spark.range(200_000).selectExpr(
        "string(id % 50000) AS note", "hash(note) & 1 AS label"
    )
    examples = Examples.of(df, Features(("note",), ("note",)), "label")
    scored_df = settings.fit(TrainingSet.of(examples)).score(df)
    assert scored_df.where("prediction != label").count() < 200


@pytest.mark.parametrize(
    "settings", [Tree(6, 8), Tree(4, 100, True), Tree(0)], ids=repr
)
def test_count_based_tree_matches_mllib(examples, monkeypatch, settings):
    training_set = TrainingSet.of(examples.tallied())

    def fit_and_score():
        scored_df = settings.fit(training_set).score(
            training_set.examples.rows, raw=True
        )
        return Counter(map(repr, collect_records(scored_df)))

    mllib_scores = fit_and_score()
    monkeypatch.setattr(tree, "MLLIB_CATEGORIES", 0)
    assert fit_and_score() == mllib_scores
    monkeypatch.setattr(growing, "MAX_INLINE_ENTRIES", 0)
    assert fit_and_score() == mllib_scores


def test_multiword_bitmask_routing_matches_join_routing(spark, monkeypatch):
    df = spark.range(6000).selectExpr(
        "string(id % 97) AS a",
        "string(id % 71) AS b",
        "int(hash(a) > hash(b)) AS label",
    )
    training_set = TrainingSet.of(
        Examples.of(df, Features(("a", "b"), ("a", "b")), "label")
    )
    params = Forest(n_trees=2, max_depth=3)
    bitmask_debug_string = params.fit(training_set).model.toDebugString
    monkeypatch.setattr(growing, "MAX_INLINE_ENTRIES", 0)
    assert params.fit(training_set).model.toDebugString == bitmask_debug_string


def test_low_cardinality_numeric_features_are_not_binned(spark):
    df = spark.range(400).selectExpr(
        "array(-1e300, 0.1D, 0.2D, 1e300)[int(id % 4)] AS share", "int(id % 2) AS label"
    )
    training_set = TrainingSet.of(Examples.of(df, Features(("share",), ()), "label"))
    assert (
        Forest(n_trees=2)
        .fit(training_set)
        .score(df)
        .where("prediction != label")
        .count()
        == 0
    )


def test_forest_is_independent_of_partitioning_and_preaggregation(examples):
    aggregated = examples.tallied()
    repartitioned = replace(examples, rows=examples.rows.repartition(7))
    forests = [
        Forest(n_trees=4).fit(TrainingSet.of(e))
        for e in (examples, repartitioned, aggregated)
    ]
    baseline, *others = (
        collect_records(forest.score(aggregated.rows, raw=True)) for forest in forests
    )
    assert others == [baseline, baseline]
    assert (
        len(
            {
                tree_model.toDebugString.partition("\n")[2]
                for tree_model in forests[0].model.trees
            }
        )
        == 4
    )


@pytest.mark.parametrize("mean", [1, 7, 64, 65, 10**9])
def test_bootstrap_counts_follow_poisson_distribution(spark, mean):
    bootstrap_count = poisson_draw(lit(mean), uniform_draw("test", 1, "id"))
    draws_df = spark.range(40_000).select(bootstrap_count.alias("n"))
    samples = np.array(column(collect_records(draws_df), "n"))
    assert samples.mean() == pytest.approx(mean, abs=4 * math.sqrt(mean / len(samples)))
    assert samples.var() == pytest.approx(mean, rel=0.04)
    assert (samples == 0).mean() == pytest.approx(math.exp(-mean), abs=0.01)
