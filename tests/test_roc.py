"""Test ROC analysis against hand-computed values, a brute-force reference and MLlib's evaluator."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, isnotnull, lit, when

from propensity.operators.roc import (
    Roc,
    approx_auc,
    approx_roc_points,
    positive_class_score,
)
from propensity.plans.evaluation import approx_score_auc, thinned_roc_curve
from propensity.sources.tables import local_table
from tests.support import (
    column,
    exact_roc_curve,
    pairwise_auc,
    collect_records,
    read_table_records,
)

LABELS = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.55, 0.4, 0.3, 0.3, 0.2, 0.1]

RESCALINGS = {
    "spread out": lambda prob: prob,
    "tied": lambda prob: round(prob, 1),
    "clustered": lambda prob: 0.5 + prob * 1e-9,
    "beyond the unit interval": lambda prob: 1e6 * (prob - 0.5),
}


def scored(spark, labels, scores):
    return local_table(spark, zip(labels, scores, strict=True), "label int, p double")


def random_scores(rescale):
    rng = random.Random(5)
    probs = [rng.random() for _ in range(6000)]
    return [int(rng.random() < prob**3) for prob in probs], [*map(rescale, probs)]


def read_score_groups(data_dir):
    groups = defaultdict(list)
    for row in read_table_records(data_dir, "model_scores"):
        score = [*(row["probability"] or []), None, None][1]
        is_valid = row["response"] in (0, 1) and row["data_split"] in ("train", "test")
        if is_valid and score is not None and not math.isnan(score):
            groups[row["model_name"], row["data_split"]].append(
                (row["response"], score)
            )
    return {group: list(zip(*pairs, strict=True)) for group, pairs in groups.items()}


def assert_downsampled_curve(points, labels, scores):
    exact_curve = exact_roc_curve(labels, scores)
    origin, *rest = points = sorted(points, key=lambda point: point["point_no"])
    assert (
        column(points, "point_no") == list(range(len(points))) and len(points) <= 2001
    )
    assert (origin["threshold"], origin["fpr"], origin["tpr"]) == (None, 0, 0)
    assert (rest[-1]["fpr"], rest[-1]["tpr"]) == (1, 1)
    assert column(rest, "threshold") == sorted(
        set(column(rest, "threshold")), reverse=True
    )
    assert all(
        exact_curve[point["threshold"]] == (point["fpr"], point["tpr"])
        for point in rest
    )
    sampled = np.array([(point["fpr"], point["tpr"]) for point in points])
    assert (
        max(np.abs(sampled - rates).max(axis=1).min() for rates in exact_curve.values())
        <= 0.009
    )


def test_metrics_match_hand_computed_values(spark):
    roc = Roc.of(scored(spark, LABELS, SCORES), "label", "p")
    assert tuple(roc.metrics().first()) == pytest.approx(
        (3, 4, 2, 1, 0.7, 0.75, 2 / 3, 17 / 24, 19 / 24)
    )
    assert roc.points().count() == 9
    assert max(column(collect_records(roc.corners()), "area")) == pytest.approx(19 / 24)


def test_sensitivity_and_auc_are_null_without_positives(spark):
    metrics = Roc.of(scored(spark, [0, 0], [0.2, 0.7]), "label", "p").metrics().first()
    assert (metrics.sensitivity, metrics.specificity, metrics.auc) == (None, 0.5, None)


def test_auc_matches_exact_mllib_auc(spark):
    df = scored(spark, *random_scores(lambda prob: round(prob, 3)))
    expected = BinaryClassificationEvaluator(rawPredictionCol="p", numBins=0).evaluate(
        df
    )
    assert Roc.of(df, "label", "p").areas().first().auc == pytest.approx(
        expected, abs=1e-12
    )


def test_large_weights_do_not_overflow(spark):
    df = scored(spark, LABELS, SCORES).withColumn("n", lit(10**12))
    roc = Roc.of(df, "label", "p", weight="n")
    assert tuple(roc.areas().first()) == pytest.approx((4e12, 6e12, 19 / 24))
    assert max(column(collect_records(roc.corners()), "area")) == pytest.approx(19 / 24)


def test_positive_class_score_supports_mllib_vectors(spark):
    arrays = local_table(spark, [([0.25, 0.75],), (None,)], "p array<double>")
    vectors = arrays.select(when(isnotnull("p"), array_to_vector(col("p"))).alias("p"))
    scores = vectors.select(positive_class_score(vectors, "p").alias("score"))
    assert column(collect_records(scores), "score") == [0.75, None]


@pytest.mark.parametrize("rescaling", RESCALINGS)
def test_approximation_error_is_bounded_across_score_distributions(spark, rescaling):
    labels, scores = random_scores(RESCALINGS[rescaling])
    df = scored(spark, labels, scores)
    estimate = approx_auc(df, "label", "p").first().auc
    assert estimate == pytest.approx(pairwise_auc(labels, scores), abs=0.001)
    assert_downsampled_curve(
        collect_records(approx_roc_points(df, "label", "p")), labels, scores
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_score_auc_matches_pairwise_auc(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = {row[:2]: row[2:] for row in approx_score_auc(spark, data_dir).collect()}
    assert actual == {
        group: (
            labels.count(1),
            labels.count(0),
            pytest.approx(pairwise_auc(labels, scores), abs=0.001),
        )
        for group, (labels, scores) in read_score_groups(data_dir).items()
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_thinned_roc_curve_approximates_exact_curve(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    curves = defaultdict(list)
    for point in collect_records(thinned_roc_curve(spark, data_dir)):
        curves[point["model_name"], point["data_split"]].append(point)
    groups = {
        group: data
        for group, data in read_score_groups(data_dir).items()
        if set(data[0]) == {0, 1}
    }
    assert curves.keys() == groups.keys()
    for group, (labels, scores) in groups.items():
        assert_downsampled_curve(curves[group], labels, scores)
