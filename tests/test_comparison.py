"""Check that the score log scores each distinct feature combination once but returns every row."""

from __future__ import annotations

import pytest

from propensity.models.classifier import RAW_PREDICTION, Classifier
from propensity.models.comparison import score_log
from propensity.models.examples import Examples, TrainingSet
from propensity.models.logistic import Logistic
from propensity.operators import joins
from propensity.operators.encoding import Features
from tests.support import assert_same_rows, collect_records


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_duplicate_inputs_are_scored_once(spark, monkeypatch, broadcast_bytes):
    df = spark.range(600).selectExpr(
        "id % 300 AS account",
        "nullif(string(id % 3), '2') AS plan",
        "array(1D, 2D, 5D, NULL, double('NaN'))[int(id % 5)] AS months",
        "int(id % 7 < id % 5) AS label",
    )
    examples = Examples.of(df, Features(("plan", "months"), ("plan",)), "label")
    model = Logistic(max_iter=3).fit(TrainingSet.of(examples))
    expected = collect_records(
        model.score(df, raw=True).select("account", RAW_PREDICTION)
    )
    scored_counts = []
    original_score = Classifier.with_raw_scores
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        Classifier,
        "with_raw_scores",
        lambda *args: scored_counts.append(args[1].count()) or original_score(*args),
    )
    log_df = score_log({"logistic": model}, df, ["account"])
    assert scored_counts == [15]
    assert_same_rows(
        collect_records(log_df.select("account", RAW_PREDICTION)), expected
    )
