"""Test that custom stages can be chained, saved and loaded with built-in Spark ML stages."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer

from propensity.models import stages
from propensity.models.forest import Forest
from propensity.models.logistic import Logistic
from propensity.models.tree import Tree
from propensity.operators.encoding import Features
from propensity.sources.tables import local_table
from tests.support import column, collect_records

FEATURES = Features(("plan", "years", "noise"), categorical=("plan",))


@pytest.mark.parametrize(
    ("settings", "own_coder"), [(Tree(), True), (Logistic(), False)], ids=str
)
def test_mixed_pipeline_scores_raw_rows_after_save_and_load(
    spark, tmp_path, settings, own_coder
):
    accounts = spark.range(2000).selectExpr(
        "if(id % 4 = 0, 'trial', 'paid') AS plan",
        "id % 37 AS months",
        "id % 3 AS noise",
        "int(id % 4 = 0 AND id % 37 < 18) AS cancelled",
    )
    indexer = StringIndexer(
        inputCol="plan", outputCol="plan_index", handleInvalid="keep"
    )
    pipeline = Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, months / 12 AS years FROM __THIS__"),
            stages.OutlierScreen(["years"]),
            stages.CategoryCoder(FEATURES, "cancelled") if own_coder else indexer,
            stages.ImportanceSelector(FEATURES, "cancelled", Forest(max_depth=2)),
            stages.ResponseClassifier(settings, FEATURES, "cancelled"),
        ]
    )
    model = pipeline.fit(accounts)
    model.save(str(tmp_path / "model"))

    rows = [
        ("trial", 1, None),
        ("paid", 1, 0),
        ("trial", 900, 0),
        ("new", 1, 0),
        (None, 1, 0),
    ]
    leads = local_table(spark, rows, "plan string, months int, noise int")
    scored = collect_records(
        PipelineModel.load(str(tmp_path / "model")).transform(leads)
    )
    assert scored == collect_records(model.transform(leads))
    assert column(scored, "feature_names") == [["plan", "years"]] * 5
    assert column(scored, "outliers") == [0, 0, 1, 0, 0]
    assert column(scored, "prediction")[:3] == [1, 0, None]
    assert scored[3]["raw_prediction"] == scored[4]["raw_prediction"] is not None
