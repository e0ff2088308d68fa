"""Tests that the README lists every job and that its code examples run."""

from __future__ import annotations

import re
from pathlib import Path

from propensity.cli import find_jobs

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_every_job_is_listed():
    assert [name for name in find_jobs() if f"`{name}`" not in README] == []


def test_examples_run_and_train_on_custom_schema(spark, odd_dir, tmp_path):
    accounts_df = spark.range(3000).selectExpr(
        "id AS account_id",
        "id % 4 AS plan",
        "id % 37 AS months",
        "int(id % 4 = 2 AND id % 37 < 12) AS cancelled",
    )
    namespace = {
        "spark": spark,
        "accounts": accounts_df,
        "data_dir": odd_dir,
        "output_dir": str(tmp_path / "output"),
        "model_path": str(tmp_path / "model"),
    }
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)
    assert namespace["search"].best.settings.max_depth == 4
    assert namespace["scored"].where("prediction = cancelled").count() == 3000
