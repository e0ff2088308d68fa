"""Test CSV directories, stored outputs and the CLI."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from propensity import cli
from propensity.plans import cleaning_sql
from propensity.plans.feeds import stream_load_csv
from propensity.plans.profiles import column_distributions, responder_profile
from propensity.plans.tables import filter_by_class
from propensity.sources.outputs import job_output, read_output
from propensity.sources.storage import get_checkpoint_dir
from tests.odd_tables import edge_case_exports, write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    collect_records,
    read_clean_contacts,
)


@pytest.fixture
def small_blocks(spark):
    """Make Spark split files into multiple partitions, each with several Arrow batches."""
    limits = {
        "files.maxPartitionBytes": "12000",
        "execution.arrow.maxRecordsPerBatch": "50",
    }
    for name, limit in limits.items():
        spark.conf.set(f"spark.sql.{name}", limit)
    yield
    for name in limits:
        spark.conf.unset(f"spark.sql.{name}")


@pytest.fixture(params=["\n", "\r\n"], ids=["unix", "windows"])
def csv_dir(request, small_blocks, tmp_path_factory):
    """Write the edge-case exports as CSV files that each span several input partitions."""
    directory = tmp_path_factory.mktemp("csv")
    for name, lines in edge_case_exports().items():
        (directory / name).write_bytes(
            "".join(line + request.param for line in lines).encode()
        )
    (directory / "notes.txt").write_text("Not an export.\nIt must be passed over.\n")
    return str(directory)


def test_column_distributions_registers_clean_view(spark, odd_dir):
    column_distributions(spark, odd_dir)
    clean_df = spark.sql("SELECT * FROM clean_policyholders")
    assert_matches_sql(clean_df, cleaning_sql.REMOVE_OUTLIERS, odd_dir)


def test_responder_profile_reports_class_balance(spark, odd_dir, tmp_path):
    responder_profile(spark, odd_dir, str(tmp_path))
    counts = Counter(column(read_clean_contacts(odd_dir), "response"))
    assert_same_rows(
        collect_records(read_output(spark, str(tmp_path), "reports/class_balance")),
        [
            {"response": label, "n": n, "pct": 100 * n / counts.total()}
            for label, n in counts.items()
        ],
    )


def test_each_class_partition_can_be_read_separately(spark, odd_dir, tmp_path):
    filter_by_class(spark, odd_dir, str(tmp_path))
    for subset, response in (("yes", 1), ("no", 0)):
        df = read_output(spark, str(tmp_path), f"subsets/subset={subset}")
        assert df.select("response").distinct().collect() == [(response,)]


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    def run_job(n_rows, report_expr):
        with job_output(spark, str(tmp_path), "job") as output:
            output.report("check", spark.range(1).select(report_expr.alias("x")))
            return output.write("rows", spark.range(n_rows))

    with pytest.raises(FileNotFoundError):
        read_output(spark, str(tmp_path), "rows")
    first_output = run_job(1, lit(0))
    with pytest.raises(PySparkException):
        run_job(2, raise_error("broken").cast("int"))
    assert read_output(spark, str(tmp_path), "rows").count() == 1
    run_job(3, lit(0))
    assert (
        read_output(spark, str(tmp_path), "rows").count(),
        first_output.count(),
    ) == (3, 1)


def session_stub(master, conf):
    """Return a SparkSession stub with no checkpoint directory set."""
    context = SimpleNamespace(master=master, folders=[], getCheckpointDir=lambda: None)
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_uses_cluster_config():
    session = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        [get_checkpoint_dir(session)]
        == session.sparkContext.folders
        == ["hdfs:///shared"]
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_checkpoint_dir(session_stub("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_stub("yarn", {}))


def test_cli_runs_job_and_saves_result(spark, odd_dir, tmp_path):
    result_path = str(tmp_path / "result")
    output_dir = str(tmp_path / "output")
    cli.main(
        ["filter_by_class", odd_dir, "--save", result_path, "--output-dir", output_dir]
    )
    stored = read_output(spark, output_dir, "subsets")
    assert spark.read.parquet(result_path).count() == stored.count() > 0


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.find_jobs()) <= set(capsys.readouterr().out.split())
