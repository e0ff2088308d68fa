"""Test that streaming jobs match batch results despite out-of-order data, restarts and crashes."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pytest

from propensity.plans import feeds, feeds_sql
from propensity.plans.training import score_new_leads
from propensity.sources.storage import VersionedFolder
from propensity.sources.tables import local_table, stream_table
from propensity.streaming.monitors import class_balance_monitor
from propensity.streaming.upserts import UpsertTable
from tests.odd_tables import edge_case_exports, edge_case_rows, write_table
from tests.support import assert_matches_sql, assert_same_rows, collect_records


def split_into_three_batches(rows: list) -> list[list]:
    """Shuffle and split rows so that duplicates and older versions arrive in later batches."""
    shuffled = random.Random(3).sample(rows, len(rows))
    return [shuffled[:20], shuffled[20:-50], shuffled[-50:]]


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing and committing a micro-batch, forcing a replay."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (feeds.stream_class_balance, "policyholders", feeds_sql.STREAM_CLASS_BALANCE),
        (feeds.stream_column_profile, "new_leads", feeds_sql.STREAM_COLUMN_PROFILE),
        (
            feeds.stream_daily_confusion,
            "model_scores",
            feeds_sql.STREAM_DAILY_CONFUSION,
        ),
        (feeds.stream_screen_leads, "new_leads", feeds_sql.STREAM_SCREEN_LEADS),
        (feeds.stream_load_csv, "export_lines", feeds_sql.STREAM_LOAD_CSV),
    ],
    ids=["class balance", "column profile", "daily confusion", "screening", "loading"],
)
def test_restarts_and_batch_replays_are_idempotent(
    spark, odd_dir, tmp_path, job, table, sql
):
    tables = edge_case_rows()
    output_dir = tmp_path / "output"
    if table != "policyholders":
        write_table(tmp_path, "policyholders", tables["policyholders"])
    for batch_index, batch in enumerate(split_into_three_batches(tables[table])):
        if batch_index:
            delete_last_commit(output_dir)
        write_table(tmp_path, table, batch, part=str(batch_index))
        result = job(spark, str(tmp_path), str(output_dir))
        if table != "policyholders":
            write_table(tmp_path, "policyholders", [])
    assert_matches_sql(result, sql, odd_dir)
    assert_matches_sql(job(spark, str(tmp_path), str(output_dir)), sql, odd_dir)


def test_csv_files_are_loaded_exactly_once_on_arrival(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    assert feeds.stream_load_csv(spark, str(input_dir), str(output_dir)).isEmpty()
    for name, lines in edge_case_exports().items():
        (input_dir / name).write_text("\n".join(lines))
        load_log = feeds.stream_load_csv(spark, str(input_dir), str(output_dir))
    assert_matches_sql(load_log, feeds_sql.STREAM_LOAD_CSV, odd_dir)


def test_latest_message_per_lead_is_scored_with_initial_model(spark, odd_dir, tmp_path):
    tables = edge_case_rows()
    output_dir = tmp_path / "output"
    write_table(tmp_path, "policyholders", tables["policyholders"])
    for batch_index, batch in enumerate(split_into_three_batches(tables["new_leads"])):
        if batch_index:
            delete_last_commit(output_dir)
            write_table(tmp_path, "policyholders", [])
        write_table(tmp_path, "new_leads", batch, part=str(batch_index))
        result = feeds.stream_score_leads(spark, str(tmp_path), str(output_dir))

    sorted_leads = sorted(
        tables["new_leads"],
        key=lambda row: (row["updated_at"] or datetime.min, row["message_id"]),
    )
    latest = {row["id"]: row["message_id"] for row in sorted_leads}
    batch_scores = collect_records(score_new_leads(spark, odd_dir))
    assert result.columns == ["id", "message_id", "probability", "prediction"]
    assert_same_rows(
        collect_records(result),
        [row for row in batch_scores if latest[row["id"]] == row["message_id"]],
    )


def test_running_monitor_picks_up_new_files(spark, odd_dir, tmp_path):
    first_batch, *later_batches = split_into_three_batches(
        edge_case_rows()["policyholders"]
    )
    write_table(tmp_path, "policyholders", first_batch, part="first")
    stream_df = stream_table(spark, str(tmp_path), "policyholders")
    monitor = class_balance_monitor(
        stream_df, "response", ["policy_sales_channel"], str(tmp_path / "output")
    )
    query = monitor.start("100 milliseconds")
    try:
        for batch_index, batch in enumerate(later_batches):
            # Spark ignores file names with a leading underscore, so it never reads a partial file.
            write_table(tmp_path, "policyholders", batch, part="_unfinished")
            staging_path = tmp_path / "policyholders.parquet" / "_unfinished.parquet"
            staging_path.rename(staging_path.with_stem(str(batch_index)))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(monitor.read(), feeds_sql.STREAM_CLASS_BALANCE, odd_dir)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_upserts_survive_restarts_and_compaction(spark, tmp_path):
    batches = [
        [("a", 2), (None, 1)],
        [("a", 1)],
        [("b", None)],
        [("b", 1), (None, 5)],
        [("a", 2)],
    ]
    expected = {}
    for batch in batches:
        table = UpsertTable(
            spark, str(tmp_path), keys=["key"], order=["version"], grace=0
        )
        table.upsert(local_table(spark, batch, "key string, version int"))
        for key, version in batch:
            expected[key] = max(expected.get(key), version, key=lambda v: v or 0)
        assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(
            expected.items(), key=repr
        )
    # A run never deletes files written by another run.
    assert (
        len(list(tmp_path.glob("table/*"))) == len(batches) and table.replaced_parts()
    )


def test_small_upserts_are_compacted_without_full_table_rewrite(
    spark, tmp_path, monkeypatch
):
    def get_stored_bytes():
        return sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))

    table = UpsertTable(spark, str(tmp_path), keys=["id"], order=["version"])
    table.upsert(
        spark.range(100_000).selectExpr("id", "0 AS version", "xxhash64(id) AS value")
    )
    (base_part,), base_bytes = tmp_path.glob("table/*"), get_stored_bytes()
    with monkeypatch.context() as patch:
        patch.delattr(VersionedFolder, "_matches")
        for version in range(1, 101):
            changes = spark.range(version, version + 2).coalesce(1)
            table.upsert(
                changes.selectExpr("id", f"{version} AS version", "0L AS value")
            )
    assert base_part.exists() and str(base_part) not in table.replaced_parts()
    assert (
        len(list(tmp_path.glob("table/*"))) < 15
        and get_stored_bytes() < 1.1 * base_bytes
    )
    updated_versions = dict(
        table.read().where("value = 0").select("id", "version").collect()
    )
    assert updated_versions == {key: min(key, 100) for key in range(1, 102)}
    assert table.read().count() == 100_000
