"""Loads rewrite only what they touch, and a repeated run leaves no trace of a failed one."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from larder.plans import calls, helpdesk, jobs
from larder.streaming.calls import calls_state
from larder.streaming.events import dedup_output
from larder.streaming.partitions import PartitionedTable


def parquet_files(folder):
    return {os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


def database(spark, path, pages=(), report_files=()):
    """A folder with the two landing tables, made up for the test."""
    for name, column, rows in (("api_page", "body", pages), ("report_file", "content", report_files)):
        spark.createDataFrame([(p, datetime.fromisoformat(t), len(c), c) for p, t, c in rows], f"file_path string, landed_at timestamp, length long, {column} string") \
            .write.parquet(f"{path}/{name}.parquet")
    return str(path)


def die_before_commit(monkeypatch, load, *args):
    """Run a load that writes its tables but does not get to record its files."""
    def lost(files):
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(jobs, "file_versions", lost)
        with pytest.raises(ConnectionError):
            load(*args)


def people_page(*ids):
    return json.dumps({"data": [{"id": str(i), "name": f"n{i}"} for i in ids]})


def test_snapshot_of_a_repeated_run_equals_a_clean_run(spark, tmp_path, monkeypatch):
    """A run dies before its commit, and a second page of the same day lands before the repeat."""
    def page(i):
        return json.dumps({"data": [{"id": i, "status": "active", "userUpdatedAt": "2024-01-05T09:00:00Z"}]})

    first = ("landing/conversations/1.json", "2024-01-05T10:00:00", page(1))
    second = ("landing/conversations/2.json", "2024-01-05T12:00:00", page(2))
    one, both = database(spark, tmp_path / "a", [first]), database(spark, tmp_path / "b", [first, second])
    state = f"{tmp_path}/conversations"
    die_before_commit(monkeypatch, helpdesk.snapshot_active_conversations, spark, one, state, f"{tmp_path}/ledger")
    repeated = helpdesk.snapshot_active_conversations(spark, both, state, f"{tmp_path}/ledger").collect()
    clean = helpdesk.snapshot_active_conversations(spark, both, f"{tmp_path}/clean", f"{tmp_path}/clean-ledger").collect()
    assert sorted(repeated) == sorted(clean) and {r.id for r in repeated} == {1, 2}


def test_reloaded_period_touches_its_buckets_only(spark, sf001, tmp_path):
    start, end = datetime(2024, 1, 20), datetime(2024, 1, 20, 2)
    state, ledger = f"{tmp_path}/calls", f"{tmp_path}/ledger"
    got = calls.reload_calls_period(spark, sf001, start, end, state, ledger)
    inside = (F.col("started_at") >= int(start.timestamp())) & (F.col("started_at") < int(end.timestamp()))
    latest = calls.latest_calls(calls.call_records(spark.read.parquet(f"{sf001}/api_page.parquet")))
    assert {r.id for r in got.where(inside).select("id").collect()} == {r.id for r in latest.where(inside).select("id").collect()}
    assert any("/v=0/" in p for p in PartitionedTable(spark, state).paths())


def test_streams_without_any_page(spark, tmp_path):
    assert calls_state(spark, f"{tmp_path}/none").count() == 0
    assert dedup_output(spark, f"{tmp_path}/none").count() == 0
