"""Persisted loads: two runs over split landings equal one run; a rerun adds nothing; feeds
round-trip through their CSV file."""

import os

from pyspark.sql import functions as F

from larder.plans import calls, exports
from larder.plans.jobs import run_load
from larder.streaming.calls import kept_calls, merge_calls


def merge(prev, new):
    return merge_calls(prev, kept_calls(new))


def test_split_runs_equal_one_run(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/api_page.parquet").where(F.col("file_path").startswith("landing/calls/"))
    mid = pages.agg(F.percentile_approx(F.unix_seconds("landed_at"), 0.5)).first()[0]
    state, ledger = str(tmp_path / "t"), str(tmp_path / "l")
    run_load(spark, pages.where(F.unix_seconds("landed_at") <= mid), state, ledger, merge)
    out = run_load(spark, pages, state, ledger, merge).select(*calls.CALL_COLUMNS)
    again = run_load(spark, pages, state, ledger, merge).select(*calls.CALL_COLUMNS)
    whole = calls.calls_table(calls.call_records(pages))
    assert out.exceptAll(whole).count() == 0 and whole.exceptAll(out).count() == 0
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0
    assert spark.read.parquet(ledger).count() == pages.select("file_path", "length", "landed_at").distinct().count()


def test_carts_feed_csv_round_trip(spark, sf001, tmp_path):
    path = str(tmp_path / "carts")
    df = exports.export_carts_all(spark, sf001, out_path=path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    back = spark.read.options(header="true", escape='"', multiLine="true").csv(path)
    assert back.columns == df.columns and back.count() == df.count()


def test_conversation_load_in_two_runs_equals_one(spark, sf001, tmp_path):
    from larder.plans import helpdesk
    pages = spark.read.parquet(f"{sf001}/api_page.parquet").where(F.col("file_path").startswith("landing/conversations/"))
    mid = pages.agg(F.percentile_approx(F.unix_seconds("landed_at"), 0.5)).first()[0]
    half, full = str(tmp_path / "half"), str(tmp_path / "full")
    pages.where(F.unix_seconds("landed_at") <= mid).write.parquet(f"{half}/api_page.parquet")
    pages.write.parquet(f"{full}/api_page.parquet")
    state, ledger = str(tmp_path / "t"), str(tmp_path / "l")
    helpdesk.run_conversation_load(spark, half, state, ledger)
    two = helpdesk.run_conversation_load(spark, full, state, ledger)
    one = helpdesk.run_conversation_load(spark, full, str(tmp_path / "t1"), str(tmp_path / "l1"))
    for a, b in zip(two, one):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
