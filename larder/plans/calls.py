"""Call records: flatten landed call pages, upsert them run by run, backfill weekly slices."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.time import epoch_date, midnight, to_epoch
from larder.operators.merge import replay_upsert
from larder.plans.common import epoch_of_midnight_days_before, latest_version
from larder.session import new_work_dir, resolve_as_of
from larder.sources import landing
from larder.sources.schemas import CALL_FIELDS
from larder.sources.sinks import write_table
from larder.sources.tables import Tables

CALL_COLUMNS = [n for n, _ in CALL_FIELDS]
# Regular runs keep calls started since midnight this many days before the run.
LOOKBACK_DAYS = 1
BACKFILL_START = date(2023, 2, 1)
SLICE_DAYS = 7
# Two weeks that are loaded again by default.
RELOAD_START, RELOAD_END = datetime(2024, 1, 15, tzinfo=timezone.utc), datetime(2024, 1, 29, tzinfo=timezone.utc)


def call_records(api_page: DataFrame) -> DataFrame:
    return landing.records(api_page, "calls")


def flatten_calls(spark, root: str) -> DataFrame:
    """Every call record of every readable call page, conformed to the 23 call fields."""
    recs = call_records(Tables(spark, root).read("api_page"))
    return recs.select(*CALL_COLUMNS, "file_path", "landed_at")


def calls_table(recs: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Final calls table after applying every landing run (landed_at) in order to an empty table:
    per run, calls started since midnight ``lookback_days`` before the run replace stored rows of
    the same id. Runs with no such call change nothing."""
    kept = recs.where(F.col("started_at") >= epoch_of_midnight_days_before(F.col("landed_at"), lookback_days))
    return replay_upsert(kept.withColumn("run", F.col("landed_at")), ["id"]).select(*CALL_COLUMNS)


def load_calls(spark, root: str, state_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """The calls table after loading every landed call page not yet consumed.

    The table state and the ledger of consumed files live under ``state_dir`` and ``ledger_dir``
    (by default a fresh folder in the shared folder, i.e. a load from an empty table). The state
    keeps each stored record's landing, so merging a later run, or rerunning, gives the same table
    as one run over all landings."""
    from larder.plans.jobs import run_keyed_load
    from larder.streaming.calls import kept_calls, merge_calls

    work = new_work_dir(spark, "calls-load") if state_dir is None or ledger_dir is None else None
    state_dir = state_dir or f"{work}/table"
    ledger_dir = ledger_dir or f"{work}/ledger"
    pages = Tables(spark, root).read("api_page").where(F.col("file_path").startswith("landing/calls/"))
    state = run_keyed_load(spark, pages, state_dir, ledger_dir, kept_calls, merge_calls)
    if state is None:
        return spark.createDataFrame([], call_records(pages).select(*CALL_COLUMNS).schema)
    return state.select(*CALL_COLUMNS)


def load_calls_incremental(spark, root: str, state_dir: str | None = None, ledger_dir: str | None = None,
                           first_before: datetime | None = None) -> DataFrame:
    """The calls table after two loads onto one table and one ledger: the first sees the pages landed
    before ``first_before`` (midnight of the job clock's day), the second all pages. ``load_no`` tells
    which load stored a record."""
    from larder.plans.jobs import run_keyed_load, work_dirs
    from larder.streaming.calls import kept_calls, merge_calls

    state_dir, ledger_dir = work_dirs(spark, "calls-incremental", state_dir, ledger_dir)
    pages = Tables(spark, root).read("api_page").where(F.col("file_path").startswith("landing/calls/"))
    earlier = pages.where(F.col("landed_at") < F.lit(first_before or midnight(resolve_as_of(spark))))
    for load_no, landed in ((1, earlier), (2, pages)):
        state = run_keyed_load(spark, landed, state_dir, ledger_dir,
                               lambda new: kept_calls(new).withColumn("load_no", F.lit(load_no)), merge_calls)
    if state is None:
        state = call_records(pages.limit(0)).withColumn("load_no", F.lit(0))
    return state.select(*CALL_COLUMNS, "load_no")


def reload_calls_period(spark, root: str, start: datetime = RELOAD_START, end: datetime = RELOAD_END,
                        state_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """The calls table after its calls started from ``start`` until before ``end`` are replaced by the
    last landed state of all landed calls of that period. This brings in calls that landed too late
    for the look-back of the regular loads."""
    from larder.plans.jobs import commit_change, next_version, read_ledger, work_dirs
    from larder.streaming.calls import STATE_KEYS
    from larder.streaming.partitions import PartitionedTable, bucket_of

    state_dir, ledger_dir = work_dirs(spark, "calls-reload", state_dir, ledger_dir)
    stored = load_calls(spark, root, state_dir, ledger_dir)
    records = landing.records(Tables(spark, root).read("api_page"), "calls", with_pos=True)
    period = latest_version(records, "id", ["landed_at", "file_path", "record_no"], CALL_COLUMNS) \
        .where((F.col("started_at") >= to_epoch(start)) & (F.col("started_at") < to_epoch(end)))

    def replace(table: DataFrame, period: DataFrame) -> DataFrame:
        return table.join(period.select("id"), "id", "left_anti").unionByName(period)

    ledger, table = read_ledger(spark, ledger_dir), PartitionedTable(spark, state_dir)
    if ledger is None or table.read() is None:
        return stored
    version = next_version(ledger)
    table.merge(period.select(*STATE_KEYS, *CALL_COLUMNS), bucket_of("id"), lambda old, new: new if old is None else replace(old, new), version)
    commit_change(spark, ledger_dir, version)
    return table.rows(before=version + 1).select(*CALL_COLUMNS)


def latest_calls(recs: DataFrame, cols: list[str] = CALL_COLUMNS) -> DataFrame:
    """Each call id in its latest landed version (greatest landed_at, then greatest path)."""
    return latest_version(recs, "id", ["landed_at", "file_path"], cols)


def recent_calls(spark, root: str, as_of=None) -> DataFrame:
    """Calls started since midnight one day before as_of, in their latest landed version."""
    as_of = resolve_as_of(spark, as_of)
    since = to_epoch(midnight(as_of) - timedelta(days=LOOKBACK_DAYS))
    latest = latest_calls(call_records(Tables(spark, root).read("api_page")))
    return latest.where(F.col("started_at") >= since) \
        .select("id", "started_at", "direction", "duration", "missed_call_reason")


def call_slices(recs: DataFrame, start: date = BACKFILL_START, days: int = SLICE_DAYS) -> DataFrame:
    """Latest version of every call started on or after ``start`` with its half-open slice."""
    latest = latest_calls(recs).where(F.col("started_at") >= to_epoch(midnight_dt(start)))
    d = F.datediff(epoch_date("started_at"), F.lit(start))
    slice_start = F.date_add(F.lit(start), (F.floor(d / days) * days).cast("int"))
    return latest.withColumn("slice_start", slice_start) \
        .withColumn("slice_name", F.date_format("slice_start", "yyyy-MM-dd"))


def midnight_dt(d: date):
    from datetime import datetime, timezone
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def backfill_calls_weekly(spark, root: str, start: date = BACKFILL_START, out_dir: str | None = None) -> DataFrame:
    """Write all landed calls since ``start`` into one folder per non-empty 7-day slice
    (``slice_name=<yyyy-MM-dd>``), and return (id, started_at, slice_start, slice_name)."""
    sliced = call_slices(call_records(Tables(spark, root).read("api_page")), start)
    out_dir = out_dir or new_work_dir(spark, "calls-backfill")
    write_table(sliced.select(*CALL_COLUMNS, "slice_name"), out_dir, partition_by=["slice_name"])
    return sliced.select("id", "started_at", "slice_start", "slice_name")


def call_daily_stats(spark, root: str) -> DataFrame:
    """Per UTC day and direction: calls, answered, missed and talk time of the latest versions."""
    latest = latest_calls(call_records(Tables(spark, root).read("api_page")))
    return (latest.groupBy(epoch_date("started_at").alias("day"), "direction")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count("answered_at").alias("answered"),
                 F.count_if(F.col("answered_at").isNull()).alias("missed"),
                 F.sum("duration").cast("long").alias("duration_sum"),
                 F.avg("duration").alias("avg_duration")))
