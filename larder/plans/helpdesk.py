"""Help-desk conversations and mailboxes.

Daily pulls bring back recently changed conversations. Each run deletes the re-fetched ids,
closes stored active conversations that waited since the look-back midnight, inserts the batch,
and snapshots the open (active or pending) ids of the day. The whole history of runs is computed
at once: per conversation the stored row is the one of its latest appearance, it is closed by the
first non-empty run after that appearance or never (the look-back cutoff only grows), and its
snapshot days are a range of run numbers expanded with ``sequence``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.plans.common import epoch_of_midnight_days_before, latest_version
from larder.sources import landing
from larder.sources.tables import Tables
from larder.streaming.state import VersionedTable

LOOKBACK_DAYS = 4
# The snapshot is dated to the day before a run that lands early in the morning.
SNAPSHOT_SHIFT_HOURS = 20
OPEN_STATUSES = ("active", "pending")

CONVERSATION_COLUMNS = [
    "id", "mailbox_id", "created_by_id", "created_by_type", "created_by_first", "created_by_last", "created_by_email",
    "closed_by_user_type", "closed_by_user_first", "closed_by_user_last", "closed_by_user_email",
    "customer_waiting_since_time", "number", "preview", "primary_customer_id", "primary_customer_type",
    "primary_customer_first", "primary_customer_last", "primary_customer_email", "source_type", "source_via",
    "state", "status", "subject", "tags", "type", "user_updated_at"]


def conversation_rows(api_page: DataFrame) -> DataFrame:
    """Flattened conversations (27 columns) with file_path and landed_at. A missing field nulls
    only its column; customer e-mail and subject default to ''."""
    r = landing.records(api_page, "conversations")
    return r.select(
        "id", F.col("mailboxId").alias("mailbox_id"),
        *[F.col(f"createdBy.{f}").alias(f"created_by_{f}") for f in ("id", "type", "first", "last", "email")],
        *[F.col(f"closedByUser.{f}").alias(f"closed_by_user_{f}") for f in ("type", "first", "last", "email")],
        F.col("customerWaitingSince.time").try_cast("timestamp").alias("customer_waiting_since_time"),
        "number", "preview",
        *[F.col(f"primaryCustomer.{f}").alias(f"primary_customer_{f}") for f in ("id", "type", "first", "last")],
        F.coalesce(F.col("primaryCustomer.email"), F.lit("")).alias("primary_customer_email"),
        F.col("source.type").alias("source_type"), F.col("source.via").alias("source_via"),
        "state", "status", F.coalesce(F.col("subject"), F.lit("")).alias("subject"), "tags", "type",
        F.col("userUpdatedAt").try_cast("timestamp").alias("user_updated_at"),
        "file_path", "landed_at")


def flatten_conversations(spark, root: str) -> DataFrame:
    return conversation_rows(Tables(spark, root).read("api_page")).select(*CONVERSATION_COLUMNS, "file_path")


def conversation_history(api_page: DataFrame, prev: DataFrame | None = None, lookback_days: int = LOOKBACK_DAYS,
                         cached: list | None = None):
    """(table, snapshot rows) after replaying the conversation load over the pulls of ``api_page``
    on top of the stored rows ``prev`` (None: an empty table).

    Stored rows enter as run 0: the first new non-empty run may close them (a row that outlived
    an earlier run can no longer close, since the cutoff only grows) and later runs snapshot them
    while they stay open. Snapshot rows are produced for the new runs only.
    """
    rows = conversation_rows(api_page)

    def cutoff_of(ts):
        return F.timestamp_seconds(epoch_of_midnight_days_before(ts, lookback_days))

    batch = rows.where(F.col("user_updated_at") >= cutoff_of(F.col("landed_at")))
    # Non-empty runs, numbered in landing order. One row per landing time: a small table.
    runs = batch.select(F.col("landed_at").alias("run")).distinct()
    runs = runs.withColumn("run_no", F.row_number().over(Window.orderBy("run")))
    runs = runs.withColumn("run_cutoff", cutoff_of(F.col("run"))) \
        .withColumn("active_date", F.to_date(F.col("run") - F.expr(f"INTERVAL {SNAPSHOT_SHIFT_HOURS} HOURS")))
    last_no = runs.agg(F.max("run_no").alias("last_no"))
    b = batch.join(runs.select("run", "run_no"), batch["landed_at"] == runs["run"]).select(*CONVERSATION_COLUMNS, "run_no")
    if prev is not None:
        b = prev.select(*CONVERSATION_COLUMNS, F.lit(0).alias("run_no")).unionByName(b)
    # A chain is the history of one stored id. A null id is never deleted, so null-id rows of a
    # run form chains of their own that later runs never replace.
    loose = F.concat(F.lit("~"), F.col("run_no").cast("string"), F.lit("#"),
                     F.xxhash64(*[F.col(c) for c in CONVERSATION_COLUMNS]).cast("string"))
    b = b.withColumn("__chain", F.when(F.col("id").isNotNull(), F.col("id").cast("string")).otherwise(loose))
    appearances = b.select("__chain", "run_no").distinct()
    nxt = appearances.withColumn("next_app", F.lead("run_no").over(Window.partitionBy("__chain").orderBy("run_no")))
    b = b.join(nxt, ["__chain", "run_no"]).crossJoin(last_no)
    # First non-empty run after the appearance, if the row is still stored then.
    b = b.withColumn("close_no", F.when((F.col("run_no") < F.col("last_no"))
                                        & (F.col("next_app").isNull() | (F.col("next_app") > F.col("run_no") + 1)),
                                        F.col("run_no") + 1))
    closer = runs.select(F.col("run_no").alias("close_no"), F.col("run_cutoff").alias("close_cutoff"))
    b = b.join(closer, "close_no", "left")
    closes = ((F.col("status") == "active") & F.col("close_no").isNotNull()
              & (F.col("customer_waiting_since_time") >= F.col("close_cutoff")))
    b = b.withColumn("__closes", F.coalesce(closes, F.lit(False)))
    if cached is not None:
        b = b.persist()
        cached.append(b)
    final = (b.where(F.col("next_app").isNull())
             .withColumn("status", F.when(F.col("__closes"), F.lit("closed")).otherwise(F.col("status")))
             .select(*CONVERSATION_COLUMNS))
    # Snapshot run numbers of each stored row: its appearance run if open, then every later run
    # until the next appearance while it stays open.
    is_open = F.col("status").isin(*OPEN_STATUSES)
    end_no = F.coalesce(F.col("next_app") - 1, F.col("last_no"))
    later = F.when(is_open & ~F.col("__closes") & (end_no > F.col("run_no")),
                   F.sequence(F.col("run_no") + 1, end_no)).otherwise(F.array().cast("array<int>"))
    first = F.when(is_open, F.array(F.col("run_no"))).otherwise(F.array().cast("array<int>"))
    snaps = b.select("id", F.explode(F.concat(first, later.cast("array<int>"))).alias("snap_no"))
    snap_dates = runs.select(F.col("run_no").alias("snap_no"), "active_date")
    snapshot = snaps.join(snap_dates, "snap_no").select("active_date", "id").distinct()
    return final, snapshot


def stored_snapshot(spark, snapshot_dir: str) -> DataFrame | None:
    """Snapshot pairs with the version ``v`` that wrote them; None before the first load."""
    if not VersionedTable(spark, snapshot_dir).exists():
        return None
    return spark.read.schema("id bigint, v int, active_date date").parquet(snapshot_dir)


def run_conversation_load(spark, root: str, state_dir: str | None = None, ledger_dir: str | None = None,
                          snapshot_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the pending conversation pulls onto the stored table, append the new (active_date, id)
    snapshot pairs (partitioned by active_date, one folder per table version so a repeated run
    rewrites rather than duplicates), then write the table. Returns the table and the snapshot."""
    from larder.plans.jobs import run_load, work_dirs
    state_dir, ledger_dir = work_dirs(spark, "conversations", state_dir, ledger_dir)
    snapshot_dir = snapshot_dir or state_dir.rstrip("/") + "-snapshot"
    pages = Tables(spark, root).read("api_page").where(F.col("file_path").startswith("landing/conversations/"))

    cached: list = []

    def merge(prev, new_pages, version):
        table, snap = conversation_history(new_pages, prev, cached=cached)
        recorded = stored_snapshot(spark, snapshot_dir)
        if recorded is not None:
            recorded = recorded.where(F.col("v") < version)  # a run that failed may have left this version behind
            snap = snap.join(recorded.select("active_date", "id"),
                             (snap["active_date"] == recorded["active_date"]) & (snap["id"] == recorded["id"]),
                             "left_anti")
        snap.hint("rebalance", "active_date").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("active_date") \
            .parquet(f"{snapshot_dir}/v={version}")
        return table

    try:
        state = run_load(spark, pages, state_dir, ledger_dir, merge)
    finally:
        for df in cached:
            df.unpersist()
    empty_table, empty_snap = conversation_history(pages.limit(0))
    snap = stored_snapshot(spark, snapshot_dir)
    snap = empty_snap if snap is None else snap.select("active_date", "id").distinct()
    return (empty_table if state is None else state.select(*CONVERSATION_COLUMNS)), snap


def load_conversations(spark, root: str, state_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """The help-desk conversations table after every pending pull: per run, delete re-fetched ids,
    close stale active rows, insert the batch."""
    return run_conversation_load(spark, root, state_dir, ledger_dir)[0]


def snapshot_active_conversations(spark, root: str, state_dir: str | None = None,
                                  ledger_dir: str | None = None) -> DataFrame:
    """The daily snapshot of open conversation ids written by the conversation load."""
    return run_conversation_load(spark, root, state_dir, ledger_dir)[1]


def conversation_backlog_daily(spark, root: str) -> DataFrame:
    snap = snapshot_active_conversations(spark, root)
    return snap.groupBy("active_date").agg(F.count(F.lit(1)).alias("open_conversations"))


def conversations_by_month(spark, root: str, year: int = 2024, month: int = 1, date_field: str = "user_updated_at",
                           status: str | None = None, mailbox: int | None = None) -> DataFrame:
    """Latest landed version of each conversation whose ``date_field`` lies in the calendar month
    (half-open, UTC), optionally with the given status and mailbox."""
    rows = conversation_rows(Tables(spark, root).read("api_page"))
    latest = latest_version(rows, "id", ["landed_at", "file_path"], CONVERSATION_COLUMNS)
    start = date(year, month, 1)
    end = date(year + month // 12, month % 12 + 1, 1)
    cond = (F.col(date_field) >= F.lit(start).cast("timestamp")) & (F.col(date_field) < F.lit(end).cast("timestamp"))
    if status is not None:
        cond = cond & (F.col("status") == status)
    if mailbox is not None:
        cond = cond & (F.col("mailbox_id") == mailbox)
    return latest.where(cond).select("id", "mailbox_id", "status", "user_updated_at")


MAILBOX_COLUMNS = ["id", "name", "email", "slug", "created_at"]


def newest_mailboxes(pages: DataFrame) -> DataFrame:
    """Records of the newest readable mailbox landing."""
    recs = landing.records(pages, "mailboxes")
    newest = landing.valid_pages(pages, "mailboxes").agg(F.max("landed_at").alias("__newest"))
    return recs.join(F.broadcast(newest), recs["landed_at"] == newest["__newest"]) \
        .select("id", "name", "email", "slug", F.col("createdAt").alias("created_at"))


def merge_mailboxes(prev: DataFrame | None, new_pages: DataFrame) -> DataFrame:
    """Replace the table with the newest readable landing among the pending pages, if any."""
    if prev is not None and landing.valid_pages(new_pages, "mailboxes").limit(1).count() == 0:
        return prev
    return newest_mailboxes(new_pages)


def load_mailboxes(spark, root: str, state_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """The mailbox table replaced by the records of the newest mailbox landing."""
    from larder.plans.jobs import run_load, work_dirs
    state_dir, ledger_dir = work_dirs(spark, "mailboxes", state_dir, ledger_dir)
    pages = Tables(spark, root).read("api_page").where(F.col("file_path").startswith("landing/mailboxes/"))
    state = run_load(spark, pages, state_dir, ledger_dir, merge_mailboxes)
    return newest_mailboxes(pages.limit(0)) if state is None else state.select(*MAILBOX_COLUMNS)


def open_conversations_by_mailbox(spark, root: str) -> DataFrame:
    """Per mailbox, stored conversations by state after the latest load: open (active or pending),
    closed and all, the help-desk team's current backlog per inbox."""
    table = load_conversations(spark, root)
    is_open = F.col("status").isin(*OPEN_STATUSES)
    return table.groupBy("mailbox_id").agg(
        F.count_if(is_open).alias("open_conversations"),
        F.count_if(F.col("status") == "closed").alias("closed_conversations"),
        F.count(F.lit(1)).alias("conversations"))


def conversation_status_history(spark, root: str) -> DataFrame:
    """From when to when every conversation had which status, over all landed pulls. Versions are
    ordered by the time of their change, so late and repeated landings fall into place."""
    records = landing.records(Tables(spark, root).read("api_page"), "conversations", with_pos=True)
    versions = records.select("id", F.col("userUpdatedAt").try_cast("timestamp").alias("at"), "status", "mailboxId",
                              F.struct("landed_at", "file_path", "record_no").alias("landing")) \
        .where("id is not null and at is not null") \
        .groupBy("id", "at").agg(F.max_by(F.struct("status", "mailboxId"), "landing").alias("v"))
    in_time = Window.partitionBy("id").orderBy("at")
    same = F.lag("v").over(in_time).isNotNull() & F.lag("v.status").over(in_time).eqNullSafe(F.col("v.status"))
    spans = versions.withColumn("new", (~same).cast("int")).withColumn("span", F.sum("new").over(in_time)) \
        .groupBy("id", "span").agg(F.min("at").alias("valid_from"), F.max_by("v", "at").alias("v"), F.count("*").alias("versions"))
    return spans.select("id", "valid_from", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")).alias("valid_to"),
                        "v.status", F.col("v.mailboxId").alias("mailbox_id"), "versions")
