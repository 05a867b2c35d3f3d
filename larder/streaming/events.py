"""Streaming e-mail event dedup with a four-hour event-time watermark.

The watermark of a landing is the newest event time of all earlier landings minus the delay. An event
is kept at its first landing if it is newer than that, so a key older than the watermark can never be
kept again. The kept events, split by the day they happened, are therefore all the state there is: a
micro-batch reads those of the last days and adds its own. Any number of landings may share a
micro-batch, and a replayed micro-batch rewrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.sources import landing
from larder.streaming.landed import landed_files
from larder.streaming.state import VersionedTable

PAGE_SCHEMA = "file_path string, landed_at timestamp, length long, body string"
EVENT_COLUMNS = ["created", "id", "recipient", "type", "email_campaign_id"]
KEPT_SCHEMA = "created long, id string, recipient string, type string, email_campaign_id long, batch long, day long"
KEY = ["created", "recipient", "type", "email_campaign_id"]
HOUR_MS = 3600 * 1000
DAY_MS = 24 * HOUR_MS
DELAY_MS = 4 * HOUR_MS


def kept_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """All kept events with the micro-batch and day under which they are stored; none before the first page."""
    written = VersionedTable(spark, out_dir).exists()
    return spark.read.schema(KEPT_SCHEMA).parquet(out_dir) if written else spark.createDataFrame([], KEPT_SCHEMA)


def new_events(batch: DataFrame, kept: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Events of the landed pages ``batch`` to keep, given those ``kept`` by earlier micro-batches."""
    events = landing.records(batch, "email_events").select(
        "landed_at", "created", "id", "recipient", "type", F.col("emailCampaignId").alias("email_campaign_id"))
    # The newest event of all is always kept, so its day, the last one stored, holds the watermark.
    last_day = kept.agg(F.max("day")).first()[0]
    newest = None if last_day is None else kept.where(F.col("day") == last_day).agg(F.max("created")).first()[0]
    seen = F.max("newest").over(Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1))  # one row per landing
    marks = events.groupBy("landed_at").agg(F.max("created").alias("newest")) \
        .select("landed_at", (F.greatest(seen, F.lit(newest).cast("long")) - delay_ms).alias("mark"))
    passing = events.join(marks, "landed_at").where(F.col("mark").isNull() | (F.col("created") > F.col("mark")))
    first = passing.groupBy(*KEY).agg(F.min(F.struct("landed_at", "id")).alias("first")).select(*KEY, "first.id")
    if newest is None:
        return first
    recent = kept.where(F.col("day") >= (newest - delay_ms) // DAY_MS).select(*[F.col(c).alias(f"old_{c}") for c in KEY])
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in KEY]
    return first.join(recent, same, "left_anti")


def run_event_dedup(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    files_per_trigger: int | None = None, delay_ms: int = DELAY_MS) -> None:
    """Process every landed page file not yet processed, then stop. ``out_dir`` gets the kept events."""
    def step(batch: DataFrame, batch_id: int) -> None:
        kept = kept_events(spark, out_dir).where(F.col("batch") < batch_id)
        new = new_events(batch, kept, delay_ms).withColumn("day", F.coalesce(F.floor(F.col("created") / DAY_MS), F.lit(-1)))
        new.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(f"{out_dir}/batch={batch_id}")

    stream = landed_files(spark, landing_dir, PAGE_SCHEMA, files_per_trigger)
    q = (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def dedup_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return kept_events(spark, out_dir).select(*EVENT_COLUMNS)
