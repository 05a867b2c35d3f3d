"""Streaming ad-report load: each landed report file refreshes its feed's table once.

A file replaces, in its feed's table, the dates of its own newest month. Applied in landing order,
the table holds for each (feed, date) the rows of the latest file (landing time, then path) that
refreshed that date; the merge computes exactly that, so micro-batch boundaries and restarts do
not change the result and replays add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.reports import ad_lines
from larder.streaming.state import VersionedTable

FILE_SCHEMA = "file_path string, landed_at timestamp, length long, content string"
OUT_COLUMNS = ["feed", "campaign_date", "campaign", "clicks", "cost"]


def refresh_rows(files: DataFrame) -> DataFrame:
    """Rows each file writes: its parsed rows in the month of the file's own newest date."""
    ln = ad_lines(files).where("__ok")
    newest = ln.groupBy("file_path", "landed_at").agg(F.trunc(F.max("campaign_date"), "month").alias("__m"))
    ln = ln.join(newest, ["file_path", "landed_at"]).where(F.trunc("campaign_date", "month") == F.col("__m"))
    return ln.select("file_path", "landed_at", "line_no", *OUT_COLUMNS)


def merge_reports(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    allr = rows if state is None else state.unionByName(rows)
    allr = allr.dropDuplicates(["file_path", "landed_at", "line_no"])
    last = allr.groupBy("feed", "campaign_date").agg(F.max(F.struct("landed_at", "file_path")).alias("__w"))
    return allr.join(last, ["feed", "campaign_date"]).where(
        (F.col("landed_at") == F.col("__w.landed_at")) & (F.col("file_path") == F.col("__w.file_path"))).drop("__w")


def run_report_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = 1) -> None:
    table = VersionedTable(spark, state_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = table.read(before=batch_id)
        table.write(merge_reports(prev, refresh_rows(batch)), batch_id)

    stream = (spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .option("maxFileAge", "36500d").parquet(landing_dir))
    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def reports_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    df = VersionedTable(spark, state_dir).read()
    return None if df is None else df.select(*OUT_COLUMNS)
