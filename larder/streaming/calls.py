"""Streaming call load: newly landed call pages are upserted once each, surviving restarts.

The source is a folder of landed page files (columns of ``api_page``). Each micro-batch merges
its kept call records into the versioned calls state. The state keeps, per call id, the records
of the newest landing that carried it, so the result does not depend on how landings fall into
micro-batches, and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.merge import replay_upsert
from larder.plans.calls import CALL_COLUMNS, LOOKBACK_DAYS
from larder.plans.common import epoch_of_midnight_days_before
from larder.sources import landing
from larder.sources.schemas import CALL
from larder.streaming.landed import landed_files
from larder.streaming.partitions import PartitionedTable, bucket_of

PAGE_SCHEMA = "file_path string, landed_at timestamp, length long, body string"
STATE_KEYS = ["file_path", "landed_at", "record_no"]


def kept_calls(batch: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Call records of readable pages started since midnight ``lookback_days`` before their landing."""
    recs = landing.records(batch, "calls", with_pos=True)
    return recs.where(F.col("started_at") >= epoch_of_midnight_days_before(F.col("landed_at"), lookback_days))


def merge_calls(state: DataFrame | None, kept: DataFrame) -> DataFrame:
    rows = kept if state is None else state.unionByName(kept)
    rows = rows.dropDuplicates(STATE_KEYS).withColumn("run", F.col("landed_at"))
    return replay_upsert(rows, ["id"]).drop("run")


def run_call_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                    files_per_trigger: int | None = None, lookback_days: int = LOOKBACK_DAYS) -> None:
    """Process every landed page file not yet processed (``availableNow``), then stop."""
    table = PartitionedTable(spark, state_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(kept_calls(batch, lookback_days), bucket_of("id"), merge_calls, batch_id)

    stream = landed_files(spark, landing_dir, PAGE_SCHEMA, files_per_trigger)
    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def calls_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored calls; none before the first page."""
    table = PartitionedTable(spark, state_dir).rows()
    return (spark.createDataFrame([], CALL) if table is None else table).select(*CALL_COLUMNS)
