"""Folders of landed files as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Size of the files that share a micro-batch. Each one has a cost of its own, so many small files should share it.
BYTES_PER_TRIGGER = 128 * 2**20


def landed_files(spark: SparkSession, landing_dir: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """The files that land in ``landing_dir``, oldest first. A micro-batch takes ``files_per_trigger`` files or, left out,
    as many as have ``BYTES_PER_TRIGGER`` together."""
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).option("maxFileAge", "36500d").parquet(landing_dir)
