"""Writers: headed CSV files for the CRM feeds, and table states for the merge jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.session import new_work_dir

# CSV dialect of the feeds: UTF-8, header, double-quote quoting and escaping, empty strings kept
# as empty cells, no whitespace trimming, nested values already rendered as JSON text.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as one headed CSV file in the folder ``path`` and return the rows written.

    The rows are computed and stored in parallel, in a fresh shared folder. One task then only copies
    them, as the feeds are consumed as one file each."""
    staged = f"{new_work_dir(df.sparkSession, 'csv')}/rows"
    df.write.parquet(staged)
    rows = df.sparkSession.read.schema(df.schema).parquet(staged)
    rows.coalesce(1).write.mode(mode).options(**dict(CSV_OPTIONS, sep=sep)).csv(path)
    return rows


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Persist a table state as Parquet. Never overwrite a path the DataFrame reads from: write the
    next state to a new location (merges), append (insert-only, logs, snapshots) or use dynamic
    partition overwrite for date-partitioned refreshes."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
