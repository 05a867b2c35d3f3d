"""Readers for the operational order database and the two landing tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers select only the columns a
job needs so the scan prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder.operators.skew import frequent_values

# Tables whose size is fixed by the business (400 postcodes, 60 shops); safe to broadcast.
FIXED_SIZE_TABLES = ("postcode", "shop")


class Tables:
    """Lazy access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # One relation per table for the life of this handle: the file listing and footer read
        # happen once per job, not once per branch of the plan.
        self._relations: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, *cols: str) -> DataFrame:
        df = self._relations.get(name)
        if df is None:
            df = self._relations[name] = self.spark.read.parquet(self.path(name))
        return df.select(*cols) if cols else df

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables, but with the given ones in place of those of that name."""
        other = Tables(self.spark, self.root)
        other._relations = self._relations | tables
        return other

    @cached_property
    def frequent_users(self) -> dict:
        """Accounts with so many orders that joins by user have to split them."""
        return frequent_values(self.read("cash_order", "user_id"), "user_id")
