"""Landed API pages: one row per landed response file (path, landing time, size, JSON body).

The folder after ``landing/`` names the feed. A page is read only if its body is valid JSON
holding the feed's record list; everything else is quarantined with a reason. Records are
extracted with a declared schema (``from_json``), so absent fields are null and nothing is
inferred at runtime. Exactly repeated listing rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.sources.schemas import FEEDS


def feed_of(path: Column, area: str = "landing") -> Column:
    f = F.regexp_extract(path, rf"^{area}/([^/]+)/", 1)
    return F.when(f != "", f)


def pages(api_page: DataFrame, dedupe: bool = True) -> DataFrame:
    """Landed pages with their feed; exactly repeated listing rows count once (``dedupe``).
    Streams pass ``dedupe=False``: each landed file arrives once."""
    pg = api_page.select("file_path", "landed_at", "length", "body")
    pg = pg.distinct() if dedupe else pg
    return pg.withColumn("feed", feed_of(F.col("file_path")))


def with_reason(pg: DataFrame) -> DataFrame:
    """Add ``reason``: null for a readable page, else unknown_feed, empty, invalid_json or missing_list."""
    v = F.try_parse_json(F.col("body"))
    present = None
    for name, (field, _) in FEEDS.items():
        has = F.try_variant_get(v, f"$.{field}", "array<variant>").isNotNull()
        present = F.when(F.col("feed") == name, has) if present is None else present.when(F.col("feed") == name, has)
    known = F.col("feed").isin(*FEEDS.keys())
    reason = (F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_feed"))
              .when(F.col("body") == "", F.lit("empty"))
              .when(v.isNull(), F.lit("invalid_json"))
              .when(~present, F.lit("missing_list")))
    return pg.withColumn("reason", reason)


def valid_pages(api_page: DataFrame, feed: str, dedupe: bool = True) -> DataFrame:
    """Readable pages of one feed (quarantined pages are left out)."""
    pg = pages(api_page.where(F.col("file_path").startswith(f"landing/{feed}/")), dedupe)
    return with_reason(pg).where(F.col("reason").isNull()).drop("reason")


def records(api_page: DataFrame, feed: str, schema: T.StructType | None = None, dedupe: bool = True,
            with_pos: bool = False) -> DataFrame:
    """One row per record of the feed's list field: file_path, landed_at and the record fields
    (and ``record_no``, the record's position in its page, when ``with_pos``)."""
    field, default_schema = FEEDS[feed]
    schema = schema or default_schema
    page_schema = T.StructType([T.StructField(field, T.ArrayType(schema), True)])
    pg = valid_pages(api_page, feed, dedupe)
    parsed = pg.select("file_path", "landed_at", F.from_json("body", page_schema).alias("__p"))
    if with_pos:
        return parsed.select("file_path", "landed_at", F.posexplode(f"__p.{field}").alias("record_no", "__r")) \
            .select("file_path", "landed_at", "record_no", "__r.*")
    return parsed.select("file_path", "landed_at", F.explode(f"__p.{field}").alias("__r")) \
        .select("file_path", "landed_at", "__r.*")


def quarantine(api_page: DataFrame) -> DataFrame:
    """Landed pages that no load may read, one row per (file_path, landed_at), with the reason."""
    q = with_reason(pages(api_page)).where(F.col("reason").isNotNull())
    return q.groupBy("file_path", "landed_at").agg(F.min("reason").alias("reason"))
