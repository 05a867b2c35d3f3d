"""Exact duplicates by content-defined chunks.

Texts are cut where their own characters say so, so equal texts have equal chunks. Each distinct
chunk gets a short identifier that is verified against the chunk's characters; after that a
document is the ordered list of its identifiers, and only those lists are shuffled and compared.
"""

from __future__ import annotations

from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import shared_dir

#: A chunk ends after "e " before a "t", "d" or "a", at 1,024 characters or later, and at 8,192 anyway.
CHUNK = r"(?s).{1022,8190}?(?:e (?=[tda])|\z)|.{1,8192}"


def folded(text: str) -> Column:
    """The text with A-Z in lower case and all other characters as they are; null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = F.length(whole) == F.octet_length(whole)
    return F.when(plain, F.lower(whole)).otherwise(F.translate(whole, ascii_uppercase, ascii_lowercase))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree in all characters but the case of A-Z; null and empty texts are
    equal. Of a group the row with the largest id stays, one of them if that id repeats; a null id
    is smaller than any other. Other columns do not matter.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), folded(text).alias("whole"))
    cut = texts.withColumn("chunks", F.regexp_extract_all("whole", F.lit(CHUNK), F.lit(0)))
    for salt in count():
        def identifier(chunk: Column, salt: int = salt) -> Column:
            return F.xxhash64(F.lit(salt), chunk)

        clashes = cut.select(F.explode("chunks").alias("chunk")).groupBy(identifier(F.col("chunk")).alias("id")) \
            .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low != high")
        if clashes.isEmpty():  # else two chunks share an identifier: number them anew
            break
    rows = cut.select("doc_id", F.sha2("whole", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"),
                      F.transform("chunks", lambda c: identifier(c)).alias("recipe")).checkpoint()
    groups = rows.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")).checkpoint()
    return rows.join(groups, "recipe").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each group of equal texts; see ``duplicate_groups`` for the rules.
    If the row that stays is repeated, with other columns that differ, any one of its rows stays."""
    kept = duplicate_groups(docs, id_column, text).where("kept").select(F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_sha"), "group_size")
    marked = docs.withColumn("_sha", F.sha2(folded(text), 256))
    same = marked[id_column].eqNullSafe(kept["_keep_id"]) & (marked["_sha"] == kept["_keep_sha"])
    left = marked.join(kept.where("group_size = 1"), same, "left_semi")
    repeated = marked.join(kept.where("group_size > 1"), same, "left_semi").dropDuplicates(["_sha"])
    return left.unionByName(repeated).select(*docs.columns)


def duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
