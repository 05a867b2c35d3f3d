"""From raw documents to packed training sequences.

``python corpus_pipeline.py <folder of tables>`` runs all stages. Each stage reads what the one
before it wrote to the shared folder, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from larder.llm.decontamination import remove_contaminated
from larder.llm.exact_dedup import drop_duplicates
from larder.llm.language import fit_languages, held_out, identify_language
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.packing import pack_documents
from larder.session import build_session, new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; texts without letters go."""
    return identify_language(docs, fit_languages(docs.where(~held_out()))).where("lang_pred != 'und'").select(*docs.columns)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of token ids."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).groupBy().count().show()
