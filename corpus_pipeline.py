"""From raw documents to packed training sequences, stage by stage.

Each stage works on everything the one before it kept. Stages take
``(spark, docs, source_dir)``, where ``docs`` is a table as it was read; all but
the last return the columns of ``documents``.

Every stage takes null texts as empty ones, judges repeated rows each on its
own, and returns no rows for an empty table. Ties go to the smaller ``doc_id``,
null ids last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm import exact_dedup, mixing, quality_rules, simhash
from martline.llm.queries import CORPUS_MIX, pack_documents
from martline.llm.tables import saved


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts don't."""
    return quality_rules.drop_poor(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(docs, stored=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=3, stored=True)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated as the mix of sources asks for."""
    return mixing.mix_documents(docs, CORPUS_MIX).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``<source_dir>/documents.parquet``; each result is stored."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name)
    return docs
