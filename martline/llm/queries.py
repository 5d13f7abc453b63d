"""Each operator applied to the whole table it is for.

Every function takes ``(spark, source_dir)`` and reads
``<source_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm import (
    divergence,
    exact_dedup,
    licenses,
    mixing,
    nearest,
    packing,
    page_text,
    quality_rules,
    secrets,
    simhash,
    token_counts,
    toxicity,
)


#: DuckDB SQL that states the rows of ``exact_copies``.
EXACT_COPIES_SQL = (Path(__file__).parent / "exact_copies.sql").read_text()
#: DuckDB SQL that states the rows of ``source_distances``.
SOURCE_DISTANCES_SQL = (Path(__file__).parent / "source_divergence.sql").read_text()

#: Sources weigh 5, 2 and 1 in turn and share half as many words again as there are.
CORPUS_MIX = mixing.Mix(weights=(5, 2, 1), share=1.5, max_epochs=2)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document: which document stands for its text, and how many share it."""
    found = exact_dedup.find_copies(_table(spark, source_dir, "documents"), stored=True)
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document: its fingerprint and the smallest id of its near copies."""
    found = simhash.find_near_copies(
        _table(spark, source_dir, "documents"), shingle_words=3, max_distance=3, stored=True
    )
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 4,096 tokens."""
    return token_counts.count_tokens(
        _table(spark, source_dir, "documents"), _vocabulary("piece_bpe_32k.model"), limit=4096
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` packed into sequences of 2,048 tokens; token ids as a checksum."""
    packed = packing.pack(docs, _vocabulary("byte_bpe_50k.json"), end_id=1, size=2048)
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    return quality_rules.judge(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that each document gives to the mix of sources."""
    return mixing.plan_mix(_table(spark, source_dir, "documents"), CORPUS_MIX)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return toxicity.score(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document: counts and places."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("known", 256).alias("base_sha256"), "spans"
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_text(_table(spark, source_dir, "pages"))


def license_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document: the licence families it states, and in which lines."""
    found = licenses.find_licenses(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", F.size("licenses").cast("long").alias("n_statements"),
        F.array_join(F.array_distinct("licenses.family"), ",").alias("families"),
        F.array_join(F.col("licenses.paragraph").cast("array<string>"), ",").alias("lines"),
        F.array_min("licenses.probability").alias("lowest_probability"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.find_nearest(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def source_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and ten telling terms of each."""
    return divergence.compare_sources(_table(spark, source_dir, "documents"))
