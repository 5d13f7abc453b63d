"""Exact de-duplication with a stateful stream.

Texts are equal when identical after each run of ASCII white space became one
space. A stream over the documents' digests keeps, on disk and without expiry,
one entry for each digest: how often it came, the smallest document id and the
place where that document's text is stored. Digests that came again are hits:
their texts are compared byte by byte with the retained one, and a digest that
stands for different texts is grouped by the whole text instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martline.llm.tables import SPACES, placed, saved, text_of, with_likely, without_places
from martline.session import run_folder

#: Keeps state on disk. Stores are many and small, so they reserve no space ahead.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Bytes of digests that one micro-batch takes.
BATCH_BYTES = 10 << 30


def sha256(text: Column) -> Column:
    """The digest texts are recognised by, as 32 bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _digest_state(spark: SparkSession, source: str, schema: StructType, batch_bytes: int) -> DataFrame:
    """Digests that came more than once: ``(digest, copies, id, place)``.

    Each micro-batch reads up to ``batch_bytes`` of arrivals and appends the
    entries it changed; a batch that is run again replaces its own rows.
    """
    out = run_folder(spark, "repeated-digests")
    entries = (
        spark.readStream.schema(schema).option("maxBytesPerTrigger", str(batch_bytes))
        .parquet(source)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min(F.struct(F.col("id").isNull(), "id", "place")).alias("first"))
        .where("copies > 1")
        .select("digest", "copies", "first.id", "first.place")
    )

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        (
            entries.writeStream.outputMode("update").foreachBatch(keep)
            .option("checkpointLocation", run_folder(spark, "digest-state"))
            .trigger(availableNow=True).start().awaitTermination()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # Counts only grow, so an entry's newest version has the largest.
    return (
        spark.read.schema(entries.schema).option("recursiveFileLookup", "true").parquet(out)
        .groupBy("digest")
        .agg(F.max(F.struct("copies", "id", "place")).alias("last"))
        .select("digest", "last.*")
    )


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    batch_bytes: int = BATCH_BYTES,
    stored: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: which document stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, digest, place``. Of equal
    texts the smallest id stays; null ids come after all others, and of rows
    that share the smallest id one stays. Null and empty texts are equal.
    Empty tables give no rows; other columns are ignored. Set ``stored`` if
    ``docs`` is a Parquet table as it was read, which saves writing it again.
    """
    return _find_copies(placed(docs, stored), id_col, text_col, digest, batch_bytes)


def _find_copies(
    rows: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column], batch_bytes: int
) -> DataFrame:
    spark = rows.sparkSession
    texts = rows.select(
        F.col("row")[id_col].alias("id"), "place",
        F.regexp_replace(text_of(F.col("row")[text_col]), SPACES, " ").alias("text"),
    ).withColumn("digest", digest(F.col("text")))
    source = run_folder(spark, "arrivals")
    texts.drop("text").write.parquet(source)
    arrivals = spark.read.parquet(source)
    repeated = saved(_digest_state(spark, source, arrivals.schema, batch_bytes), "repeated")

    # Full bytes of every hit against the retained text at its place.
    hits = saved(
        with_likely(texts, "digest", repeated.select("digest")).where("likely").drop("likely")
        .join(repeated.select("digest", F.col("place").alias("retained")), "digest"),
        "hits",
    )
    retained = hits.where("place = retained").select("digest", F.col("text").alias("retained_text"))
    clashes = saved(
        hits.join(retained, "digest").where("text != retained_text").select("digest").distinct(), "clashes"
    )

    def decided(rows: DataFrame) -> DataFrame:
        kept = F.coalesce(F.col("place") == F.col("first.place"), F.lit(True))
        return rows.select(
            F.col("id").alias("doc_id"),
            F.when(kept, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
            F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
            kept.alias("kept"), "digest", "place",
        )

    by_digest = arrivals.join(clashes, "digest", "left_anti").join(
        repeated.select("digest", "copies", F.struct("id", "place").alias("first")), "digest", "left"
    )
    clashing = hits.join(clashes, "digest", "left_semi")
    by_text = clashing.join(
        clashing.groupBy("digest", "text").agg(
            F.count("*").alias("copies"), F.min(F.struct(F.col("id").isNull(), "id", "place")).alias("first")
        ),
        ["digest", "text"],
    )
    return decided(by_digest).unionByName(decided(by_text))


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stored: bool = False
) -> DataFrame:
    """``docs`` without the rows whose text another row stands for.

    Columns stay as they are; see ``find_copies`` for which row stays and for
    ``stored``.
    """
    rows = placed(docs, stored)
    found = _find_copies(rows, id_col, text_col, sha256, BATCH_BYTES)
    return without_places(rows, saved(found.where("not kept").select("place"), "dropped"))
