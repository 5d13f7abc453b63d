"""Load-test synthesis jobs over the given tables.

Each job sizes its output from the input tables, so its work grows with
them: sessions get users drawn from the users table, price histories get
distinct products, tickets get derived end times, and the full generator
writes nine collections as large as the given ones.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.operators.synth import (
    assign_unique_key,
    derive_end_time,
    sample_foreign_key,
    synthesize_collections,
    synthesize_transactions,
)
from martline.operators.staging import STAGE_RECIPES
from martline.plans.warehouse import TABLES, read_collection, run_concurrently
from martline.schemas import COLLECTIONS
from martline.session import run_folder, utc_job
from martline.sources.tables import ParquetStore

DEFAULT_SEED = 42
DEFAULT_AS_OF = datetime(2026, 12, 31)


def _parent_ids(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_collection(spark, source_dir, table).select(F.col("_id.oid").alias("parent_key"))


@utc_job
def sample_foreign_key_job(
    spark: SparkSession, source_dir: str, n: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """One drawn user per session row: ``(row_id, parent_id)``; ``n`` rows, as many as sessions by default."""
    n = read_collection(spark, source_dir, "UserSessions").count() if n is None else n
    children = spark.range(0, n).withColumnRenamed("id", "row_id")
    return sample_foreign_key(children, _parent_ids(spark, source_dir, "Users"), "parent_key", seed)


@utc_job
def assign_unique_key_job(
    spark: SparkSession, source_dir: str, n: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """A distinct product per row: ``(row_id, parent_id)``; by default as many as price histories."""
    n = read_collection(spark, source_dir, "ProductPriceHistory").count() if n is None else n
    children = spark.range(0, n).withColumnRenamed("id", "row_id")
    return assign_unique_key(children, n, _parent_ids(spark, source_dir, "Products"), "parent_key", seed)


@utc_job
def derive_end_time_job(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Closed tickets end 3-6 whole days after creation: ``(_id, end_date)``."""
    tickets = read_collection(spark, source_dir, "SupportTickets").transform(STAGE_RECIPES["SupportTickets"])
    closed = F.coalesce(F.col("status") == F.lit("Closed"), F.lit(False))
    return derive_end_time(tickets.drop("end_date"), "created_at", closed, seed, "ticket_end", 3, 6).select(
        "_id", "end_date"
    )


@utc_job
def synthesize_transactions_job(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many generated transactions as the table holds, ids continuing after its largest."""
    txs = spark.read.parquet(f"{source_dir.rstrip('/')}/transactions.parquet")
    stats = txs.agg(F.count(F.lit(1)).alias("n"), F.max("transaction_id").alias("last")).first()
    return synthesize_transactions(spark, int(stats["n"]), seed, start_id=int(stats["last"] or 0) + 1)


# Which id columns of each collection point at users or products.
REFERENCES = {
    "UserSessions": [("user_id.oid", "Users")],
    "ProductPriceHistory": [("product_id.oid", "Products")],
    "SupportTickets": [("user_id.oid", "Users")],
    "SearchQueries": [("user_id.oid", "Users")],
    "EventLogs": [("details.user.oid", "Users")],
    "ModerationQueue": [("user_id.oid", "Users"), ("product_id.oid", "Products")],
}


def dangling_references(collections: dict[str, DataFrame], table: str) -> DataFrame:
    """References of ``table`` that match no parent id (a one-row count).

    References are first counted per distinct id (pre-aggregated map-side),
    so an id referenced by a large share of the rows is one row in the
    anti-join with the parents, not a hot join key.
    """
    df = collections[table]
    refs = [
        (df.select(F.col(path).alias("ref")), parent) for path, parent in REFERENCES.get(table, [])
    ]
    if table == "UserRecommendations":
        refs.append((df.select(F.explode("recommended_products.oid").alias("ref")), "Products"))
    if not refs:
        return df.sparkSession.range(1).select(F.lit(0).cast("long").alias("dangling_references"))
    missing = [
        r.where(F.col("ref").isNotNull()).groupBy("ref").agg(F.count(F.lit(1)).alias("n"))
        .join(collections[parent].select(F.col("_id.oid").alias("ref")), "ref", "left_anti")
        for r, parent in refs
    ]
    return _union(missing).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("dangling_references"))


@utc_job
def synthesize_shop_collections_job(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Generate nine collections as large as the given ones, write them as
    Parquet collections, and report rows and dangling references per collection."""
    sizes = run_concurrently({t: read_collection(spark, source_dir, t).count for t in TABLES})
    store = ParquetStore(spark, run_folder(spark, "synthesized"))
    generated = synthesize_collections(spark, sizes, seed, as_of)
    run_concurrently({
        t: partial(_write, store, t, df.select(*[f.name for f in COLLECTIONS[t][1].fields]))
        for t, df in generated.items()
    })
    written = {t: store.read("collections", t) for t in TABLES}
    rows = [
        written[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("collection"), "row_count")
        for t in TABLES
    ]
    dangling = [dangling_references(written, t).select(F.lit(t).alias("collection"), "dangling_references") for t in TABLES]
    return _union(rows).join(_union(dangling), "collection")


def _write(store: ParquetStore, table: str, df: DataFrame) -> int:
    store.replace("collections", table, df)
    return 0


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
