"""Contract checks of the transactions table and the staged warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.operators.contracts import RULES, TRANSACTIONS_CONTRACT, WAREHOUSE_CONTRACTS, check_contract
from martline.operators.staging import STAGE_RECIPES
from martline.plans.warehouse import STAGE, TABLES, read_collection
from martline.session import utc_job
from martline.sources.tables import TableStore


@utc_job
def check_transactions_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types, NOT NULL and primary key of the transactions table: 13 rows.

    The table is read as its files store it, so that a column with another type
    or a missing one shows.
    """
    stored = spark.read.parquet(f"{source_dir.rstrip('/')}/transactions.parquet")
    return check_contract(stored, TRANSACTIONS_CONTRACT, ("type", "not_null", "primary_key"))


def staged(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A collection as staging shapes it (the stage table's rows, unwritten)."""
    return read_collection(spark, source_dir, table).transform(STAGE_RECIPES[table])


@utc_job
def check_users_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column length limits of the staged users: one row per limited column."""
    return check_contract(staged(spark, source_dir, "Users"), WAREHOUSE_CONTRACTS["Users"], ("max_length",))


def check_layer_contracts(tables: dict[str, DataFrame], rules: Sequence[str] = RULES) -> DataFrame:
    """``(table_name, rule, column, violations)`` for each given warehouse table."""
    parts = [
        check_contract(df, WAREHOUSE_CONTRACTS[t], rules).select(
            F.lit(t).alias("table_name"), "rule", "column", "violations"
        )
        for t, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_store_contracts(store: TableStore, layer: str = STAGE) -> DataFrame:
    """Check the nine tables already written to ``layer`` of ``store``."""
    return check_layer_contracts({t: store.read(layer, t) for t in TABLES})


@utc_job
def check_stage_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check all nine collections, as staged, against their declared tables.

    Output ``(table_name, rule, column, violations)``. JSON texts are not parsed,
    since staging has only just made them. The checks read the
    staging recipes' output directly: one scan per collection, nothing written.
    """
    return check_layer_contracts(
        {t: staged(spark, source_dir, t) for t in TABLES}, [r for r in RULES if r != "json"]
    )


# Each reference of the staged tables: table, column, the ids in it, and the
# table that they point at.
REFERENCES = [
    *[(t, "user_id", "user_id", "Users") for t in ("UserSessions", "SupportTickets", "SearchQueries", "ModerationQueue")],
    ("EventLogs", "details.user_id", "get_json_object(details, '$.user_id')", "Users"),
    *[(t, "product_id", "product_id", "Products") for t in ("ProductPriceHistory", "ModerationQueue")],
    ("UserRecommendations", "recommended_products", "explode(recommended_products)", "Products"),
]


def reference_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """For each reference: ids in it, and how many of them exist nowhere.

    Ids are counted before the join, so one that many rows name is one row in
    it. Nulls are no ids.
    """
    counted = reduce(DataFrame.unionByName, [
        tables[table].select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(parent).alias("referenced_table"), F.expr(ids).alias("id"),
        )
        for table, column, ids, parent in REFERENCES
    ]).where("id IS NOT NULL").groupBy("table_name", "column_name", "referenced_table", "id").count()
    known = reduce(DataFrame.unionByName, [
        tables[parent].select(F.lit(parent).alias("referenced_table"), F.col("_id").alias("id")).distinct()
        for parent in ("Users", "Products")
    ]).withColumn("exists", F.lit(True))
    # Every reference has a row, also one without any ids.
    none = counted.sparkSession.createDataFrame(
        [(t, c, p, 0, 0) for t, c, _, p in REFERENCES],
        "table_name string, column_name string, referenced_table string, reference_count long, orphan_count long",
    )
    found = counted.join(known, ["referenced_table", "id"], "left").select(
        "table_name", "column_name", "referenced_table", F.col("count").alias("reference_count"),
        F.when(F.col("exists").isNull(), F.col("count")).otherwise(0).alias("orphan_count"),
    )
    return found.unionByName(none).groupBy("table_name", "column_name", "referenced_table").agg(
        F.sum("reference_count").alias("reference_count"), F.sum("orphan_count").alias("orphan_count")
    )


@utc_job
def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """User and product ids of the staged tables that point at nothing: eight rows."""
    return reference_counts({t: staged(spark, source_dir, t) for t in TABLES})
