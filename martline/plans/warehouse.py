"""Shop warehouse loads: collections -> stage -> cleaned -> data marts.

``replicate_tables`` stages collections, ``clean_tables`` rebuilds the
cleaned layer and ``refresh_marts`` rebuilds marts; ``daily_refresh``
runs the three strictly in order, so no mart reads a stale layer. Every
table is replaced as a whole, so rerunning over the same input gives the
same tables. Each step reads what the step before wrote, which keeps plans
short and lets a failed step be rerun on its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.operators.behaviour_marts import purchase_funnel, search_words, user_retention
from martline.operators.cleaning import CLEAN_RULES
from martline.operators.customer_marts import ACTIVITIES, price_periods, product_stats, support_backlog, user_activity
from martline.operators.dedupe import dedupe_reviews
from martline.operators.marts import (
    action_counts,
    explode_session_actions,
    ticket_status_by_month,
    top_user_actions,
)
from martline.operators.staging import STAGE_RECIPES
from martline.schemas import COLLECTIONS, USER_SESSIONS
from martline.session import run_folder, utc_job
from martline.sources import jdbc
from martline.sources.documents import read_documents, read_extended_json, write_documents
from martline.sources.tables import JdbcStore, ParquetStore, TableStore

Transform = Callable[[DataFrame], DataFrame]

STAGE, CLEANED, MARTS = "stage", "cleaned", "data_marts"
MAX_CONCURRENT_JOBS = 9
TABLES = list(COLLECTIONS)
ACTIONS_MART = "dm_actions_stats"
SUPPORT_MART = "dm_support_tickets_status"

REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
LAYER_REPORT = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def _requested(names: Iterable[str] | None, known: Mapping[str, object]) -> list[str]:
    """Distinct requested names in first-seen order; unknown names fail early."""
    wanted = list(dict.fromkeys(TABLES if names is None else names))
    unknown = [n for n in wanted if n not in known]
    if unknown:
        raise KeyError(f"unknown table name(s): {unknown}; known: {list(known)}")
    return wanted


@dataclass(frozen=True)
class DocumentSource:
    """Where the nine collections come from.

    ``parquet`` exports are ``<location>/<name>.parquet``, ``extended-json``
    folders ``<location>/<name>``. Any other format is a Spark source, such as
    the document store's connector, which gets the name as ``collection``.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        name, schema = COLLECTIONS[table]
        folder = self.location.rstrip("/")
        if self.format == "parquet":
            return read_documents(spark, f"{folder}/{name}.parquet", schema, **self.options)
        if self.format == "extended-json":
            return read_documents(spark, f"{folder}/{name}", schema, self.format)
        return read_documents(spark, folder, schema, self.format, **{"collection": name, **self.options})


def read_collection(spark: SparkSession, source: str | DocumentSource, table: str) -> DataFrame:
    """One raw collection, read whole with its declared schema; a plain path means Parquet."""
    return (source if isinstance(source, DocumentSource) else DocumentSource(source)).read(spark, table)


def _replace_and_count(store: TableStore, layer: str, table: str, df: DataFrame, count: bool = True) -> int:
    """Replace one table; return the rows written (-1 if not counted).

    The count is observed while the table is written, so it costs no second
    pass. Observed metrics of the final (writing) stage are merged once per
    partition, so retried or speculative tasks do not count twice.
    """
    if not count:
        store.replace(layer, table, df)
        return -1
    rows = Observation()
    store.replace(layer, table, df.observe(rows, F.count(F.lit(1)).alias("rows")))
    return int(rows.get["rows"])


def run_concurrently(tasks: Mapping[str, Callable[[], int]]) -> dict[str, int]:
    """Run independent table refreshes as concurrent Spark jobs.

    Each table is its own job; submitting them together lets the scheduler
    fill the cluster with the tasks of several small tables instead of
    leaving executors idle while one small table finishes. Results keep the
    order of ``tasks``; the first failure is raised once all have ended.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(len(tasks), MAX_CONCURRENT_JOBS)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        wait(futures.values())
    return {name: f.result() for name, f in futures.items()}


def replicate_tables(
    spark: SparkSession,
    source: str | DocumentSource,
    store: TableStore,
    names: Iterable[str] | None = None,
    recipes: Mapping[str, Transform] = STAGE_RECIPES,
    count: bool = True,
) -> dict[str, int]:
    """Stage the named collections (default all nine) into ``store``.

    Returns rows written per table (-1 each when ``count`` is off). Unknown
    names fail before anything is written.
    """
    wanted = _requested(names, recipes)
    return run_concurrently({
        t: partial(
            _replace_and_count, store, STAGE, t,
            read_collection(spark, source, t).transform(recipes[t]), count,
        )
        for t in wanted
    })


def clean_tables(
    store: TableStore,
    names: Iterable[str] | None = None,
    rules: Mapping[str, Transform] = CLEAN_RULES,
    count: bool = True,
) -> dict[str, int]:
    """Rebuild the named cleaned tables from the stage layer of ``store``."""
    wanted = _requested(names, rules)
    return run_concurrently({
        t: partial(_replace_and_count, store, CLEANED, t, store.read(STAGE, t).transform(rules[t]), count)
        for t in wanted
    })


Marts = Callable[[dict[str, DataFrame]], DataFrame]


def _of(table: str, build: Transform) -> tuple[list[str], Marts]:
    return [table], lambda tables: build(tables[table])


# Each mart: the cleaned tables it reads, and how it is built from them.
MART_RECIPES: dict[str, tuple[list[str], Marts]] = {
    ACTIONS_MART: _of("UserSessions", top_user_actions),
    SUPPORT_MART: _of("SupportTickets", ticket_status_by_month),
    "dm_user_activity": (["Users", *ACTIVITIES], user_activity),
    "dm_product_stats": (
        ["Products", "ProductPriceHistory", "ModerationQueue", "UserRecommendations"], product_stats
    ),
    "dm_support_backlog": _of("SupportTickets", support_backlog),
    "dm_user_retention": (["Users", "UserSessions"], user_retention),
    "dm_purchase_funnel": _of("UserSessions", purchase_funnel),
    "dm_search_words": _of("SearchQueries", search_words),
}
#: Marts that a daily refresh rebuilds, and those that a refresh of marts does by default.
DAILY_MARTS = [ACTIONS_MART, SUPPORT_MART]
USUAL_MARTS = [*DAILY_MARTS, "dm_user_activity", "dm_product_stats", "dm_support_backlog"]


def refresh_marts(store: TableStore, names: Iterable[str] | None = None) -> dict[str, int]:
    """Rebuild the named marts (default ``USUAL_MARTS``) from the cleaned tables of ``store``.

    Returns the rows each mart holds. Unknown names fail before anything is
    written; other tables stay as they are.
    """
    wanted = _requested(USUAL_MARTS if names is None else names, MART_RECIPES)

    def rebuild(mart: str) -> int:
        tables, build = MART_RECIPES[mart]
        return _replace_and_count(store, MARTS, mart, build({t: store.read(CLEANED, t) for t in tables}))

    return run_concurrently({mart: partial(rebuild, mart) for mart in wanted})


@utc_job
def daily_refresh(
    spark: SparkSession, source: str | DocumentSource, store: TableStore, names: Iterable[str] | None = None
) -> list[tuple[str, str, int]]:
    """Stage the named collections (default all), clean them, rebuild their marts.

    Strictly in that order; an exception in a step stops the later ones.
    Returns ``(layer, table_name, row_count)`` for the tables written, 20 for
    all nine collections. Unknown names fail before anything is written.
    """
    wanted = _requested(names, STAGE_RECIPES)
    staged = replicate_tables(spark, source, store, wanted)
    cleaned = clean_tables(store, wanted)
    marts = refresh_marts(store, [m for m in DAILY_MARTS if set(MART_RECIPES[m][0]) <= set(wanted)])
    return (
        [(STAGE, t, n) for t, n in staged.items()]
        + [(CLEANED, t, n) for t, n in cleaned.items()]
        + [(MARTS, t, n) for t, n in marts.items()]
    )


def report(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """``(table_name, row_count)`` rows for a load's per-table counts."""
    return spark.createDataFrame([(t, int(n)) for t, n in counts.items()], REPORT)


# ---------------------------------------------------------------- jobs
# Each job runs against the collections in ``source_dir`` and a fresh
# Parquet warehouse below the session's shared checkpoint folder.


def new_store(spark: SparkSession) -> ParquetStore:
    return ParquetStore(spark, run_folder(spark, "warehouse"))


def _stage_job(table: str) -> Callable[[SparkSession, str], DataFrame]:
    @utc_job
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        store = new_store(spark)
        replicate_tables(spark, source_dir, store, [table], count=False)
        return store.read(STAGE, table)

    job.__name__ = f"stage_{table}"
    job.__doc__ = f"Stage the {table} collection and return the stage table."
    return job


def _clean_job(table: str) -> Callable[[SparkSession, str], DataFrame]:
    @utc_job
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        store = new_store(spark)
        replicate_tables(spark, source_dir, store, [table], count=False)
        clean_tables(store, [table], count=False)
        return store.read(CLEANED, table)

    job.__name__ = f"clean_{table}"
    job.__doc__ = f"Stage, then clean, the {table} collection; return the cleaned table."
    return job


stage_users = _stage_job("Users")
stage_user_sessions = _stage_job("UserSessions")
stage_products = _stage_job("Products")
stage_price_history = _stage_job("ProductPriceHistory")
stage_support_tickets = _stage_job("SupportTickets")
stage_user_recommendations = _stage_job("UserRecommendations")
stage_search_queries = _stage_job("SearchQueries")
stage_event_logs = _stage_job("EventLogs")
stage_moderation_queue = _stage_job("ModerationQueue")

clean_users = _clean_job("Users")
clean_user_sessions = _clean_job("UserSessions")
clean_products = _clean_job("Products")
clean_price_history = _clean_job("ProductPriceHistory")
clean_support_tickets = _clean_job("SupportTickets")
clean_user_recommendations = _clean_job("UserRecommendations")
clean_search_queries = _clean_job("SearchQueries")
clean_event_logs = _clean_job("EventLogs")
clean_moderation_queue = _clean_job("ModerationQueue")


@utc_job
def replicate_all(spark: SparkSession, source_dir: str, names: Iterable[str] | None = None) -> DataFrame:
    """Stage the named collections (default all); report rows written per table."""
    return report(spark, replicate_tables(spark, source_dir, new_store(spark), names))


@utc_job
def clean_all(spark: SparkSession, source_dir: str, names: Iterable[str] | None = None) -> DataFrame:
    """Stage, then clean, the named tables (default all); report rows per cleaned table."""
    store, wanted = new_store(spark), _requested(names, STAGE_RECIPES)
    replicate_tables(spark, source_dir, store, wanted, count=False)
    return report(spark, clean_tables(store, wanted))


@utc_job
def warehouse_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily entry point; ``(layer, table_name, row_count)`` for 20 tables."""
    rows = daily_refresh(spark, source_dir, new_store(spark))
    return spark.createDataFrame(rows, LAYER_REPORT)


@utc_job
def warehouse_refresh_jdbc(spark: SparkSession, source_dir: str, url: str | None = None) -> DataFrame:
    """The daily refresh into a relational database; rows each table holds there.

    Without ``url`` an in-memory embedded database of this JVM is used (valid
    for single-JVM sessions only). Lists are stored as JSON text.
    """
    store = JdbcStore(spark, url or _embedded_database(), lists_as_json=True)
    written = daily_refresh(spark, source_dir, store)
    rows = [
        jdbc.count_rows(spark, store.url, jdbc.qualified_name(layer, table))
        .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count")
        for layer, table, _ in written
    ]
    return reduce(DataFrame.unionByName, rows)


def _embedded_database() -> str:
    return f"jdbc:derby:memory:martline_{uuid.uuid4().hex[:12]};create=true"


@utc_job
def refresh_from_documents(
    spark: SparkSession, source_dir: str, names: Iterable[str] | None = None
) -> DataFrame:
    """The refresh from extended-JSON folders, for all or only the named collections."""
    rows = daily_refresh(spark, DocumentSource(source_dir, "extended-json"), new_store(spark), names)
    return spark.createDataFrame(rows, LAYER_REPORT)


def _sessions_with_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions with plain ids, their actions still a list rather than JSON text."""
    sessions = read_collection(spark, source_dir, "UserSessions")
    return sessions.select(F.col("_id.oid").alias("_id"), F.col("user_id.oid").alias("user_id"), "actions")


@utc_job
def session_action_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (user, action) occurrence count over the staged sessions."""
    return action_counts(_sessions_with_lists(spark, source_dir))


@utc_job
def session_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per action occurrence of the staged sessions."""
    return explode_session_actions(_sessions_with_lists(spark, source_dir))


@utc_job
def first_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """One review per (user, product): the first stored."""
    reviews = read_collection(spark, source_dir, "ModerationQueue")
    return dedupe_reviews(reviews.transform(STAGE_RECIPES["ModerationQueue"]))


def _mart_job(mart: str) -> Callable[[SparkSession, str], DataFrame]:
    """A job that stages and cleans the tables of one mart, then replaces the mart."""
    @utc_job
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        store, tables = new_store(spark), MART_RECIPES[mart][0]
        replicate_tables(spark, source_dir, store, tables, count=False)
        clean_tables(store, tables, count=False)
        refresh_marts(store, [mart])
        return store.read(MARTS, mart)

    job.__name__ = mart
    job.__doc__ = f"Stage and clean the tables of {mart}, then rebuild and return it."
    return job


dm_actions_stats = _mart_job(ACTIONS_MART)
dm_support_tickets_status = _mart_job(SUPPORT_MART)
dm_user_activity = _mart_job("dm_user_activity")
dm_product_stats = _mart_job("dm_product_stats")
dm_support_backlog = _mart_job("dm_support_backlog")
dm_user_retention = _mart_job("dm_user_retention")
dm_purchase_funnel = _mart_job("dm_purchase_funnel")
dm_search_words = _mart_job("dm_search_words")


@utc_job
def refresh_all_marts(spark: SparkSession, source_dir: str, names: Iterable[str] | None = None) -> DataFrame:
    """Fill the cleaned tables, then rebuild the named marts from them; report rows per mart."""
    store = new_store(spark)
    replicate_tables(spark, source_dir, store, count=False)
    clean_tables(store, count=False)
    return report(spark, refresh_marts(store, names))


@utc_job
def product_price_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when to when each product had which price."""
    return price_periods(read_collection(spark, source_dir, "ProductPriceHistory"))


@utc_job
def export_session_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the sessions as extended-JSON documents and read them back."""
    target = run_folder(spark, "session-documents")
    write_documents(read_collection(spark, source_dir, "UserSessions"), target)
    return read_extended_json(spark, target, USER_SESSIONS)


@utc_job
def jdbc_roundtrip_users(spark: SparkSession, source_dir: str, url: str | None = None) -> DataFrame:
    """Replace ``stage."Users"`` over JDBC with the staged users; read it back split.

    The read runs one task per range of ``_id``. Without ``url`` an
    in-memory embedded database of this JVM is used (valid for single-JVM
    sessions only).
    """
    url = url or _embedded_database()
    users = read_collection(spark, source_dir, "Users").transform(STAGE_RECIPES["Users"])
    table = jdbc.qualified_name(STAGE, "Users")
    # Only the never-null key gets a bounded text type, so it can be compared
    # in the split predicates; the other texts keep the dialect's default.
    jdbc.write_jdbc(users, url, table, createTableColumnTypes="_id VARCHAR(64)")
    ranges = jdbc.key_ranges(spark, url, table, "_id", splits=16)
    return jdbc.read_jdbc(spark, url, table, predicates=ranges)
