"""Synthesis: reproducible for any partitioning, valid references, field rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martline.operators.synth import (
    ISSUE_TYPES,
    SESSION_ACTIONS,
    assign_unique_key,
    derive_end_time,
    sample_foreign_key,
    synthesize_collections,
    synthesize_transactions,
)
from martline.plans.synthesis import dangling_references


def _parents(spark, m, parts=1):
    return spark.createDataFrame([(f"p{i:04d}",) for i in range(m)], "k string").repartition(parts)


def test_foreign_keys_uniform_and_partition_free(spark):
    m, n = 20, 2000
    children = spark.range(0, n).withColumnRenamed("id", "row_id")
    a = {r[0]: r[1] for r in sample_foreign_key(children, _parents(spark, m), "k", 3).collect()}
    b = {r[0]: r[1] for r in sample_foreign_key(children.repartition(7), _parents(spark, m, 5), "k", 3).collect()}
    c = {r[0]: r[1] for r in sample_foreign_key(children, _parents(spark, m), "k", 4).collect()}
    assert a == b and len(a) == n and a != c
    per_parent = Counter(a.values())
    assert set(per_parent) == {f"p{i:04d}" for i in range(m)}
    assert all(0.5 * n / m <= v <= 1.5 * n / m for v in per_parent.values())


def test_unique_keys_distinct_and_failing_when_short(spark):
    children = spark.range(0, 30).withColumnRenamed("id", "row_id")
    got = {r[0]: r[1] for r in assign_unique_key(children, 30, _parents(spark, 31), "k", 9).collect()}
    again = {r[0]: r[1] for r in assign_unique_key(children.repartition(3), 30, _parents(spark, 31, 4), "k", 9).collect()}
    assert got == again and len(set(got.values())) == 30
    with pytest.raises(ValueError):
        assign_unique_key(children, 30, _parents(spark, 29), "k", 9)


def test_end_time_whole_days_for_closed_only(spark):
    rows = [(f"t{i}", s, dt.datetime(2026, 1, 1, 12) if i % 5 else None)
            for i, s in enumerate(["Closed", "New", None, "closed", "Closed"] * 20)]
    df = spark.createDataFrame(rows, "_id string, status string, created_at timestamp")
    cond = F.coalesce(F.col("status") == "Closed", F.lit(False))
    out = derive_end_time(df, "created_at", cond, 1, "end", 3, 6).collect()
    offsets = set()
    for r in out:
        if r["status"] == "Closed" and r["created_at"] is not None:
            delta = r["end_date"] - r["created_at"]
            assert delta.seconds == 0 and 3 <= delta.days <= 6
            offsets.add(delta.days)
        else:
            assert r["end_date"] is None
    assert offsets == {3, 4, 5, 6}


SIZES = {
    "Users": 40, "UserSessions": 120, "Products": 30, "ProductPriceHistory": 25,
    "SupportTickets": 60, "UserRecommendations": 20, "SearchQueries": 50, "EventLogs": 50,
    "ModerationQueue": 200,
}


def _collected(spark, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        cols = synthesize_collections(spark, SIZES, 5, dt.datetime(2026, 12, 31))
        return {t: sorted(map(str, df.collect())) for t, df in cols.items()}, cols
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_collections_reproducible_and_linked(spark):
    first, cols = _collected(spark, 3)
    second, _ = _collected(spark, 11)
    assert first == second
    for t in SIZES:
        assert dangling_references(cols, t).first()[0] == 0, t
    assert {t: len(v) for t, v in first.items() if t != "ModerationQueue"} == {
        t: n for t, n in SIZES.items() if t != "ModerationQueue"
    }
    reviews = cols["ModerationQueue"]
    assert reviews.count() == reviews.select("user_id", "product_id").distinct().count() <= 200
    assert cols["Users"].select("_id").distinct().count() == 40


def test_collections_follow_field_rules(spark):
    _, cols = _collected(spark, 4)
    for r in cols["UserSessions"].collect():
        assert 2 <= len(r["actions"]) <= 6 and len(set(r["actions"])) == len(r["actions"])
        assert set(r["actions"]) <= set(SESSION_ACTIONS)
        assert 60 <= (r["end_time"] - r["start_time"]).total_seconds() <= 1800
    for r in cols["SupportTickets"].collect():
        assert len(r["messages"]) == 19 and all(len(m) <= 50 for m in r["messages"])
        assert r["issue_type"] in ISSUE_TYPES
        assert (r["end_date"] is not None) == (r["status"] == "Closed")
    for r in cols["UserRecommendations"].collect():
        ids = [x["oid"] for x in r["recommended_products"]]
        assert len(ids) == 10 and len(set(ids)) == 10
    for r in cols["ProductPriceHistory"].collect():
        assert 4 <= len(r["price_changes"]) <= 19
    phones = [r["phone"] for r in cols["Users"].collect()]
    assert all(p.startswith("1") and 13 <= len(p) <= 17 for p in phones)


def test_transactions_generator(spark):
    df = synthesize_transactions(spark, 500, 2, start_id=10)
    rows = df.collect()
    assert [r["transaction_id"] for r in sorted(rows, key=lambda r: r[0])] == list(range(10, 510))
    assert all(100 <= abs(r["amount"]) <= 10009 and 100 <= r["user_id"] <= 10000 for r in rows)
    assert 0.35 < sum(r["is_fraud"] for r in rows) / 500 < 0.65


def test_synthesized_collections_run_through_the_warehouse(spark, scratch):
    from martline.plans import quality, warehouse
    from martline.schemas import COLLECTIONS
    from martline.sources.tables import ParquetStore

    source = f"{scratch}/collections"
    for table, df in synthesize_collections(spark, SIZES, 8, dt.datetime(2026, 12, 31)).items():
        stem, schema = COLLECTIONS[table]
        df.select(*[f.name for f in schema.fields]).write.parquet(f"{source}/{stem}.parquet")
    store = ParquetStore(spark, f"{scratch}/warehouse")
    report = {(layer, t): n for layer, t, n in warehouse.daily_refresh(spark, source, store)}
    assert report[("stage", "Users")] == report[("cleaned", "Users")] == SIZES["Users"]
    assert report[("data_marts", "dm_actions_stats")] > 0
    marts = store.read("data_marts", "dm_actions_stats").collect()
    assert all(1 <= r["rank"] <= 3 for r in marts)

    found = {(t, r, c): v for t, r, c, v in quality.check_store_contracts(store).collect()}
    # Columns the declared tables require but the documents never carry.
    absent = {("Products", "category_id"), ("UserRecommendations", "user_id")}
    for (table, rule, column), v in found.items():
        if rule == "not_null" and (table, column) not in absent:
            assert v == 0, (table, column)
        if rule == "max_length" and column in ("_id", "user_id", "product_id", "currency"):
            assert v == 0, (table, column)
    assert found[("Products", "not_null", "category_id")] == SIZES["Products"]


def test_generated_references_need_no_join(spark):
    for name, df in synthesize_collections(spark, SIZES, 5, dt.datetime(2026, 12, 31)).items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan, name


def test_rows_are_drawn_one_by_one(spark):
    cols = synthesize_collections(spark, SIZES, 5, dt.datetime(2026, 12, 31))
    distinct = lambda table, column: cols[table].select(column).distinct().count()
    assert distinct("Users", "phone") == 40
    assert distinct("UserRecommendations", "recommended_products") > 10
    assert distinct("SearchQueries", "timestamp") > 40


def test_jobs_on_given_parents(spark, data_dir):
    from martline.plans import synthesis

    source = f"{data_dir}/sf0.001"
    users = {r[0] for r in spark.read.parquet(f"{source}/shop_users.parquet").select("_id.oid").collect()}
    rows = synthesis.sample_foreign_key_job(spark, source, n=500).collect()
    assert sorted(r.row_id for r in rows) == list(range(500)) and {r.parent_id for r in rows} <= users
    assert len({r.parent_id for r in rows}) > 100
    unique = synthesis.assign_unique_key_job(spark, source, n=15).collect()
    assert len({r.parent_id for r in unique}) == len(unique) == 15
    tickets = spark.read.parquet(f"{source}/support_tickets.parquet")
    ends = synthesis.derive_end_time_job(spark, source)
    assert ends.count() == tickets.count()
    assert ends.where("end_date IS NOT NULL").count() == tickets.where("status = 'Closed' AND created_at IS NOT NULL").count()
    made = synthesis.synthesize_transactions_job(spark, source)
    given = spark.read.parquet(f"{source}/transactions.parquet")
    assert made.count() == given.count()
    assert made.agg({"transaction_id": "min"}).first()[0] == given.agg({"transaction_id": "max"}).first()[0] + 1


def test_generated_collections_as_large_as_the_given_ones(spark, data_dir):
    from martline.plans import synthesis, warehouse

    source = f"{data_dir}/sf0.001"
    rows = {r.collection: r for r in synthesis.synthesize_shop_collections_job(spark, source).collect()}
    assert len(rows) == 9 and all(r.dangling_references == 0 for r in rows.values())
    for table in set(rows) - {"ModerationQueue"}:
        assert rows[table].row_count == warehouse.read_collection(spark, source, table).count()
