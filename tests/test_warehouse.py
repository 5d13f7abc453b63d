"""Warehouse loads: order of layers, reruns and rejected table names."""

from __future__ import annotations

import os

import pytest

from martline.plans import warehouse
from martline.sources.tables import ParquetStore


def _store(spark, scratch):
    return ParquetStore(spark, scratch)


def test_unknown_name_fails_before_writing(spark, data_dir, scratch):
    store = _store(spark, scratch)
    with pytest.raises(KeyError):
        warehouse.replicate_tables(spark, f"{data_dir}/sf0.001", store, ["Users", "users"])
    assert not os.path.exists(scratch.replace("file:", ""))
    with pytest.raises(KeyError):
        warehouse.clean_tables(store, ["Nope"])


def test_duplicate_names_report_once(spark, data_dir, scratch):
    counts = warehouse.replicate_tables(spark, f"{data_dir}/sf0.001", _store(spark, scratch), ["Users", "Users"])
    assert list(counts) == ["Users"]


def test_daily_refresh_rerun_changes_nothing(spark, data_dir, scratch):
    store = _store(spark, scratch)
    source = f"{data_dir}/sf0.001"
    first = warehouse.daily_refresh(spark, source, store)
    marts_before = {
        t: sorted(map(tuple, store.read("data_marts", t).collect()), key=str)
        for t in (warehouse.ACTIONS_MART, warehouse.SUPPORT_MART)
    }
    second = warehouse.daily_refresh(spark, source, store)
    assert first == second and len(first) == 20
    for t, rows in marts_before.items():
        assert sorted(map(tuple, store.read("data_marts", t).collect()), key=str) == rows
    layers = {layer for layer, _, _ in first}
    assert layers == {"stage", "cleaned", "data_marts"}


def test_cleaned_keeps_every_user(spark, data_dir, scratch):
    store = _store(spark, scratch)
    warehouse.replicate_tables(spark, f"{data_dir}/odd", store, ["Users"])
    counts = warehouse.clean_tables(store, ["Users"])
    assert counts["Users"] == store.read("stage", "Users").count()


def test_daily_refresh_into_a_jdbc_database(spark, data_dir, scratch):
    import uuid

    from martline.sources.tables import JdbcStore

    source = f"{data_dir}/odd"
    url = f"jdbc:derby:memory:refresh_{uuid.uuid4().hex[:8]};create=true"
    db = JdbcStore(spark, url, lists_as_json=True)
    files = _store(spark, scratch)
    assert warehouse.daily_refresh(spark, source, db) == warehouse.daily_refresh(spark, source, files)
    for table in (warehouse.ACTIONS_MART, warehouse.SUPPORT_MART):
        a = sorted(map(tuple, db.read("data_marts", table).collect()), key=str)
        b = sorted(map(tuple, files.read("data_marts", table).collect()), key=str)
        assert a == b


def test_stage_contracts_same_on_written_and_unwritten_tables(spark, data_dir, scratch):
    from martline.plans import quality

    source = f"{data_dir}/odd"
    store = _store(spark, scratch)
    warehouse.replicate_tables(spark, source, store)
    stored = sorted(map(tuple, quality.check_store_contracts(store).collect()))
    written = [r for r in stored if r[1] != "json"]
    direct = sorted(map(tuple, quality.check_stage_contracts(spark, source).collect()))
    assert written == direct
    rules = {(t, r, c) for t, r, c, _ in stored}
    assert ("Products", "type", "category_id") in rules
    assert ("UserRecommendations", "not_null", "user_id") in rules
    assert ("EventLogs", "json", "details") in rules
    violations = {(t, r, c): v for t, r, c, v in stored}
    assert violations[("UserSessions", "type", "actions")] == 1
    assert violations[("EventLogs", "json", "details")] == 0


def test_failed_refresh_keeps_the_old_table_and_stops_later_steps(spark, data_dir, scratch, monkeypatch):
    from pyspark.sql import functions as F

    store, source = _store(spark, scratch), f"{data_dir}/sf0.001"
    warehouse.daily_refresh(spark, source, store)
    tables = [("stage", "Users"), ("cleaned", "Users"), ("data_marts", warehouse.ACTIONS_MART)]
    before = {t: (store.read(*t).count(), store.read(*t).inputFiles()) for t in tables}
    broken = lambda df: df.select(F.raise_error(F.lit("made to fail")).cast("string").alias("_id"))
    monkeypatch.setitem(warehouse.STAGE_RECIPES, "Users", broken)
    with pytest.raises(Exception, match="made to fail"):
        warehouse.daily_refresh(spark, source, store)
    assert {t: (store.read(*t).count(), store.read(*t).inputFiles()) for t in tables} == before


def test_refresh_from_documents_gives_the_same_tables(spark, data_dir, scratch):
    from martline.sources.documents import write_documents

    source = f"{data_dir}/odd"
    for table, (name, _) in warehouse.COLLECTIONS.items():
        write_documents(warehouse.read_collection(spark, source, table), f"{scratch}/documents/{name}")
    documents = warehouse.DocumentSource(f"{scratch}/documents", "extended-json")
    one, two = _store(spark, f"{scratch}/one"), _store(spark, f"{scratch}/two")
    written = warehouse.daily_refresh(spark, source, one)
    assert warehouse.daily_refresh(spark, documents, two) == written and len(written) == 20
    for layer, table, _ in written:
        a, b = ({str(r) for r in s.read(layer, table).collect()} for s in (one, two))
        assert a == b


def test_missing_column_is_reported(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/shop_users.parquet")
    with pytest.raises(ValueError, match="lacks the declared column"):
        warehouse.read_collection(spark, scratch, "Users")


def test_jobs_leave_the_time_zone_alone(spark, data_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        warehouse.session_actions(spark, f"{data_dir}/sf0.001")
        assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_transactions_contract_sees_stored_types(spark, scratch):
    from martline.plans.quality import check_transactions_contract

    # No currency, user_id as int and amount as text.
    spark.sql("""
        SELECT 1L AS transaction_id, 2 AS user_id, 'x' AS amount, current_timestamp() AS transaction_date, true AS is_fraud
    """).write.parquet(f"{scratch}/transactions.parquet")
    rows = {(r.rule, r.column): r.violations for r in check_transactions_contract(spark, scratch).collect()}
    assert len(rows) == 13
    assert {c for (rule, c), n in rows.items() if rule == "type" and n} == {"currency", "user_id", "amount"}
    assert {c for (rule, c), n in rows.items() if rule == "not_null" and n} == {"currency"}
