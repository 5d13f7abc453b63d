"""Customer behaviour and account statements on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from martline.operators.statements import account_statements


def _day(month, day=1):
    return dt.datetime(2026, month, day)


def test_balances_carry_over_months(spark):
    rows = [(1, 9, 500, "EUR", _day(1)), (2, 9, -200, "EUR", _day(1, 5)), (3, 9, 50, "EUR", _day(3)), (4, 9, 7, "USD", _day(3)),
            (5, None, 1, "EUR", _day(1)), (6, 9, None, "EUR", _day(1)), (7, 9, 1, None, _day(1)), (8, 9, 1, "EUR", None)]
    table = spark.createDataFrame(rows, "transaction_id long, user_id long, amount long, currency string, transaction_date timestamp")
    statements, unbooked = account_statements(table)
    assert sorted(tuple(r) for r in statements.collect()) == [
        (9, "EUR", "2026-01", 2, 0, 500, -200, 300), (9, "EUR", "2026-03", 1, 300, 50, 0, 350), (9, "USD", "2026-03", 1, 0, 7, 0, 7),
    ]
    assert sorted(r[0] for r in unbooked.collect()) == [5, 6, 7, 8]


def test_named_marts_are_rebuilt_and_unknown_ones_refused(spark, data_dir, scratch):
    from martline.plans import warehouse
    from martline.sources.tables import ParquetStore

    store = ParquetStore(spark, scratch)
    warehouse.replicate_tables(spark, f"{data_dir}/sf0.001", store, ["SearchQueries"])
    warehouse.clean_tables(store, ["SearchQueries"])
    with pytest.raises(KeyError):
        warehouse.refresh_marts(store, ["dm_search_words", "DM_search_words"])
    with pytest.raises(FileNotFoundError):
        store.read("data_marts", "dm_search_words")
    first = warehouse.refresh_marts(store, ["dm_search_words"] * 2)
    assert first == warehouse.refresh_marts(store, ["dm_search_words"])
    assert first == {"dm_search_words": store.read("data_marts", "dm_search_words").count()}
