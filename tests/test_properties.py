"""Operators against brute-force Python versions on random small inputs."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martline.functions.phone import normalize_phone
from martline.operators.fraud import fraud_stats
from martline.operators.staging import stage_user_sessions
from martline.schemas import TRANSACTIONS, USER_SESSIONS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
texts = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=8)


def phone_split(phone):
    digits = "".join(c for c in (phone or "") if "0" <= c <= "9")
    if 11 <= len(digits) <= 14:
        return digits[-10:], digits[:-10]
    return "", ""


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 +-().x٤n/a", max_size=20)), max_size=30))
def test_phone_split_matches_python(spark, phones):
    df = spark.createDataFrame([(str(i), p) for i, p in enumerate(phones)], "_id string, phone string")
    got = {r[0]: (r[1], r[2]) for r in normalize_phone(df).collect()}
    assert got == {str(i): phone_split(p) for i, p in enumerate(phones)}


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), texts), max_size=4)), min_size=1, max_size=10))
def test_staged_lists_parse_back_exactly(spark, lists):
    rows = [({"oid": f"s{i}"}, None, None, None, pages, None, None) for i, pages in enumerate(lists)]
    staged = {r["_id"]: r["pages_visited"] for r in stage_user_sessions(spark.createDataFrame(rows, USER_SESSIONS)).collect()}
    for i, pages in enumerate(lists):
        text = staged[f"s{i}"]
        assert (text is None) == (pages is None)
        if text is not None:
            assert json.loads(text) == pages and ", " not in text.replace('", "', "")


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), st.integers(-10**6, 10**6)),
                          st.sampled_from([True, False, None])), max_size=30))
def test_fraud_stats_match_python(spark, txs):
    rows = [(i, u, a, "RUB", None, f) for i, (u, a, f) in enumerate(txs)]
    got = {r[0]: (r[1], r[2]) for r in fraud_stats(spark.createDataFrame(rows, TRANSACTIONS)).collect()}
    want = {}
    for u, a, f in txs:
        if f:
            n, s = want.get(u, (0, None))
            want[u] = (n + 1, s if a is None else (a if s is None else s + a))
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet='ab ,"\\\'x;|é€\n\r', max_size=6)), min_size=1, max_size=12))
def test_csv_round_trip_keeps_texts(spark, currencies):
    import datetime as dt

    from martline.plans.payments import read_transactions_csv
    from martline.session import run_folder
    from martline.sources.files import ZONED_TIME, write_csv

    rows = [(i, i, -i, c, dt.datetime(2025, 1, 1, 0, 0, i % 60), i % 2 == 0) for i, c in enumerate(currencies)]
    df = spark.createDataFrame(rows, TRANSACTIONS)
    path = run_folder(spark, "csv-prop")
    write_csv(df, path, header=False, timestamp_format=ZONED_TIME, compression="gzip")
    back = {r[0]: r[3] for r in read_transactions_csv(spark, path).collect()}
    # Commas, quotes, padding, line breaks, non-ASCII and empty texts survive.
    assert back == dict(enumerate(currencies))
