"""Exact round trips through CSV, extended JSON, text, JDBC and topics."""

from __future__ import annotations

import glob
import gzip

from martline.plans import payments, sensors, warehouse
from martline.schemas import TRANSACTION_COLUMNS
from martline.sources.files import ZONED_TIME, write_csv
from tests.compare import spark_rows


def test_gzipped_headerless_csv_round_trip(spark, data_dir, scratch):
    txs = payments.read_transactions(spark, f"{data_dir}/odd")
    write_csv(txs.repartition(3), scratch, header=False, timestamp_format=ZONED_TIME, compression="gzip")
    files = glob.glob(scratch.replace("file:", "") + "/*.csv.gz")
    assert len(files) == 3
    with gzip.open(files[0], "rt") as fh:
        first = fh.readline()
    assert "+0000 UTC" in first
    assert spark_rows(payments.read_transactions_csv(spark, scratch)) == spark_rows(txs)


def test_export_csv_has_header_in_every_file(spark, data_dir, scratch):
    txs = payments.read_transactions(spark, f"{data_dir}/odd").repartition(4)
    payments.export_transactions_csv(txs, scratch)
    for f in glob.glob(scratch.replace("file:", "") + "/*.csv"):
        with open(f) as fh:
            assert fh.readline().rstrip("\n") == ",".join(TRANSACTION_COLUMNS)
    back = payments.read_transactions_csv(spark, scratch, header=True)
    assert spark_rows(back) == spark_rows(txs)


def test_fraud_csv_output_has_header(spark, data_dir):
    out = payments.fraud_stats_job(spark, f"{data_dir}/odd")
    assert out.count() > 0
    path = out.inputFiles()[0].replace("file:", "")
    with open(path) as fh:
        assert fh.readline().strip() == "user_id,fraud_transactions_sent,total_fraud_amount_sent"


def test_hot_days_single_file_in_rank_order(spark, data_dir):
    out = sensors.hot_days(spark, f"{data_dir}/sf0.01")
    files = out.inputFiles()
    assert len(files) == 1
    with open(files[0].replace("file:", "")) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "noted_date,temp" and len(lines) == 6
    temps = [float(line.split(",")[1]) for line in lines[1:]]
    assert temps == sorted(temps, reverse=True)


def test_session_documents_round_trip(spark, data_dir):
    source = f"{data_dir}/odd"
    back = warehouse.export_session_documents(spark, source)
    assert spark_rows(back) == spark_rows(warehouse.read_collection(spark, source, "UserSessions"))


def test_jdbc_split_read_gives_each_row_once(spark, data_dir):
    source = f"{data_dir}/odd"
    back = warehouse.jdbc_roundtrip_users(spark, source)
    assert back.rdd.getNumPartitions() == 16
    staged = warehouse.read_collection(spark, source, "Users").transform(warehouse.STAGE_RECIPES["Users"])
    assert spark_rows(back) == spark_rows(staged)


def test_text_ids_are_normalized_to_oid_structs(spark, scratch):
    import datetime as dt

    from martline.schemas import EVENT_LOGS, USER_RECOMMENDATIONS
    from martline.sources.documents import read_documents

    when = dt.datetime(2026, 3, 1, 12)
    events_text = spark.createDataFrame(
        [("e1", when, "x", ("u1", "d")), ("e2", None, None, (None, "d")), ("e3", when, "y", None)],
        "_id string, timestamp timestamp, event_type string, details struct<user:string,description:string>",
    )
    events_text.write.parquet(f"{scratch}/events")
    got = {r["_id"]["oid"]: r["details"] for r in read_documents(spark, f"{scratch}/events", EVENT_LOGS, ids_as_text=True).collect()}
    assert got["e1"]["user"]["oid"] == "u1" and got["e1"]["description"] == "d"
    assert got["e2"]["user"] is None and got["e2"]["description"] == "d"
    assert got["e3"] is None

    recs_text = spark.createDataFrame(
        [("r1", ["p1", None, "p2"], when), ("r2", None, when), ("r3", [], None)],
        "_id string, recommended_products array<string>, last_updated timestamp",
    )
    recs_text.write.parquet(f"{scratch}/recs")
    back = read_documents(spark, f"{scratch}/recs", USER_RECOMMENDATIONS, ids_as_text=True)
    assert back.schema == USER_RECOMMENDATIONS
    got = {r["_id"]["oid"]: r["recommended_products"] for r in back.collect()}
    assert [None if x is None else x["oid"] for x in got["r1"]] == ["p1", None, "p2"]
    assert got["r2"] is None and got["r3"] == []
