"""Topic consumers across stops and restarts, on messages built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martline.operators.fraud import fraud_stats
from martline.schemas import TOPIC_MESSAGES
from martline.streaming.messages import (
    archive_stream,
    decode_transactions,
    drain_batches,
    read_fraud_stats_stream,
    read_message_stream,
    write_fraud_stats_stream,
)
from martline.sources.files import append_text, read_text
from martline.sources.topic import message_values, publish_messages, read_topic

TOPIC = "payments"


def _deliver(spark, location, values, first_offset, day=1):
    rows = [
        (None, None if v is None else v.encode(), TOPIC, 0, first_offset + i, dt.datetime(2026, 1, day), 0)
        for i, v in enumerate(values)
    ]
    spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(location)


def test_archive_reruns_add_only_new_messages(spark, scratch):
    topic, archive, ck = f"{scratch}/topic", f"{scratch}/archive", f"{scratch}/ck"
    _deliver(spark, topic, ["a", ""], 0)
    counts = []
    for extra in ([], [], ["b"]):
        if extra:
            _deliver(spark, topic, extra, 10)
        archive_stream(read_message_stream(spark, TOPIC, topic), archive, ck)
        counts.append(read_text(spark, archive).count())
    assert counts == [2, 2, 3]
    assert sorted(r[0] for r in read_text(spark, archive).collect()) == ["", "a", "b"]


def test_null_values_add_nothing(spark, scratch):
    topic = f"{scratch}/topic"
    _deliver(spark, topic, [None, "x", None], 0)
    archive_stream(read_message_stream(spark, TOPIC, topic), f"{scratch}/a", f"{scratch}/ck")
    assert [r[0] for r in read_text(spark, f"{scratch}/a").collect()] == ["x"]


def test_drain_batches_hands_over_all_values(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    _deliver(spark, topic, ["1", "2", None], 0)
    seen = []

    def writer(batch, batch_id):
        seen.append(batch_id)
        append_text(message_values(batch), out)

    drain_batches(read_message_stream(spark, TOPIC, topic), writer, f"{scratch}/ck")
    drain_batches(read_message_stream(spark, TOPIC, topic), writer, f"{scratch}/ck")
    assert sorted(r[0] for r in read_text(spark, out).collect()) == ["1", "2"]
    assert len(seen) == 1


def _tx(tid, user, amount, fraud):
    parts = [f'"transaction_id":{tid}' if tid is not None else None, f'"user_id":{user}',
             f'"amount":{amount}' if amount is not None else None, '"currency":"USD"',
             f'"is_fraud":{str(fraud).lower()}']
    return "{" + ",".join(p for p in parts if p) + "}"


def test_stream_fraud_stats_restart_counts_each_transaction_once(spark, scratch):
    topic, out, ck = f"{scratch}/topic", f"{scratch}/stats", f"{scratch}/ck"
    first = [_tx(1, 7, 100, True), _tx(2, 7, -30, True), _tx(3, 8, 5, False), "", '{"transaction_id":4,"us']
    _deliver(spark, topic, first, 0)
    write_fraud_stats_stream(read_message_stream(spark, TOPIC, topic), out, ck)
    # Redelivery of id 1, a new fraud row and a fraud row without an amount.
    _deliver(spark, topic, [_tx(1, 7, 100, True), _tx(5, 8, 9, True), _tx(6, 9, None, True)], 10)
    write_fraud_stats_stream(read_message_stream(spark, TOPIC, topic), out, ck)
    got = {r[0]: (r[1], r[2]) for r in read_fraud_stats_stream(spark, out).collect()}
    assert got == {7: (2, 70), 8: (1, 9), 9: (1, None)}

    batch = fraud_stats(
        decode_transactions(message_values(read_topic(spark, TOPIC, topic))).dropDuplicates(["transaction_id"])
    )
    assert {r[0]: (r[1], r[2]) for r in batch.collect()} == got


def test_publish_then_read_back(spark, scratch):
    df = spark.createDataFrame([("a",), ("a",), ("ü",)], "value string")
    publish_messages(df, TOPIC, f"{scratch}/t")
    got = sorted(r[0] for r in message_values(read_topic(spark, TOPIC, f"{scratch}/t")).collect())
    assert got == ["a", "a", "ü"]
    assert read_topic(spark, TOPIC, f"{scratch}/t").where(F.col("key").isNotNull()).count() == 0


def test_second_publish_continues_the_offsets(spark, scratch):
    df = spark.createDataFrame([(str(i),) for i in range(9)], "value string").repartition(3)
    for _ in range(2):
        publish_messages(df, TOPIC, f"{scratch}/t")
    topic = read_topic(spark, TOPIC, f"{scratch}/t")
    assert topic.count() == topic.select("partition", "offset").distinct().count() == 18


def test_consumers_on_an_empty_topic(spark, scratch):
    from martline.plans import payments

    spark.createDataFrame([], TOPIC_MESSAGES).write.parquet(f"{scratch}/t/topic_messages.parquet")
    assert payments.archive_messages(spark, f"{scratch}/t").count() == 0
    assert payments.stream_fraud_stats(spark, f"{scratch}/t").count() == 0
    assert payments.drain_message_batches(spark, f"{scratch}/t").count() == 0


def test_topic_stored_as_a_folder(spark, scratch):
    from martline.plans import payments

    _deliver(spark, f"{scratch}/t/topic_messages.parquet", [_tx(1, 7, 5, True), None, "x"], 0)
    assert sorted(r[0] for r in payments.archive_messages(spark, f"{scratch}/t").collect()) == sorted(
        [_tx(1, 7, 5, True), "x"]
    )
    assert payments.topic_values_batch(spark, f"{scratch}/t").count() == 2
    assert [tuple(r) for r in payments.stream_fraud_stats(spark, f"{scratch}/t").collect()] == [(7, 1, 5)]


def test_late_frauds_count_after_a_restart(spark, scratch):
    topic, out, ck = f"{scratch}/topic", f"{scratch}/stats", f"{scratch}/ck"
    _deliver(spark, topic, [_tx(1, 7, 100, True)], 0, day=10)
    write_fraud_stats_stream(read_message_stream(spark, TOPIC, topic), out, ck)
    # New transactions, one of them with a much older broker time.
    _deliver(spark, topic, [_tx(2, 7, -30, True)], 10, day=2)
    _deliver(spark, topic, [_tx(3, 8, 4, True)], 20, day=11)
    write_fraud_stats_stream(read_message_stream(spark, TOPIC, topic), out, ck)
    assert {r[0]: (r[1], r[2]) for r in read_fraud_stats_stream(spark, out).collect()} == {7: (2, 70), 8: (1, 4)}


def test_batches_write_only_the_users_they_change(spark, scratch):
    topic, out, ck = f"{scratch}/topic", f"{scratch}/stats", f"{scratch}/ck"
    _deliver(spark, topic, [_tx(i, i, 1, True) for i in range(20)], 0)
    write_fraud_stats_stream(read_message_stream(spark, TOPIC, topic), out, ck)
    _deliver(spark, topic, [_tx(50, 7, 5, True), _tx(7, 7, 1, True)], 30)
    write_fraud_stats_stream(read_message_stream(spark, TOPIC, topic, max_bytes_per_trigger=1), out, ck)
    assert spark.read.parquet(out).count() == 21
    # A batch may be written again after a failure.
    spark.read.parquet(out).where("user_id = 7").write.mode("append").parquet(out)
    got = {r[0]: (r[1], r[2]) for r in read_fraud_stats_stream(spark, out).collect()}
    assert got == {i: (1, 1) for i in range(20)} | {7: (2, 6)}


def test_bursts_of_fraud_across_restarts(spark, scratch):
    from martline.operators.fraud import fraud_bursts
    from martline.plans.payments import read_sent_transactions, store_sent_transactions

    def sent(number, time, fraud="true"):
        return f'{{"transaction_id":{number},"user_id":1,"amount":1,"transaction_date":"2026-03-{time}:00Z","is_fraud":{fraud}}}'

    topic, out, ck = f"{scratch}/topic", f"{scratch}/sent", f"{scratch}/ck"
    days = [sent(1, "01T08:00"), sent(4, "04T06:00"), sent(3, "03T06:00"), "cut off", sent(2, "02T07:00"), sent(5, "02T09:00", "false")]
    for first, values in ((0, days[:3]), (10, days[3:]), (20, days[:2])):
        _deliver(spark, topic, values, first)
        store_sent_transactions(read_message_stream(spark, TOPIC, topic), out, ck)
    rows = fraud_bursts(read_sent_transactions(spark, out)).collect()
    assert [tuple(r) for r in rows] == [(1, dt.datetime(2026, 3, 1, 8), dt.datetime(2026, 3, 3, 6), 3)]


def test_values_with_line_breaks_stay_whole(spark, scratch):
    from martline.plans import payments

    values = ["a\nb", "c\rd\r\n", "\n", "", "plain"]
    _deliver(spark, f"{scratch}/t/topic_messages.parquet", [*values, None], 0)
    for job in (payments.archive_messages, payments.drain_message_batches):
        assert sorted(r[0] for r in job(spark, f"{scratch}/t").collect()) == sorted(values)


def test_many_files_are_drained_in_several_batches(spark, scratch):
    topic = f"{scratch}/topic"
    for i in range(12):
        _deliver(spark, topic, [str(i)], i)
    seen = []
    stream = read_message_stream(spark, TOPIC, topic, max_files_per_trigger=5)
    drain_batches(stream, lambda batch, _: seen.append(batch.count()), f"{scratch}/ck")
    assert seen == [5, 5, 2]


def test_decode_skips_undecodable_values(spark):
    # Values made up for the test: cut-off, non-object and empty JSON texts.
    values = spark.createDataFrame(
        [(_tx(1, 2, 3, True),), ('{"transaction_id":4,"us',), ("[1,2]",), ('"text"',), ("",), ("{}",),
         ('{"transaction_id":5,"amount":"x","is_fraud":true}',)],
        "value string",
    )
    got = sorted((tuple(r) for r in decode_transactions(values).collect()), key=str)
    assert (1, 7, 3, "USD", None, True) not in got
    assert (1, 2, 3, "USD", None, True) in got
    assert (None, None, None, None, None, None) in got
    assert (5, None, None, None, None, True) in got
    assert len(got) == 3
