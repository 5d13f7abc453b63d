"""The command-line entry point runs the scheduled jobs."""

from __future__ import annotations

import glob

from martline.__main__ import _kafka_options, main
from martline.sources.files import read_text
from martline.sources.versions import read_table
from martline.streaming.messages import read_fraud_stats_stream


def test_cli_temperature_and_fraud_stream(spark, data_dir, scratch):
    out = scratch.replace("file:", "")
    assert main(["temperature", f"{data_dir}/sf0.01", f"{out}/t"]) == 0
    for name in ("hot_days", "cold_days"):
        files = glob.glob(f"{out}/t/{name}/*.csv")
        assert len(files) == 1
        with open(files[0]) as fh:
            assert len(fh.read().splitlines()) == 6
    topic = f"{data_dir}/odd/topic_messages.parquet"
    assert main(["fraud-stream", topic, f"{out}/fs", f"{out}/ck"]) == 0
    assert read_fraud_stats_stream(spark, f"{out}/fs").count() > 0
    assert main(["archive", topic, f"{out}/a", f"{out}/ck2"]) == 0
    assert read_text(spark, f"{out}/a").count() == spark.read.parquet(topic).where("value is not null").count()


def test_kafka_options_keep_source_options():
    given = ["bootstrap.servers=h:1", "kafka.group.id=g", "maxOffsetsPerTrigger=5"]
    assert _kafka_options(given) == {
        "kafka.bootstrap.servers": "h:1", "kafka.group.id": "g", "maxOffsetsPerTrigger": "5"
    }


def test_cli_refreshes_named_tables_from_documents(spark, data_dir, scratch, capsys):
    from martline.plans.warehouse import read_collection
    from martline.sources.documents import write_documents

    write_documents(read_collection(spark, f"{data_dir}/odd", "SupportTickets"), f"{scratch}/in/support_tickets")
    args = ["daily-refresh", f"{scratch}/in", f"{scratch}/warehouse", "--format", "extended-json", "--tables", "SupportTickets"]
    assert main(args) == 0
    assert capsys.readouterr().out.count('"table_name"') == 3
    assert read_table(spark, f"{scratch}/warehouse/data_marts/dm_support_tickets_status").count() > 0
