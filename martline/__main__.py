"""Command-line entry point for scheduled runs.

    spark-submit --py-files martline.zip martline/__main__.py daily-refresh SOURCE WAREHOUSE
    python -m martline refresh-marts WAREHOUSE --marts dm_user_activity dm_product_stats
    python -m martline fraud-job INPUT_CSV OUTPUT_CSV
    python -m martline archive TOPIC_FOLDER ARCHIVE CHECKPOINT
    python -m martline fraud-stream TOPIC_FOLDER OUTPUT CHECKPOINT
    python -m martline temperature SOURCE OUTPUT_FOLDER

``--kafka KEY=VALUE`` options (repeatable) make the topic commands read from a
broker instead of a topic folder; the folder argument is then ignored.
"""

from __future__ import annotations

import argparse
import json
import sys

from martline.session import build_session


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _kafka_options(pairs: list[str]) -> dict[str, str]:
    """Client settings, whose names have a dot, get Spark's prefix; source options
    such as ``maxOffsetsPerTrigger`` stay as they are."""
    return {
        f"kafka.{key}" if "." in key and not key.startswith("kafka.") else key: value
        for key, value in _options(pairs).items()
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martline", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("daily-refresh", help="stage, clean and rebuild both marts")
    p.add_argument("source", help="folder with the nine collection exports")
    p.add_argument("warehouse", help="root folder of the stage / cleaned / data_marts tables, or a jdbc: URL")
    p.add_argument("--tables", nargs="+", default=None, help="refresh only these collections and their marts")
    p.add_argument("--format", default="parquet", help="parquet, extended-json or a Spark source name")
    p.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="option of the source")
    p.add_argument("--jdbc-option", action="append", default=[], metavar="KEY=VALUE", help="option of the database")

    p = sub.add_parser("refresh-marts", help="rebuild marts from the cleaned tables of a warehouse")
    p.add_argument("warehouse", help="root folder of the tables")
    p.add_argument("--marts", nargs="+", default=None, help="rebuild only these marts")

    p = sub.add_parser("fraud-job", help="per-user fraud statistics from transaction CSV")
    p.add_argument("input")
    p.add_argument("output")

    for name, text in (("archive", "append topic values to a text archive"),
                       ("fraud-stream", "streaming fraud statistics from the topic")):
        p = sub.add_parser(name, help=text)
        p.add_argument("topic_folder", help="topic folder, or a single Parquet file of messages")
        p.add_argument("output")
        p.add_argument("checkpoint")
        p.add_argument("--topic", default="payments")
        p.add_argument("--kafka", action="append", default=[], metavar="KEY=VALUE")
        p.add_argument("--files-per-batch", type=int, default=None, help="files of a topic folder in one batch")

    p = sub.add_parser("temperature", help="hottest and coldest days as CSV files")
    p.add_argument("source")
    p.add_argument("output")

    p = sub.add_parser("old-versions", help="list the folders of a table's versions that newer ones replace")
    p.add_argument("table", help="folder of a warehouse table")
    p.add_argument("--keep", type=int, default=2, help="newest complete versions to leave out")

    args = parser.parse_args(argv)
    spark = build_session(f"martline-{args.command}")

    if args.command == "daily-refresh":
        from martline.plans.warehouse import DocumentSource, daily_refresh
        from martline.sources.tables import JdbcStore, ParquetStore

        store = ParquetStore(spark, args.warehouse)
        if args.warehouse.startswith("jdbc:"):
            store = JdbcStore(spark, args.warehouse, _options(args.jdbc_option), lists_as_json=True)
        source = DocumentSource(args.source, args.format, _options(args.option))
        rows = daily_refresh(spark, source, store, args.tables)
        print(json.dumps([{"layer": a, "table_name": b, "row_count": c} for a, b, c in rows]))
    elif args.command == "refresh-marts":
        from martline.plans.warehouse import refresh_marts
        from martline.session import utc_job
        from martline.sources.tables import ParquetStore

        print(json.dumps(utc_job(lambda spark: refresh_marts(ParquetStore(spark, args.warehouse), args.marts))(spark)))
    elif args.command == "fraud-job":
        from martline.plans.payments import run_fraud_job

        run_fraud_job(spark, args.input, args.output)
    elif args.command in ("archive", "fraud-stream"):
        from martline.sources.topic import folder_and_pattern
        from martline.streaming.messages import archive_stream, read_message_stream, write_fraud_stats_stream

        kafka = _kafka_options(args.kafka)
        folder, pattern = (None, None) if kafka else folder_and_pattern(spark, args.topic_folder)
        stream = read_message_stream(spark, args.topic, folder, file_pattern=pattern, max_files_per_trigger=args.files_per_batch, **kafka)
        if args.command == "archive":
            archive_stream(stream, args.output, args.checkpoint)
        else:
            write_fraud_stats_stream(stream, args.output, args.checkpoint)
    elif args.command == "temperature":
        from martline.operators.temperature import coldest_days, daily_mean, hottest_days
        from martline.plans.sensors import read_readings, write_day_report

        spark.conf.set("spark.sql.session.timeZone", "UTC")
        daily = daily_mean(read_readings(spark, args.source))
        write_day_report(hottest_days(daily), f"{args.output}/hot_days")
        write_day_report(coldest_days(daily), f"{args.output}/cold_days")
    elif args.command == "old-versions":
        from martline.sources.versions import superseded_versions

        print("\n".join(superseded_versions(spark, args.table, args.keep)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
