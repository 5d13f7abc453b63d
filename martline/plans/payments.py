"""Payments jobs: fraud statistics, CSV exchange and the payments topic.

The hourly fraud job reads a folder of gzipped, headerless transaction CSV
with a declared schema and replaces a CSV folder of per-user statistics.
Transactions are also exported as CSV with a header, published as JSON
messages and consumed from the topic by the archive and streaming jobs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.functions.json_text import encode_messages
from martline.operators.fraud import fraud_bursts, fraud_stats, fraud_stats_by_currency
from martline.operators.statements import account_statements
from martline.schemas import FRAUD_STATS, TRANSACTION_COLUMNS, TRANSACTIONS
from martline.session import run_folder, utc_job
from martline.sources.files import (
    PLAIN_TIME,
    ZONED_OR_PLAIN_TIME,
    append_text,
    csv_records,
    read_csv,
    read_text,
    write_csv,
)
from martline.sources.topic import folder_and_pattern, message_values, publish_messages, read_topic
from martline.sources.versions import read_table, replace_table
from martline.streaming.messages import (
    archive_stream,
    drain_batches,
    read_fraud_stats_stream,
    read_message_stream,
    write_fraud_stats_stream,
)

TOPIC = "payments"

# Bytes of a topic folder's files that one micro-batch takes. A run drains the topic
# in as many batches as that needs, and repeats at most one of them after a failure.
BATCH_BYTES = 10 << 30
TOPIC_FILE = "topic_messages.parquet"

def read_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transactions table with its declared schema."""
    return spark.read.schema(TRANSACTIONS).parquet(f"{source_dir.rstrip('/')}/transactions.parquet")


def read_transactions_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Transactions CSV (a file or a folder, gzipped or not).

    Times may carry a zone (``yyyy-MM-dd HH:mm:ss +0000 UTC``) or not (read
    as UTC). A field that does not parse becomes null and its row is kept.
    """
    return read_csv(spark, path, TRANSACTIONS, ZONED_OR_PLAIN_TIME, header=header)


def write_fraud_stats_csv(stats: DataFrame, path: str) -> None:
    """Replace ``path`` with the statistics as CSV, header line first."""
    write_csv(stats, path, header=True)


def read_fraud_stats_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, FRAUD_STATS, header=True)


@utc_job
def run_fraud_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The fraud job end to end: headerless gzipped CSV in, statistics CSV out."""
    write_fraud_stats_csv(fraud_stats(read_transactions_csv(spark, input_path)), output_path)


@utc_job
def fraud_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud statistics of the transactions table, written as CSV and read back."""
    out = run_folder(spark, "fraud-stats")
    write_fraud_stats_csv(fraud_stats(read_transactions(spark, source_dir)), out)
    return read_fraud_stats_csv(spark, out)


def export_transactions_csv(df: DataFrame, path: str) -> None:
    """Write transactions in the export format: header line, UTC times
    ``yyyy-MM-dd HH:mm:ss`` without zone, booleans ``true``/``false``,
    nulls as empty fields."""
    write_csv(df.select(*TRANSACTION_COLUMNS), path, header=True, timestamp_format=PLAIN_TIME)


@utc_job
def fraud_stats_by_currency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sender and currency: count and signed total of fraudulent transactions."""
    return fraud_stats_by_currency(read_transactions(spark, source_dir))


@utc_job
def export_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the transactions table as CSV; return its records as ``line``."""
    out = run_folder(spark, "transactions-csv")
    export_transactions_csv(read_transactions(spark, source_dir), out)
    return csv_records(spark, out, TRANSACTION_COLUMNS)


def encode_transactions(df: DataFrame) -> DataFrame:
    """Each transaction -> one compact JSON ``value`` (keys in table order)."""
    return encode_messages(df, TRANSACTION_COLUMNS)


def publish_transactions(df: DataFrame, topic_location: str, **options: str) -> None:
    """Publish every row, repeats included, as one keyless JSON message."""
    publish_messages(encode_transactions(df), TOPIC, topic_location, **options)


@utc_job
def publish_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the transactions table to a new topic; return the topic's values."""
    topic = run_folder(spark, "topic")
    publish_transactions(read_transactions(spark, source_dir), topic)
    return message_values(read_topic(spark, TOPIC, topic))


def _topic_messages(spark: SparkSession, source_dir: str) -> tuple[str, str | None]:
    return folder_and_pattern(spark, f"{source_dir.rstrip('/')}/{TOPIC_FILE}")


@utc_job
def topic_values_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-null value of the payments topic, read once as a batch."""
    folder, pattern = _topic_messages(spark, source_dir)
    return message_values(read_topic(spark, TOPIC, folder, file_pattern=pattern))


def _topic_stream(spark: SparkSession, source_dir: str, batch_bytes: int) -> DataFrame:
    folder, pattern = _topic_messages(spark, source_dir)
    return read_message_stream(
        spark, TOPIC, folder, file_pattern=pattern, max_bytes_per_trigger=batch_bytes
    )


def _read_or_empty(spark: SparkSession, read, schema: T.StructType) -> DataFrame:
    """What a stream wrote, or no rows when it found nothing to process."""
    try:
        return read()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


TEXT_LINES = T.StructType([T.StructField("value", T.StringType())])


def _is_text(message: Column, field: str) -> Column:
    """Whether a JSON object holds text in ``field``; null if the message can't tell."""
    return F.schema_of_variant(F.try_variant_get(message, f"$.{field}", "variant")) == "STRING"


def _parsed_messages(messages: DataFrame) -> DataFrame:
    """``(value, timestamp, partition, offset, t)``: each message as a transaction.

    ``t`` is null without a readable id. A field of another type than the table's
    is null; numbers are not taken for texts or times.
    """
    values = messages.where("value IS NOT NULL").select(
        F.col("value").cast("string").alias("value"), "timestamp", "partition", "offset"
    )
    parsed = values.withColumn("t", F.from_json("value", TRANSACTIONS, {"mode": "PERMISSIVE"}))
    # The reader turns any value into text, and numbers into times.
    typed = F.col("t")
    for field in ("currency", "transaction_date"):
        kept = F.when(F.coalesce(_is_text(F.try_parse_json("value"), field), F.lit(True)), F.col(f"t.{field}"))
        typed = typed.withField(field, kept)
    return parsed.withColumn("t", F.when(F.col("t.transaction_id").isNotNull(), typed))


def loaded_transactions(transactions: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per transaction id from the table and the topic, and unreadable messages.

    The table's row wins over messages; of those the latest wins, by time,
    partition and offset. Messages without a readable id are returned apart, as
    ``(partition, offset, value)``; null values are skipped.
    """
    parsed = _parsed_messages(messages)
    unreadable = parsed.where("t.transaction_id IS NULL").select("partition", "offset", "value")
    source = ("from_table", "timestamp", "partition", "offset")
    stored = transactions.select(
        F.struct(*TRANSACTION_COLUMNS).alias("t"), F.lit(True).alias("from_table"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
    )
    sent = parsed.where("t.transaction_id IS NOT NULL").select("t", F.lit(False).alias("from_table"), *source[1:])
    winner = F.max(F.struct(*source, "t")).alias("last")
    rows = stored.unionByName(sent).groupBy(F.col("t.transaction_id").alias("id")).agg(winner)
    return rows.select("last.t.*"), unreadable


@utc_job
def load_transactions_table(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the transactions table from exported rows and the topic together.

    Replaces the tables ``transactions`` and ``unreadable_messages`` below
    ``root`` (a new folder by default) and returns the first.
    """
    root = root or run_folder(spark, "payments")
    folder, pattern = _topic_messages(spark, source_dir)
    messages = read_topic(spark, TOPIC, folder, file_pattern=pattern)
    loaded, unreadable = loaded_transactions(read_transactions(spark, source_dir), messages)
    replace_table(unreadable, f"{root}/unreadable_messages")
    replace_table(loaded, f"{root}/transactions")
    return read_table(spark, f"{root}/transactions")


@utc_job
def archive_messages(
    spark: SparkSession, source_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Drain the payments topic into a text archive; return its lines."""
    run = run_folder(spark, "archive")
    archive_stream(_topic_stream(spark, source_dir, batch_bytes), f"{run}/archive", f"{run}/checkpoint")
    return _read_or_empty(spark, lambda: read_text(spark, f"{run}/archive"), TEXT_LINES)


@utc_job
def drain_message_batches(
    spark: SparkSession, source_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Hand each micro-batch of topic values to a text-appending writer."""
    run = run_folder(spark, "drain")
    target = f"{run}/out"

    def append(batch: DataFrame, _batch_id: int) -> None:
        append_text(batch, target)

    drain_batches(message_values(_topic_stream(spark, source_dir, batch_bytes)), append, f"{run}/checkpoint")
    return _read_or_empty(spark, lambda: read_text(spark, target), TEXT_LINES)


@utc_job
def publish_archive_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish all transactions to a new topic, archive it twice, return lines.

    The second consumer run finds nothing new and adds no line.
    """
    run = run_folder(spark, "roundtrip")
    topic, archive, checkpoint = f"{run}/topic", f"{run}/archive", f"{run}/checkpoint"
    publish_transactions(read_transactions(spark, source_dir), topic)
    for _ in range(2):
        archive_stream(read_message_stream(spark, TOPIC, topic), archive, checkpoint)
    return _read_or_empty(spark, lambda: read_text(spark, archive), TEXT_LINES)


@utc_job
def stream_fraud_stats(
    spark: SparkSession, source_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Fraud statistics over the payments topic, computed as a stream."""
    run = run_folder(spark, "stream-fraud")
    write_fraud_stats_stream(_topic_stream(spark, source_dir, batch_bytes), f"{run}/stats", f"{run}/checkpoint")
    return _read_or_empty(spark, lambda: read_fraud_stats_stream(spark, f"{run}/stats"), FRAUD_STATS)


def store_sent_transactions(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append the transactions of all available messages, with their place in the topic.

    A batch that is run again appends the same rows, which ``read_sent_transactions``
    takes as one.
    """
    def append(batch: DataFrame, _batch_id: int) -> None:
        sent = _parsed_messages(batch).where("t.transaction_id IS NOT NULL")
        sent.select("timestamp", "partition", "offset", "t").write.mode("append").parquet(path)

    drain_batches(stream, append, checkpoint)


def read_sent_transactions(spark: SparkSession, path: str) -> DataFrame:
    """One row per transaction id: that of its latest message."""
    latest = F.max(F.struct("timestamp", "partition", "offset", "t")).alias("last")
    return spark.read.parquet(path).groupBy(F.col("t.transaction_id").alias("id")).agg(latest).select("last.t.*")


@utc_job
def stream_fraud_bursts(
    spark: SparkSession, source_dir: str, gap: timedelta = timedelta(hours=24), min_count: int = 2,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Users' fraudulent transactions in close succession, from the payments topic as a stream."""
    run = run_folder(spark, "fraud-bursts")
    store_sent_transactions(_topic_stream(spark, source_dir, batch_bytes), f"{run}/sent", f"{run}/checkpoint")
    sent = _read_or_empty(spark, lambda: read_sent_transactions(spark, f"{run}/sent"), TRANSACTIONS)
    return fraud_bursts(sent, gap, min_count)


@utc_job
def account_statements_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Monthly statements of each user's account in each currency.

    Replaces the tables ``account_statements`` and ``unbooked_transactions`` below
    ``root`` (a new folder by default), beside the loaded transactions, and
    returns the first.
    """
    root = root or run_folder(spark, "payments")
    statements, unbooked = account_statements(load_transactions_table(spark, source_dir, root))
    replace_table(unbooked, f"{root}/unbooked_transactions")
    replace_table(statements, f"{root}/account_statements")
    return read_table(spark, f"{root}/account_statements")
