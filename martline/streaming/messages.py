"""Stream consumers: archive, batch hand-off and streaming fraud statistics.

Every consumer reads the topic from its earliest offset, processes whatever
is available and stops (``availableNow``), so it can run as a scheduled job.
Progress is kept in a checkpoint folder: a rerun continues after the last
committed batch instead of starting over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.operators.fraud import filter_flagged, sender_totals
from martline.schemas import FRAUD_STATS, TOPIC_MESSAGES, TRANSACTIONS
from martline.sources.files import TEXT_END
from martline.sources.topic import message_values

BatchWriter = Callable[[DataFrame, int], None]


def read_message_stream(
    spark: SparkSession,
    topic: str,
    location: str | None = None,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset.

    ``kafka.*`` options read from a broker; otherwise the topic folder
    ``location`` is read as a file stream with the Kafka source's columns
    (``file_pattern`` restricts which files of the folder belong to it). A
    micro-batch takes at most so many files or so many bytes, not both.
    """
    if any(k.startswith("kafka.") for k in options):
        return (
            spark.readStream.format("kafka").option("subscribe", topic)
            .option("startingOffsets", "earliest").options(**options).load()
        )
    reader = spark.readStream.schema(TOPIC_MESSAGES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location).where(F.col("topic").isNull() | (F.col("topic") == topic))


def drain_batches(stream: DataFrame, fn: BatchWriter, checkpoint: str) -> None:
    """Pass every available micro-batch to ``fn(batch_df, batch_id)``, then stop.

    Delivery is at least once: a batch interrupted before its commit is
    handed to ``fn`` again on restart, so ``fn`` should tolerate repeats (or
    use ``batch_id`` to make its write idempotent).
    """
    query = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def archive_stream(stream: DataFrame, path: str, checkpoint: str) -> None:
    """The consumer job: one text record per non-null message value, appended.

    Records end as ``read_text`` expects, so line breaks inside values survive.

    The file sink records each committed batch in its metadata log, so files
    of a batch that failed midway are never read as part of the archive and a
    restart adds only messages not yet archived.
    """
    query = (
        message_values(stream)
        .writeStream.format("text").option("lineSep", TEXT_END)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()


_CORRUPT = "_corrupt_record"
_TRANSACTION_JSON = T.StructType(TRANSACTIONS.fields + [T.StructField(_CORRUPT, T.StringType())])
_JSON_READ = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}


def decode_transactions(values: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """JSON message values -> transaction rows; undecodable values skipped.

    Null, empty and unparseable (e.g. cut-off) values give no row; a missing
    field, or one whose value has the wrong type, is null. Columns named in
    ``keep`` are carried along. Each value is
    parsed once: the parse sits inside a generator, so later filters on its
    fields are not pushed below it (which would parse every value again).
    """
    decoded = values.where(F.length("value") > 0).select(
        F.inline(F.array(F.struct(
            F.from_json(F.col("value"), _TRANSACTION_JSON, _JSON_READ).alias("t"), *keep
        )))
    )
    fields = [F.col(f"t.{f.name}") for f in TRANSACTIONS.fields]
    # Text that is not a JSON object reads as corrupt with no field set; a
    # field of the wrong type only nulls that field.
    readable = F.col(f"t.{_CORRUPT}").isNull() | F.greatest(*[c.isNotNull() for c in fields])
    return decoded.where(F.col("t").isNotNull() & readable).select(
        *[c.alias(f.name) for c, f in zip(fields, TRANSACTIONS.fields)], *keep
    )


def fraud_stats_stream(stream: DataFrame) -> DataFrame:
    """Streaming fraud statistics over a topic stream of transaction JSON.

    A transaction id delivered in several messages counts once. Redeliveries
    repeat the same value, so only fraudulent transactions need to be
    remembered: the flag is applied before de-duplication, which keeps the
    state (and the shuffle in front of it) to the fraudulent share. Every such
    id stays in the (disk-backed) state store, partitioned by id, so a message
    counts however late it comes.
    """
    values = message_values(stream)
    frauds = filter_flagged(decode_transactions(values, ("value",)), "is_fraud").select(
        "transaction_id", "user_id", "amount",
        # A message without an id is recognised as a redelivery by its exact text.
        F.when(F.col("transaction_id").isNull(), F.col("value")).alias("_same_text"),
    )
    return sender_totals(frauds.dropDuplicates(["transaction_id", "_same_text"]))


def write_fraud_stats_stream(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run the streaming fraud statistics until drained; append the changes at ``path``.

    Each batch appends the new totals of the users it changed, which
    ``read_fraud_stats_stream`` merges. A batch that is run again after a failure
    appends the same rows, and the state restored from the checkpoint keeps a
    restart from counting any transaction twice.
    """
    def append(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("append").parquet(path)

    query = (
        fraud_stats_stream(stream).writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_fraud_stats_stream(spark: SparkSession, path: str) -> DataFrame:
    """Each user's newest totals among the changes at ``path``.

    Counts only grow, so the newest row of a user has the largest.
    """
    totals = F.max(F.struct("fraud_transactions_sent", "total_fraud_amount_sent")).alias("newest")
    return spark.read.schema(FRAUD_STATS).parquet(path).groupBy("user_id").agg(totals).select("user_id", "newest.*")
