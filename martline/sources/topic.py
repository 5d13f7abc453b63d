"""Message topics: batch publish and batch read.

With ``kafka.*`` options these use Spark's Kafka source and sink. Without
them a topic is a folder of Parquet files holding the Kafka source's columns
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), which the readers here and in ``martline.streaming``
consume the same way.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.schemas import TOPIC_MESSAGES


def _is_kafka(options: Mapping[str, str]) -> bool:
    return any(k.startswith("kafka.") for k in options)


def folder_and_pattern(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Where a file-based topic lives: ``(folder, file name pattern)``.

    A topic stored as one Parquet file is read from its folder restricted to
    that file name (a file stream needs a folder); a topic folder is read
    whole. Only the path's metadata is looked up.
    """
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        is_folder = fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
    except Exception:
        # Without a local JVM gateway only local paths can be inspected.
        local = path[len("file:"):] if path.startswith("file:") else path
        is_folder = os.path.isdir(local)
    if is_folder:
        return path, None
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder, name


def _next_offset(spark: SparkSession, location: str) -> int:
    """One more than the largest offset in a topic folder; 0 if there is none yet."""
    try:
        last = spark.read.schema(TOPIC_MESSAGES).parquet(location).agg(F.max("offset")).first()[0]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        last = None
    return 0 if last is None else last + 1


def publish_messages(df: DataFrame, topic: str, location: str | None = None, **options: str) -> None:
    """Publish the ``value`` column as keyless messages of ``topic``.

    ``options`` starting with ``kafka.`` (servers, security protocol, SASL
    settings) send to a broker; otherwise messages are appended to the topic
    folder ``location``, with offsets behind those it holds. A folder takes one
    publisher at a time.
    """
    value = F.col("value").cast("binary").alias("value")
    if _is_kafka(options):
        (
            df.select(F.lit(None).cast("binary").alias("key"), value)
            .write.format("kafka").option("topic", topic).options(**options).save()
        )
        return
    if not location:
        raise ValueError("a topic folder location is needed without kafka.* options")
    (
        df.select(
            F.lit(None).cast("binary").alias("key"),
            value,
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            (F.monotonically_increasing_id() + _next_offset(df.sparkSession, location)).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        .write.mode("append").parquet(location)
    )


def read_topic(
    spark: SparkSession,
    topic: str,
    location: str | None = None,
    file_pattern: str | None = None,
    **options: str,
) -> DataFrame:
    """All messages of ``topic`` from the earliest offset, as a batch."""
    if _is_kafka(options):
        return (
            spark.read.format("kafka").option("subscribe", topic)
            .option("startingOffsets", "earliest").option("endingOffsets", "latest")
            .options(**options).load()
        )
    reader = spark.read.schema(TOPIC_MESSAGES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(location).where(F.col("topic").isNull() | (F.col("topic") == topic))


def message_values(messages: DataFrame) -> DataFrame:
    """Message values as UTF-8 text; null values dropped, nothing parsed.

    Works on batch and streaming DataFrames alike. Empty and cut-off values
    are kept as they are; every other column is dropped.
    """
    return (
        messages.select(F.col("value").cast("string").alias("value"))
        .where(F.col("value").isNotNull())
    )
