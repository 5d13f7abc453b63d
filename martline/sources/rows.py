"""Typed tables from literal rows (small fixed inputs such as test messages)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Iterable[Sequence[object]], schema: T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with the declared ``schema`` (no inference)."""
    return spark.createDataFrame(list(rows), schema)
