"""Object ids: the document store exports them as ``struct<oid:string>``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def oid_text(column: str | Column) -> Column:
    """The hex text inside an id struct; a null struct gives null."""
    col = F.col(column) if isinstance(column, str) else column
    return col.getField("oid")


def oid_texts(column: str | Column) -> Column:
    """The hex texts inside an array of id structs; order, length and nulls kept."""
    return F.transform(F.col(column) if isinstance(column, str) else column, oid_text)


def unwrap_ids(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace each id struct column by its hex text, keeping column order."""
    return df.withColumns({c: oid_text(c) for c in cols})


def unwrap_id_array(df: DataFrame, column: str) -> DataFrame:
    """Array of id structs -> array of hex texts; order, length and nulls kept."""
    return df.withColumn(column, oid_texts(column))


def wrap_id(column: str | Column) -> Column:
    """Hex text -> id struct (the inverse of ``oid_text``); null stays null."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.isNotNull(), F.struct(col.alias("oid")))
