"""Nested values as compact JSON text.

Timestamps inside JSON are written in UTC with millisecond precision and a
trailing ``Z`` (the session time zone is UTC), e.g. ``2026-01-18T16:07:41.000Z``.
Null struct fields are left out of their object, a null array gives null text
and an empty one ``[]``; non-ASCII characters are written as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def json_text(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.to_json(col, JSON_OPTIONS)


def nested_to_json(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace each array or struct column by its compact JSON text, in place."""
    return df.withColumns({c: json_text(c) for c in cols})


def renamed_struct(fields: Mapping[str, str]) -> Column:
    """A struct of nested values; ``fields`` maps each new name to a dotted path."""
    return F.struct(*[F.col(path).alias(name) for name, path in fields.items()])


def reshape_struct(df: DataFrame, column: str, fields: Mapping[str, str]) -> DataFrame:
    """Rebuild ``column`` as a struct of renamed nested paths.

    ``fields`` maps each new field name to a dotted path; the result is a
    struct even where the source is null, with null fields in that case.
    """
    return df.withColumn(column, renamed_struct(fields))


def encode_messages(df: DataFrame, cols: Iterable[str], alias: str = "value") -> DataFrame:
    """Each row -> one JSON object in ``alias``, keys in the given order."""
    return df.select(json_text(F.struct(*[F.col(c) for c in cols])).alias(alias))
