"""Layered warehouse tables (``stage``, ``cleaned``, ``data_marts``).

A store names tables by ``(layer, table)`` and replaces a table as a whole on
each write; the old one stays readable until the new one is complete. The
Parquet store keeps versions in ``<root>/<layer>/<table>`` folders; the JDBC
store writes ``"layer"."Table"`` in a relational database. Each job step
reads what the previous step wrote, which also cuts the lineage between steps.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martline.functions.json_text import nested_to_json
from martline.sources import jdbc
from martline.sources.versions import read_table, replace_table


class TableStore(Protocol):
    """Where the warehouse layers live: replace a table whole, read it back."""

    def replace(self, layer: str, table: str, df: DataFrame) -> None: ...

    def read(self, layer: str, table: str) -> DataFrame: ...


@dataclass
class ParquetStore:
    """Tables as Parquet folders below ``root`` (a shared file system path)."""

    spark: SparkSession
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def replace(self, layer: str, table: str, df: DataFrame) -> None:
        replace_table(df, self.path(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return read_table(self.spark, self.path(layer, table))


@dataclass
class JdbcStore:
    """Tables in a relational database, one schema per layer.

    ``options`` are passed to Spark's JDBC source (driver, user, fetchsize,
    ...). Databases without list columns get lists as JSON text when
    ``lists_as_json`` is set. Tables with an ``_id`` are read in ``splits``
    ranges of it, one task each.
    """

    spark: SparkSession
    url: str
    options: dict[str, str] = field(default_factory=dict)
    lists_as_json: bool = False
    splits: int = 16

    def replace(self, layer: str, table: str, df: DataFrame) -> None:
        if self.lists_as_json:
            lists = [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
            df = nested_to_json(df, lists)
        jdbc.replace_jdbc(df, self.url, layer, table, **self.options)

    def read(self, layer: str, table: str) -> DataFrame:
        name = jdbc.qualified_name(layer, table)
        whole = jdbc.read_jdbc(self.spark, self.url, name, **self.options)
        if "_id" not in whole.columns:
            return whole
        ranges = jdbc.key_ranges(self.spark, self.url, name, "_id", self.splits, **self.options)
        return jdbc.read_jdbc(self.spark, self.url, name, predicates=ranges, **self.options)
