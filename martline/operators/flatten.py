"""Flatten nested JSON records into one flat row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.sources.files import write_csv


def flatten_records(
    df: DataFrame, json_col: str, schema: T.StructType, path: str | None = None
) -> DataFrame:
    """JSON text (an object or an array of objects per row) -> one row per record.

    Columns follow ``schema``. A list field is printed as ``[a, b]`` (Spark's
    array-to-text cast), a missing list stays null, and text such as HTML is
    kept as it is. Nested structs are expanded to ``parent_child`` columns.
    Documents that are not JSON are skipped. With ``path`` the rows also
    replace a CSV folder there, header line first.
    """
    # One parse per document: with a list-of-records schema Spark reads an
    # array root as it is and a single object root as a one-record list, and
    # gives null (no records) for text that is not JSON.
    records = df.select(F.explode(F.from_json(F.col(json_col), T.ArrayType(schema))).alias("r"))
    flat = records.select(*_flat_columns(F.col("r"), schema, ""))
    if path is not None:
        write_csv(flat, path, header=True)
    return flat


def _flat_columns(parent, schema: T.StructType, prefix: str) -> list:
    cols = []
    for f in schema.fields:
        value = parent.getField(f.name)
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            cols.extend(_flat_columns(value, f.dataType, f"{name}_"))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
            cols.append(value.cast("string").alias(name))
        else:
            cols.append(value.alias(name))
    return cols
