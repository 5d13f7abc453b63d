"""Document collections: read with a declared schema, write as documents.

A collection can come from the document store's Spark connector
(``format="mongodb"`` with its options), from a Parquet export, or from an
extended-JSON folder in which ids are ``{"$oid": hex}`` and times
``{"$date": text}``. Every reader returns ids as ``struct<oid:string>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.functions.ids import wrap_id
from martline.schemas import OID

# Extended-JSON time text: UTC, microseconds, numeric offset (Z for UTC).
EXTENDED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_documents(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    format: str = "parquet",
    ids_as_text: bool = False,
    **options: str,
) -> DataFrame:
    """Scan a whole collection with a declared schema (no sampling).

    ``format`` is ``parquet`` for exported collections, ``extended-json`` for
    extended-JSON folders, or any Spark source name (such as the document
    store's connector) that accepts a schema and ``options``. Sources that
    deliver object ids as plain hex text (``ids_as_text``) are read with text
    ids and given back with ``struct<oid>`` ids like every other source.
    """
    if format == "extended-json":
        return read_extended_json(spark, source, schema)
    read_schema = _text_ids(schema) if ids_as_text else schema
    reader = spark.read.schema(read_schema).options(**options)
    if format == "parquet":
        missing = set(schema.names) - set(spark.read.options(**options).parquet(source).columns)
        if missing:
            raise ValueError(f"{source} lacks the declared column(s) {sorted(missing)}")
        df = reader.parquet(source)
    else:
        df = reader.format(format).load(source) if source else reader.format(format).load()
    if ids_as_text:
        df = df.select(*[_wrap_ids(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    return df


def _text_ids(dtype: T.DataType) -> T.DataType:
    if _is_oid(dtype):
        return T.StringType()
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_text_ids(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _text_ids(f.dataType)) for f in dtype.fields])
    return dtype


def _wrap_ids(col: Column, dtype: T.DataType) -> Column:
    if _is_oid(dtype):
        return wrap_id(col)
    if isinstance(dtype, T.ArrayType) and _text_ids(dtype) != dtype:
        return F.transform(col, lambda x: _wrap_ids(x, dtype.elementType))
    if isinstance(dtype, T.StructType) and _text_ids(dtype) != dtype:
        return F.when(
            col.isNotNull(),
            F.struct(*[_wrap_ids(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]),
        )
    return col


def _is_oid(dtype: T.DataType) -> bool:
    return dtype == OID


def _to_extended(col: Column, dtype: T.DataType) -> Column:
    if _is_oid(dtype):
        return F.when(col.isNotNull(), F.struct(col.getField("oid").alias("$oid")))
    if isinstance(dtype, T.TimestampType):
        return F.when(
            col.isNotNull(), F.struct(F.date_format(col, EXTENDED_TIME_FORMAT).alias("$date"))
        )
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: _to_extended(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        return F.when(
            col.isNotNull(),
            F.struct(*[_to_extended(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]),
        )
    return col


def _extended_type(dtype: T.DataType) -> T.DataType:
    if _is_oid(dtype):
        return T.StructType([T.StructField("$oid", T.StringType())])
    if isinstance(dtype, T.TimestampType):
        return T.StructType([T.StructField("$date", T.StringType())])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_extended_type(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _extended_type(f.dataType)) for f in dtype.fields])
    return dtype


def _from_extended(col: Column, dtype: T.DataType) -> Column:
    if _is_oid(dtype):
        return F.when(col.isNotNull(), F.struct(col.getField("$oid").alias("oid")))
    if isinstance(dtype, T.TimestampType):
        return F.to_timestamp(col.getField("$date"), EXTENDED_TIME_FORMAT)
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: _from_extended(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        return F.when(
            col.isNotNull(),
            F.struct(*[_from_extended(col.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]),
        )
    return col


def to_extended_json(df: DataFrame) -> DataFrame:
    """Nested rows -> extended-JSON shaped rows (``$oid`` / ``$date`` wrappers)."""
    return df.select(*[_to_extended(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def write_documents(df: DataFrame, target: str, format: str = "extended-json", **options: str) -> None:
    """Append every row as one document to ``target``.

    ``extended-json`` writes JSON lines with ``$oid`` / ``$date`` wrappers;
    any other format name (such as the document store's connector) receives
    the rows as they are, with ``options``.
    """
    if format == "extended-json":
        to_extended_json(df).write.mode("append").options(**options).json(target)
    else:
        df.write.format(format).mode("append").options(**options).save(target)


def read_extended_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read extended-JSON documents back into ``schema`` (ids as oid structs)."""
    raw_schema = T.StructType([T.StructField(f.name, _extended_type(f.dataType)) for f in schema.fields])
    raw = spark.read.schema(raw_schema).option("mode", "PERMISSIVE").option("timeZone", "UTC").json(path)
    return raw.select(*[_from_extended(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
