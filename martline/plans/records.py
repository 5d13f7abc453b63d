"""Record flattening job: nested pet records -> CSV rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martline.operators.flatten import flatten_records
from martline.sources.files import read_csv

PET_RECORD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("species", T.StringType()),
    T.StructField("favFoods", T.ArrayType(T.StringType())),
    T.StructField("birthYear", T.IntegerType()),
    T.StructField("photo", T.StringType()),
])
PET_ROW = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("species", T.StringType()),
    T.StructField("favFoods", T.StringType()),
    T.StructField("birthYear", T.IntegerType()),
    T.StructField("photo", T.StringType()),
])


def flatten_pets(documents: DataFrame, json_col: str, output_path: str) -> None:
    """Replace ``output_path`` with one CSV row per pet record, header first."""
    flatten_records(documents, json_col, PET_RECORD, output_path)


def read_pets_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, PET_ROW, header=True)
