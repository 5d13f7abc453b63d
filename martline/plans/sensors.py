"""Temperature reports over the sensor log: daily means and the extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martline.operators.temperature import coldest_days, daily_mean, hottest_days
from martline.schemas import SENSOR_READINGS
from martline.session import run_folder, utc_job
from martline.sources.files import read_csv, write_csv

DAY_TEMPERATURE = T.StructType([
    T.StructField("noted_date", T.DateType()),
    T.StructField("temp", T.DoubleType()),
])


def read_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(SENSOR_READINGS).parquet(f"{source_dir.rstrip('/')}/sensor_readings.parquet")


@utc_job
def daily_mean_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean temperature per UTC calendar day over every reading."""
    return daily_mean(read_readings(spark, source_dir), "noted_date", "temp")


def write_day_report(days: DataFrame, path: str) -> None:
    """One CSV file with the header ``noted_date,temp``, rows in rank order."""
    write_csv(days, path, header=True, single_file=True, dateFormat="yyyy-MM-dd")


def read_day_report(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, DAY_TEMPERATURE, header=True, dateFormat="yyyy-MM-dd")


@utc_job
def hot_days(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k hottest days by mean temperature, written as CSV and read back."""
    out = run_folder(spark, "hot-days")
    write_day_report(hottest_days(daily_mean_temperature(spark, source_dir), k), out)
    return read_day_report(spark, out)


@utc_job
def cold_days(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k coldest days by mean temperature, written as CSV and read back."""
    out = run_folder(spark, "cold-days")
    write_day_report(coldest_days(daily_mean_temperature(spark, source_dir), k), out)
    return read_day_report(spark, out)
