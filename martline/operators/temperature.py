"""Daily temperature means and the hottest and coldest days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_mean(df: DataFrame, ts: str = "noted_date", value: str = "temp") -> DataFrame:
    """Mean of the non-null ``value`` per UTC calendar day of ``ts``.

    Output ``(noted_date date, temp double)``. Rows with a null time are left
    out; a day whose values are all null gets a null mean.
    """
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.to_date(F.col(ts)).alias("noted_date"))
        .agg(F.avg(F.col(value)).cast("double").alias("temp"))
    )


def hottest_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k days with the highest mean, hottest first, earlier date on ties."""
    return (
        daily.where(F.col("temp").isNotNull())
        .orderBy(F.col("temp").desc(), F.col("noted_date").asc())
        .limit(k)
    )


def coldest_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k days with the lowest mean, coldest first, earlier date on ties."""
    return (
        daily.where(F.col("temp").isNotNull())
        .orderBy(F.col("temp").asc(), F.col("noted_date").asc())
        .limit(k)
    )
