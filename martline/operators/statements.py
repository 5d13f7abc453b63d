"""Monthly statements of payment accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a transaction must have to be booked on an account.
BOOKED_BY = ("user_id", "amount", "currency", "transaction_date")


def account_statements(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Balances per user, currency and month, and the transactions that can't be booked.

    Amounts are summed by month before an account's months are put in order, so
    a very busy account is one row a month there.
    """
    bookable = " AND ".join(f"{column} IS NOT NULL" for column in BOOKED_BY)
    positive = F.col("amount") > 0
    monthly = transactions.where(bookable).groupBy(
        "user_id", "currency", F.date_format("transaction_date", "yyyy-MM").alias("year_month")
    ).agg(
        F.count("*").alias("transaction_count"),
        F.sum(F.when(positive, F.col("amount")).otherwise(0)).alias("plus_amount"),
        F.sum(F.when(positive, 0).otherwise(F.col("amount"))).alias("minus_amount"),
    )
    so_far = Window.partitionBy("user_id", "currency").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("plus_amount") + F.col("minus_amount")
    statements = monthly.withColumn("closing_balance", F.sum(change).over(so_far)).select(
        "user_id", "currency", "year_month", "transaction_count",
        (F.col("closing_balance") - change).alias("opening_balance"), "plus_amount", "minus_amount", "closing_balance",
    )
    return statements, transactions.where(f"NOT ({bookable})")
