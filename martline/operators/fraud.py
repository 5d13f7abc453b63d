"""Per-user fraud statistics over transactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose boolean ``flag`` is true; false and null are dropped.

    Written as a plain column predicate so it reaches the Parquet scan as a
    pushed filter.
    """
    return df.where(F.col(flag))


def sender_totals(fraudulent: DataFrame) -> DataFrame:
    """Count and signed sum of ``amount`` per ``user_id`` of already-kept rows."""
    return fraudulent.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("fraud_transactions_sent"),
        F.sum("amount").cast("long").alias("total_fraud_amount_sent"),
    )


def fraud_stats(transactions: DataFrame) -> DataFrame:
    """``(user_id, fraud_transactions_sent, total_fraud_amount_sent)``.

    Every fraudulent row counts, repeated rows included. The total is the
    signed sum of non-null amounts, so incoming (negative) amounts net against
    outgoing ones, and currencies are summed without conversion; it is null
    when every amount of the user is null. Users without fraud have no row,
    and a null user id is one group.
    """
    return sender_totals(filter_flagged(transactions, "is_fraud"))


def fraud_stats_by_currency(transactions: DataFrame) -> DataFrame:
    """``(user_id, currency, fraud_transactions_sent, total_fraud_amount_sent)``.

    As ``fraud_stats`` but with one row per sender and currency, so each
    total is a signed sum in a single currency. Null users and null
    currencies each form their own group.
    """
    return (
        filter_flagged(transactions, "is_fraud")
        .groupBy("user_id", "currency")
        .agg(
            F.count(F.lit(1)).alias("fraud_transactions_sent"),
            F.sum("amount").cast("long").alias("total_fraud_amount_sent"),
        )
    )


def fraud_bursts(transactions: DataFrame, gap: timedelta = timedelta(hours=24), min_count: int = 2) -> DataFrame:
    """``(user_id, burst_start, burst_end, fraud_count)`` of frauds in close succession.

    In a burst each fraudulent transaction comes less than ``gap`` after the one
    before. Those in one slot of that length always belong together, so slots are
    summed up first, and a user's slots are put in order, not the transactions.
    """
    width = gap // timedelta(microseconds=1)
    if width < 1:
        raise ValueError("the gap has to be positive")
    time = F.unix_micros("transaction_date")
    slots = (
        filter_flagged(transactions, "is_fraud").where("user_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy("user_id", (time - F.pmod(time, F.lit(width))).alias("slot"))
        .agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"), F.count("*").alias("n"))
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) >= width
    return (
        slots.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("long"))
        .withColumn("burst", F.sum("apart").over(in_order))
        .groupBy("user_id", "burst")
        .agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("fraud_count"))
        .where(F.col("fraud_count") >= min_count).drop("burst")
    )
