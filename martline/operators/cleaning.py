"""Cleaning rules: ``stage`` tables -> ``cleaned`` tables.

Only Users has a rule (phone normalization); the other tables are copied
unchanged so that every mart reads from one layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martline.functions.phone import normalize_phone


def clean_users(df: DataFrame) -> DataFrame:
    """Split ``phone`` into ``cleaned_phone`` and ``country_code``; keep every user."""
    return normalize_phone(df, "phone")


def unchanged(df: DataFrame) -> DataFrame:
    """The identity rule used by tables without a cleaning step."""
    return df


CLEAN_RULES = {
    "Users": clean_users,
    "UserSessions": unchanged,
    "Products": unchanged,
    "ProductPriceHistory": unchanged,
    "SupportTickets": unchanged,
    "UserRecommendations": unchanged,
    "SearchQueries": unchanged,
    "EventLogs": unchanged,
    "ModerationQueue": unchanged,
}
