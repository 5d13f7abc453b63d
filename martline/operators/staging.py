"""Staging recipes: raw document collections -> flat ``stage`` tables.

Every recipe unwraps ``_id`` to its hex text, keeps every row and passes the
columns it does not mention through unchanged. The recipes are one table of
declarative specs applied by a single projection, so staging never shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.functions.ids import oid_text, oid_texts
from martline.functions.json_text import json_text, renamed_struct


@dataclass(frozen=True)
class StageSpec:
    """How one collection is flattened for the stage layer.

    ``ids``: id-struct columns replaced by their hex text.
    ``id_arrays``: arrays of id structs replaced by arrays of hex text.
    ``rebuild``: struct columns rebuilt from renamed nested paths.
    ``as_json``: nested columns stored as compact JSON text (after ``rebuild``).
    """

    ids: tuple[str, ...] = ("_id",)
    id_arrays: tuple[str, ...] = ()
    rebuild: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    as_json: tuple[str, ...] = ()


STAGE_SPECS: dict[str, StageSpec] = {
    "Users": StageSpec(),
    "UserSessions": StageSpec(ids=("_id", "user_id"), as_json=("pages_visited", "actions")),
    "Products": StageSpec(),
    "ProductPriceHistory": StageSpec(ids=("_id", "product_id"), as_json=("price_changes",)),
    "SupportTickets": StageSpec(ids=("_id", "user_id"), as_json=("messages",)),
    "UserRecommendations": StageSpec(id_arrays=("recommended_products",)),
    "SearchQueries": StageSpec(ids=("_id", "user_id"), as_json=("filters",)),
    "EventLogs": StageSpec(
        rebuild={"details": {"user_id": "details.user.oid", "description": "details.description"}},
        as_json=("details",),
    ),
    "ModerationQueue": StageSpec(ids=("_id", "user_id", "product_id")),
}


def _column_expr(name: str, spec: StageSpec) -> Column:
    if name in spec.ids:
        expr = oid_text(name)
    elif name in spec.id_arrays:
        expr = oid_texts(name)
    elif name in spec.rebuild:
        expr = renamed_struct(spec.rebuild[name])
    else:
        expr = F.col(name)
    if name in spec.as_json:
        expr = json_text(expr)
    return expr.alias(name)


def stage_table(df: DataFrame, spec: StageSpec) -> DataFrame:
    """Apply one staging spec as a single projection, keeping column order."""
    return df.select(*[_column_expr(c, spec) for c in df.columns])


def stage_users(df: DataFrame) -> DataFrame:
    """Users: only ``_id`` is unwrapped."""
    return stage_table(df, STAGE_SPECS["Users"])


def stage_user_sessions(df: DataFrame) -> DataFrame:
    """Sessions: ids unwrapped; visited pages and actions as JSON array text."""
    return stage_table(df, STAGE_SPECS["UserSessions"])


def stage_products(df: DataFrame) -> DataFrame:
    """Products: only ``_id`` is unwrapped."""
    return stage_table(df, STAGE_SPECS["Products"])


def stage_price_history(df: DataFrame) -> DataFrame:
    """Price histories: ids unwrapped; the price changes as JSON text."""
    return stage_table(df, STAGE_SPECS["ProductPriceHistory"])


def stage_support_tickets(df: DataFrame) -> DataFrame:
    """Tickets: ids unwrapped; messages as JSON array text."""
    return stage_table(df, STAGE_SPECS["SupportTickets"])


def stage_user_recommendations(df: DataFrame) -> DataFrame:
    """Recommendations: the product ids stay a list, unwrapped to hex texts."""
    return stage_table(df, STAGE_SPECS["UserRecommendations"])


# The same recipe under the shorter name used for the recommendations table.
stage_recommendations = stage_user_recommendations


def stage_search_queries(df: DataFrame) -> DataFrame:
    """Search queries: ids unwrapped; filters as JSON array text."""
    return stage_table(df, STAGE_SPECS["SearchQueries"])


def stage_event_logs(df: DataFrame) -> DataFrame:
    """Event logs: ``details`` rebuilt as ``{user_id, description}`` JSON text."""
    return stage_table(df, STAGE_SPECS["EventLogs"])


def stage_moderation_queue(df: DataFrame) -> DataFrame:
    """Moderation queue: user and product ids unwrapped; repeated pairs kept."""
    return stage_table(df, STAGE_SPECS["ModerationQueue"])


STAGE_RECIPES = {
    "Users": stage_users,
    "UserSessions": stage_user_sessions,
    "Products": stage_products,
    "ProductPriceHistory": stage_price_history,
    "SupportTickets": stage_support_tickets,
    "UserRecommendations": stage_user_recommendations,
    "SearchQueries": stage_search_queries,
    "EventLogs": stage_event_logs,
    "ModerationQueue": stage_moderation_queue,
}
