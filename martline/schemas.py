"""Declared schemas of every input the jobs read.

Reading with a declared schema avoids sampling-based inference (which costs a
pass over the data and can guess differently from run to run) and makes the
readers fail loudly when an export changes shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# An object id as exported from the document store: {"oid": "<24 hex digits>"}.
OID = T.StructType([T.StructField("oid", T.StringType())])

_S = T.StringType()
_TS = T.TimestampType()
_I = T.IntegerType()
_L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


# The nine shop collections, keyed by their warehouse table name.
USERS = _struct(
    ("_id", OID), ("first_name", _S), ("last_name", _S), ("email", _S),
    ("phone", _S), ("registration_date", _TS),
)
USER_SESSIONS = _struct(
    ("_id", OID), ("user_id", OID), ("start_time", _TS), ("end_time", _TS),
    ("pages_visited", T.ArrayType(_S)), ("device", _S), ("actions", T.ArrayType(_S)),
)
PRODUCTS = _struct(
    ("_id", OID), ("name", _S), ("description", _S), ("stock_quantity", _I),
    ("creation_date", _TS),
)
PRICE_CHANGE = _struct(("price", _I), ("date", _TS))
PRICE_HISTORY = _struct(
    ("_id", OID), ("product_id", OID), ("price_changes", T.ArrayType(PRICE_CHANGE)),
    ("current_price", _I), ("currency", _S),
)
SUPPORT_TICKETS = _struct(
    ("_id", OID), ("user_id", OID), ("status", _S), ("issue_type", _S),
    ("messages", T.ArrayType(_S)), ("created_at", _TS), ("updated_at", _TS),
    ("end_date", _TS),
)
USER_RECOMMENDATIONS = _struct(
    ("_id", OID), ("recommended_products", T.ArrayType(OID)), ("last_updated", _TS),
)
SEARCH_QUERIES = _struct(
    ("_id", OID), ("user_id", OID), ("query_text", _S), ("timestamp", _I),
    ("filters", T.ArrayType(_S)), ("results_count", _I),
)
EVENT_DETAILS = _struct(("user", OID), ("description", _S))
EVENT_LOGS = _struct(
    ("_id", OID), ("timestamp", _TS), ("event_type", _S), ("details", EVENT_DETAILS),
)
MODERATION_QUEUE = _struct(
    ("_id", OID), ("user_id", OID), ("product_id", OID), ("review_text", _S),
    ("rating", _I), ("moderation_status", _S), ("submitted_at", _TS), ("review_end", _TS),
)

# Warehouse table name -> (source collection file stem, declared schema).
COLLECTIONS: dict[str, tuple[str, T.StructType]] = {
    "Users": ("shop_users", USERS),
    "UserSessions": ("user_sessions", USER_SESSIONS),
    "Products": ("shop_products", PRODUCTS),
    "ProductPriceHistory": ("price_history", PRICE_HISTORY),
    "SupportTickets": ("support_tickets", SUPPORT_TICKETS),
    "UserRecommendations": ("user_recommendations", USER_RECOMMENDATIONS),
    "SearchQueries": ("search_queries", SEARCH_QUERIES),
    "EventLogs": ("event_logs", EVENT_LOGS),
    "ModerationQueue": ("moderation_queue", MODERATION_QUEUE),
}

# Payments. Ids and amounts are 64-bit: the table definition declares Int64.
TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", _L),
    T.StructField("user_id", _L),
    T.StructField("amount", _L),
    T.StructField("currency", _S),
    T.StructField("transaction_date", _TS),
    T.StructField("is_fraud", T.BooleanType()),
])
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

# Fraudulent transactions that each user sent: how many, and their signed total.
FRAUD_STATS = _struct(("user_id", _L), ("fraud_transactions_sent", _L), ("total_fraud_amount_sent", _L))

# Rows of a message topic, as Spark's Kafka source presents them.
TOPIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", _S),
    T.StructField("partition", _I),
    T.StructField("offset", _L),
    T.StructField("timestamp", _TS),
    T.StructField("timestampType", _I),
])

# Sensor log: one temperature reading in whole degrees Celsius.
SENSOR_READINGS = _struct(
    ("reading_id", _S), ("room_id", _S), ("noted_date", _TS), ("temp", _I), ("location", _S),
)
