"""Table contracts: count violations of declared column rules.

A contract lists columns with a declared type, a NOT NULL flag and a length
limit, plus an optional primary key. ``check_contract`` reports one
``(rule, column, violations)`` row per rule without changing its input:

* ``type``: 0 when the column exists with exactly the declared type, else 1;
* ``cast``: non-null values that do not fit the declared type (``try_cast``
  gives null), for columns whose type differs but converts;
* ``not_null``: rows where the column is null (every row if it is missing);
* ``max_length``: values with more characters than the limit (characters,
  not bytes; nulls never violate; for arrays, rows with a longer element);
* ``json``: non-null texts that do not parse as JSON, for JSON columns;
* ``primary_key``: non-null keys minus distinct non-null keys.

All column rules are computed in one aggregation pass; the key rule reads
only the key column and aggregates it by key (one shuffle, pre-aggregated
map-side).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULES = ("type", "cast", "not_null", "max_length", "json", "primary_key")


@dataclass(frozen=True)
class ColumnRule:
    name: str
    dtype: T.DataType | None = None
    not_null: bool = False
    max_length: int | None = None
    json: bool = False


@dataclass(frozen=True)
class TableContract:
    columns: tuple[ColumnRule, ...]
    primary_key: tuple[str, ...] = ()


def _too_long(col: Column, dtype: T.DataType, limit: int) -> Column:
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.exists(col, lambda x: F.char_length(x) > limit), F.lit(False))
    return F.char_length(col.cast("string")) > limit


def _convertible(src: T.DataType, dst: T.DataType) -> bool:
    atomic = (T.NumericType, T.StringType, T.BooleanType, T.TimestampType, T.DateType)
    return isinstance(src, atomic) and isinstance(dst, atomic)


def check_contract(
    df: DataFrame, contract: TableContract, rules: Sequence[str] = RULES
) -> DataFrame:
    """``(rule, column, violations)`` rows for ``df`` against ``contract``."""
    spark = df.sparkSession
    present = {f.name: f.dataType for f in df.schema.fields}
    entries: list[tuple[str, str, Column]] = []
    for c in contract.columns:
        actual = present.get(c.name)
        if "type" in rules and c.dtype is not None:
            entries.append(("type", c.name, F.lit(0 if actual == c.dtype else 1)))
        if (
            "cast" in rules and c.dtype is not None and actual is not None
            and actual != c.dtype and _convertible(actual, c.dtype)
        ):
            value = F.col(c.name)
            entries.append(("cast", c.name, F.count_if(value.isNotNull() & value.try_cast(c.dtype).isNull())))
        if "not_null" in rules and c.not_null:
            hit = F.count_if(F.col(c.name).isNull()) if actual is not None else F.count(F.lit(1))
            entries.append(("not_null", c.name, hit))
        if "max_length" in rules and c.max_length is not None:
            hit = (
                F.count_if(_too_long(F.col(c.name), actual, c.max_length))
                if actual is not None else F.lit(0)
            )
            entries.append(("max_length", c.name, hit))
        if "json" in rules and c.json and isinstance(actual, T.StringType):
            value = F.col(c.name)
            entries.append(("json", c.name, F.count_if(value.isNotNull() & F.try_parse_json(value).isNull())))

    parts: list[DataFrame] = []
    if entries:
        one_row = df.agg(*[e.cast("long").alias(f"v{i}") for i, (_, _, e) in enumerate(entries)])
        parts.append(
            one_row.select(
                F.inline(F.array(*[
                    F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column"),
                             F.col(f"v{i}").alias("violations"))
                    for i, (rule, col, _) in enumerate(entries)
                ]))
            )
        )
    if "primary_key" in rules and contract.primary_key:
        keys = list(contract.primary_key)
        if all(k in present for k in keys):
            all_set = F.col(keys[0]).isNotNull()
            for k in keys[1:]:
                all_set = all_set & F.col(k).isNotNull()
            non_null = df.select(*keys).where(all_set)
            per_key = non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            dupes = per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations"))
        else:
            dupes = spark.range(1).select(F.lit(0).cast("long").alias("violations"))
        parts.append(dupes.select(
            F.lit("primary_key").alias("rule"), F.lit(",".join(keys)).alias("column"), "violations"
        ))
    if not parts:
        schema = "rule string, column string, violations bigint"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ declared tables
_S, _TS = T.StringType(), T.TimestampType()
_TEXT_LIST = T.ArrayType(T.StringType())


def _c(
    name: str, dtype: T.DataType, not_null: bool = False, max_length: int | None = None, json: bool = False
) -> ColumnRule:
    return ColumnRule(name, dtype, not_null, max_length, json)


# The warehouse table definitions, column by column: VARCHAR(n) is a string
# limited to n characters, TEXT an unlimited string, TEXT[] a list of strings,
# JSONB a JSON text, NUMERIC(10,2) a decimal, SMALLINT / INT / INTEGER the
# matching integer types.
WAREHOUSE_CONTRACTS: dict[str, TableContract] = {
    "Users": TableContract((
        _c("_id", _S, max_length=25), _c("first_name", _S, max_length=50),
        _c("last_name", _S, max_length=50), _c("email", _S, max_length=60),
        _c("phone", _S, max_length=14), _c("registration_date", _TS),
    )),
    "UserSessions": TableContract((
        _c("_id", _S, max_length=25), _c("user_id", _S, True, 25), _c("start_time", _TS, True),
        _c("end_time", _TS), _c("pages_visited", _TEXT_LIST), _c("device", _S),
        _c("actions", _TEXT_LIST),
    )),
    "Products": TableContract((
        _c("_id", _S, max_length=25), _c("name", _S, True, 100), _c("description", _S, True),
        _c("category_id", T.IntegerType(), True), _c("creation_date", _TS, True),
    )),
    "ProductPriceHistory": TableContract((
        _c("_id", _S, max_length=25), _c("price_changes", _S, json=True),
        _c("current_price", T.DecimalType(10, 2), True), _c("currency", _S, True, 3),
    )),
    "SupportTickets": TableContract((
        _c("_id", _S, max_length=25), _c("user_id", _S, True, 25), _c("status", _S, True, 50),
        _c("issue_type", _S, True, 100), _c("messages", _TEXT_LIST), _c("created_at", _TS, True),
        _c("updated_at", _TS), _c("end_date", _TS),
    )),
    "UserRecommendations": TableContract((
        _c("_id", _S, max_length=25), _c("user_id", _S, True, 25),
        _c("recommended_products", _TEXT_LIST, max_length=25), _c("last_updated", _TS, True),
    )),
    "SearchQueries": TableContract((
        _c("_id", _S, max_length=25), _c("user_id", _S, True, 25), _c("query_text", _S, True),
        _c("timestamp", _TS, True), _c("filters", _S, max_length=100),
        _c("results_count", T.IntegerType()),
    )),
    "EventLogs": TableContract((
        _c("_id", _S, max_length=25), _c("timestamp", _TS, True), _c("event_type", _S, True, 50),
        _c("details", _S, json=True),
    )),
    "ModerationQueue": TableContract((
        _c("_id", _S, max_length=25), _c("user_id", _S, True, 25), _c("product_id", _S, True, 25),
        _c("review_text", _S, True), _c("rating", T.ShortType()),
        _c("moderation_status", _S, True, 50), _c("submitted_at", _TS, True), _c("review_end", _TS),
    )),
}

# The transactions table definition: Int64 ids and amount, String currency,
# Timestamp date, Bool flag, all required, keyed by transaction_id.
TRANSACTIONS_CONTRACT = TableContract(
    (
        _c("transaction_id", T.LongType(), True), _c("user_id", T.LongType(), True),
        _c("amount", T.LongType(), True), _c("currency", _S, True),
        _c("transaction_date", _TS, True), _c("is_fraud", T.BooleanType(), True),
    ),
    primary_key=("transaction_id",),
)
