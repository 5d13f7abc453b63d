"""Load-test synthesis of the shop collections, as Spark jobs of any size.

Rows are numbered by ``spark.range`` and every random choice is a hash draw
of ``(seed, field, row id)`` (``martline.functions.draws``), so the output
depends only on the sizes, the seed and ``as_of``, never on partitioning.
References are drawn as row numbers of the parent. A generated parent's id
follows from its row number, so references between generated collections are
computed in place; only those to a given parent table need a join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.draws import draw, draw_int
from martline.operators.dedupe import keep_first
from martline.session import shared_root

# ----------------------------------------------------------------- value lists
# Value domains of the generated documents: the shop's session actions, phone
# brands, desktop systems, site pages, ticket statuses and issue types, search
# filters, server event types, review statuses and payment currencies.
SESSION_ACTIONS = [
    "view_product_details", "add_to_cart", "remove_from_cart", "apply_discount_code",
    "proceed_to_checkout", "select_shipping_method", "make_payment", "write_product_review",
    "track_order_status", "contact_customer_support",
]
PHONE_BRANDS = ["Apple", "Samsung", "Xiaomi", "Huawei", "Oppo", "Vivo", "OnePlus", "Google", "Sony", "Nokia"]
DESKTOP_SYSTEMS = ["Windows", "Linux", "MacOS"]
SITE_PAGES = [
    "/catalog", "/product", "/cart", "/pay", "/checkout", "/account", "/account/orders",
    "/search", "/info/delivery",
]
TICKET_STATUSES = ["New", "InWork", "Closed"]
ISSUE_TYPES = [
    "delivery_issue", "missing_item", "damaged_product", "order_error", "return_inquiry",
    "promo_code_issue", "order_cancellation", "warranty_question", "payment_problem",
    "product_consultation",
]
SEARCH_FILTERS = ["low_price", "with_feedback", "max_rating", "discount", "shipping_options"]
SERVER_EVENT_TYPES = [
    "server_error", "server_overload", "server_database_connection_error",
    "server_security_alert", "server_api_rate_limit_exceeded", "server_backup_failed",
    "server_cron_job_failed", "server_health_check",
]
REVIEW_STATUSES = ["New", "InWork", "Success", "Broken"]
CURRENCIES = ["RUB", "USD", "EUR", "CNY", "JPY", "GBP"]

# Invented prose and names are built from these syllables by hash draws.
SYLLABLES = [
    "ka", "lo", "mi", "ne", "ra", "to", "su", "vel", "dor", "an", "is", "em", "or", "ul",
    "bri", "sta", "gen", "mar", "tel", "zu", "pa", "qui", "fen", "ho",
]
MAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.test"]

COLLECTION_TAGS = {
    "Users": 1, "UserSessions": 2, "Products": 3, "ProductPriceHistory": 4, "SupportTickets": 5,
    "UserRecommendations": 6, "SearchQueries": 7, "EventLogs": 8, "ModerationQueue": 9,
}


def _lit_array(values: Sequence[object]) -> Column:
    """A constant array; of texts as a single literal, which is much quicker to plan."""
    if values and all(isinstance(v, str) for v in values):
        return F.split(F.lit("\x1f".join(values)), "\x1f")
    return F.array(*[F.lit(v) for v in values])


def pick(values: Sequence[object], seed: int, field: str, key: str | Column = "id") -> Column:
    """One element of a literal list, drawn per row."""
    return F.element_at(_lit_array(values), (draw_int(seed, field, 0, len(values) - 1, key) + 1).cast("int"))


def random_time(seed: int, field: str, start: Column, span_seconds: int | Column, key="id") -> Column:
    """``start`` plus a drawn whole number of seconds in ``[0, span]``."""
    secs = draw_int(seed, field, 0, span_seconds, key)
    return start + F.make_dt_interval(secs=secs.cast("decimal(18,6)"))


def words(seed: int, field: str, max_chars: int | Column, n_words: int = 12, key="id") -> Column:
    """Invented prose: drawn syllable words, cut to at most ``max_chars``."""
    syll = _lit_array(SYLLABLES)
    n = len(SYLLABLES)

    def word(i: Column) -> Column:
        a = F.element_at(syll, (F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col(key), i), F.lit(n)) + 1).cast("int"))
        b = F.element_at(syll, (F.pmod(F.xxhash64(F.lit(seed + 1), F.lit(field), F.col(key), i), F.lit(n)) + 1).cast("int"))
        return F.concat(a, b)

    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(n_words)), word))
    limit = F.lit(max_chars) if isinstance(max_chars, int) else max_chars
    return F.rtrim(F.left(F.concat(F.initcap(text), F.lit(".")), limit))


def sample_subset(values: Sequence[object], lo: int, hi: int, seed: int, field: str, key="id") -> Column:
    """``lo`` to ``hi`` distinct elements of a literal list, in drawn order."""
    k = draw_int(seed, f"{field}:k", lo, hi, key).cast("int")
    keyed = F.transform(
        _lit_array(values),
        lambda v, j: F.struct(F.xxhash64(F.lit(seed), F.lit(field), F.col(key), j).alias("k"), v.alias("v")),
    )
    return F.transform(F.slice(F.array_sort(keyed), 1, k), lambda s: s.getField("v"))


def object_id(collection: str, created: Column, key: str | Column = "id") -> Column:
    """24 hex digits: creation second, collection tag, row number."""
    key_c = F.col(key) if isinstance(key, str) else key
    return F.concat(
        F.lpad(F.lower(F.hex(F.unix_timestamp(created))), 8, "0"),
        F.lpad(F.lower(F.hex(F.lit(COLLECTION_TAGS[collection]))), 4, "0"),
        F.lpad(F.lower(F.hex(key_c)), 12, "0"),
    )


# -------------------------------------------------------------- parent indexes
def dense_index(df: DataFrame, key: str, index_col: str = "idx") -> tuple[DataFrame, int]:
    """Distinct non-null ``key`` values numbered 0..m-1 in sorted order.

    The rank is global and independent of partitioning: keys are range
    partitioned and sorted, the sorted data is checkpointed (so that the
    partition layout is fixed), each partition's row count is gathered (one
    number per partition) and a row's index is its partition's offset plus
    its position inside the partition.
    """
    spark = df.sparkSession
    shared_root(spark)
    ordered = df.select(F.col(key)).where(F.col(key).isNotNull()).distinct().orderBy(key)
    ordered = ordered.checkpoint(eager=True)
    tagged = ordered.select(
        F.col(key), F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    counts = dict(tagged.groupBy("_pid").count().collect())
    n_parts = max(counts) + 1 if counts else 0
    offsets, total = [], 0
    for p in range(n_parts):
        offsets.append(total)
        total += counts.get(p, 0)
    if total == 0:
        return spark.createDataFrame([], f"{key} string, {index_col} long"), 0
    offset = F.element_at(_lit_array(offsets), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.select(F.col(key), (offset + local).cast("long").alias(index_col)), total


def parent_number(seed: int, field: str, size: int, key: str | Column = "id") -> Column:
    """The row number of a parent out of ``size``, drawn uniformly with replacement."""
    if size == 0:
        raise ValueError("no parents to draw from")
    return F.pmod(draw(seed, field, key), F.lit(size))


def sample_foreign_key(
    children: DataFrame, parents: DataFrame, parent_key: str, seed: int,
    row_id: str = "row_id", out: str = "parent_id", field: str = "parent",
) -> DataFrame:
    """Give each child row a parent drawn uniformly with replacement.

    The draw depends on ``(seed, field, row_id)`` only, so the result is the
    same for any partitioning; the join key is uniform, so no task is hot.
    """
    index, size = dense_index(parents, parent_key, "_pidx")
    drawn = children.withColumn("_pidx", parent_number(seed, field, size, row_id))
    return drawn.join(index.withColumnRenamed(parent_key, out), "_pidx").drop("_pidx")


def coprime_step(m: int, seed: int) -> int:
    """A multiplier in [1, m) coprime to m, chosen from the seed."""
    if m <= 1:
        return 1
    a = (seed * 2654435761 + 97) % m or 1
    while math.gcd(a, m) != 1:
        a = a % (m - 1) + 1
    return a


def unique_number(seed: int, n: int, size: int, key: str | Column = "id") -> Column:
    """A different parent number out of ``size`` for each of the row ids 0..n-1.

    Row i gets ``(a * i + b) mod size`` with ``a`` coprime to ``size``: a
    bijection, so no parent repeats (though it is not a uniform shuffle).
    """
    if n > size:
        raise ValueError(f"{n} rows need distinct parents but only {size} exist")
    a, b = coprime_step(size, seed), (seed * 40503 + 11) % max(size, 1)
    row = (F.col(key) if isinstance(key, str) else key).cast("decimal(38,0)")
    return F.pmod(F.lit(a).cast("decimal(38,0)") * row + F.lit(b), F.lit(max(size, 1))).cast("long")


def assign_unique_key(
    children: DataFrame, n: int, parents: DataFrame, parent_key: str, seed: int,
    row_id: str = "row_id", out: str = "parent_id",
) -> DataFrame:
    """Give each of the ``n`` child rows (ids 0..n-1) a different parent.

    Fails before producing anything when there are too few parents.
    """
    index, size = dense_index(parents, parent_key, "_pidx")
    numbered = children.withColumn("_pidx", unique_number(seed, n, size, row_id))
    return numbered.join(index.withColumnRenamed(parent_key, out), "_pidx").drop("_pidx")


def derive_end_time(
    df: DataFrame, start: str, condition: Column, seed: int, field: str,
    lo_days: int, hi_days: int, key: str = "_id", out: str = "end_date",
) -> DataFrame:
    """``start`` plus a drawn whole number of days where ``condition`` holds, else null."""
    days = draw_int(seed, field, lo_days, hi_days, F.col(key)).cast("int")
    end = F.col(start) + F.make_dt_interval(days=days)
    return df.withColumn(out, F.when(condition & F.col(start).isNotNull(), end))


# --------------------------------------------------------- the nine collections
def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(0, n)


def _oid(collection: str, created: Column) -> Column:
    return F.struct(object_id(collection, created).alias("oid"))


def _stored(seed: int, field: str, event: Column, key: str | Column = "id") -> Column:
    """When a document was stored: minutes after its event."""
    return event + F.make_dt_interval(mins=draw_int(seed, field, 0, 30, key).cast("int"))


_YEAR = 365 * 86400


def registration(seed: int, number: str | Column = "id") -> Column:
    """When the user of that row number registered."""
    return random_time(seed, "registration", F.lit(datetime(2022, 1, 1)).cast("timestamp"), _YEAR - 1, number)


def user_id(seed: int, number: str | Column = "id") -> Column:
    return object_id("Users", _stored(seed, "u_st", registration(seed, number), number), number)


def creation(seed: int, number: str | Column = "id") -> Column:
    """When the product of that row number was created."""
    return random_time(seed, "created", F.lit(datetime(2023, 1, 1)).cast("timestamp"), 160 * 86400, number)


def product_id(seed: int, number: str | Column = "id") -> Column:
    return object_id("Products", _stored(seed, "p_st", creation(seed, number), number), number)


def product_name(seed: int, number: str | Column = "id") -> Column:
    return F.initcap(F.concat(pick(SYLLABLES, seed, "pn1", number), pick(SYLLABLES, seed, "pn2", number)))


def synthesize_collections(
    spark: SparkSession, sizes: Mapping[str, int], seed: int, as_of: datetime
) -> dict[str, DataFrame]:
    """The nine linked collections with the document store's schemas.

    ``sizes`` gives the number of documents per collection (reviews before
    de-duplication). Every reference is drawn from the generated users and
    products, price histories take distinct products and repeated (user,
    product) reviews keep the first generated.
    """
    now = F.lit(as_of).cast("timestamp")
    y2022 = F.lit(datetime(2022, 1, 1)).cast("timestamp")

    users = _ids(spark, sizes["Users"]).select(
        "id",
        registration(seed).alias("registration_date"),
        F.initcap(F.concat(pick(SYLLABLES, seed, "fn1"), pick(SYLLABLES, seed, "fn2"))).alias("first_name"),
        F.initcap(F.concat(pick(SYLLABLES, seed, "ln1"), pick(SYLLABLES, seed, "ln2"), pick(SYLLABLES, seed, "ln3"))).alias("last_name"),
    )
    phone_number = F.element_at(
        F.array(
            F.format_string("+%d (555) %03d-%04d", draw_int(seed, "cc", 1, 999), draw_int(seed, "p3", 0, 999), draw_int(seed, "p4", 0, 9999)),
            F.format_string("%03d-%03d-%04d", draw_int(seed, "a3", 200, 999), draw_int(seed, "p3", 0, 999), draw_int(seed, "p4", 0, 9999)),
            F.format_string("(%03d)%03d-%04dx%d", draw_int(seed, "a3", 200, 999), draw_int(seed, "p3", 0, 999), draw_int(seed, "p4", 0, 9999), draw_int(seed, "ext", 1, 9999)),
            F.format_string("%03d.%03d.%04d", draw_int(seed, "a3", 200, 999), draw_int(seed, "p3", 0, 999), draw_int(seed, "p4", 0, 9999)),
        ),
        (draw_int(seed, "fmt", 0, 3) + 1).cast("int"),
    )
    users = users.select(
        F.struct(user_id(seed).alias("oid")).alias("_id"),
        "first_name", "last_name",
        F.lower(F.concat_ws("", F.col("first_name"), F.lit("."), F.col("last_name"), F.lit("@"), pick(MAIL_DOMAINS, seed, "dom"))).alias("email"),
        F.concat(F.lit("1"), F.left(phone_number, draw_int(seed, "cut", 12, 16).cast("int"))).alias("phone"),
        "registration_date",
    )

    products = _ids(spark, sizes["Products"]).select(
        F.struct(product_id(seed).alias("oid")).alias("_id"),
        product_name(seed).alias("name"),
        words(seed, "pdesc", 500, 80).alias("description"),
        draw_int(seed, "stock", 1, 10000).cast("int").alias("stock_quantity"),
        creation(seed).alias("creation_date"),
    )

    def with_user(df: DataFrame, field: str) -> DataFrame:
        return df.withColumn("user_oid", user_id(seed, parent_number(seed, field, sizes["Users"])))

    sessions = with_user(_ids(spark, sizes["UserSessions"]), "session_user").withColumn(
        "start_time", random_time(seed, "s_start", y2022, _YEAR - 1)
    )
    sessions = sessions.select(
        _oid("UserSessions", _stored(seed, "s_st", F.col("start_time"))).alias("_id"),
        F.struct(F.col("user_oid").alias("oid")).alias("user_id"),
        "start_time",
        (F.col("start_time") + F.make_dt_interval(mins=draw_int(seed, "s_len", 1, 30).cast("int"))).alias("end_time"),
        sample_subset(SITE_PAGES, 2, 6, seed, "pages").alias("pages_visited"),
        F.when(
            draw_int(seed, "devkind", 0, 1) == 1, pick(DESKTOP_SYSTEMS, seed, "desk")
        ).otherwise(F.concat_ws(" ", pick(PHONE_BRANDS, seed, "brand"), draw_int(seed, "model", 5, 10).cast("string"))).alias("device"),
        sample_subset(SESSION_ACTIONS, 2, 6, seed, "actions").alias("actions"),
    )

    n_hist = sizes["ProductPriceHistory"]
    history = _ids(spark, n_hist).withColumn(
        "product_oid", product_id(seed, unique_number(seed, n_hist, sizes["Products"]))
    )
    first_change = now - F.make_dt_interval(days=F.lit(365))
    changes = F.transform(
        F.sequence(F.lit(1), draw_int(seed, "n_changes", 4, 19).cast("int")),
        lambda i: F.struct(
            (i + F.pmod(F.xxhash64(F.lit(seed), F.lit("price"), F.col("id"), i), F.lit(901)).cast("int") + 100).alias("price"),
            (first_change + F.make_dt_interval(days=i * 18)).alias("date"),
        ),
    )
    history = history.select(
        _oid("ProductPriceHistory", _stored(seed, "h_st", first_change)).alias("_id"),
        F.struct(F.col("product_oid").alias("oid")).alias("product_id"),
        changes.alias("price_changes"),
        draw_int(seed, "current", 1, 10000).cast("int").alias("current_price"),
        F.lit("RUB").alias("currency"),
    )

    tickets = with_user(_ids(spark, sizes["SupportTickets"]), "ticket_user").withColumns({
        "status": pick(TICKET_STATUSES, seed, "t_status"),
        "created_at": now - F.make_dt_interval(days=F.lit(365)) + F.make_dt_interval(days=draw_int(seed, "t_day", 1, 300).cast("int")),
    })
    tickets = tickets.withColumn("_id", object_id("SupportTickets", _stored(seed, "t_st", F.col("created_at"))))
    tickets = derive_end_time(tickets, "created_at", F.col("status") == "Closed", seed, "t_end", 3, 6)
    tickets = tickets.select(
        F.struct(F.col("_id").alias("oid")).alias("_id"),
        F.struct(F.col("user_oid").alias("oid")).alias("user_id"),
        "status",
        pick(ISSUE_TYPES, seed, "issue").alias("issue_type"),
        F.transform(F.sequence(F.lit(1), F.lit(19)), lambda i: F.left(F.concat_ws(" ", F.transform(
            F.sequence(F.lit(1), F.lit(6)),
            lambda j: F.element_at(_lit_array(SYLLABLES), (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), i, j), F.lit(len(SYLLABLES))) + 1).cast("int")),
        )), F.lit(50))).alias("messages"),
        "created_at",
        (F.col("created_at") + F.make_dt_interval(days=F.lit(2))).alias("updated_at"),
        "end_date",
    )

    recs = _recommendations(spark, sizes["UserRecommendations"], sizes["Products"], seed, now)

    search = with_user(_ids(spark, sizes["SearchQueries"]), "search_user")
    searched = product_name(seed, parent_number(seed, "search_product", sizes["Products"]))
    searched_at = random_time(seed, "q_at", now - F.make_dt_interval(days=F.lit(180)), 180 * 86400)
    search = search.select(
        _oid("SearchQueries", searched_at).alias("_id"),
        F.struct(F.col("user_oid").alias("oid")).alias("user_id"),
        F.concat(words(seed, "qtext", 20, 4), F.left(searched, F.lit(10))).alias("query_text"),
        draw_int(seed, "resp_ms", 30, 3000).cast("int").alias("timestamp"),
        sample_subset(SEARCH_FILTERS, 2, 2, seed, "filters").alias("filters"),
        draw_int(seed, "results", 5, max(sizes["Products"], 5)).cast("int").alias("results_count"),
    )

    events = with_user(_ids(spark, sizes["EventLogs"]), "event_user").withColumn(
        "timestamp", now - F.make_dt_interval(days=F.lit(180)) + F.make_dt_interval(days=draw_int(seed, "e_day", 1, 180).cast("int"))
    )
    events = events.select(
        _oid("EventLogs", _stored(seed, "e_st", F.col("timestamp"))).alias("_id"),
        "timestamp",
        pick(SERVER_EVENT_TYPES, seed, "etype").alias("event_type"),
        F.struct(F.struct(F.col("user_oid").alias("oid")).alias("user"), words(seed, "edesc", 30, 5).alias("description")).alias("details"),
    )

    reviews = with_user(_ids(spark, sizes["ModerationQueue"]), "review_user").withColumns({
        "product_oid": product_id(seed, parent_number(seed, "review_product", sizes["Products"])),
        "moderation_status": pick(REVIEW_STATUSES, seed, "r_status"),
        "submitted_at": now - F.make_dt_interval(days=F.lit(180)) + F.make_dt_interval(days=draw_int(seed, "r_day", 1, 180).cast("int")),
    })
    reviews = reviews.withColumn(
        "review_end",
        F.when(
            F.col("moderation_status").isin("Success", "Broken"),
            F.col("submitted_at") + F.make_dt_interval(hours=draw_int(seed, "r_hours", 1, 6).cast("int")),
        ),
    )
    # Keep the first generated review of each (user, product) pair.
    reviews = keep_first(reviews, ["user_oid", "product_oid"], "id").select(
        _oid("ModerationQueue", _stored(seed, "r_st", F.col("submitted_at"))).alias("_id"),
        F.struct(F.col("user_oid").alias("oid")).alias("user_id"),
        F.struct(F.col("product_oid").alias("oid")).alias("product_id"),
        words(seed, "review", draw_int(seed, "r_len", 100, 200).cast("int"), 40).alias("review_text"),
        draw_int(seed, "rating", 1, 5).cast("int").alias("rating"),
        "moderation_status", "submitted_at", "review_end",
    )

    return {
        "Users": users, "UserSessions": sessions, "Products": products,
        "ProductPriceHistory": history, "SupportTickets": tickets,
        "UserRecommendations": recs, "SearchQueries": search, "EventLogs": events,
        "ModerationQueue": reviews,
    }


def synthesize_collection(
    spark: SparkSession, name: str, sizes: Mapping[str, int], seed: int, as_of: datetime
) -> DataFrame:
    """One of the nine collections, consistent with the others for the same
    ``sizes``, ``seed`` and ``as_of`` (its references resolve against them)."""
    return synthesize_collections(spark, sizes, seed, as_of)[name]


def _recommendations(spark: SparkSession, n: int, products: int, seed: int, now: Column) -> DataFrame:
    """Ten distinct products per list: row numbers ``start + j * step`` (mod
    ``products``) with ``9 * step`` below it."""
    start = draw_int(seed, "rec_start", 0, products - 1)
    step = draw_int(seed, "rec_step", 1, max(1, (products - 1) // 9))
    lists = _ids(spark, n).withColumn("recommended_products", F.transform(
        F.sequence(F.lit(0), F.lit(min(10, products) - 1)),
        lambda j: F.struct(product_id(seed, F.pmod(start + j * step, F.lit(products))).alias("oid")),
    ))
    updated = now - F.make_dt_interval(days=F.lit(180)) + F.make_dt_interval(days=draw_int(seed, "rec_day", 1, 15).cast("int"))
    return lists.select(
        _oid("UserRecommendations", _stored(seed, "rec_st", updated)).alias("_id"),
        "recommended_products",
        updated.alias("last_updated"),
    )


def synthesize_transactions(spark: SparkSession, n: int, seed: int, start_id: int = 1) -> DataFrame:
    """Transactions with consecutive ids from ``start_id``: users 100-10,000,
    signed amounts of magnitude 100-10,009, six currencies, dates in
    2022-2024 and a fraud flag true half the time."""
    ids = spark.range(start_id, start_id + n).withColumnRenamed("id", "transaction_id")
    key = "transaction_id"
    magnitude = draw_int(seed, "amount", 100, 10000, key) + draw_int(seed, "amount_extra", 0, 9, key)
    sign = F.when(draw_int(seed, "sign", 0, 1, key) == 1, F.lit(-1)).otherwise(F.lit(1))
    return ids.select(
        F.col(key),
        draw_int(seed, "user", 100, 10000, key).alias("user_id"),
        (magnitude * sign).cast("long").alias("amount"),
        pick(CURRENCIES, seed, "currency", key).alias("currency"),
        random_time(seed, "date", F.lit(datetime(2022, 1, 1)).cast("timestamp"), 3 * 365 * 86400, key).alias("transaction_date"),
        (draw_int(seed, "fraud", 0, 1, key) == 1).alias("is_fraud"),
    )
