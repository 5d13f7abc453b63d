"""How far the sources of a language differ in the words they use.

Every source gets a smoothed share for each term of its language, and two
sources are as far apart as a sum over all terms that depends on the two shares
alone. A share follows from how often the source has the term, so it is enough
to know how many terms occur ``a`` times in one source and ``b`` times in the
other.

These joint tables come from matrix products. Each block of terms has an
indicator column for every level of every source, a level being a count that
some term has there; the product of that matrix with its own transpose holds
the joint tables of all pairs of sources, which are then priced cell by cell.
All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.tables import saved, text_of

#: Terms whose products one task computes, and indicator columns of one matrix.
BLOCK, COLUMNS = 8192, 2560
#: Sources compared in one task; more are dealt out as pairs of such tiles.
TILE = 64
#: Distinct terms that a task counts before it hands them on.
HELD = 1_000_000

COUNTS = "lang string, source string, term string, count long, docs long"
PRICED = "lang string, a int, b int, value long, terms long"

#: A-Z become small letters, bytes outside terms become spaces.
_TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by (lang, source); the empty term stands for the documents."""
    counts: dict[tuple[str, str], Counter] = {}
    docs: dict[tuple[str, str], Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            held = docs[lang, source]
            yield pa.record_batch({
                "lang": pa.array([lang] * len(found), pa.string()),
                "source": pa.array([source] * len(found), pa.string()),
                "term": pa.array(found, pa.binary()).cast(pa.string()),
                "count": pa.array(found.values(), pa.int64()),
                "docs": pa.array([held[term] for term in found], pa.int64()),
            })
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            found = [b"", *terms(text)]
            counts.setdefault((lang, source), Counter()).update(found)
            docs.setdefault((lang, source), Counter()).update(set(found))
        if sum(map(len, counts.values())) > HELD:
            yield from counted()
    yield from counted()


def _div(a: Column, b: Column) -> Column:
    """Whole-number division."""
    return F.call_function("div", a, b)


def share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10**9 * (count + 2) / (total + 2 * terms))``.

    Divided in two steps, so that counts up to 10**13 don't overflow.
    """
    size = F.greatest(total + 2 * terms, F.lit(1))
    scaled = (count + 2) * 100_000
    return 1 + _div(scaled, size) * 10_000 + _div(scaled % size * 10_000, size)


def price(p: np.ndarray | Column, q: np.ndarray | Column) -> np.ndarray | Column:
    """``floor((p - q)**2 / (p + q))``; shares reach 10**9 + 1, so it fits 64 bits."""
    over, under = (p - q) * (p - q), p + q
    return _div(over, under) if isinstance(over, Column) else over // under


def joint_prices(shares: np.ndarray) -> np.ndarray:
    """For each pair of columns the sum of prices over all rows."""
    rows, sources = shares.shape
    prices = np.zeros((sources, sources), dtype=np.int64)
    # Terms of similar frequency share their levels, which keeps matrices small.
    shares = shares[np.argsort(shares.sum(axis=1))]
    size = max(1, COLUMNS // max(1, sources))
    for first in range(0, rows, size):
        part = shares[first : first + size]
        levels, column = np.unique(part + (np.arange(sources) << 32), return_inverse=True)
        indicators = np.zeros((len(part), len(levels)), dtype=np.float32)
        np.put_along_axis(indicators, column.reshape(part.shape), 1, axis=1)
        joint = indicators.T @ indicators  # whole numbers up to COLUMNS, exact in 32 bits
        a, b = np.nonzero(joint)
        worth = price(levels[a] & 0xFFFFFFFF, levels[b] & 0xFFFFFFFF) * joint[a, b].astype(np.int64)
        # A part's sums stay far below 2**53, so adding them as doubles is exact.
        sums = np.bincount((levels[a] >> 32) * sources + (levels[b] >> 32), worth, sources * sources)
        prices += sums.astype(np.int64).reshape(sources, sources)
    return prices


def _price_block(cells: pa.Table, sources: pa.Table) -> pa.Table:
    """Prices of all pairs of sources over the terms of one block."""
    places, tiles = sources["place"].to_numpy(), sources["tile"].to_numpy()
    order = np.argsort(places)
    places, tiles = places[order], tiles[order]
    names = cells["term"].combine_chunks().dictionary_encode()
    shares = np.tile(sources["absent"].to_numpy()[order], (len(names.dictionary), 1))
    shares[names.indices.to_numpy(), np.searchsorted(places, cells["place"].to_numpy())] = cells["share"].to_numpy()
    prices = joint_prices(shares)
    # Pairs inside one tile, or between the two.
    a, b = np.nonzero(np.triu(np.ones_like(prices), 1) * ((tiles[:, None] != tiles) | (tiles[0] == tiles[-1])))
    return pa.table({
        "lang": pa.array([sources["lang"][0].as_py()] * len(a), pa.string()),
        "a": pa.array(places[a], pa.int32()), "b": pa.array(places[b], pa.int32()),
        "value": prices[a, b], "terms": np.full(len(a), len(shares)),
    })


def _tiled(rows: DataFrame) -> DataFrame:
    """Each row once for every pair of tiles that its own is part of."""
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    return rows.select("*", other).withColumn("low", F.least("tile", "other")).withColumn(
        "high", F.greatest("tile", "other")
    )


def _distances(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for each source and each other one of its language."""
    keys = ("lang", "block", "low", "high")
    per_lang = sources.groupBy("lang").agg(F.max("blocks").alias("blocks"), F.max("tiles").alias("tiles"))
    tasks = per_lang.agg(F.sum(F.col("blocks") * F.col("tiles") * (F.col("tiles") + 1) / 2)).first()[0]
    tasks = min(20_000, 4 * int(tasks or 1))
    left = _tiled(cells.withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")))
    right = _tiled(sources).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    priced = (
        left.select(*keys, "term", "place", "share").repartition(tasks, *keys).groupBy(*keys)
        .cogroup(right.select(*keys, "place", "tile", "absent").repartition(tasks, *keys).groupBy(*keys))
        .applyInArrow(_price_block, PRICED)
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))
    )

    def side(name: str) -> DataFrame:
        return sources.select(
            "lang", F.col("place").alias(name), F.col("source").alias(f"source_{name}"), F.col("absent").alias(f"absent_{name}"),
            *(["kept"] if name == "a" else []),
        )

    # Terms that neither source's tile has were in no block.
    rest = (F.col("kept") - F.col("terms")) * price(F.col("absent_a"), F.col("absent_b"))
    pairs = priced.join(side("a"), ["lang", "a"]).join(side("b"), ["lang", "b"]).withColumn("value", F.col("value") + rest)
    both = F.array(*[
        F.struct(F.col(f"source_{x}").alias("source"), F.col(f"source_{y}").alias("item")) for x, y in ("ab", "ba")
    ])
    return pairs.select("lang", "value", F.explode(both).alias("pair")).select("lang", "pair.*", "value")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def compare_sources(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    least_docs: int = 10,
    telling: int = 10,
) -> DataFrame:
    """Distances between the sources of each language, and each source's telling terms.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the item
    is another source of the language and the value their distance; in part
    ``term`` it is one of up to ``telling`` terms that the source uses more than
    its language does. The largest value comes first, and ties go by item.

    Terms count if at least ``least_docs`` documents of the language have them.
    Null languages, sources and texts count as empty ones. Sources without any
    term take part, repeated rows count as often as they come, an empty table
    gives no rows, and other columns are ignored.
    """
    texts = docs.select(
        text_of(docs[lang_col]).alias("lang"), text_of(docs[source_col]).alias("source"),
        text_of(docs[text_col]).cast("binary").alias("text"),
    )
    found = saved(
        texts.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")),
        "term-counts",
    )
    in_lang = saved(
        found.where("term != ''").groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count")).where(F.col("docs") >= least_docs)
        .drop("docs"),
        "kept-terms",
    )
    cells = saved(found.where("term != ''").drop("docs").join(in_lang, ["lang", "term"]), "kept-counts")

    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    size = F.count("*").over(Window.partitionBy("lang"))
    sources = saved(
        found.where("term = ''").select("lang", "source", number.alias("place"), size.alias("sources"))
        .join(cells.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(in_lang.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_count").alias("lang_total")), "lang", "left")
        .na.fill(0, ["total", "kept", "lang_total"])
        .select(
            "lang", "source", "place", "total", "kept", "lang_total",
            share(F.lit(0), F.col("total"), F.col("kept")).alias("absent"),
            _div(F.col("place"), F.lit(TILE)).cast("int").alias("tile"),
            F.ceil(F.col("sources") / TILE).cast("int").alias("tiles"),
            F.greatest(F.ceil(F.col("kept") / BLOCK), F.lit(1)).cast("int").alias("blocks"),
        ),
        "sources",
    )
    shares = share(F.col("count"), F.col("total"), F.col("kept"))
    cells = saved(cells.join(sources, ["lang", "source"]).withColumn("share", shares), "shares")
    usual = share(F.col("lang_count"), F.col("lang_total"), F.col("kept"))
    telling_terms = cells.withColumn("usual", usual).where("share > usual").select(
        "lang", "source", F.col("term").alias("item"), price(F.col("share"), F.col("usual")).alias("value")
    )
    return _ranked(_distances(cells, sources), "pair").unionByName(
        _ranked(telling_terms, "term").where(F.col("rank") <= telling)
    )
