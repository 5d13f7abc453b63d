"""SimHash near-de-duplication by ball hashing that meets in the middle.

Two fingerprints at most ``d`` bits apart have a common variant within half of
``d`` bits of each. So every fingerprint emits the variants around it, a
shuffle on the variants brings partners together, and the bit distance of each
pair found is checked. Equal fingerprints are handled once.

For an odd distance one side has to go one bit further, and the number of
variants grows steeply with each bit. A first pass therefore finds out which
fingerprints have any partner: it leaves out one block of bits at a time, so
that for one of the blocks fewer differing bits remain and the smaller ball
suffices on both sides. Only its finds emit the larger balls.
"""

from __future__ import annotations

import json
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.components import connected
from martline.llm.tables import placed, saved, text_of, without_places

BITS = 64
#: Blocks of bits that the first pass leaves out in turn.
BLOCKS = 3
SEED = 42
#: Shingles hashed at a time, to bound the memory that one long text takes.
CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority of the shingles' hash bits, as a signed 64-bit number.

    Only A-Z are lower-cased; words end at ASCII white space. A text with fewer
    words than a shingle is one shingle, one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, CHUNK):
        part = words[start : min(start + CHUNK, count) + shingle_words - 1]
        columns = [part[i:] for i in range(min(shingle_words, len(part)))]
        hashes = np.array([digest(b" ".join(s), SEED) for s in zip(*columns)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int):
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _flips(positions: range | list[int], radius: int) -> list[int]:
    """Every set of up to ``radius`` of the bits, as a mask."""
    return [sum(1 << p for p in c) for n in range(radius + 1) for c in combinations(positions, n)]


def _variants(masks: list[dict[str, int]]) -> Column:
    """A constant array of masks, one output row for each."""
    kind = f"array<struct<{','.join(f'{k}:bigint' for k in masks[0])}>>"
    return F.explode(F.from_json(F.lit(json.dumps(masks)), kind))


def _with_partners(prints: DataFrame, max_distance: int) -> DataFrame:
    """The distinct fingerprints that may have another within the distance.

    Pairs within it are never missed; a few others may come along.
    """
    masks = []
    for block in range(BLOCKS):
        kept = [p for p in range(BITS) if p * BLOCKS // BITS != block]
        keep = _signed(sum(1 << p for p in kept))
        masks += [{"keep": keep, "flip": _signed(f)} for f in _flips(kept, max_distance // 2)]
    emitted = prints.select("print", _variants(masks).alias("v")).select(
        "print", F.col("print").bitwiseAND(F.col("v.keep")).bitwiseXOR(F.col("v.flip")).alias("variant")
    )
    same = Window.partitionBy("variant")
    return (
        emitted.select("print", F.min("print").over(same).alias("low"), F.max("print").over(same).alias("high"))
        .where("low != high").select("print").distinct()
    )


def link(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within the distance.

    ``prints`` has one column ``print`` of distinct numbers. At each variant,
    every fingerprint around it is linked to the smallest one in the inner
    ball. All of these are within the distance, and any two fingerprints within
    the distance get a common neighbour, so the groups are those of all pairs,
    while the links only grow with the number of fingerprints.
    """
    if max_distance <= 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    near = max_distance // 2
    ball = [
        {"flip": _signed(f), "near": int(f.bit_count() <= near)}
        for f in _flips(range(BITS), max_distance - near)
    ]
    some = saved(_with_partners(prints, max_distance), "with-partners")
    around = some.select("print", _variants(ball).alias("v")).select(
        "print", F.col("print").bitwiseXOR(F.col("v.flip")).alias("variant"), "v.near"
    )
    hub = F.min(F.when(F.col("near") == 1, F.col("print"))).over(Window.partitionBy("variant"))
    return (
        around.select("print", hub.alias("hub"))
        .where("hub != print").distinct()
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("hub"))) <= max_distance)
        .select(F.col("print").alias("a"), F.col("hub").alias("b"))
    )


def find_near_copies(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str = "doc_id", text_col: str = "text",
    stored: bool = False,
) -> DataFrame:
    """``doc_id, fingerprint, component_id, kept, place`` for each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to. One row of
    each component is kept, the one with that id (null ids come last). A null
    text is empty; texts without words have fingerprint 0 and are linked like
    any other. Other columns are ignored; an empty table gives no rows.
    Set ``stored`` if ``docs`` is a Parquet table as it was read, which saves
    writing it again.
    """
    return _find_near_copies(placed(docs, stored), shingle_words, max_distance, id_col, text_col)


def _find_near_copies(
    rows: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    text = text_of(F.col("row")[text_col])
    found = saved(
        rows.select(F.col("row")[id_col].alias("id"), "place", _fingerprints(shingle_words)(text).alias("print")),
        "fingerprints",
    )
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "place")
    prints = saved(found.groupBy("print").agg(F.min(first).alias("first")), "distinct-fingerprints")
    groups = connected(link(prints.select("print"), max_distance))
    grouped = prints.join(groups, prints["print"] == groups["node"])
    firsts = grouped.groupBy("root").agg(F.min("first").alias("group_first"))
    of_print = saved(
        prints.join(grouped.select("print", "root").join(firsts, "root"), "print", "left")
        .select("print", F.coalesce("group_first", "first").alias("first")),
        "fingerprint-groups",
    )
    return found.join(of_print, "print").select(
        F.col("id").alias("doc_id"), F.col("print").alias("fingerprint"),
        F.col("first.id").alias("component_id"), (F.col("place") == F.col("first.place")).alias("kept"), "place",
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str = "doc_id", text_col: str = "text",
    stored: bool = False,
) -> DataFrame:
    """``docs`` with one document of each group of near copies, columns unchanged.

    See ``find_near_copies`` for which one stays and for ``stored``.
    """
    rows = placed(docs, stored)
    found = _find_near_copies(rows, shingle_words, max_distance, id_col, text_col)
    return without_places(rows, saved(found.where("not kept").select("place"), "dropped"))
