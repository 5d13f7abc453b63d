"""Approximate nearest neighbours with a permutation index.

Each vector is represented by the pivots nearest to it, in order. Vectors that
resemble each other see the same pivots in nearly the same order, so a query
ranks vectors by the footrule distance of the two orders, and only the best are
compared with it exactly.

Vectors lie in segments. Within a segment every pivot has an inverted file of
the vectors that list it and the place it has there; a query reads the files of
its own pivots only. Each segment reranks its best candidates and returns its
nearest, of which the nearest of all remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.tables import saved
from martline.llm.vectors import finite, matrix, meet, same_width

#: Vectors that serve as pivots, and how many they are chosen from, drawn by their hash.
PIVOTS, DRAWN = 256, 2048
#: Pivots in the order that represents a vector.
LISTED = 64
#: Vectors of one segment, about.
SEGMENT = 8192
#: Share of a segment that is compared exactly, and the least number.
RERANKED, LEAST = 1 / 10, 512

FOUND = "query_id long, vec_id long, score double"


def raised(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more component that gives all of them the same length.

    Among such vectors the largest inner product with a query, whose own last
    component is zero, belongs to the nearest one.
    """
    rest = np.maximum(length**2 - (vectors**2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """For each vector the numbers of the pivots nearest to it, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :listed]


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the vectors, each chosen farthest from those before it.

    Pivots that lie close together would come in a chance order.
    """
    chosen, nearness = [0], vectors @ vectors[0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearness.argmin()))
        nearness = np.maximum(nearness, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


class InvertedFiles:
    """For each pivot the vectors that list it, and the place it has in their order."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.count, self.listed = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        vectors, places = np.divmod(by_pivot, self.listed)
        ends = np.cumsum(np.bincount(orders.ravel(), minlength=pivots))[:-1]
        self.files = list(zip(np.split(vectors, ends), np.split(places, ends)))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """The footrule distance of every vector's order from ``order``.

        A pivot missing from an order counts as if it came right behind its end.
        Two orders without a common pivot are ``listed * (listed + 1)`` apart;
        a common one brings them closer by twice its distance from the end, in
        the order where it comes later.
        """
        closer = np.zeros(self.count, dtype=np.int64)
        for place, pivot in enumerate(order):
            vectors, places = self.files[pivot]
            closer[vectors] += self.listed - np.maximum(places, place)
        return self.listed * (self.listed + 1) - 2 * closer


def _search(
    segment: pa.Table, queries: pa.Table, sample: np.ndarray, length: float, k: int, reranked: float, least: int
) -> pa.Table:
    found: list[tuple[int, int, float]] = []
    if segment.num_rows and queries.num_rows:
        vectors, asked, sample = same_width(matrix(segment["vector"]), matrix(queries["vector"]), sample)
        pivots = spread_out(raised(sample, length), PIVOTS)
        listed = min(LISTED, len(pivots))
        files = InvertedFiles(nearest_pivots(raised(vectors, length), pivots, listed), len(pivots))
        orders = nearest_pivots(np.pad(asked, ((0, 0), (0, 1))), pivots, listed)
        sharers = segment["ids"].to_pylist()
        firsts = np.array([ids[0] for ids in sharers])
        enough = min(len(vectors), max(least, k + 1, int(len(vectors) * reranked)))
        for query, vector, order in zip(queries["id"].to_pylist(), asked, orders):
            distances = files.footrule(order)
            near = np.argpartition(distances, enough - 1)[:enough]
            scores = (vectors[near] * vector).sum(axis=1)
            best = np.lexsort((firsts[near], -scores))[: k + 1]
            rows = sorted((-scores[i], other) for i in best for other in sharers[near[i]] if other != query)
            found += [(query, other, -score) for score, other in rows[:k]]
    columns = list(zip(*found)) or [(), (), ()]
    kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table({name: pa.array(c, type=kind) for (name, kind), c in zip(kinds.items(), columns)})


def find_nearest(
    table: DataFrame,
    asked: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    reranked: float = RERANKED,
    least: int = LEAST,
) -> DataFrame:
    """The ``k`` rows with the largest inner product, for each row where ``asked`` holds.

    Returns ``query_id, rank, vec_id, score``, nearest first; ties go to the
    smaller id, and tables with fewer rows give all of them. The search is
    approximate: ``reranked`` is the share of vectors compared exactly, and
    tables of up to ``least`` vectors are searched exactly.

    Rows without an id, and vectors that are null, empty, zero or hold a null or
    non-finite component, take no part. Of rows that repeat an id, the one with
    the smallest vector does. Short vectors count as if zeros followed. Equal
    vectors are searched once, whatever their number. An empty table gives no
    rows; other columns are ignored.
    """
    vector = table[vector_col]
    rows = table.select(table[id_col].cast("long").alias("id"), vector.alias("vector"), asked.alias("asked")).where(
        F.col("id").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    )
    rows = saved(rows.groupBy("id").agg(F.min(F.struct("vector", "asked")).alias("row")).select("id", "row.*"), "vectors")
    # Only the first k + 1 rows with one vector can be among the nearest k others.
    first = Window.partitionBy("vector").orderBy("id")
    distinct = saved(
        rows.select("vector", "id", F.row_number().over(first).alias("place")).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "distinct-vectors",
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest = distinct.agg(F.count("*"), F.max(squares)).first()
    drawn = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(DRAWN).toArrow()
    sample, length = matrix(drawn["vector"]), (longest or 0) ** 0.5
    segment = F.pmod(F.xxhash64("vector"), F.lit(max(1, -(-count // SEGMENT)))).cast("int")

    def search(part: pa.Table, queries: pa.Table) -> pa.Table:
        return _search(part, queries, sample, length, k, reranked, least)

    found = meet(distinct.withColumn("segment", segment), rows.where("asked").select("id", "vector"), search, FOUND)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
