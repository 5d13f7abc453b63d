"""Nearest neighbours and hard negatives against comparing everything with everything."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from martline.llm import vectors as searches
from martline.llm.hard_negatives import mine, tiles
from martline.llm.nearest import InvertedFiles, find_nearest

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, segment string"
RNG = np.random.default_rng(7)


def rows_of(vectors, labels=None):
    labels = [int(i) % 3 for i in range(len(vectors))] if labels is None else labels
    return [(i, [float(x) for x in v], int(l), "x", None) for i, (v, l) in enumerate(zip(vectors, labels))]


def odd_rows():
    """Made-up vectors that take no part, or repeat others."""
    return [
        (None, [1.0, 2.0], 1, None, None), (900, None, 1, None, None), (901, [], 1, None, None),
        (902, [0.0, 0.0], None, None, None), (903, [1.0, None], 1, None, None),
        (904, [1.0, math.nan], 1, None, None), (905, [math.inf, 1.0], 1, None, None),
    ]


def best_scores(vectors, query, k):
    scores = (np.float32(vectors).astype(float) * np.float32(vectors[query]).astype(float)).sum(axis=1)
    scores[query] = -np.inf
    order = np.lexsort((np.arange(len(vectors)), -scores))[: min(k, len(vectors) - 1)]
    return [(int(i), float(scores[i])) for i in order]


def test_small_tables_are_searched_exactly(spark):
    # Vectors of several lengths, the first 40 of them the same one.
    vectors = RNG.normal(size=(300, 6)) * RNG.uniform(0.2, 3, size=(300, 1))
    vectors[:40] = vectors[0]
    found = find_nearest(
        spark.createDataFrame(rows_of(vectors) + odd_rows() + rows_of(vectors)[:5], SCHEMA), F.col("vec_id") % 10 == 0, k=7
    ).collect()
    assert len(found) == 30 * 7
    for query in range(0, 300, 10):
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        want = best_scores(vectors, query, 7)
        assert [g[1] for g in got] == [w[0] for w in want]
        assert [g[2] for g in got] == pytest.approx([w[1] for w in want])


def test_few_or_no_rows(spark):
    two = spark.createDataFrame(rows_of([[1, 0], [0, 1]]), SCHEMA)
    found = find_nearest(two, F.lit(True), k=20).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(0, 1), (1, 0)]
    for table in (two.limit(0), spark.createDataFrame(odd_rows(), SCHEMA)):
        assert find_nearest(table, F.lit(True)).isEmpty()
        assert mine(table.where("vec_id is null or vec_id != 902"), F.lit(True)).isEmpty()


@pytest.mark.parametrize("lengths", [(1, 1), (0.5, 1)])
def test_recall_without_any_structure_in_the_vectors(spark, lengths):
    vectors = RNG.normal(size=(9000, 24))
    vectors *= (RNG.uniform(*lengths, size=9000) / np.linalg.norm(vectors, axis=1))[:, None]
    vectors[:2500] = vectors[0] + RNG.normal(size=(2500, 24)) * 0.04  # many near copies
    found = find_nearest(spark.createDataFrame(rows_of(vectors), SCHEMA), F.col("vec_id") % 90 == 0, k=10).collect()
    hits = {(r.query_id, r.vec_id) for r in found}
    wanted = {(q, i) for q in range(0, 9000, 90) for i, _ in best_scores(vectors, q, 10)}
    assert len(found) == 1000 and len(hits & wanted) >= 900


@pytest.mark.parametrize("most", [20_000, 5])
def test_segments_and_blocks_are_spread_evenly(spark, monkeypatch, most):
    monkeypatch.setattr(searches, "BLOCK", 100)
    monkeypatch.setattr(searches, "TASKS", most)
    table = spark.range(700).select("id", (F.col("id") % 7).cast("int").alias("segment"))

    def sizes(segment, block):
        return pa.table({"task": [TaskContext.get().partitionId()], "rows": [segment.num_rows], "asked": [block.num_rows]})

    found = searches.meet(table, spark.range(250), sizes, "task long, rows long, asked long").collect()
    assert len(found) == 7 * 3 and {r.rows for r in found} == {100} and sum(r.asked for r in found) == 7 * 250
    pairs = np.bincount([r.task for r in found])
    assert len(pairs) == min(most, 21) and max(pairs) - min(pairs) <= 1


def test_footrule_equals_its_definition():
    orders = np.array([RNG.permutation(12)[:5] for _ in range(200)])
    files = InvertedFiles(orders, 12)

    def places(order):
        return np.array([list(order).index(p) if p in order else 5 for p in range(12)])

    for order in orders[:20]:
        assert files.footrule(order).tolist() == [abs(places(order) - places(o)).sum() for o in orders]


def slow_negatives(vectors, labels, anchor, positives, negatives, window):
    points = np.floor(np.float32(vectors).astype(float) * 256).astype(int)
    scores = [int(s) for s in points @ points[anchor]]
    order = sorted((i for i in range(len(labels)) if i != anchor), key=lambda i: (-scores[i], i))
    for p in [i for i in order if labels[i] == labels[anchor]][:positives]:
        fits = [i for i in order if labels[i] != labels[anchor] and window[0] * scores[p] <= 100 * scores[i] <= window[1] * scores[p]]
        yield from ((anchor, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fits[:negatives], 1))


def test_hard_negatives_equal_all_pairs(spark):
    vectors = RNG.normal(size=(1500, 5))
    vectors[200:700] = np.round(vectors[200:700])  # many ties
    vectors[700:1200] = vectors[700]  # a third of the rows the same
    labels = RNG.integers(0, 4, size=1500)
    table = spark.createDataFrame(rows_of(vectors, labels) + odd_rows()[:3] + odd_rows()[4:], SCHEMA)
    found = mine(table, F.col("vec_id") % 50 == 0, positives=3, negatives=4)
    wanted = [row for a in range(0, 1500, 50) for row in slow_negatives(vectors, labels, a, 3, 4, (30, 90))]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_tiles_hold_every_point_once():
    for count, leaf in ((0, 4), (1, 4), (4, 4), (1000, 7), (300, 100)):
        found = tiles(RNG.normal(size=(count, 3)), leaf)
        assert sorted(i for rows in found for i in rows) == list(range(count))
        assert all(len(rows) <= leaf for rows in found)
