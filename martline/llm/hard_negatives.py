"""Hard negatives for contrastive training, found in packed R-trees.

For an anchor and one of its positives, the hardest useful negatives are rows
of other labels that score high against the anchor, but stay within a window
below the positive: above it they may be unlabelled positives.

Vectors are packed by sort-tile-recursion: sorted by label and by their widest
coordinate into segments, and within a segment coordinate by coordinate into
leaves. Every node knows the smallest box around its vectors, and so the
interval in which all their inner products with an anchor lie. A search opens
the node with the highest end first, and leaves out nodes outside its window or
strictly below what it has already found. Its results are exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.tables import saved
from martline.llm.vectors import finite, matrix, meet, same_width

#: Vectors of a leaf, children of any other node, and vectors of one segment.
LEAF, FANOUT, SEGMENT = 256, 8, 8192


def tiles(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers of ``points`` in leaves of up to ``leaf``, by sort-tile-recursion."""
    widest = np.argsort(-np.ptp(points, axis=0), kind="stable") if len(points) else []

    def cut(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = -(-len(rows) // leaf)
        if pages <= 1:
            return [rows] if len(rows) else []
        left = len(widest) - depth
        slabs = pages if left <= 1 else int(np.ceil(pages ** (1 / left)))
        rows = rows[np.argsort(points[rows, widest[min(depth, len(widest) - 1)]], kind="stable")]
        size = -(-pages // slabs) * leaf
        return [part for i in range(0, len(rows), size) for part in cut(rows[i : i + size], depth + 1)]

    return cut(np.arange(len(points)), 0)


class Tree:
    """A packed R-tree over points with a label and an id each."""

    def __init__(self, points: np.ndarray, labels: np.ndarray, ids: np.ndarray, leaf: int = LEAF, fanout: int = FANOUT):
        leaves = tiles(points, leaf)
        self.points = [points[rows] for rows in leaves]
        self.labels = [labels[rows] for rows in leaves]
        self.ids = [ids[rows] for rows in leaves]
        low, high = [p.min(axis=0) for p in self.points], [p.max(axis=0) for p in self.points]
        #: Of each node its children; leaves have none and come first.
        self.children: list[range] = [range(0)] * len(leaves)
        level = range(len(leaves))
        while len(level) > 1:
            for first in range(level.start, level.stop, fanout):
                below = range(first, min(first + fanout, level.stop))
                self.children.append(below)
                low.append(np.min(low[below.start : below.stop], axis=0))
                high.append(np.max(high[below.start : below.stop], axis=0))
            level = range(level.stop, len(self.children))
        self.low, self.high = np.array(low), np.array(high)

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each node the least and the greatest inner product that its box allows."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        return self.low @ up + self.high @ down, self.high @ up + self.low @ down

    def search(self, query: "Query", k: int, same_label: bool, window: tuple[float, float]) -> list[tuple[int, int]]:
        """The best ``k`` ``(score, id)`` with scores inside ``window``, ends included."""
        least, most = window
        worst, best = query.intervals
        root = len(self.children) - 1
        found: list[tuple[int, int]] = []  # of (-score, id), best first
        queue = [(-best[root], root)]
        while queue:
            end, node = heapq.heappop(queue)
            floor = -found[-1][0] if len(found) == k else least
            if -end < floor:
                break
            for child in self.children[node]:
                if best[child] >= floor and worst[child] <= most:
                    heapq.heappush(queue, (-best[child], child))
            if self.children[node]:
                continue
            scores, same = query.leaf(node)
            fits = np.flatnonzero((scores >= floor) & (scores <= most) & (same == same_label))
            if len(fits):
                ids, fitting = self.ids[node][fits], scores[fits]
                first = np.lexsort((ids, -fitting))[:k]
                found = sorted([*found, *zip((-fitting[first]).tolist(), ids[first].tolist())])[:k]
        return [(int(-score), number) for score, number in found]


class Query:
    """One anchor before one tree; what is known of a leaf serves all its searches."""

    def __init__(self, tree: Tree, anchor: int, label: object, point: np.ndarray):
        self.tree, self.anchor, self.label, self.point = tree, anchor, label, point
        self.intervals = tree.intervals(point)
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def leaf(self, node: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores of a leaf's points, and which have the anchor's label; its own score is null."""
        if node not in self.known:
            scores = self.tree.points[node] @ self.point
            scores[self.tree.ids[node] == self.anchor] = np.nan
            self.known[node] = scores, self.tree.labels[node] == self.label
        return self.known[node]


def _queries(segment: pa.Table, anchors: pa.Table):
    """``(tree, query, row)`` for every anchor, its row as a dict without the vector."""
    if not segment.num_rows or not anchors.num_rows:
        return
    points, asked = same_width(matrix(segment["point"]), matrix(anchors["point"]))
    column = lambda name: segment[name].to_numpy()
    tree = Tree(points, column("label"), column("id"))
    for row, point in zip(anchors.drop_columns(["point"]).to_pylist(), asked):
        yield tree, Query(tree, row["id"], row["label"], point), row


def _table(rows: list[tuple], names: str) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names.split())
    return pa.table({name: pa.array(c, type=pa.int64()) for name, c in zip(names.split(), columns)})


def _longs(names: str) -> str:
    return ", ".join(f"{name} long" for name in names.split())


def mine(
    table: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its positives.

    Anchors are the rows where ``anchors`` holds. A row's score is its inner
    product with the anchor after every component was multiplied by ``scale``
    and rounded down, so scores are whole numbers and don't depend on the order
    of adding (as long as they stay below 2**53). An anchor's positives are the
    ``positives`` best other rows of its label. Negatives have another label
    and score between ``window`` percent of the positive's score, ends included;
    the best come first, and ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows without an id, label or vector, or with a null or
    non-finite component, take no part. Of rows that repeat an id, the one with
    the smallest label and vector does. Short vectors count as if zeros
    followed. An empty table gives no rows; other columns are ignored.
    """
    point = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = table.select(
        table[id_col].cast("long").alias("id"), table[label_col].alias("label"),
        table[vector_col].alias("vector"), anchors.alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")))
    rows = saved(
        rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
        .select("id", "row.*").withColumn("point", point).drop("vector"),
        "points",
    )
    segments = max(1, -(-rows.count() // SEGMENT))
    packed = saved(
        rows.select("id", "label", "point").repartitionByRange(segments, "label", F.col("point")[0], "id")
        .withColumn("segment", F.spark_partition_id()),
        "packed",
    )
    asked = rows.where("anchor").select("id", "label", "point")

    def best_positives(segment: pa.Table, block: pa.Table) -> pa.Table:
        return _table([
            (row["id"], other, score)
            for tree, query, row in _queries(segment, block)
            for score, other in tree.search(query, positives, True, (-np.inf, np.inf))
        ], "anchor_id positive_id positive_score")

    def best(found: DataFrame, count: int, score: str, other: str, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    chosen = best(
        meet(packed, asked, best_positives, _longs("anchor_id positive_id positive_score")),
        positives, "positive_score", "positive_id", "anchor_id",
    )
    with_positives = saved(asked.join(
        chosen.groupBy(F.col("anchor_id").alias("id")).agg(
            F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
        ), "id",
    ), "positives")

    def best_negatives(segment: pa.Table, block: pa.Table) -> pa.Table:
        return _table([
            (row["id"], positive["positive_id"], other, positive["positive_score"], score)
            for tree, query, row in _queries(segment, block)
            for positive in row["positives"]
            for score, other in tree.search(query, negatives, False, (
                -(-positive["positive_score"] * window[0] // 100), positive["positive_score"] * window[1] // 100,
            ))
        ], "anchor_id positive_id negative_id positive_score negative_score")

    names = "anchor_id positive_id negative_id positive_score negative_score"
    found = meet(packed, with_positives, best_negatives, _longs(names))
    return best(found, negatives, "negative_score", "negative_id", "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
