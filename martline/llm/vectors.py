"""Helpers for searches over embeddings: which vectors take part, and how queries meet them.

A search compares a stated set of queries with a whole table. Neither side is
ever in one place: vectors lie in segments, queries in blocks, and each task
gets one segment and one block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries that meet a segment together.
BLOCK = 16_384
#: Tasks of one search at most; beyond that each takes several pairs in turn.
TASKS = 20_000


def finite(vector: Column) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column as rows; short ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), max(sizes, default=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices with columns of zeros added, so that all have as many as the widest."""
    width = max(m.shape[1] for m in matrices)
    return [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in matrices]


def meet(
    vectors: DataFrame, queries: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``answer(segment, block)`` for every segment of ``vectors`` and block of ``queries``.

    ``vectors`` has a column ``segment``; each segment has to fit into a task.
    Queries are dealt into blocks by their ``id``. Either table may be empty. Each
    segment and block have a task of their own; only beyond ``TASKS`` pairs of them does a
    task take several, all as many as the others or one more.
    """
    last, asked = vectors.agg(F.max("segment")).first()[0], queries.count()
    segments, blocks = (0 if last is None else last + 1), -(-asked // BLOCK)
    if not segments or not blocks:
        return vectors.sparkSession.createDataFrame([], schema)
    tasks = min(TASKS, segments * blocks)
    task = F.pmod(F.col("segment").cast("long") * blocks + F.col("block"), F.lit(tasks)).cast("int")
    left = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1)))
    )

    # Dealt by a hash of their keys, some pairs would share a task while other tasks have none.
    left, right = [
        side.withColumn("task", task).repartitionById(tasks, F.col("task")).groupBy("task", "segment", "block")
        for side in (left, right)
    ]
    return left.cogroup(right).applyInArrow(answer, schema)
