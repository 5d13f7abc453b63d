"""Reproducible pseudo-random draws for data synthesis.

A draw is a 64-bit hash of ``(seed, field, key)``. Unlike ``rand(seed)``,
whose stream depends on how rows are split into partitions, a draw depends
only on its inputs, so a synthesized table is the same for any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def draw(seed: int, field: str, *keys: str | Column) -> Column:
    """A signed 64-bit hash of the seed, a field name and the key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(field), *[_col(k) for k in keys])


def draw_int(seed: int, field: str, lo: int | Column, hi: int | Column, *keys: str | Column) -> Column:
    """An integer in ``[lo, hi]`` (inclusive), uniform up to 2^-64 bias.

    Drawn for each ``id`` unless other keys are given.
    """
    lo_c = F.lit(lo) if isinstance(lo, int) else lo
    hi_c = F.lit(hi) if isinstance(hi, int) else hi
    return (lo_c + F.pmod(draw(seed, field, *(keys or ("id",))), (hi_c - lo_c + 1).cast("long"))).cast("long")
