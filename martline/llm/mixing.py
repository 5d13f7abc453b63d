"""Mixing sources to target weights by capped water-filling.

Each source gets words in proportion to its weight, but no more than
``max_epochs`` times what it holds; what a capped source can't take goes to the
others by weight. A target of, say, 1.4 times a source's size means one whole
repetition of all its documents, and a fraction of 0.4: documents in a seeded
random order until that many words are reached, the last one in part. Sources
thus meet their targets to the word.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.tables import SPACE_CHARS, SPACES, WORD, saved, text_of

#: Random draws are non-negative 63-bit numbers; their first 12 bits cut each
#: source, however large, into parts whose sizes are summed separately.
DRAW_BITS, PART_BITS = 63, 12


class Mix(NamedTuple):
    """What to mix: weights by the order of source names, repeated as needed."""

    weights: tuple[int, ...]
    share: float
    max_epochs: int = 2
    seed: int = 42


def _columns(docs: DataFrame, mix: Mix, id_col: str, text_col: str, source_col: str) -> dict[str, Column]:
    text = text_of(docs[text_col])
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return {
        # Never null, so that joins find rows without a source too.
        "key": F.coalesce(F.concat(F.lit("="), docs[source_col].cast("string")), F.lit("")),
        "size": F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, SPACES))).otherwise(0).cast("long"),
        "draw": F.shiftrightunsigned(F.xxhash64(F.lit(mix.seed), docs[id_col], text), 64 - DRAW_BITS),
    }


def fill(sources: DataFrame, mix: Mix) -> DataFrame:
    """``sources(key, source_size)`` with each one's ``target``.

    Sources are ordered by how soon they reach their cap. If all before one
    are capped, ``level`` is the words per weight left for it and those behind;
    the first that stays below its cap sets the level of all that do.
    """
    names = Window.orderBy(F.col("key") == "", "key")
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    capped = sources.withColumn(
        "weight", F.get(weights, (F.row_number().over(names) - 1) % len(mix.weights))
    ).withColumn("cap", F.col("source_size") * float(mix.max_epochs))
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    behind = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * mix.share
    return (
        capped.withColumn("level", (budget - before) / behind).withColumn("place", F.row_number().over(soonest))
        .withColumn("open", F.min(
            F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("place", "level"))
        ).over(everything))
        .select("key", "source_size", F.least(
            "cap", F.coalesce(F.col("open.level") * F.col("weight"), "cap")
        ).alias("target"))
    )


def _cuts(docs: DataFrame, mix: Mix) -> DataFrame:
    """For each source: whole repetitions, and where the fraction ends.

    ``docs`` has ``key, size, draw``. Documents with a draw below ``cut`` are in
    the fraction; the one at ``cut`` gives ``cut_words`` of its words.
    """
    part = F.shiftright("draw", DRAW_BITS - PART_BITS).alias("part")
    parts = saved(docs.groupBy("key", part).agg(F.sum("size").alias("part_size")), "source-parts")
    sources = fill(parts.groupBy("key").agg(F.sum("part_size").alias("source_size")), mix)
    sources = saved(
        sources.withColumn("whole", F.when(
            F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
        ).otherwise(0))
        .withColumn("fraction", F.floor(F.col("target") - F.col("whole") * F.col("source_size"))),
        "source-targets",
    )

    def crossing(rows: DataFrame, order: str, size: str, within: list[str]) -> DataFrame:
        """The one row of each group in which the running size passes the fraction."""
        so_far = F.sum(size).over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        return rows.withColumn("start", so_far - F.col(size)).where(
            (F.col("start") <= F.col("fraction")) & (F.col("fraction") < F.col("start") + F.col(size))
        )

    last_parts = crossing(parts.join(sources, "key"), "part", "part_size", ["key"])
    last_docs = docs.withColumn("part", part).join(
        last_parts.select("key", "part", (F.col("fraction") - F.col("start")).alias("fraction")), ["key", "part"]
    )
    cuts = crossing(last_docs, "draw", "size", ["key", "part"]).select(
        "key", F.col("draw").alias("cut"), (F.col("fraction") - F.col("start")).alias("cut_words")
    )
    return saved(sources.join(cuts, "key", "left"), "source-cuts")


def _extra() -> Column:
    """Words that a document gives to its source's fractional repetition."""
    return (
        F.when(F.col("draw") < F.col("cut"), F.col("size"))
        .when(F.col("draw") == F.col("cut"), F.least("cut_words", "size"))
        .otherwise(0)
    )


def plan_mix(
    docs: DataFrame, mix: Mix, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs``.

    Sizes are words; ``taken`` counts repetitions. Null sources form one source
    that comes last; a null text is empty. Rows alike in id and text are drawn
    alike. Reruns agree, however the table is partitioned. Other columns are
    ignored, and an empty table gives no rows.
    """
    columns = _columns(docs, mix, id_col, text_col, source_col)
    sized = saved(docs.select(docs[id_col].alias("doc_id"), *[c.alias(n) for n, c in columns.items()]), "sizes")
    return sized.join(_cuts(sized.drop("doc_id"), mix), "key").select(
        "doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + _extra()).alias("taken")
    )


def mix_documents(
    docs: DataFrame, mix: Mix, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The mix itself: rows of ``docs`` repeated as planned, columns unchanged.

    At most one document of each source has its last repetition cut short, at
    the end of a word. Texts without words stay as often as their source is
    repeated as a whole, and at least once.
    """
    columns = _columns(docs, mix, id_col, text_col, source_col)
    sized = saved(docs.select(*[c.alias(n) for n, c in columns.items()]), "sizes")
    rows = docs.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in columns.items()])
    extra = _extra()
    repeated = rows.join(_cuts(sized, mix), "key").select("row", "size", F.explode(F.concat(
        F.array_repeat("size", F.greatest("whole", (F.col("size") == 0).cast("int")).cast("int")),
        F.when(extra > 0, F.array(extra)).otherwise(F.array().cast("array<bigint>")),
    )).alias("words"))
    words = F.regexp_extract_all(F.col("row")[text_col], F.lit(f"{SPACES}|{WORD}"), F.lit(0))
    begins = F.col("row")[text_col].rlike(f"^{SPACES}").cast("int")
    cut = F.array_join(F.slice(words, 1, (2 * F.col("words") - 1 + begins).cast("int")), "")
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("row")[text_col])
    return repeated.select(*[
        (text if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns
    ])
