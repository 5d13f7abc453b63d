"""Secrets in texts: known formats, and strings that look random.

Known formats are found by patterns. For other strings, two character
Markov models are compared, one of random strings and one of ordinary words and
identifiers; a string that is far likelier under the first one is reported.
Everything is a Spark expression, without user functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.tables import saved, text_of

#: Pattern, and how long its last group (or the whole match) must be at least.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # A shorter run has no longer one inside, so the length can be in the pattern.
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

#: Strings that the models judge, and the characters they tell apart. Shorter
#: ones seldom have enough characters for the ratio below.
CANDIDATE = r"[A-Za-z0-9+/_=-]{12,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Log-likelihood ratio from which a string counts as random.
RANDOM_FROM = 12.0

#: Documents whose words the model of ordinary strings is trained on.
TRAINING_DOCUMENTS = 5_000
#: Random strings that the other model is trained on.
RANDOM_STRINGS = 20_000
#: Pairs' worth of trust in how common a character is, whatever comes before it.
BACKOFF = 10

SPANS = "array<struct<start:int,kind:int,end:int>>"


def _pairs(text: Column) -> Column:
    """The pairs of neighbouring characters, as numbers; others than the alphabet's are 0."""
    numbers = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    second = F.slice(numbers, F.lit(2), F.greatest(F.length(text) - 1, F.lit(0)))
    pairs = F.zip_with(numbers, second, lambda a, b: a * (len(ALPHABET) + 1) + b)
    return F.filter(pairs, lambda pair: pair.isNotNull())


def train(docs: DataFrame, text_col: str = "text", documents: int = TRAINING_DOCUMENTS) -> list[float]:
    """The log-likelihood ratio of each pair of characters, random to ordinary.

    Ordinary samples are the different words of eight letters or more in up to
    ``documents`` documents, drawn by a hash of their text. Random ones are
    digests, a quarter in hexadecimal and the others in base-64 digits.
    """
    text = text_of(docs[text_col])
    texts = docs.select(text.alias("text"), F.xxhash64(F.lit("train"), text).alias("draw"))
    drawn = saved(texts.select("draw").distinct().orderBy("draw").limit(documents), "drawn")
    words = texts.join(F.broadcast(drawn), "draw", "left_semi").select(
        F.lit(0).alias("random"), F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{8,}"), F.lit(0))).alias("string")
    ).distinct()
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.when(F.col("id") % 4 == 0, digest).otherwise(F.rtrim(F.base64(F.unhex(digest)), F.lit("=")))
    random = docs.sparkSession.range(RANDOM_STRINGS).select(F.lit(1).alias("random"), coded.alias("string"))
    pairs = words.unionByName(random).select("random", F.explode(_pairs(F.col("string"))).alias("pair"))
    size = len(ALPHABET) + 1
    counts = pairs.groupBy("random", "pair").count()
    seen = np.zeros((2, size, size))
    for row in counts.collect():  # at most two rows for each pair
        seen[row.random, row.pair // size, row.pair % size] = row["count"]
    # The chance of a character after another falls back on its chance anywhere.
    anywhere = seen.sum(axis=1, keepdims=True) + 1
    anywhere /= anywhere.sum(axis=2, keepdims=True)
    after = (seen + BACKOFF * anywhere) / (seen.sum(axis=2, keepdims=True) + BACKOFF)
    return np.log(after[1] / after[0]).ravel().tolist()


def _spans(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """``(start, kind, end)`` of the matches of ``pattern``, in code points.

    A match starts behind all text between matches, and all matches, before it.
    ``keep`` has a boolean for each match.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kept = F.transform(matches, lambda _: F.lit(True)) if keep is None else keep
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gap"),
        F.transform(matches, lambda match: F.length(match)).alias("size"), kept.alias("kept"),
    )

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        found = F.when(part["kept"], F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _listed(spans: Column, kinds: list[str]) -> Column:
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    ), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where secrets lie in each text of ``docs``.

    ``doc_id``, the number of matches of each known format, ``known`` (their
    spans as ``kind:start:end`` in order, joined by commas) and ``spans`` (the
    same with the strings that look random). Positions count code points, ends
    are exclusive. A null text is empty and has none; other columns are ignored.
    """
    # One constant, where an array of so many columns would slow down planning.
    ratios = F.split(F.lit(",".join(map(str, train(docs, text_col)))), ",").cast("array<double>")
    texts = docs.select(docs[id_col].alias("doc_id"), text_of(docs[text_col]).alias("text"))
    text = F.col("text")

    def known(kind: str) -> Column:
        pattern, group, least = PATTERNS[kind]
        long = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda m: F.length(m) >= least)
        return _spans(text, pattern, list(PATTERNS).index(kind), long)

    def looks_random(string: Column) -> Column:
        ratio = F.aggregate(_pairs(string), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))
        return (ratio >= RANDOM_FROM) & string.rlike("[A-Za-z]")

    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    random = _spans(text, CANDIDATE, len(PATTERNS), F.transform(candidates, looks_random))
    # Stored, because each list of spans is used several times below.
    found = saved(texts.select("doc_id", *[known(k).alias(k) for k in PATTERNS], random.alias("random")), "spans")
    base = F.concat(*PATTERNS)
    more = F.filter("random", lambda r: ~F.exists(base, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        _listed(base, list(PATTERNS)).alias("known"), _listed(F.concat(base, more), [*PATTERNS, "random"]).alias("spans"),
    )
