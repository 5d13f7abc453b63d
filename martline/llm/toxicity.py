"""Toxicity scores from class-conditional Kneser-Ney models of word pairs.

One model is fitted to toxic and one to ordinary documents, over the documents in
which each word and each pair of neighbouring words occurs. Counts are discounted,
and what the discounts take off goes to one distribution that both models share:
the number of different words each word follows. So an expression that only a few
documents know is about as likely in either model. A text's score compares its two
log-likelihoods, normalised by length; each word is conditioned on the one before
it. A longer word that tells nothing itself is read by its first letters, since
inflected and compound forms are rare one by one. Expressions that differ between the classes by no more than chance are ties:
they would otherwise add up to noise in long texts. The more documents are
labelled, the smaller the differences that count.

Words go by 31-bit numbers, pairs by those of both words in one integer, and
beginnings of words by negative numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.tables import saved, text_of, with_likely

WORDS = re.compile(r"[^\W_]+")

#: Standard deviations by which the classes must differ in an expression. Among
#: millions of expressions hardly any gets there by chance.
DEVIATIONS = 4

#: Letters of a longer word's beginning.
BEGINNING = 5

#: At most one in so many labelled documents sets the scale of scores.
CALIBRATION = 4

#: Letters of texts whose words are numbered together; a longer text is numbered alone.
LETTERS = 1 << 17

#: Expressions of documents that a task holds before it hands their counts on.
HELD_EXPRESSIONS = 2_000_000

#: Up to so many labels are broadcast, about 20 bytes each; with more, texts are shuffled to their labels.
BROADCAST_LABELS = 8_000_000

#: Lists that broadcast labels are kept in, by a hash of their document's id.
LABEL_LISTS = 1 << 16

#: Ordinary and toxic documents, without those for the scale and only those.
KINDS = ("part0", "part1", "scale0", "scale1")

#: Counts on their way between tasks: one row for many expressions of one kind of documents.
LISTS = "share int, kind string, high array<int>, low array<int>, documents array<int>"

#: Expressions are dealt by their last word. Those of a frequent word go to several shares.
SHARES, SHARES_OF_WORD = 1024, 16

#: Takes the lower half of a number into the range of an integer.
HALF = 1 << 31


class Ratios(NamedTuple):
    """Log-likelihood ratios of words and pairs, by their numbers in order."""

    numbers: np.ndarray
    values: np.ndarray

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """The ratio of each number; NaN for ties."""
        if not len(self.numbers):
            return np.full(len(wanted), np.nan)
        # Looked up in order, neighbours are found close to each other.
        order = np.argsort(wanted)
        places = np.empty(len(wanted), dtype=np.int64)
        places[order] = np.searchsorted(self.numbers, wanted[order])
        places = np.minimum(places, len(self.numbers) - 1)
        return np.where(self.numbers[places] == wanted, self.values[places], np.nan)


class Model(NamedTuple):
    """Ratios of expressions, and how evidence becomes a score."""

    ratios: Ratios
    slope: float
    offset: float


def _numbers(words: list[str]) -> np.ndarray:
    numbers = np.fromiter((crc32(w.encode("utf-8", "replace")) for w in words), dtype=np.int64, count=len(words))
    return (numbers >> 1) + 1


class Expressions(NamedTuple):
    """The expressions of several texts, one after the other; ``ends`` tells after how many words each text ends.

    For each word its number, that of the pair with the word before it (0 for a text's
    first word), and that of its beginning. A word that is no longer than a beginning has
    its own number there.
    """

    ends: list[int]
    words: np.ndarray
    pairs: np.ndarray
    beginnings: np.ndarray


def _grouped(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of up to ``LETTERS`` letters."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > LETTERS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def expressions(texts: Iterable[str]) -> Iterator[Expressions]:
    """The expressions of all texts, a group of texts at a time.

    Most words of a group are repeats, so each different one is numbered once.
    """
    for group in _grouped(texts):
        found = [WORDS.findall(text.lower()) for text in group]
        ends = np.cumsum([len(words) for words in found]).tolist()
        places, different = pd.factorize(np.fromiter(chain.from_iterable(found), dtype=object, count=ends[-1]))
        numbers = _numbers(different)
        longer = np.fromiter((len(w) > BEGINNING for w in different), dtype=bool, count=len(different))
        beginnings = np.where(longer, -_numbers([w[:BEGINNING] for w in different]), numbers)
        words, pairs = numbers[places], np.zeros(len(places), dtype=np.int64)
        pairs[1:] = (words[:-1] << 32) | words[1:]
        pairs[[start for start, end in pairwise([0, *ends]) if start < end]] = 0
        yield Expressions(ends, words, pairs, beginnings[places])


def different_expressions(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """For each text the numbers of its expressions, each once."""
    for ends, words, pairs, beginnings in expressions(texts):
        for start, end in pairwise([0, *ends]):
            yield np.unique(np.concatenate([words[start:end], pairs[start + 1 : end], beginnings[start:end]]))


def evidence(texts: Iterable[str], ratios: Ratios) -> Iterator[float]:
    """Toxic less ordinary log-likelihood for a hundred words of each text."""
    for ends, words, pairs, beginnings in expressions(texts):
        alone = ratios.of(words)
        total = np.nan_to_num(np.where(np.isnan(alone), ratios.of(beginnings), alone))
        # A pair's ratio less that of its first word is the second word's, given the first.
        given = ratios.of(pairs) - np.roll(total, 1)
        total = np.where(np.isnan(given), total, given)
        for start, end in pairwise([0, *ends]):
            yield float(100 * total[start:end].sum() / (end - start + 1))


def _evidence(ratios: Ratios):
    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([*evidence(texts, ratios)], dtype="float64")

    return of_texts


def _tallies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``number`` and ``KINDS`` from ``toxic, scale, text``: documents of each kind with an expression.

    Each expression has one row for all documents that are held at a time.
    """
    held, size = [[] for _ in KINDS], 0

    def tally() -> pd.DataFrame:
        found = []
        for texts in held:
            found.append(np.unique(np.concatenate([np.empty(0, np.int64), *texts]), return_counts=True))
            texts.clear()
        numbers = np.unique(np.concatenate([n for n, _ in found]))
        columns = {"number": numbers}
        for kind, (known, counts) in zip(KINDS, found):
            columns[kind] = np.zeros(len(numbers), dtype=np.int32)
            columns[kind][np.searchsorted(numbers, known)] = counts
        return pd.DataFrame(columns, copy=False)

    for batch in batches:
        for toxic, scale, found in zip(batch["toxic"], batch["scale"], different_expressions(batch["text"])):
            held[int(toxic) + 2 * int(scale)].append(found)
            size += len(found)
            if size >= HELD_EXPRESSIONS:
                yield tally()
                size = 0
    if any(held):
        yield tally()


def _lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``_tallies`` as ``LISTS``, which take about half the space in a shuffle.

    Lists are in order of the last word, so that equal ones are neighbours.
    """
    for tally in _tallies(batches):
        numbers = tally["number"].to_numpy()
        high, second = numbers >> 32, numbers & 0xFFFFFFFF
        shares = (second + high % SHARES_OF_WORD) % SHARES
        order = np.lexsort((high, second, shares))
        shares, high, low = shares[order], high[order].astype(np.int32), (second[order] - HALF).astype(np.int32)
        for kind in KINDS:
            counts = tally[kind].to_numpy()[order]
            there = np.flatnonzero(counts)
            found, starts = np.unique(shares[there], return_index=True)
            if len(found):
                columns = {"high": high, "low": low, "documents": counts}
                lists = {name: np.split(values[there], starts[1:]) for name, values in columns.items()}
                yield pd.DataFrame({"share": found, "kind": kind, **lists})


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels no model is fitted to."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled(labels: DataFrame, per_class: int) -> DataFrame:
    """``(doc_id, toxic, scale)`` of all labelled documents that are not held out.

    ``scale`` marks those that set the scale of scores, up to ``per_class`` a class.
    """
    known = saved(
        labels.where(labels["doc_id"].isNotNull() & labels["toxic"].isNotNull() & ~held_out(labels["doc_id"]))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "labels",
    )
    draw = F.xxhash64(F.lit("sample"), "doc_id")
    part = known.where(F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(CALIBRATION)) == 0).select("doc_id", "toxic")
    drawn = saved(
        part.where("toxic = 0").orderBy(draw, "doc_id").limit(per_class)
        .unionByName(part.where("toxic = 1").orderBy(draw, "doc_id").limit(per_class)),
        "scale-sample",
    )
    marked = drawn.select("doc_id", F.lit(True).alias("scale"))
    found = known.join(F.broadcast(marked), "doc_id", "left").withColumn("scale", F.coalesce("scale", F.lit(False)))
    return saved(found, "marked-labels")


def _with_labels(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The documents that ``known`` has labels of, with their ``toxic`` and ``scale``."""
    if known.count() > BROADCAST_LABELS:
        # Only labelled documents are shuffled, if any.
        return with_likely(docs, "doc_id", known.select("doc_id")).where("likely").join(known, "doc_id")
    # Lists take a fraction of the memory that a row for each label would.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(LABEL_LISTS))
    lists = known.groupBy(place.alias("list")).agg(F.collect_list(F.struct("doc_id", "toxic", "scale")).alias("labels"))
    lists = lists.select("list", *[F.col(f"labels.{name}").alias(f"{name}s") for name in ("doc_id", "toxic", "scale")])
    found = docs.withColumn("list", place).join(F.broadcast(lists), "list")
    found = found.withColumn("at", F.array_position("doc_ids", F.col("doc_id")).cast("int")).where("at > 0")
    return found.select("doc_id", "text", *[F.element_at(f"{name}s", F.col("at")).alias(name) for name in ("toxic", "scale")])


def _counts(texts: DataFrame) -> DataFrame:
    """Documents of each class with each expression: all (``all0, all1``), and without those for the scale."""
    lists = texts.where("toxic in (0, 1)").select("toxic", "scale", "text").mapInPandas(_lists, LISTS)
    each = lists.repartition("share").select("share", "kind", F.inline(F.arrays_zip("high", "low", "documents")))
    # An expression has one share, so its counts are in one partition already.
    summed = each.groupBy("share", "high", "low").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("documents")).otherwise(0)).alias(kind) for kind in KINDS]
    )
    # Apart, the two words of a pair take half the space: Parquet keeps each word once.
    stored = saved(
        summed.select(
            "high", "low", *[(F.col(f"part{c}") + F.col(f"scale{c}")).alias(f"all{c}") for c in (0, 1)], "part0", "part1",
        ),
        "expression-counts",
    )
    number = F.shiftleft(F.col("high").cast("long"), 32).bitwiseOR(F.col("low").cast("long") + HALF)
    return stored.select(number.alias("number"), "all0", "all1", "part0", "part1")


WORD, PAIR, START = "word", "pair", "beginning"


def _kind(number: Column) -> Column:
    return F.when(number < 0, START).when(number > 0xFFFFFFFF, PAIR).otherwise(WORD)


def _second(number: Column) -> Column:
    return number.bitwiseAND(F.lit(0xFFFFFFFF))


def _followed(counts: DataFrame) -> DataFrame:
    """``(word, shared)``: how many different words each word follows, as a share of all pairs."""
    pairs = counts.where(_kind(F.col("number")) == PAIR)
    found = saved(pairs.groupBy(_second(F.col("number")).alias("word")).agg(F.count("*").alias("n")), "followed")
    total = found.agg(F.sum("n")).first()[0] or 1
    return found.select("word", (F.col("n") / total).alias("shared"))


def _ratios(counts: DataFrame, followed: DataFrame, of: str) -> Ratios:
    """Log-likelihood ratios of all expressions but ties, from the counts named ``of``."""
    counts = counts.select("number", _kind(F.col("number")).alias("kind"), *[F.col(f"{of}{c}").alias(f"c{c}") for c in (0, 1)]).where("c0 + c1 > 0")
    known = {row.kind: row.asDict() for row in counts.groupBy("kind").agg(
        *[F.sum(f"c{c}").alias(f"total{c}") for c in (0, 1)],
        *[F.sum((F.col(f"c{c}") == n).cast("long")).alias(f"n{n}_{c}") for c in (0, 1) for n in (1, 2, 3, 4)],
        *[F.sum((F.col(f"c{c}") > 0).cast("long")).alias(f"types{c}") for c in (0, 1)],
    ).collect()}
    firm = [
        _told_apart(counts.where(F.col("kind") == kind), sums)
        for kind, sums in known.items() if sums["total0"] and sums["total1"]
    ]
    found = sorted(_compared(reduce(DataFrame.unionByName, firm), followed)) if firm else []
    return Ratios(np.array([n for n, _ in found], dtype=np.int64), np.array([r for _, r in found], dtype=np.float64))


def _told_apart(counts: DataFrame, sums: dict) -> DataFrame:
    """The expressions of one kind that are no ties.

    For each class ``c``: what discounts leave of the count (``kept{c}``), what they take
    off all counts (``left{c}``), and the sum of counts (``total{c}``).
    """
    total, seen = sums["total0"] + sums["total1"], F.col("c0") + F.col("c1")

    def surprise(c: int) -> Column:
        count = F.col(f"c{c}")
        return F.when(count > 0, count * F.log(count / seen / (sums[f"total{c}"] / total))).otherwise(0.0)

    def discounted(c: int) -> list[Column]:
        n = [sums[f"n{i}_{c}"] for i in (1, 2, 3, 4)]
        rare = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        # Discounts for expressions seen once, twice, and more often.
        less = [min(i, max(0.1, i - (i + 1) * rare * n[i] / max(1, n[i - 1]))) for i in (1, 2, 3)]
        left = less[0] * n[0] + less[1] * n[1] + less[2] * (sums[f"types{c}"] - n[0] - n[1])
        count = F.col(f"c{c}")
        discount = F.when(count == 1, less[0]).when(count == 2, less[1]).otherwise(less[2])
        # A hundredth of a document keeps what nothing follows from being impossible.
        kept = F.greatest(count - discount, F.lit(0.01))
        return [kept.alias(f"kept{c}"), F.lit(float(left)).alias(f"left{c}"), F.lit(sums[f"total{c}"]).cast("long").alias(f"total{c}")]

    # Likelihood-ratio test: do the classes share the documents with the expression as expected by chance?
    firm = counts.where(2 * (surprise(0) + surprise(1)) >= DEVIATIONS**2)
    return firm.select("number", "kind", *discounted(0), *discounted(1))


def _compared(firm: DataFrame, followed: DataFrame) -> Iterator[tuple[int, float]]:
    """``(number, ratio)`` of the expressions found by ``_told_apart``."""
    number, pair = F.col("number"), F.col("kind") == PAIR
    firm = firm.withColumn("second", F.when(number > 0, _second(number))).withColumn(
        "first", F.when(pair, _second(F.shiftright("number", 32)))
    )
    # All kinds together, so that the words are shuffled once.
    firm = firm.join(followed.alias("a"), F.col("second") == F.col("a.word"), "left").join(
        followed.alias("b"), F.col("first") == F.col("b.word"), "left"
    )
    shared = F.coalesce("a.shared", F.lit(0.0)) * F.when(pair, F.coalesce("b.shared", F.lit(0.0))).otherwise(1.0)
    likelihood = [(F.col(f"kept{c}") + F.col(f"left{c}") * shared) / F.col(f"total{c}") for c in (0, 1)]
    return (tuple(row) for row in firm.select("number", F.log(likelihood[1] / likelihood[0])).toLocalIterator())


def _scale(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, held back a little by a penalty."""
    if not len(values) or toxic.min() == toxic.max():
        return 1.0, -1.0
    x, beta = np.column_stack([values, np.ones(len(values))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (p - toxic) + 0.1 * beta
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, per_class: int) -> Model:
    """A model of all labelled documents; up to ``per_class`` a class set its scale."""
    known = labelled(labels, per_class)
    counts = _counts(_with_labels(docs, known))
    followed = _followed(counts)
    value = _evidence(_ratios(counts, followed, "part"))("text").alias("value")
    rows = docs.join(F.broadcast(known.where("scale")), "doc_id").select("toxic", value).collect()
    slope, offset = _scale(np.array([r.value for r in rows]), np.array([r.toxic == 1 for r in rows]))
    return Model(_ratios(counts, followed, "all"), slope, offset)


def score(
    docs: DataFrame, labels: DataFrame, per_class: int = 10_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows without either are
    not used. Expressions are counted in all labelled documents; up to ``per_class`` of
    each class set the scale of scores. These lie between 0 and 1 and come from
    the text alone; a null text is empty. Without labels of both classes every
    text gets the same score below 0.5.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), text_of(docs[text_col]).alias("text"))
    model = fit(texts, labels, per_class)
    value = _evidence(model.ratios)("text") * model.slope + model.offset
    return texts.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), (1 / (1 + F.exp(-value))).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
