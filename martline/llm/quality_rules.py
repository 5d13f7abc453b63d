"""Quality rules: a table of thresholds compiled into one projection.

All measures and verdicts are Spark expressions inside a single ``select``,
so documents are judged where they are read, without a shuffle and without
user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.tables import SPACE_CHARS, SPACES, text_of

#: Words in a window; windows found twice or more in a text are repeats.
WINDOW = 5

#: Languages whose stop words are known.
LANGUAGES = ("en", "de", "fr", "es")

#: Very frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los no para por se su y"
).split()


class Rule(NamedTuple):
    """A document passes if ``low <= measure / per <= high``."""

    measure: str
    per: str | None
    low: float
    high: float


#: A document that fails any of these is rejected.
RULES = (
    Rule("n_words", None, 10, float("inf")),
    Rule("word_chars", "n_words", 2, 15),
    Rule("n_symbols", "n_words", 0, 0.1),
    Rule("n_exclamations", "n_words", 0, 0.3),
    # One more than there are, so that a short text may lack them.
    Rule("n_stop_words_plus_1", "n_words", 0.03, float("inf")),
    Rule("n_dup_lines", "n_lines", 0, 0.4),
    Rule("n_repeat_words", "n_words", 0, 0.2),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, chars: str) -> Column:
    """Characters of ``text`` that are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _repeat_words(words: Column) -> Column:
    """Words inside windows that occur twice or more, the first one included.

    Windows are compared by a 64-bit hash of their words. Only texts with some
    repeated window sort them to find where they lie.
    """
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = lambda k: F.coalesce(F.get(s, k)["h"] == F.get(s, k + 1)["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(s, lambda _, k: same(k) | same(k - 1)), lambda x: x["i"]))

        # Windows overlap: each adds only the words behind the one before it.
        first = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return _let(placed, lambda s: F.aggregate(
            repeats(s), first,
            lambda sum_, i: F.struct(
                (sum_["words"] + i + WINDOW - F.greatest(i, sum_["end"])).alias("words"), (i + WINDOW).alias("end")
            ),
            lambda sum_: sum_["words"],
        ))

    def of_hashes(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(hashes, of_hashes)).otherwise(0)


def measures(text: Column) -> Column:
    """All measures of a text as one struct of numbers."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, SPACES)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE_CHARS))) > 0)
    number = lambda c, name: c.cast("long").alias(name)
    of_words = _let(words, lambda w: F.struct(
        number(F.size(w), "n_words"),
        number(F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))) + 1, "n_stop_words_plus_1"),
        number(_repeat_words(w), "n_repeat_words"),
    ))
    of_lines = _let(lines, lambda x: F.struct(
        number(F.size(x), "n_lines"), number(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")
    ))
    return F.struct(
        of_words.alias("words"), of_lines.alias("lines"),
        number(F.length(text) - _count(text, SPACE_CHARS), "word_chars"),
        number(_count(text, "#*$%&|<>"), "n_symbols"),
        number(_count(text, "!"), "n_exclamations"),
    )


def passes(measured: Column, rules: tuple[Rule, ...] = RULES, foreign: Column | None = None) -> Column:
    """The threshold table as one expression over a struct of ``measures``.

    Texts for which ``foreign`` holds need no stop words.
    """
    def value(name: str) -> Column:
        part = {"n_words": "words", "n_stop_words_plus_1": "words", "n_repeat_words": "words",
                "n_lines": "lines", "n_dup_lines": "lines"}.get(name)
        return measured[part][name] if part else measured[name]

    verdict = F.lit(True)
    for rule in rules:
        amount = value(rule.measure)
        scale = value(rule.per) if rule.per else F.lit(1)
        if rule.low > 0:
            enough = amount >= scale * rule.low
            verdict &= enough | foreign if foreign is not None and rule.measure == "n_stop_words_plus_1" else enough
        if rule.high < float("inf"):
            verdict &= amount <= scale * rule.high
    return verdict


def _foreign(docs: DataFrame, lang_col: str | None) -> Column:
    """Whether a text is said to be in a language whose stop words are not known."""
    if lang_col is None or lang_col not in docs.columns:
        return F.lit(False)
    code = F.lower(F.substring_index(F.regexp_replace(F.trim(text_of(docs[lang_col])), "_", "-"), "-", 1))
    return (code != "") & ~code.isin(*LANGUAGES)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """Measures and verdict of each row of ``docs``.

    ``base_failed`` marks texts of under ten words, or with over a fifth of
    their words in repeated windows; ``kept`` means that every rule holds. A
    null text has no words and is rejected. Texts need stop words, unless
    ``lang_col`` (which may be missing) names a language that is not among
    ``LANGUAGES``. Repeated rows are judged each, an empty table gives no rows,
    and other columns are ignored.
    """
    judged = _let(measures(text_of(docs[text_col])), lambda m: F.struct(
        m["words"]["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["n_dup_lines"].alias("n_dup_lines"), m["words"]["n_repeat_words"].alias("n_repeat_words"),
        (~passes(m, (RULES[0], RULES[-1]))).alias("base_failed"), passes(m, foreign=_foreign(docs, lang_col)).alias("kept"),
    ))
    return docs.select(docs[id_col].alias("doc_id"), F.inline(F.array(judged)))


def drop_poor(docs: DataFrame, text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, columns unchanged."""
    foreign = _foreign(docs, lang_col)
    return docs.where(_let(measures(text_of(docs[text_col])), lambda m: passes(m, foreign=foreign)))
