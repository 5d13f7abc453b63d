"""Distances between sources against sums over all terms, one by one."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from martline.llm import divergence, queries
from tests.compare import diff, duck, duck_rows, spark_rows

SCHEMA = "doc_id long, text string, lang string, source string, term string, place int"


def priced(p, q):
    return (p - q) * (p - q) // (p + q)


def expected(rows, least_docs, telling):
    """The same rows by plain Python, without levels or blocks."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = ["".join(c.lower() if c.isascii() else c for c in term) for term in found]
        counts[lang, source].update(found)
        docs[lang].update(set(found))
        groups[lang].add(source)
    result = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum(priced(own[s][t], own[o][t]) for t in kept)) for o in sources - {s}]
            terms = [(t, priced(own[s][t], usual[t])) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, found, most in ("pair", pairs, None), ("term", terms, telling):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                result += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(found[:most], 1)]
    return Counter(result)


@pytest.fixture
def rows():
    """Made-up documents: many sources, odd characters, nulls, repeated rows."""
    rng = random.Random(3)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["É", "é", "ПРИВЕТ", "a b", "😀", "The", "THE"]
    made = [
        (i, rng.choice([" ", "\n", "-", "7"]).join(rng.choices(words, range(len(words)), k=rng.choice([0, 3, 60]))),
         rng.choice(["en", "de", "", None]), rng.choice([None, "", *(f"s{k}" for k in range(9))]), "x", None)
        for i in range(900)
    ]
    return made + made[:20] + [(None, None, "en", "silent", None, 1), (1, "only here", "xx", "one", None, 1), (2, None, "yy", "a", None, 1), (2, "", "yy", "b", None, 1)]


def test_against_plain_sums(spark, rows, monkeypatch):
    # Small blocks and tiles, so that languages need several of each.
    monkeypatch.setattr(divergence, "BLOCK", 64)
    monkeypatch.setattr(divergence, "TILE", 4)
    got = spark_rows(divergence.compare_sources(spark.createDataFrame(rows, SCHEMA), least_docs=5, telling=7))
    want = expected(rows, 5, 7)
    assert got == want, diff(got, want)


def test_joint_prices_sum_over_rows():
    shares = np.random.default_rng(1).integers(1, 10**9 + 2, (700, 1)) // np.array([1, 2, 3, 1, 7]) + 1
    want = [[sum(priced(int(a), int(b)) for a, b in zip(x, y)) for y in shares.T] for x in shares.T]
    assert divergence.joint_prices(shares).tolist() == want


def test_empty_table(spark):
    assert divergence.compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_distances_match_their_sql(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    got = spark_rows(queries.source_distances(spark, source))
    want = duck_rows(duck(source), queries.SOURCE_DISTANCES_SQL)
    assert got == want, diff(got, want)
