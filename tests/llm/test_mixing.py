"""Source mixing against iterative water-filling in plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from martline.llm.mixing import Mix, fill, mix_documents, plan_mix

SCHEMA = "doc_id long, text string, source string, size string, key int"
MIX = Mix(weights=(5, 2, 1), share=1.5)


def targets(sizes, mix):
    """Clamp sources above their cap and share the rest anew, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mix.weights[i % len(mix.weights)] for i, s in enumerate(names)}
    budget, fixed = mix.share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        left = budget - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > mix.max_epochs * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: mix.max_epochs * sizes[s] for s in above}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    made = [(None, " \n", "b"), (1, None, "b"), (1, "", None), (2, "x " * 20_000, "a"), (2, "only", "no words but one"),
            (3, "", "no words"), (4, " lead  and\ttail ", "é"), (4, " lead  and\ttail ", "é")]
    for i in range(600):
        source = rng.choice(["a", "a", "a", "a", "b", "c", "é", "z", "", None])
        made.append((10 + i, "\n".join(f"w{k}" for k in range(rng.choice([1, 7, 60]))), source))
    return [(*r, "x", 1) for r in made]


def test_plan_meets_the_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = plan_mix(docs, MIX).collect()
    assert len(found) == len(rows)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, plan_mix(docs.repartition(7), MIX).collect()), key=str)
    sizes = Counter({r[2]: 0 for r in rows})
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    want = targets(sizes, MIX)
    assert {(r.source_size, round(r.target, 6)) for r in found} == {(sizes[s], round(want[s], 6)) for s in sizes}
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 4 for (_, target), n in taken.items())


def test_mix_repeats_rows_as_planned(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_documents(docs, MIX)
    assert mixed.columns == docs.columns
    words, texts, by_id = defaultdict(int), {r[0]: r[1] for r in rows[8:]}, Counter()
    for r in mixed.collect():
        words[r.source] += len((r.text or "").split())
        if r.doc_id in texts:
            assert texts[r.doc_id].startswith(r.text)
            by_id[r.doc_id, r.text == texts[r.doc_id]] += 1
    assert sum(n for (_, whole), n in by_id.items() if not whole) <= 8 and max(by_id.values()) <= 2
    sizes = Counter()
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    want = targets({s: n for s, n in sizes.items()} | {"no words": 0}, MIX)
    assert all(abs(words[s] - want[s]) <= 4 for s in want)


def test_fill_without_caps_and_with_all_capped(spark):
    sources = spark.createDataFrame([("=a", 100), ("=b", 100), ("", 100)], "key string, source_size long")
    by_key = lambda mix: {r.key: r.target for r in fill(sources, mix).collect()}
    assert by_key(Mix((1,), 1.0)) == {"=a": 100, "=b": 100, "": 100}
    assert by_key(Mix((5, 2, 1), 9.0)) == {"=a": 200, "=b": 200, "": 200}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert plan_mix(docs, MIX).count() == mix_documents(docs, MIX).count() == 0
