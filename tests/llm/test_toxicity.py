"""Toxicity scores: accuracy on held-out documents. All texts are made up."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from martline.llm import toxicity
from martline.llm.toxicity import score

DOCS = "doc_id long, text string, toxic string, score int"
LABELS = "doc_id long, toxic int, text string"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(6)
    common = [f"w{i}" for i in range(300)]
    rude = ["blorgface", "snivelwump", "grotbag", "dunderfop"]
    docs, labels = [], []
    for i in range(1200):
        words = rng.choices(common, k=rng.choice([8, 60, 400])) + [f"rare{rng.randrange(3000)}" for _ in range(5)]
        toxic = int(i % 6 == 0)
        if toxic:
            for _ in range(1 + len(words) // 40):
                words.insert(rng.randrange(len(words)), rng.choice(rude).title())
        docs.append((i, " ".join(words), "x", 1))
        if i % 10:
            labels.append((i, toxic, "x"))
    docs += [(None, None, "x", 1), (5000, "", "x", 1), (5000, "grotbag " * 50_000, "x", 1)]
    labels += [(None, 1, "x"), (7, None, "x"), labels[0]]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)


def test_held_out_accuracy(tables):
    rows = score(*tables).collect()
    assert len(rows) == 1203 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    own = [r for r in rows if r.doc_id is not None and r.doc_id < 1200]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in own)
    test = [r for r in own if r.held_out]
    assert sum(r.predicted == (r.doc_id % 6 == 0) for r in test) / len(test) > 0.95
    odd = [r.predicted for r in rows if r.doc_id is None or r.doc_id == 5000]
    assert sorted(odd) == [0, 0, 1]


def test_without_labels_and_without_documents(tables):
    docs, labels = tables
    assert {r.predicted for r in score(docs, labels.limit(0)).collect()} == {0}
    assert score(docs.limit(0), labels).count() == 0


def test_words_count_from_all_labelled_documents(spark):
    rng = random.Random(4)
    common = [f"w{i}" for i in range(100)]
    # Each made-up insult is known from few documents.
    docs = [(i, " ".join(rng.choices(common, k=12) + [f"insult{i // 2 % 40}"] * (i % 2)), "x", 1) for i in range(1600)]
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(1600)], LABELS)
    rows = [r for r in score(spark.createDataFrame(docs, DOCS), labels, per_class=20).collect() if r.held_out]
    assert sum(r.predicted == r.doc_id % 2 for r in rows) / len(rows) > 0.95


def test_toxic_words_that_ordinary_documents_know_too(spark):
    rng = random.Random(5)
    common = [f"w{i}" for i in range(100)]
    # The made-up insult is in all toxic documents and in one of 25 ordinary ones.
    docs = [(i, " ".join(rng.choices(common, k=12) + ["grotbag"] * (i % 5 == 0 or i % 25 == 1)), "x", 1) for i in range(2000)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0), "x") for i in range(2000)], LABELS)
    rows = [r for r in score(spark.createDataFrame(docs, DOCS), labels).collect() if r.held_out]
    assert sum(r.predicted for r in rows if r.doc_id % 5 == 0) / sum(r.doc_id % 5 == 0 for r in rows) > 0.9


def test_phrases_count_by_the_order_of_their_words(spark):
    rng = random.Random(8)
    common = [f"w{i}" for i in range(100)]
    docs = []
    for i in range(2000):
        words, phrase = rng.choices(common, k=20), ["drop", "dead", "now"]
        # Ordinary documents hold the same three words in another order.
        phrase = phrase if i % 5 == 0 else rng.choice([["now", "dead", "drop"], ["dead", "drop", "now"]])
        words[7:7] = phrase
        docs.append((i, " ".join(words), "x", 1))
    labels = spark.createDataFrame([(i, int(i % 5 == 0), "x") for i in range(2000)], LABELS)
    rows = [r for r in score(spark.createDataFrame(docs, DOCS), labels).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in rows) / len(rows) > 0.95


def test_rare_forms_count_by_their_beginning(spark):
    rng = random.Random(9)
    common, ends = [f"w{i}" for i in range(100)], ["".join(rng.choices("aeioudnrst", k=4)) for _ in range(3000)]
    # Every toxic document has a made-up insult in a form of its own.
    docs = [(i, " ".join(rng.choices(common, k=20) + [("snivel" if i % 5 == 0 else "marble") + ends[i]]), "x", 1) for i in range(2000)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0), "x") for i in range(2000)], LABELS)
    rows = [r for r in score(spark.createDataFrame(docs, DOCS), labels).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in rows) / len(rows) > 0.95


def test_words_are_numbered_once_for_many_texts(monkeypatch):
    numbered = []
    numbers = toxicity._numbers
    monkeypatch.setattr(toxicity, "_numbers", lambda words: numbered.extend(words) or numbers(words))
    list(toxicity.different_expressions(["one two three"] * 500))
    assert sorted(numbered) == ["one", "one", "three", "three", "two", "two"]  # words and their beginnings


@pytest.mark.parametrize("letters", [1, 40, 1 << 17])
def test_texts_do_not_mix(monkeypatch, letters):
    monkeypatch.setattr(toxicity, "LETTERS", letters)
    texts = ["", "Two words", "", "_", "one", "one one", "longerword longerwords, nan None", "\ud800x İ ß", "two", ""]
    number = lambda word: int(toxicity._numbers([word])[0])
    wanted = []
    for text in texts:
        words = toxicity.WORDS.findall(text.lower())
        starts = [-number(w[:5]) if len(w) > 5 else number(w) for w in words]
        pairs = [(number(a) << 32) + number(b) for a, b in zip(words, words[1:])]
        wanted.append(sorted({*map(number, words), *starts, *pairs}))
    assert [found.tolist() for found in toxicity.different_expressions(texts)] == wanted
    # "one" tells 1, "one one" 3: the second word 2 more, given the first.
    ratios = toxicity.Ratios(np.array([number("one"), (number("one") << 32) + number("one")]), np.array([1.0, 3.0]))
    assert list(toxicity.evidence(texts, ratios)) == [0, 0, 0, 0, 50, 100, 0, 0, 0, 0]


def test_counts_leave_a_task_added_up(monkeypatch):
    monkeypatch.setattr(toxicity, "HELD_EXPRESSIONS", 20)
    # Two words and one pair a text; the same word twice counts once.
    docs = pd.DataFrame([(i % 2, i % 3 == 0, "one two" if i else "one one") for i in range(60)], columns=["toxic", "scale", "text"])
    parts = list(toxicity._tallies(iter([docs[:7], docs[7:]])))
    assert len(parts) == 9 and all(len(p) <= 4 for p in parts)
    sums = pd.concat(parts).groupby("number").sum()
    one, two = toxicity._numbers(["one", "two"])
    assert list(sums.loc[one]) == [20, 20, 10, 10] and list(sums.loc[two]) == [20, 20, 9, 10]


def test_counts_take_little_space_between_tasks():
    rng = random.Random(10)
    docs = pd.DataFrame(
        [(i % 2, i % 3 == 0, " ".join(f"w{rng.randrange(5000)}" for _ in range(1000))) for i in range(200)],
        columns=["toxic", "scale", "text"],
    )
    parts = list(toxicity._lists(iter([docs[:90], docs[90:]])))
    lists = pd.concat(parts)
    size = sum(len(cell) * cell.itemsize for name in ("high", "low", "documents") for cell in lists[name])
    each = lists.explode(["high", "low", "documents"]).astype({"high": "int64", "low": "int64", "documents": "int64"})
    assert len(lists) < len(each) / 20 and size == 12 * len(each)
    # An expression has one share, and its counts are those added up before.
    assert (each.groupby(["high", "low"])["share"].nunique() == 1).all()
    each["number"] = each["high"] * 2**32 + each["low"] + toxicity.HALF
    found = each.pivot_table(index="number", columns="kind", values="documents", aggfunc="sum", fill_value=0)
    tallies = pd.concat(toxicity._tallies(iter([docs]))).groupby("number").sum()
    assert (found[list(toxicity.KINDS)] == tallies[list(toxicity.KINDS)]).all(axis=None) and len(found) == len(tallies)


def test_texts_stay_in_place_while_labels_are_joined(spark, tables, monkeypatch):
    docs, labels = tables
    known = toxicity.labelled(labels, 100)
    docs = docs.select("doc_id", "text").unionByName(docs.select("doc_id", "text").where("doc_id < 9"))
    columns = ["doc_id", "text", "toxic", "scale"]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = toxicity._with_labels(docs, known)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        rows = sorted(found.select(columns).collect())
        monkeypatch.setattr(toxicity, "BROADCAST_LABELS", 10)
        assert rows == sorted(toxicity._with_labels(docs, known).select(columns).collect()) and len(rows) > 800
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
