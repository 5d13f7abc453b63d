"""Secret spans against Python's regular expressions. All credentials are made up."""

import random
import re
import string

import pytest

from martline.llm.secrets import find_secrets

SCHEMA = "doc_id long, text string, spans string, hex int"
FORMATS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def expected(text):
    found = [
        (m.start(), number, m.end(), kind)
        for number, (kind, (pattern, group, least)) in enumerate(FORMATS.items())
        for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    prose = ["harvesting", "neighbourhood", "communication", "the", "of", "landscape", "extraordinary", "temperature",
             "under_the_bridge", "well-established", "conversation", "interesting", "photographs", "yesterday"]
    parts = ["token=", "secret:", " API_KEY = '", 'passwd" : "', "apikey=", "password", "= ", "abc", "abcdef", "abcdef0123", "é", "😀",
             " ", "\n", "AKIA", "AKIAABCD1234", "0123456789abcdef01234567", "0123456789ABCDEF", "ſecret=abcdefgh", "x", "'"]
    texts = [None, "", "secret=token:abcdefgh", "AKIAKIA" + "Z" * 16, "f" * 100_000, "token=abcdef " * 300]
    texts += ["".join(rng.choices(parts, k=rng.choice([3, 8, 40]))) for _ in range(400)]
    ends = ["", "s", "ly", "ness", "ing", "ment", "al", "ity", "less", "ful"]
    texts += [" ".join(rng.choice(prose) + rng.choice(ends) for _ in range(50)) for _ in range(40)]
    return [(i, t, "x", 1) for i, t in enumerate(texts)]


def test_known_formats(spark, rows):
    found = find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.known for r in found} == {i: expected(t) for i, t, *_ in rows}
    for r in found:
        assert [r.n_assign, r.n_access, r.n_hex] == [r.known.count(f"{k}:") for k in FORMATS]
        assert set(filter(None, r.known.split(","))) <= set(r.spans.split(","))


def test_random_strings_and_identifiers(spark, rows):
    rng = random.Random(1)
    made = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(100)]
    names = ["internationalization_settings", "ConversationLandscapeTemperature", "well-established-neighbourhood"]
    more = [(1000 + i, f"é see {s} there", "x", 1) for i, s in enumerate(made + names)]
    found = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows + more, SCHEMA)).collect()}
    caught = sum("random:6:38" in found[1000 + i] for i in range(100))
    assert caught >= 98
    assert [found[1100 + i] for i in range(3)] == ["", "", ""]


def test_no_user_functions(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert "Python" not in find_secrets(docs)._jdf.queryExecution().executedPlan().toString()
    assert find_secrets(docs.limit(0)).count() == 0


def test_short_random_strings(spark, data_dir):
    # Ordinary text to learn from, with as many different words as a corpus has.
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    rng = random.Random(2)
    made = ["".join(rng.choices(string.ascii_letters + string.digits, k=16)) for _ in range(100)]
    names = ["neighbourhood", "extraordinarily", "well-established", "conversation_ids", "photographsAndTemperature"]
    more = spark.createDataFrame([(-1 - i, f"see {s} there") for i, s in enumerate(made + names)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_secrets(docs.unionByName(more)).collect()}
    assert sum("random:4:20" in found[-1 - i] for i in range(100)) >= 95
    assert [found[-101 - i] for i in range(len(names))] == [""] * len(names)
