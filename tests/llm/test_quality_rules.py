"""Quality measures against plain Python, and verdicts on made-up texts."""

import random
import re
from collections import Counter

from martline.llm.quality_rules import drop_poor, judge

SCHEMA = "doc_id long, text string, n_words string"


def measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeats = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(repeats), len(words) < 10 or 100 * len(repeats) > 20 * len(words),
    )


def test_measures_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e a b c d e", "x " * 40, "\x0bé\x1c  z\n\n\nq\r\nq\r\nq",
             "😀 # | 😀 <b>", "one line\none line\n one line\n", "w " * 30_000 + "end"]
    for size in (3, 10, 60, 400):
        for pool in (2, 4, 30):
            texts.append("".join(rng.choice("abcdefghijklmnopqrstuvwxyzäöüß123456"[:pool]) + rng.choice([" ", "  ", "\n", " |\t"])
                                 for _ in range(size)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r[1:7] for r in judge(docs).collect()}
    assert found == {i: measure(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    rng = random.Random(4)
    content = [f"{a}{b}er" for a in ("land", "wald", "flow", "brand") for b in ("scap", "klein", "ing", "mor", "tal")]
    prose = " ".join(rng.choice(content) + rng.choice([" the", " of", " and", ""]) for _ in range(80))
    texts = {
        "prose": prose, "short": "only four words here", "symbols": prose.replace(" ", "### "),
        "shouting": prose.upper().replace(" ", "!! "), "no stop words": " ".join(content * 2)[:-3] + " x y z",
        "repeated": (prose[:60] + "\n") * 20, "null": None,
    }
    docs = spark.createDataFrame([(i, t, n) for i, (n, t) in enumerate(texts.items())], SCHEMA)
    assert {texts_n for texts_n, r in zip(texts, judge(docs).orderBy("doc_id").collect()) if r.kept} == {"prose"}
    left = drop_poor(docs)
    assert left.columns == docs.columns and [r.n_words for r in left.collect()] == ["prose"]
    assert judge(docs.limit(0)).count() == drop_poor(docs.limit(0)).count() == 0


def test_no_user_functions_and_no_shuffle(spark):
    plan = judge(spark.createDataFrame([(1, "a", "x")], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_stop_words_are_asked_of_known_languages_only(spark):
    # Made-up Polish prose; it has no stop word of the known languages.
    text = "Rano wiatr ucichł, więc rybacy wypłynęli przed świtem i wrócili dopiero wieczorem, kiedy nad portem zapalono światła. "
    text += "Starsza kobieta sprzedawała jabłka obok mostu, dzieci biegały wokół fontanny, sąsiedzi rozmawiali długo przed piekarnią. "
    text += "Nocą spadł pierwszy śnieg, więc drogi opustoszały, pociągi stanęły, miasto ucichło całkiem."
    docs = spark.createDataFrame(
        [(i, text, lang) for i, lang in enumerate(["pl", "PL-pl", "en", "de_AT", None, ""])], "doc_id long, text string, lang string"
    )
    kept = {r.doc_id: r.kept for r in judge(docs).collect()}
    assert kept == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False}
    assert sorted(r.doc_id for r in drop_poor(docs).collect()) == [0, 1]
    assert drop_poor(docs.drop("lang")).count() == 0
