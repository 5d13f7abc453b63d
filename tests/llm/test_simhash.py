"""Near copies against brute force over all pairs of fingerprints."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from martline.llm.components import connected
from martline.llm.simhash import drop_near_copies, find_near_copies, fingerprint, link

SCHEMA = "doc_id long, text string, place string"


def slow_fingerprint(text, n):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance):
    """Smallest index reachable from each one over links within the distance."""
    low = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if low[j] < low[i] and (a ^ b).bit_count() <= distance:
                    low[i], changed = low[j], True
    return low


def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    made = [None, "", " \n", "One", "one", "ONE two", "Ünï cödé Wörds hère", "a b c d", "tail\x0bend\x1cx y z"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([5, 40, 300]))
        made.append(" ".join(base))
        for _ in range(3):
            near = list(base)
            near[rng.randrange(len(near))] = rng.choice(words)
            made.append("  ".join(near))
    return made + made[9:12]


def test_fingerprint_of_odd_texts():
    for text in texts():
        assert fingerprint(text or "", 3) % (1 << 64) == slow_fingerprint(text, 3)


def test_links_and_components_equal_all_pairs(spark):
    rng = random.Random(3)
    prints = [0, (1 << 64) - 1, 1 << 63]
    for _ in range(12):
        near = rng.getrandbits(64)
        prints.append(near)
        for _ in range(12):  # chains, whose ends are far apart
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4])):
                near ^= 1 << bit
            prints.append(near)
    prints = sorted(set(p - (1 << 64) if p >> 63 else p for p in prints))
    unsigned = [p % (1 << 64) for p in prints]
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    for distance in (1, 2, 3):
        links = link(table, distance).collect()
        assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= distance for r in links)
        roots = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
        low = slow_components(unsigned, distance)
        same = {}
        for p, group in zip(prints, low):
            same.setdefault(group, set()).add(roots.get(p, p))
        assert all(len(r) == 1 for r in same.values())
        assert len({min(r) for r in same.values()}) == len(same)


def test_long_chain_is_one_component(spark):
    nodes = random.Random(1).sample(range(10_000), 200)
    rows = connected(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")).collect()
    assert {r.node for r in rows} == set(nodes) and len({r.root for r in rows}) == 1


def test_near_copies_of_documents(spark):
    made = texts()
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(made)], SCHEMA)
    rows = {r.doc_id: r for r in find_near_copies(docs, 3, 3).collect()}
    prints = [slow_fingerprint(t, 3) for t in made]
    low = slow_components(prints, 3)
    assert {i: (r.fingerprint % (1 << 64), r.component_id) for i, r in rows.items()} == {
        i * 3: (p, 3 * g) for i, (p, g) in enumerate(zip(prints, low))
    }
    left = drop_near_copies(docs, 3, 3)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({3 * g for g in low})


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d", "x"), (4, "a b c d", "x"), (4, "a b c d", None)], SCHEMA)
    rows = find_near_copies(docs, 3, 3)
    assert [r.component_id for r in rows.collect()] == [4, 4, 4]
    assert drop_near_copies(docs, 3, 3).select(F.count("*"), F.min("doc_id")).first()[:] == (1, 4)
    assert find_near_copies(docs.limit(0), 3, 3).count() == 0
