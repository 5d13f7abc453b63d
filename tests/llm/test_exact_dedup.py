"""Exact de-duplication against a brute-force grouping of normalised texts."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from martline.llm.exact_dedup import drop_copies, find_copies
from martline.llm.simhash import drop_near_copies

SCHEMA = "doc_id long, text string, digest string, place int"
ROWS = [
    (7, "a  b", "x", 1), (3, "a\tb", None, 2), (5, "a b ", "x", 3), (1, None, "x", 4), (2, "", "y", 5),
    (None, "a b", "x", 6), (9, " ", "x", 7), (9, " ", "x", 8), (10, "long " * 50_000, "x", 9),
    (11, "long\n" * 50_000, "x", 10), (12, "b a", "x", 11), (None, "only null id", "x", 12),
]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(normal(text), []).append(i)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(found, key=str)


def weak(text):
    """Only the length modulo 3, so that different texts share a digest."""
    return F.encode((F.length(text) % 3).cast("string"), "utf-8")


@pytest.mark.parametrize("batch_bytes", [10 << 30, 1])
def test_groups_equal_texts(spark, batch_bytes):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    rows = find_copies(docs, batch_bytes=batch_bytes).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.digest.hex()) for r in rows), key=str) == expected(ROWS)
    kept = [r for r in rows if r.kept]
    assert len(kept) == len({normal(r[1]) for r in ROWS})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_texts_that_share_a_digest_stay_apart(spark):
    rows = find_copies(spark.createDataFrame(ROWS, SCHEMA), digest=weak).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in rows), key=str) == [
        r[:3] for r in expected(ROWS)
    ]


def test_drop_copies_keeps_columns_and_one_row_a_text(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(scratch)
    left = drop_copies(spark.read.parquet(scratch))
    assert left.columns == ["doc_id", "text", "digest", "place"]
    rows = left.collect()
    assert len(rows) == len({normal(r[1]) for r in ROWS}) == len({normal(r.text) for r in rows})
    assert {r.doc_id for r in rows} == {1, 3, 5, 9, 10, 12, None}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert find_copies(docs).count() == 0
    assert drop_copies(docs).count() == 0


def test_rows_made_from_one_row_are_told_apart(spark, scratch):
    docs = spark.createDataFrame([(1, "one text"), (2, "quite another text")], "doc_id long, text string")
    docs.write.parquet(scratch)
    doubled = spark.read.parquet(scratch).withColumn("part", F.explode(F.array(F.lit(1), F.lit(2))))
    assert sorted(r.doc_id for r in drop_copies(doubled).collect()) == [1, 2]
    assert sorted(r.doc_id for r in drop_near_copies(doubled, shingle_words=3, max_distance=3).collect()) == [1, 2]
