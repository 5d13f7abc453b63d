"""Queries over whole tables."""

import os

import pytest

from martline.llm import queries
from tests.compare import diff, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_copies_match_their_sql(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    got, want = spark_rows(queries.exact_copies(spark, source)), duck_rows(duck(source), queries.EXACT_COPIES_SQL)
    assert got == want, diff(got, want)


def test_toxicity_of_held_out_documents(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    rows = queries.toxicity_scores(spark, source).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) > 0.97 * len(rows)


def test_source_mix_meets_targets(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "source")
    taken = queries.source_mix(spark, source).join(docs, "doc_id").groupBy("source", "target").sum("taken")
    assert all(abs(r[1] - r[2]) <= 1 for r in taken.collect())
