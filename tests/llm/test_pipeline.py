"""The corpus pipeline from documents to sequences."""

import os

import corpus_pipeline


def test_stages_on_documents(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, source), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0.5 * counts[0]
    packed = corpus_pipeline.run(spark, source)
    assert packed.selectExpr("sum(length) > 0", "max(offset + length) = 2048").first()[:] == (True, True)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
