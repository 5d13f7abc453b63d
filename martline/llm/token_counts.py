"""Token counts of documents under a sentencepiece BPE vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.llm.tables import text_of
from martline.llm.tokens import WordwiseCounter, read_vocabulary, whole_tokens


def count_tokens(
    docs: DataFrame, model_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    Counts are those of the model at ``model_path`` without begin or end
    tokens. A null text is empty and has no tokens; other columns are ignored.
    """
    proto = read_vocabulary(model_path)
    whole = whole_tokens(sentencepiece.SentencePieceProcessor(model_proto=proto))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = WordwiseCounter(proto, whole)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    text = text_of(docs[text_col])
    return docs.select(
        docs[id_col].alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
        tokens(text).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
