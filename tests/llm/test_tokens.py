"""Token counts and packed sequences against the tokenizer libraries."""

import os
import random
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martline.llm.packing import pack, pack_window
from martline.llm.token_counts import count_tokens
from martline.llm.tokens import WordwiseCounter, byte_level_encoder, whole_tokens

SCHEMA = "doc_id long, text string, n_tokens string, length int"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    parts = [" ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "\x85", "▁", "▁▁", "'s", "don't", "The", "the", " the", "naïve",
             "12345", "½", "٣", "!!", "...", "#", "<s>", "</s>", "<unk>", "<0x0A>", "<|endoftext|>", "日本語", "😀", "é", "\0", "xyzzyq"]
    made = ["", " ", "  ", "a ", " a", "a  ", "▁", "<|endoftext|>", "  <|endoftext|>  x", "x" * 3000, "word " * 9000]
    return made + ["".join(rng.choices(parts, k=rng.choice([2, 5, 30]))) for _ in range(1500)]


def test_wordwise_counts_equal_the_model(texts):
    proto = open(path("piece_bpe_32k.model"), "rb").read()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    whole = whole_tokens(model)
    assert len(whole) > 10_000 and all(len(model.encode(w)) == 1 for w in list(whole)[:500])
    counter = WordwiseCounter(proto, whole)
    assert [counter.count(t) for t in texts] == [len(model.encode(t)) for t in texts]


def test_byte_level_ids_equal_the_tokenizer(texts):
    file = path("byte_bpe_50k.json")
    encoder = byte_level_encoder(open(file, "rb").read())
    expected = [e.ids for e in Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)]
    assert [encoder.encode(t, allowed_special="all", disallowed_special=()) for t in texts] == expected


@pytest.mark.parametrize("run", [" " * 2_000_000, "\n" * 2_000_000, "\t\n " * 700_000])
def test_pack_very_long_white_space(spark, run):
    file = path("byte_bpe_50k.json")
    text = f"before{run}behind"
    docs = spark.createDataFrame([(1, "short", "x", 1), (2, text, "x", 1)], SCHEMA)
    pieces = pack(docs, file, end_id=1, size=2048).where("id = 2").orderBy("start").collect()
    ids = [*Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids, 1]
    assert b"".join(bytes(r.ids) for r in pieces) == b"".join(n.to_bytes(4, "little") for n in ids)


def test_count_tokens(spark):
    docs = spark.createDataFrame([(1, "é b", "x", 1), (1, None, "x", 1), (None, "word " * 5000, "x", 1)], SCHEMA)
    rows = count_tokens(docs, path("piece_bpe_32k.model"), limit=4096).collect()
    assert [r[:2] for r in rows] == [(1, 4), (1, 0), (None, 25000)]
    assert [r.over_limit for r in rows] == [False, False, True] and rows[1].n_tokens == 0
    assert count_tokens(docs.limit(0), path("piece_bpe_32k.model"), 9).count() == 0


def test_pack_window_fills_sequences():
    rng = random.Random(1)
    for last in (False, True):
        lengths = [rng.randrange(1, 100) for _ in range(200)]
        sequences, left = pack_window(lengths, 100, last)
        sizes = [sum(n for _, _, n in s) for s in sequences]
        assert all(s == 100 for s in sizes[:-1]) and (last or sizes[-1] == 100)
        placed = [(p, s, n) for q in sequences for p, s, n in q] + [(p, s, lengths[p] - s) for p, s in left]
        assert sorted((p, s + k) for p, s, n in placed for k in range(n)) == [(p, k) for p, n in enumerate(lengths) for k in range(n)]
        assert last == (not left) or sum(lengths) % 100 == 0


def test_pack_documents(spark, texts):
    made = [*texts, None, "tail " * 3000]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(made)], SCHEMA).repartition(3)
    rows = pack(docs, path("byte_bpe_50k.json"), end_id=1, size=256).collect()
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(made):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == b"".join(n.to_bytes(4, "little") for n in ids)
        assert all(r.doc_tokens == len(ids) and len(r.ids) == 4 * r.length for r in own)
        assert [r.start for r in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    sizes = []
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        sizes.append(sum(r.length for r in own))
    assert max(sizes) == 256 and sum(s < 256 for s in sizes) <= 3


def test_checksum_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "Hello there", "x", 1)], SCHEMA)
    packed = pack(docs, path("byte_bpe_50k.json"), end_id=1, size=2048)
    row = packed.select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.ids))
    assert pack(docs.limit(0), path("byte_bpe_50k.json"), end_id=1, size=2048).count() == 0
