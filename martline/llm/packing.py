"""Cost-balanced packing of tokenised documents into training sequences.

A document costs time in proportion to its tokens and, for attention, to their
square. Each task packs the documents it reads, a window of them at a time:
in descending order of cost, each goes to the sequence with the lowest cost so
far that still has room for it. A document longer than a sequence fills whole
ones first. What fits nowhere is cut over the room left, so sequences come out
full; only the last one of each task may be shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from martline.llm.tables import text_of
from martline.llm.tokens import byte_level_ids, read_vocabulary

SCHEMA = (
    "id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
#: Sequences packed together; a task holds the tokens of about so many at once.
WINDOW = 1024
#: Attention's share of a token pair, relative to one token's linear work.
PAIR_COST = 1 / 4096


def cost(length: int) -> float:
    """Estimated work for a document of ``length`` tokens inside a sequence."""
    return length + PAIR_COST * length * length


def pack_window(lengths: list[int], size: int, last: bool) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int]]]:
    """Spread pieces over sequences of ``size`` tokens.

    Returns the sequences as lists of ``(piece, start, length)`` and the parts
    ``(piece, start)`` that were not placed. All sequences are full, but when
    ``last`` is set nothing remains and one sequence may be shorter.
    """
    total = sum(lengths)
    count = -(-total // size) if last else total // size
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    room, costs = np.full(count, size), np.zeros(count)
    if last and total % size:
        room[-1] = total % size

    def place(sequence: int, piece: int, start: int, length: int) -> None:
        sequences[sequence].append((piece, start, length))
        room[sequence] -= length
        costs[sequence] += cost(length)

    cut = []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fits = np.flatnonzero(room >= lengths[piece])
        if len(fits):
            place(int(fits[costs[fits].argmin()]), piece, 0, lengths[piece])
        else:
            cut.append(piece)
    left = []
    open_ones = iter(np.flatnonzero(room)[np.argsort(costs[room > 0], kind="stable")].tolist())
    sequence = next(open_ones, None)
    for piece in cut:
        start = 0
        while start < lengths[piece] and sequence is not None:
            length = min(int(room[sequence]), lengths[piece] - start)
            place(sequence, piece, start, length)
            start += length
            if not room[sequence]:
                sequence = next(open_ones, None)
        if start < lengths[piece]:
            left.append((piece, start))
    return sequences, left


def _pack_task(documents: Iterator[tuple[object, np.ndarray]], size: int) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` for the documents of one task, as tuples."""
    first = TaskContext.get().partitionId() << 40
    waiting: list[tuple[object, int, np.ndarray, int]] = []  # id, start, ids, document's length
    held = 0

    def rows(last: bool) -> Iterator[tuple]:
        nonlocal first, waiting, held
        sequences, left = pack_window([len(w[2]) for w in waiting], size, last)
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for piece, start, length in sequence:
                doc, before, ids, total = waiting[piece]
                yield doc, before + start, length, ids[start : start + length].tobytes(), total, number, offset
                offset += length
        first += len(sequences)
        waiting = [(waiting[p][0], waiting[p][1] + s, waiting[p][2][s:], waiting[p][3]) for p, s in left]
        held = sum(len(w[2]) for w in waiting)

    for doc, ids in documents:
        whole = len(ids) // size * size
        for start in range(0, whole, size):
            yield doc, start, size, ids[start : start + size].tobytes(), len(ids), first, 0
            first += 1
        if whole < len(ids):
            waiting.append((doc, whole, ids[whole:].copy(), len(ids)))
            held += len(ids) - whole
        if held >= WINDOW * size:
            yield from rows(last=False)
    yield from rows(last=True)


def pack(
    docs: DataFrame, vocabulary_path: str, end_id: int, size: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise ``docs`` and pack all of it into sequences of up to ``size`` tokens.

    One row per piece of a document: ``id``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence).
    Every document ends with ``end_id``, so an empty or null text is that one
    token; repeated rows are packed as often as they come. Other columns are
    ignored, and an empty table gives no rows.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    kind = docs.schema[id_col].dataType.simpleString()
    id_type = to_arrow_type(docs.schema[id_col].dataType)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tokenised() -> Iterator[tuple[object, np.ndarray]]:
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield doc, np.array([*byte_level_ids(vocabulary, text.as_py()), end_id], dtype="<u4")

        made = []
        for row in _pack_task(tokenised(), size):
            made.append(row)
            if len(made) >= WINDOW:
                yield _batch(made, id_type)
                made = []
        yield _batch(made, id_type)

    texts = docs.select(docs[id_col].alias("id"), text_of(docs[text_col]).alias("text"))
    return texts.mapInArrow(pack_batches, SCHEMA.format(kind=kind))


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(c, type=t) for c, t in zip(columns, kinds)], names=names)
