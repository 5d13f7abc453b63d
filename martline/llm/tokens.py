"""Tokenizers for use inside tasks, built from vocabulary files.

Files are read by the caller's process and travel to the executors as bytes,
so executors need no copy of them.
"""

from __future__ import annotations

import functools
import json
from pathlib import Path

import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies of this kind cut text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Marks a space inside the pieces of a sentencepiece vocabulary.
SPACE_MARK = "▁"

#: Words whose token count a task remembers before it starts anew.
REMEMBERED = 400_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def byte_level_encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file in JSON; ids are those of the file.

    Special tokens found in a text become their own id when encoding with
    ``allowed_special="all"``. Raises ``ValueError`` for files whose merges
    don't follow the order of ids, which this encoder relies on.
    """
    data = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    letters = _byte_letters()
    ranks = {
        bytes(letters[c] for c in piece): i for piece, i in data["model"]["vocab"].items() if piece not in special
    }
    pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
    merged = [data["model"]["vocab"]["".join(pair)] for pair in pairs]
    if merged != sorted(merged) or data["normalizer"] or data["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError("not a byte-level vocabulary whose merges follow its ids")
    return tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def _patient_encoder(vocabulary: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(vocabulary)


def byte_level_ids(vocabulary: bytes, text: str) -> list[int]:
    """The ids of ``text``, special tokens in it as their own.

    The fast encoder gives up on about a million white-space characters in a
    row; such texts go to a slower one with the same ids.
    """
    try:
        return byte_level_encoder(vocabulary).encode(text, allowed_special="all", disallowed_special=())
    except ValueError:
        return _patient_encoder(vocabulary).encode(text, add_special_tokens=False).ids


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> frozenset[str]:
    """The words that the model encodes as one token, each one proven by encoding it.

    Raises ``ValueError`` if a piece of the vocabulary continues behind a
    space: then words can't be counted one by one.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
        raise ValueError("the vocabulary has pieces that span several words")
    words = [p[1:] for p in pieces if p[:1] == SPACE_MARK and p.strip(SPACE_MARK)]
    return frozenset(w for w, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1)


class WordwiseCounter:
    """Counts the tokens of texts word by word with a sentencepiece BPE model.

    No piece continues behind a space, so no merge joins two words, and the
    count of a text is the sum over its words, each with the spaces before it.
    Words proven to be one token count as 1; only the others are merged, each
    once while it is remembered.
    """

    def __init__(self, model_proto: bytes, whole: frozenset[str]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)

    @staticmethod
    def words(text: str) -> list[str]:
        """Words as the model takes them: the first space before each is implied."""
        parts = text.replace(SPACE_MARK, " ").split(" ")
        if "" not in parts:
            return parts
        words, spaces = [], ""
        for part in parts[:-1]:
            if part:
                words.append(spaces + part)
                spaces = ""
            else:
                spaces += " "
        return [*words, spaces + parts[-1]]

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = self.words(text)
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) > REMEMBERED:
                self.known = dict(self.whole)
                new = list(set(words).difference(self.known))
            self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
            if "" in new:  # a space at the end of a text, with nothing behind it
                self.known[""] = 1
        return sum(map(self.known.__getitem__, words))


def read_vocabulary(path: str) -> bytes:
    return Path(path).read_bytes()
