"""Byte-level BPE encoding and decoding of documents as a tree reduction.

Encodings of neighbouring spans form a monoid: a text is encoded in halves,
recursively, and two halves are joined by encoding a window around their border
again.  The window grows until both its ends lie where a space follows a
non-space character.  The split pattern always starts a new piece there and
looks no further than that space, so tokens outside the window cannot change.
Decoding concatenates the bytes of the halves up the same tree.
"""

from __future__ import annotations

import base64
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern of the byte-level BPE rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
CUT = re.compile(r"(?<=\S) ")
LEAF_CHARS = 2048
LEAF_TOKENS = 4096
FIRST_WINDOW = 32
# The tokenizer library overflows its stack on longer runs of white space.
LONGEST_SPAN = 32768


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return lines.read()


class ByteBpe:
    """Encodes and decodes whole texts with the ranks of one vocabulary."""

    def __init__(self, ranks: bytes) -> None:
        tokens = {base64.b64decode(token): int(rank)
                  for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.pieces = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN,
                                        mergeable_ranks=tokens, special_tokens={})

    @cached_property
    def single(self) -> tiktoken.Encoding:
        """Takes its whole input as one piece; only very long spans need it."""
        return tiktoken.Encoding("single", pat_str=r"(?s:.+)", special_tokens={},
                                 mergeable_ranks=self.pieces._mergeable_ranks)

    def _span(self, text: str) -> list[int]:
        if len(text) <= LONGEST_SPAN:
            return self.pieces.encode_ordinary(text)
        return [token for piece in regex.finditer(SPLIT_PATTERN, text)
                for token in self.single.encode_ordinary(piece.group())]

    def encode(self, text: str, start: int = 0, end: int | None = None) -> list[int]:
        """The ids of ``text[start:end]``."""
        end = len(text) if end is None else end
        if end - start <= LEAF_CHARS:
            return self._span(text[start:end])
        middle = (start + end) // 2
        left, right = self.encode(text, start, middle), self.encode(text, middle, end)
        first, last = _window(text, start, middle, end)
        dropped_left = len(left) if first == start else len(self._span(text[first:middle]))
        dropped_right = len(right) if last == end else len(self._span(text[middle:last]))
        return (left[:len(left) - dropped_left] + self._span(text[first:last])
                + right[dropped_right:])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= LEAF_TOKENS:
            return self.pieces.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _window(text: str, start: int, middle: int, end: int) -> tuple[int, int]:
    """The smallest of the growing windows around ``middle`` with stable ends."""
    width = FIRST_WINDOW
    while (first := max(start, middle - width)) > start:
        if cut := CUT.search(text, first, middle):
            first = cut.start()
            break
        width *= 2
    width = FIRST_WINDOW
    while (last := min(end, middle + width)) < end:
        if cut := CUT.search(text, middle + 1, last):
            last = cut.start()
            break
        width *= 2
    return first, last


@lru_cache(maxsize=1)
def _loaded(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def encode(text: Column, ranks: bytes) -> Column:
    """The token ids of each text as ``array<int>``; none for a null or empty text."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        tokenizer = _loaded(ranks)
        encoded = [np.array(tokenizer.encode(t.as_py() or ""), np.int32) for t in texts]
        offsets = np.zeros(len(encoded) + 1, np.int32)
        np.cumsum([len(e) for e in encoded], out=offsets[1:])
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *encoded]))

    # Spark never evaluates a nondeterministic function twice, so that a query that
    # both returns and decodes the ids encodes each text once.
    return ids.asNondeterministic()(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes of each array of token ids as ``binary``; empty for null."""

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        tokenizer = _loaded(ranks)
        return pa.array([tokenizer.decode(row.values.to_pylist() if row.is_valid else [])
                         for row in rows], pa.binary())

    return decoded(ids)
