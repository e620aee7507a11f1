"""Byte-level BPE encoding and decoding as a reduction over a tree of text pieces.

A text is cut in halves down to short leaves, which are encoded on their
own. Neighbours are joined by encoding again only a window around their
seam. The window grows on both sides to the next place where a
non-space character meets a space: no match of the split pattern spans such
a place and none looks back across it, so the tokens outside the window are
those of the whole text. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from vectorbay.llm.schemas import extended

# How the published rank files split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1024


class Codec:
    """Encoder and decoder for one table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self.leaf_chars = max(2, leaf_chars)
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode_leaf = encoding.encode_ordinary
        self.token_bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.encode_leaf(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle),
                          self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int],
              right: list[int]) -> list[int]:
        """Ids of text[start:end] from those of its two parts."""
        a, b = settled_before(text, start, middle), settled_after(text, middle, end)
        if a == b:
            return left + right
        old_left = len(self.encode_leaf(text[a:middle])) if a > start else len(left)
        old_right = len(self.encode_leaf(text[middle:b])) if b < end else len(right)
        return left[:len(left) - old_left] + self.encode_leaf(text[a:b]) + right[old_right:]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the tokens, one after another."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


def _settled(text: str, at: int) -> bool:
    """Whether a space or line feed follows a character that is no white space."""
    return text[at] in " \n" and not text[at - 1].isspace()


def settled_before(text: str, start: int, at: int) -> int:
    """The last settled place in (start, at], or ``start``."""
    while at > start and not _settled(text, at):
        at -= 1
    return at


def settled_after(text: str, at: int, end: int) -> int:
    """The first settled place in [at, end), or ``end``."""
    while at < end and not _settled(text, at):
        at += 1
    return at


def read_rank_file(path: str) -> bytes:
    """Content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """The codec for a rank file's content, kept for the next task of a worker."""
    return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})


def encode_texts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """All columns of ``docs`` and ``token_ids``, the ids of the whole text.

    A null or empty text has no tokens. A column named ``token_ids`` is
    replaced; other columns may hold anything.
    """
    docs = docs.drop("token_ids")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(rank_file).encode
        for b in batches:
            ids = [np.array(encode(t.as_py() or ""), dtype=np.int32) for t in b.column(at)]
            yield b.append_column("token_ids", _lists(ids))

    return docs.mapInArrow(run, extended(docs.schema, "token_ids array<int>"))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *arrays]))


def decode_tokens(tokens: DataFrame, rank_file: bytes) -> DataFrame:
    """All columns of ``tokens`` and ``decoded``, the bytes of its ``token_ids``; none for null ids."""
    tokens = tokens.drop("decoded")
    at = tokens.columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(rank_file).decode
        for b in batches:
            texts = [decode(ids.values.to_numpy(zero_copy_only=False).tolist()) if ids.is_valid else b""
                     for ids in b.column(at)]
            yield b.append_column("decoded", pa.array(texts, pa.binary()))

    return tokens.mapInArrow(run, extended(tokens.schema, "decoded binary"))
