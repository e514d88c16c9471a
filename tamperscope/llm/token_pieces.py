"""Encode whole columns of texts with a byte-level BPE tokenizer, one distinct piece once.

Such a tokenizer first cuts a text into pre-tokens and encodes each on its own. Where a
space, tab or line end follows a visible character, or punctuation a letter, a pre-token
always ends, whatever stands before or after. Texts are cut there; every distinct piece of a slice goes through
the tokenizer library once, and its ids are then laid out for all its occurrences.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tamperscope.llm.arrays import utf8

#: Bytes of text encoded at once; the ids, offsets and indexes of a slice take many times as much.
SLICE_BYTES, RANK_SLICE_BYTES = 6_000_000, 400_000
#: Pieces whose ids are remembered from slice to slice; forgotten all at once when full.
#: The encoder of rank files is fast, so it can do with fewer.
MEMORY, RANK_MEMORY = 800_000, 200_000
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_GAP = np.zeros(256, dtype=bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
#: May end a visible character: ASCII from "!", or the second byte of a letter such as "é".
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = True
_LETTER = np.isin(np.arange(256), list(range(65, 91)) + list(range(97, 123)))
_OTHER = ~_LETTER & (np.arange(256) < 128)
_LEAD = np.zeros(256, dtype=bool)
_LEAD[0xC3:0xE0] = True

Encoder = Callable[[list[str]], list[list[int]]]


def tokenizer_folder(folder: str | None = None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def rank_encoder(ranks_file: bytes) -> tuple[Encoder, Callable[[int], bytes]]:
    """Encoder and per-id decoder for a .tiktoken file's content."""
    import base64

    import tiktoken
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return (lambda texts: [encoding.encode_ordinary(text) for text in texts]), encoding.decode_single_token_bytes


def json_encoder(tokenizer_json: str) -> Encoder:
    """Encoder for a tokenizers-library JSON description."""
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda texts: [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def piece_edges(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Byte positions where a pre-token certainly ends: at the row offsets ``rows``, and
    wherever a gap follows a visible character or anything else in ASCII a letter."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        visible = _VISIBLE[data[:-1]]
        visible[1:] |= _LEAD[data[:-2]] & (data[1:-1] >= 0x80)
        edge[1:-1] = (_GAP[data[1:]] & visible) | (_LETTER[data[:-1]] & _OTHER[data[1:]])
    edge[rows] = True
    return np.flatnonzero(edge)


class ColumnEncoder:
    """Encodes string columns; remembers the ids of pieces it has seen."""

    def __init__(self, encode: Encoder, memory: int = MEMORY, slice_bytes: int = SLICE_BYTES):
        self.encode, self.memory, self.slice_bytes = encode, memory, slice_bytes
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.flat, self.firsts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        """Where the ids of each piece are; new pieces are encoded first."""
        if len(self.numbers) > self.memory:
            self.forget()
        fresh = [piece for piece in pieces if piece not in self.numbers]
        self.numbers.update(zip(fresh, range(len(self.sizes), len(self.sizes) + len(fresh))))
        for low in range(0, len(fresh), 50_000):
            found = self.encode([piece.decode() for piece in fresh[low:low + 50_000]])
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            flat = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum()))
            self.firsts = np.concatenate((self.firsts, len(self.flat) + np.cumsum(sizes) - sizes))
            self.flat, self.sizes = np.concatenate((self.flat, flat)), np.concatenate((self.sizes, sizes))
        return np.fromiter(map(self.numbers.__getitem__, pieces), dtype=np.int64, count=len(pieces))

    def slices(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For row ranges of about ``slice_bytes``: first row, end row, all ids, id offsets of the rows."""
        data, offsets = utf8(column)
        start = 0
        while start < len(column):
            end = int(np.searchsorted(offsets, offsets[start] + self.slice_bytes, side="right")) - 1
            end = min(max(end, start + 1), len(column))
            rows = offsets[start:end + 1] - offsets[start]
            block = np.ascontiguousarray(data[offsets[start]:offsets[end]])
            edges = piece_edges(block, rows)
            known = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(block)]).dictionary_encode()
            which = self._numbers(known.dictionary.to_pylist())[known.indices.to_numpy()]
            counts = self.sizes[which]
            ends = np.concatenate(([0], np.cumsum(counts)))
            shift = (self.firsts[which] - ends[:-1]).astype(np.int32)
            ids = self.flat[np.arange(ends[-1], dtype=np.int32) + np.repeat(shift, counts)]
            yield start, end, ids, ends[np.searchsorted(edges, rows)]
            start = end


@lru_cache(maxsize=1)
def json_column_encoder(tokenizer_json: str) -> ColumnEncoder:
    """One encoder per Python worker, so that its memory outlives a task."""
    return ColumnEncoder(json_encoder(tokenizer_json))


@lru_cache(maxsize=1)
def rank_column_encoder(ranks_file: bytes) -> tuple[ColumnEncoder, list[bytes]]:
    """Likewise for a .tiktoken file; also the bytes of every id."""
    encode, token = rank_encoder(ranks_file)
    return ColumnEncoder(encode, RANK_MEMORY, RANK_SLICE_BYTES), [token(i) for i in range(ranks_file.count(b"\n"))]
