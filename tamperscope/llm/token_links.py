"""Which tokens of two tokenizers cover the same bytes, one distinct word once.

Both tokenizers end a token where a space follows a visible character, so texts are cut
there and every distinct piece is encoded and aligned once. Byte positions where tokens of
both end cut a piece into groups; each token of one side is linked with each of the other
side in its group.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tamperscope.llm.arrays import utf8
from tamperscope.llm.token_pieces import SPLIT_PATTERN

SLICE_BYTES = 2_000_000
#: Pieces that are remembered from slice to slice; forgotten all at once when full.
MEMORY = 300_000
BYTE = np.arange(256)
#: May end a visible character: ASCII from "!", or the second byte of a letter such as "é".
VISIBLE = (BYTE > 32) & (BYTE < 127)
LEAD = (BYTE >= 0xC3) & (BYTE < 0xE0)
#: A pair of ids as one number: the first id times this, plus the second.
PAIR = 1 << 20


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] numbers), then those of starts[1] and so on."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the sum of weights of each."""
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights, first) if len(keys) else weights


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every id: printable Latin-1 letters stand for themselves, the letters
    from U+0100 for the other bytes in order."""
    shown = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b > 173]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(letters.get(c, 63) for c in token)
    return tokens


def byte_level_encoder(tokenizer_json: str, tokens: list[bytes]) -> Callable[[str], list[int]]:
    """Encodes one text without special tokens.

    Where ids rise with the order of merges, as they usually do, ids are ranks and the
    faster tiktoken library gives the same ids.
    """
    model = json.loads(tokenizer_json)["model"]
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if merged == list(range(256, 256 + len(merged))):
        import tiktoken
        ranks = {tokens[i]: i for i in range(256 + len(merged))}
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


class TokenLinks:
    """Aligns string columns; remembers the groups of pieces it has seen."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.b = SentencePieceProcessor(model_proto=piece_model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        first = byte_level_tokens(json.loads(tokenizer_json)["model"]["vocab"])
        self.a = byte_level_encoder(tokenizer_json, first)
        self.tokens = [first, [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)]]
        self.sizes = [np.array(list(map(len, side))) for side in self.tokens]
        #: Pieces end at spaces only if no token of the second vocabulary goes on over one.
        self.cut = not any("▁" in name.lstrip("▁") for name in names)
        same = {token: i for i, token in reversed(list(enumerate(self.tokens[1]))) if not self.b.is_byte(i)}
        #: For each id of the first tokenizer the id with the same bytes in the second, or -1.
        self.same = np.array([same.get(token, -1) for token in self.tokens[0]])
        wide = max(map(len, self.tokens))
        self.wide = wide
        self.names = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(wide)]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.shown: list[bytes] = []
        #: Per piece: tokens of both sides, groups, links, and 1 if its bytes get lost.
        self.counts = np.zeros((0, 5), np.int64)
        none = np.zeros(0, np.int64)
        #: Exact one-to-one groups (ids of the first side) and other links (pairs, how often), flat.
        self.exact, self.pairs, self.times = none, none, none
        self.exact_ends, self.pair_ends = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _encoded(self, fresh: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
        """The ids of both sides for all pieces, and which pieces lose bytes and have none."""
        joined = b"".join(fresh)
        lost = np.zeros(len(fresh), dtype=bool)
        # The second tokenizer adds the leading space by itself, but not to nothing.
        right = [ids or [self.b.piece_to_id("▁")]
                 for ids in self.b.encode([piece[1:].decode() for piece in fresh], num_threads=1)]
        # Pieces that end visibly stay apart in one text, as they do in theirs.
        solid = self.cut and all(32 < piece[-1] < 127 for piece in fresh)
        whole = [self.a(joined.decode()) if solid else [], list(chain.from_iterable(right))]
        if any(b"".join([tokens[i] for i in ids]) != joined for tokens, ids in zip(self.tokens, whole)):
            sides = [[self.a(piece.decode()) for piece in fresh], right]
            for side, tokens in zip(sides, self.tokens):
                lost |= [b"".join([tokens[i] for i in ids]) != piece for ids, piece in zip(side, fresh)]
            whole = [[i for ids, gone in zip(side, lost) if not gone for i in ids] for side in sides]
        return [np.array(ids, dtype=np.int64) for ids in whole], lost

    def _learn(self, fresh: list[bytes]) -> None:
        """Align new pieces, all at once, as if they were one text."""
        ids, lost = self._encoded(fresh)
        sizes = np.where(lost, 0, np.fromiter(map(len, fresh), np.int64, len(fresh)))
        until = np.cumsum(sizes)
        ends = [np.cumsum(sizes[some]) for sizes, some in zip(self.sizes, ids)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, some) for some in ends]
        n = [np.bincount(some, minlength=len(cuts)) for some in group]
        first = [np.cumsum(some) - some for some in n]
        owner = np.searchsorted(until, cuts)  # the piece of each group; lost ones have no size
        groups = np.bincount(owner, minlength=len(fresh))
        # As text: ids of the first side, "|", ids of the second, ";".
        order = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
        for side, before in ((0, first[1]), (1, first[0] + n[0])):
            last = np.arange(len(ids[side])) == (first[side] + n[side] - 1)[group[side]]
            order[np.arange(len(ids[side])) + before[group[side]]] = ids[side] + np.where(last, self.wide * (side + 1), 0)
        parts = [self.names[i] for i in order.tolist()]
        tokens = [np.diff(np.searchsorted(some, until, side="right"), prepend=0) for some in ends]
        at = np.concatenate(([0], np.cumsum(tokens[0] + tokens[1]))).tolist()
        self.shown += [b"".join(parts[low:high]) for low, high in zip(at, at[1:])]
        links = np.bincount(owner, n[0] * n[1], len(fresh)).astype(np.int64)
        self.counts = np.concatenate((self.counts, np.stack((*tokens, groups, links, lost), axis=1)))
        if len(cuts):
            exact = (n[0] == 1) & (n[1] == 1) & (self.same[ids[0][first[0]]] == ids[1][first[1]])
            self._add("exact", "exact_ends", ids[0][first[0][exact]], np.bincount(owner[exact], minlength=len(fresh)))
            # Equal ids in a group count once, with a number of times, so long runs stay small.
            odd = np.flatnonzero(~exact)
            place = np.full(len(cuts), -1)
            place[odd] = np.arange(len(odd))
            sums = []
            for side in (0, 1):
                where = place[group[side]]
                keys, times = counted(where[where >= 0] * PAIR + ids[side][where >= 0], np.ones(np.count_nonzero(where >= 0), np.int64))
                several = np.bincount(keys // PAIR, minlength=len(odd))
                sums.append((keys % PAIR, times, several, np.cumsum(several) - several))
            (a, times_a, n_a, first_a), (b, times_b, n_b, first_b) = sums
            size = n_a * n_b
            of = np.repeat(np.arange(len(odd)), size)
            inside = ranges(np.zeros(len(odd), np.int64), size)
            x, y = first_a[of] + inside // n_b[of], first_b[of] + inside % n_b[of]
            self.times = np.concatenate((self.times, times_a[x] * times_b[y]))
            self._add("pairs", "pair_ends", a[x] * PAIR + b[y], np.bincount(owner[odd], size, len(fresh)).astype(np.int64))
        else:
            for name in ("exact", "pair"):
                self._add("exact", f"{name}_ends", np.zeros(0, np.int64), np.zeros(len(fresh), np.int64))

    def _add(self, values: str, ends: str, new: np.ndarray, counts: np.ndarray) -> None:
        setattr(self, values, np.concatenate((getattr(self, values), new)))
        old = getattr(self, ends)
        setattr(self, ends, np.concatenate((old, old[-1] + np.cumsum(counts))))

    def slices(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For row ranges of about SLICE_BYTES: first row, end row, piece numbers, their offsets.

        Every text that isn't empty gets a leading space, as the second tokenizer adds one.
        """
        data, offsets = utf8(column)
        start = 0
        while start < len(column):
            end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, start + 1), len(column))
            rows = offsets[start:end + 1] - offsets[start]
            filled = np.flatnonzero(np.diff(rows))
            block = np.insert(data[offsets[start]:offsets[end]], rows[filled], 32)
            rows = rows + np.concatenate(([0], np.cumsum(np.diff(rows) > 0)))
            edge = np.zeros(len(block) + 1, dtype=bool)
            if self.cut and len(block) > 1:
                visible = VISIBLE[block[:-1]]
                visible[1:] |= LEAD[block[:-2]] & (block[1:-1] >= 0x80)
                edge[1:-1] = (block[1:] == 32) & visible
            edge[rows] = True
            edges = np.flatnonzero(edge)
            known = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(block))]).dictionary_encode()
            pieces = known.dictionary.to_pylist()
            if len(self.numbers) > MEMORY:
                self.forget()
            fresh = [piece for piece in pieces if piece not in self.numbers]
            plain = [piece for piece in fresh if 32 < piece[-1] < 127]
            groups = [plain[low:low + 20_000] for low in range(0, len(plain), 20_000)]
            if len(plain) < len(fresh):
                groups.append([piece for piece in fresh if not 32 < piece[-1] < 127])
            for group in groups:
                self.numbers.update(zip(group, range(len(self.shown), len(self.shown) + len(group))))
                self._learn(group)
            numbers = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
            yield start, end, numbers[known.indices.to_numpy()], np.searchsorted(edges, rows)
            start = end


@lru_cache(maxsize=1)
def token_links(tokenizer_json: str, piece_model: bytes) -> TokenLinks:
    """One aligner per Python worker, so that its memory outlives a task."""
    return TokenLinks(tokenizer_json, piece_model)
