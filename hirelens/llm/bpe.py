"""Byte-level BPE encoding and decoding of text columns.

A text is cut by a split pattern and each piece is merged on its own. The
distinct pieces of an Arrow batch are grouped by length into padded matrices;
in each round every row merges its leftmost pair of lowest rank, looked up in a
hash table of pairs, and the matrix closes the gaps. Pieces too long for a
matrix, whose cost grows with the square of the length, take the same merges
from a heap.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern that belongs to the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LONGEST_ROW = 256
ROWS_PER_MATRIX = 65536
MOST_KNOWN_PIECES = 250_000
#: Texts handled together; a batch of long texts is worked off in such steps to bound memory.
TEXTS_AT_ONCE = 500
NO_PAIR = np.iinfo(np.int32).max
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file: one base64 token and its rank a line."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class PairTable:
    """Rank of the token that two neighbouring tokens merge into, by open addressing."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        bits = max(4, (4 * len(found)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.ranks = np.full(1 << bits, NO_PAIR, np.int32)
        keys = np.fromiter(found, np.int64, len(found))
        ranks_of = np.fromiter(found.values(), np.int32, len(found))
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]] = keys[placed]
            self.ranks[slots[placed]] = ranks_of[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, ranks_of = keys[rest], ranks_of[rest]
            slots = (slots[rest] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * HASH_FACTOR) >> self.shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR where it merges into no token or one side is padding."""
        keys = left.astype(np.int64) << 32 | right
        out = np.full(len(keys), NO_PAIR, np.int32)
        at = np.flatnonzero((left >= 0) & (right >= 0))
        slots = self._slots(keys[at])
        while len(at):
            there = self.keys[slots]
            hit = there == keys[at]
            out[at[hit]] = self.ranks[slots[hit]]
            on = ~hit & (there != -1)
            at, slots = at[on], (slots[on] + 1) & self.mask
        return out


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte tokens with merge ranks as ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self._forget()

    def _merge_rows(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of similar length, one matrix row each: rows as they end, their lengths, all ids."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        columns = np.arange(lengths.max())
        ids = np.full((len(pieces), len(columns)), -1, np.int32)
        ids[columns < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        ranks = np.pad(ranks, ((0, 0), (0, 1)), constant_values=NO_PAIR)
        rows, ended = np.arange(len(pieces)), []
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            over = best == NO_PAIR
            if over.any():
                last = ids[over]
                ended.append((rows[over], (last >= 0).sum(axis=1), last[last >= 0]))
                rows, ids, ranks, at, best = (x[~over] for x in (rows, ids, ranks, at, best))
            each = np.arange(len(rows))
            ids[each, at] = best
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), 1)
            for left in (at - 1, at):
                near = np.flatnonzero((left >= 0) & (left < len(columns) - 1))
                ranks[near, left[near]] = self.pairs.rank(
                    ids[near, left[near]], ids[near, left[near] + 1]
                )
        return tuple(map(np.concatenate, zip(*ended, strict=True)))

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, taken from a heap of (rank, position)."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(piece):
                both = parts[i] + parts[after[i]]
                if (rank := self.ranks.get(both)) is not None:
                    heapq.heappush(heap, (rank, i, both))

        for i in range(len(piece)):
            offer(i)
        while heap:
            _, i, both = heapq.heappop(heap)
            if parts[i] is None or after[i] >= len(piece) or parts[i] + parts[after[i]] != both:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = both, None, after[gone]
            if after[i] < len(piece):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ranks[part] for part in parts if part is not None], np.int32)

    def _forget(self) -> None:
        """Start with no known pieces; starts and lengths say where in ids a piece's ids lie."""
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), *np.zeros((2, 0), np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        """Append the ids of new pieces. A piece that is a token itself needs no merges."""
        whole = np.fromiter(map(self.ranks.get, pieces, repeat(-1)), np.int32, len(pieces))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        is_token = np.flatnonzero(whole >= 0)
        found = [(is_token, np.ones(len(is_token), np.int64), whole[is_token])]
        for i in np.flatnonzero((whole < 0) & (sizes > LONGEST_ROW)):
            ids = self._merge_long(pieces[i])
            found.append((np.array([i]), np.array([len(ids)]), ids))
        bucket = np.where((whole < 0) & (sizes <= LONGEST_ROW), -(-sizes // 4), 0)
        for size in np.unique(bucket[bucket > 0]):
            members = np.flatnonzero(bucket == size)
            for start in range(0, len(members), ROWS_PER_MATRIX):
                some = members[start : start + ROWS_PER_MATRIX]
                rows, lengths, ids = self._merge_rows([pieces[i] for i in some])
                found.append((some[rows], lengths, ids))
        rows, lengths, ids = map(np.concatenate, zip(*found, strict=True))
        starts = np.empty((2, len(pieces)), np.int64)
        starts[:, rows] = len(self.ids) + np.cumsum(lengths) - lengths, lengths
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, starts[0]])
        self.lengths = np.concatenate([self.lengths, starts[1]])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offset at which each text's ids begin and the last ones end."""
        if len(self.known) > MOST_KNOWN_PIECES:
            self._forget()
        before, codes, counts = len(self.known), array("q"), [0]
        for text in texts:
            codes.extend(map(self.known.__getitem__, self.split.findall(text or "")))
            counts.append(len(codes))
        self._learn([piece.encode() for piece in islice(self.known, before, None)])
        used = np.frombuffer(codes, np.int64)
        lengths = self.lengths[used]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.arange(ends[-1]) + np.repeat(self.starts[used] - ends[:-1], lengths)
        return self.ids[source], ends[counts]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes each list of ids stands for; the tokens' bytes already lie in order."""
        ids = ids.fill_null([])
        tokens = self.tokens.take(ids.flatten())
        ends = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset :][: len(tokens) + 1]
        counts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(False))])
        offsets = pa.py_buffer(np.ascontiguousarray(ends[counts.astype(np.int64)]))
        joined = [None, offsets, tokens.buffers()[2]]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), joined).cast(pa.binary())


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    """One codec a Python worker, however many tasks the worker runs."""
    return ByteBpe(read_ranks(rank_file), pattern)


def _in_steps(work: Callable[[pa.Array], pa.Array], rows: pa.Array, kind: pa.DataType) -> pa.Array:
    starts = range(0, len(rows), TEXTS_AT_ONCE)
    done = [work(rows.slice(start, TEXTS_AT_ONCE)) for start in starts]
    return pa.concat_arrays(done) if done else pa.array([], kind)


def bpe_columns(
    spark: SparkSession, rank_path: str, pattern: str = SPLIT_PATTERN
) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions that encode text to ids and decode ids to bytes.

    Null and empty texts have no ids, and null or empty id lists decode to no
    bytes. The rank file is read once on the driver and sent to the executors;
    its size is that of the vocabulary.
    """
    with open(rank_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encode(texts: pa.Array) -> pa.Array:
        def some(part: pa.Array) -> pa.Array:
            ids, offsets = _codec(shared.value, pattern).encode(part.to_pylist())
            return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))

        return _in_steps(some, texts, pa.list_(pa.int32()))

    def decode(ids: pa.Array) -> pa.Array:
        return _in_steps(_codec(shared.value, pattern).decode, ids, pa.binary())

    # Several columns read the ids: the mark keeps the planner from encoding once for each.
    once = F.arrow_udf(encode, T.ArrayType(T.IntegerType())).asNondeterministic()
    return once, F.arrow_udf(decode, T.BinaryType())
