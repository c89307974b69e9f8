"""Byte-level BPE encoding and decoding with public rank files.

A text is cut into pieces by a split pattern, and each piece into tokens by
joining, again and again, its leftmost pair of lowest rank. All new pieces of
a block are joined together: pieces of similar length fill one padded matrix
of token ids, every row joins its own best pair in each round, and the matrix
is compacted, one column narrower, for the next round. The rank of a pair is
found in a hash table held in numpy arrays.
"""

from __future__ import annotations

import base64
import os
from heapq import heapify, heappop, heappush
from itertools import chain
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Split pattern published with the byte-level BPE rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

BLOCK_CHARS = 1 << 20  # text split at once
BLOCK_TOKENS = 1 << 18  # tokens decoded at once
HELD_PIECES = 1 << 19  # pieces whose tokens a worker remembers, about 100 MB
HELD_CHARS = 1 << 24  # and their characters in all
MATRIX_CELLS = 1 << 20
LONG_PIECE = 512  # bytes; beyond this a padded row costs more than a heap

_NONE = np.int32(2**31 - 1)
_SCATTER = np.uint64(0x9E3779B97F4A7C15)


class PairRanks:
    """Hash table from a pair of token ids to the id (rank) of their union."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray):
        self.bits = max(4, int(len(joined) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, _NONE, dtype=np.int32)
        keys = (left.astype(np.int64) << 32) | right
        slots, self.reach = self._slots(keys), 0
        while len(keys):  # each round settles one key in every free slot asked for
            free = np.flatnonzero(self.keys[slots] == -1)
            free = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[free]], self.values[slots[free]] = keys[free], joined[free]
            rest = np.ones(len(keys), dtype=bool)
            rest[free] = False
            keys, joined, slots = keys[rest], joined[rest], (slots[rest] + 1) & (len(self.keys) - 1)
            self.reach += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _SCATTER) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; a pair without one, or with padding (-1), gets the
        largest number."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], _NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1) & (left >= 0) & (right >= 0))
        for step in range(1, self.reach):
            if not len(open_):
                break
            slot = (slots[open_] + step) & (len(self.keys) - 1)
            hit = self.keys[slot] == keys[open_]
            found[open_[hit]] = self.values[slot[hit]]
            open_ = open_[~hit & (self.keys[slot] != -1)]
        found[(left < 0) | (right < 0)] = _NONE
        return found


class Vocabulary:
    """Tokens of a rank file (lines of base64 bytes and rank)."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line)}
        pairs = np.fromiter(
            (
                x
                for t, rank in self.ranks.items()
                for i in range(1, len(t))
                if t[:i] in self.ranks and t[i:] in self.ranks
                for x in (self.ranks[t[:i]], self.ranks[t[i:]], rank)
            ),
            dtype=np.int32,
        )
        self.pairs = PairRanks(*pairs.reshape(-1, 3).T)
        self.bytes = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        if (self.bytes < 0).any():
            raise ValueError("the rank file lacks single bytes")
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_length = np.array([len(t) for t in tokens])
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}  # piece -> its place in the arrays below
        self.chars = 0  # of known pieces
        self.start = self.size = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def encode_rows(self, rows: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """Tokens of rows of single-byte ids, padded with -1: for each round's
        finished rows their numbers, token counts and tokens end to end."""
        numbers, counts, tokens = [], [], []
        place, ids = np.arange(len(rows)), rows
        ranks = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(ids):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), dtype=np.int64)
            rank = ranks[np.arange(len(ids)), best] if ranks.shape[1] else np.full(len(ids), _NONE)
            done = rank == _NONE
            if done.any():
                real = ids[done] >= 0
                numbers.append(place[done])
                counts.append(real.sum(axis=1))
                tokens.append(ids[done][real])
                place, ids, ranks, best, rank = place[~done], ids[~done], ranks[~done], best[~done], rank[~done]
                if not len(ids):
                    break
            row, width = np.arange(len(ids)), ids.shape[1]
            stay = np.ones(ids.shape, dtype=bool)
            stay[row, best + 1] = False
            ids = ids[stay].reshape(len(ids), width - 1)
            ids[row, best] = rank
            stay = np.ones(ranks.shape, dtype=bool)
            stay[row, best] = False
            ranks = ranks[stay].reshape(len(ids), width - 2)
            left, right = row[best > 0], row[best < width - 2]
            ranks[left, best[left] - 1] = self.pairs.find(ids[left, best[left] - 1], ids[left, best[left]])
            ranks[right, best[right]] = self.pairs.find(ids[right, best[right]], ids[right, best[right] + 1])
        return numbers, counts, tokens

    def encode_long(self, ids: np.ndarray) -> np.ndarray:
        """The same joins in the same order for one long piece, its pairs
        kept in a heap by rank and place."""
        first = self.pairs.find(ids[:-1], ids[1:])
        heap = [(int(r), i) for i, r in enumerate(first) if r != _NONE]
        heapify(heap)
        ids, ranks = ids.tolist(), [*first.tolist(), int(_NONE)]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair = lambda i, j: int(self.pairs.find(np.array([ids[i]]), np.array([ids[j]]))[0])
        while heap:
            rank, i = heappop(heap)
            if ranks[i] != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], ranks[gone], after[i] = rank, -1, int(_NONE), after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0:
                    ranks[a] = pair(a, b) if b < len(ids) else int(_NONE)
                    if ranks[a] != _NONE:
                        heappush(heap, (ranks[a], a))
        return np.array([t for t in ids if t >= 0], dtype=np.int32)

    def learn(self, pieces: list[str]) -> None:
        """Find the tokens of new pieces."""
        raw = [p.encode() for p in pieces]
        whole = np.fromiter((self.ranks.get(p, -1) for p in raw), dtype=np.int32, count=len(raw))
        lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        lengths[whole >= 0] = 0  # a piece that is a token stays whole
        numbers, tokens = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]]
        counts = [np.ones(len(tokens[0]), dtype=np.int64)]
        for i in np.flatnonzero(lengths > LONG_PIECE):
            tokens.append(self.encode_long(self.bytes[np.frombuffer(raw[i], dtype=np.uint8)]))
            numbers.append(np.array([i]))
            counts.append(np.array([len(tokens[-1])]))
        order = np.argsort(lengths, kind="stable")
        order = order[(lengths[order] > 0) & (lengths[order] <= LONG_PIECE)]
        start = 0
        while start < len(order):
            least = lengths[order[start]]
            stop = np.searchsorted(lengths[order], least + max(1, least // 4), side="left")
            stop = max(start + 1, min(stop, start + MATRIX_CELLS // int(least)))
            some = order[start:stop]
            width = lengths[some[-1]]
            rows = np.full((len(some), width), -1, dtype=np.int32)
            rows[np.arange(width) < lengths[some][:, None]] = self.bytes[np.frombuffer(b"".join(raw[i] for i in some), dtype=np.uint8)]
            done = self.encode_rows(rows)
            numbers += [some[n] for n in done[0]]
            counts += done[1]
            tokens += done[2]
            start = stop
        at = len(self.start)
        sizes = np.concatenate(counts)
        self.start = np.append(self.start, len(self.ids) + np.cumsum(sizes) - sizes)
        self.size = np.append(self.size, sizes)
        self.ids = np.concatenate([self.ids, *tokens])
        self.known.update(zip([pieces[i] for i in np.concatenate(numbers)], range(at, at + len(pieces))))

    def encode(self, texts: list[str], pattern: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the number of each text's."""
        cut = [pattern.findall(t) for t in texts]
        pieces = set().union(*cut)
        new = pieces.difference(self.known)
        chars = sum(map(len, new))
        if len(self.known) + len(new) > HELD_PIECES or self.chars + chars > HELD_CHARS:
            self.forget()
            new, chars = pieces, sum(map(len, pieces))
        self.chars += chars
        if new:
            self.learn(list(new))
        ends = np.cumsum([0, *map(len, cut)])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), dtype=np.int64, count=ends[-1])
        sizes = self.size[at]
        total = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.start[at] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, np.diff(total[ends])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all tokens end to end, and the number of each token's."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.token_length)):
            raise ValueError("token id outside the vocabulary")
        length = self.token_length[ids]
        ends = np.cumsum(length)
        at = np.repeat(self.token_start[ids] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
        return self.token_bytes[at], length


_vocabularies: WeakKeyDictionary[Broadcast, Vocabulary] = WeakKeyDictionary()


def _vocabulary(ranks: Broadcast) -> Vocabulary:
    """The vocabulary of a broadcast rank file. A worker keeps it, with all
    pieces it remembers, from task to task until it turns to tasks without
    that broadcast; later stages then have the memory."""
    if ranks not in _vocabularies:
        _vocabularies[ranks] = Vocabulary(ranks.value)
    return _vocabularies[ranks]


def rank_content(spark: SparkSession, rank_file: str | None = None):
    """Broadcast the content of a rank file, a few megabytes at most, so that
    executors need no copy of it. Default: ``RANK_FILE`` in ``TOKENIZER_DIR``."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, ranks, pattern: str = PATTERN) -> Column:
    """Token ids of each text as an array of int, without special tokens.

    ``ranks`` comes from ``rank_content``. Null and empty texts have an empty
    array. Every text is encoded whole; the result equals joining each match
    of ``pattern`` by itself."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        vocabulary, split = _vocabulary(ranks), regex.compile(pattern)
        ids, sizes, held, chars = [], [np.zeros(1, dtype=np.int64)], [], 0
        for i, t in enumerate(texts):
            held.append(t.as_py() or "")
            chars += len(held[-1])
            if chars >= BLOCK_CHARS or i == len(texts) - 1:
                some, n = vocabulary.encode(held, split)
                ids.append(some)
                sizes.append(n)
                held, chars = [], 0
        offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))

    return token_ids(text)


def decode(ids: Column, ranks) -> Column:
    """Bytes that each array of token ids stands for. A null array gives no
    bytes; an id outside the vocabulary fails the job."""

    @F.arrow_udf("binary")
    def token_bytes(arrays: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks)
        values = arrays.flatten().to_numpy(zero_copy_only=False)
        token_ends = np.cumsum(np.array(pc.fill_null(pc.list_value_length(arrays), 0), dtype=np.int64))
        data, size, ends = [np.zeros(0, np.uint8)], 0, [np.zeros(1, np.int64)]
        for at in range(0, len(values), BLOCK_TOKENS):
            some, length = vocabulary.decode(values[at : at + BLOCK_TOKENS])
            inside = token_ends[np.searchsorted(token_ends, at, side="right") : np.searchsorted(token_ends, at + len(length), side="right")]
            # Arrays that end before this block's first token are empty ones.
            empty = np.searchsorted(token_ends, at, side="right") - sum(map(len, ends)) + 1
            ends += [np.full(empty, size), size + np.cumsum(length)[inside - at - 1]]
            data.append(some)
            size += len(some)
        ends.append(np.full(len(arrays) + 1 - sum(map(len, ends)), size))
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(arrays), [None, pa.py_buffer(np.concatenate(ends).astype(np.int64)), pa.py_buffer(np.concatenate(data))]
        ).cast(pa.binary())

    return token_bytes(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids (decimal,
    joined by one space) and of the bytes that these decode to."""
    ranks = rank_content(spark)
    return (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", encode(F.col("text"), ranks).alias("ids"))
        .select("doc_id", "ids", decode(F.col("ids"), ranks).alias("decoded"))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )
