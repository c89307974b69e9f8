"""SentencePiece encoding and decoding by a table of distinct words.

In the models handled here white space is part of a word: each space becomes a
marker, and no piece holds a marker behind another character. So a text falls
into marked words, a run of markers and what follows it, whose pieces do not
depend on each other. A worker segments each distinct marked word once, keeps
its ids in a table, and joins them back by the positions at which the word
stands in the texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"

HELD_WORDS = 1 << 19  # distinct words whose ids a worker remembers
HELD_CHARS = 1 << 23  # characters of words that it remembers
BLOCK_CHARS = 1 << 18  # text segmented at once
BLOCK_IDS = 1 << 18  # ids decoded at once

_MARKED_WORD = re.compile(" +[^ ]*")


class WordTable(dict):
    """Numbers words from 0 as they are looked up; ``new`` lists those not yet segmented."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class Pieces:
    """A model, with the ids of the marked words met so far."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError("the model has pieces that cross a white-space marker")
        if self.model.normalize(" ﬁ  A ") != f"{MARKER * 2}ﬁ{MARKER * 2}A{MARKER}":
            raise ValueError("the model changes texts before it cuts them")
        self.lone_marker = self.model.piece_to_id(MARKER)
        # Bytes of each piece; those of special pieces depend on their neighbours.
        self.special = np.array([self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) for i in ids])
        raw = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace(MARKER, " ").encode() for i, p in zip(ids, pieces)]
        self.length = np.array([len(r) for r in raw])
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known = WordTable()  # marked word -> its place in the arrays below
        self.chars = 0
        self.first = self.size = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def learn(self) -> None:
        """Segment new marked words. The model puts a marker before what it
        is given, so each goes in without its first."""
        words, self.known.new = self.known.new, []
        found = self.model.encode([w[1:] for w in words], num_threads=1)
        found = [ids or [self.lone_marker] for ids in found]
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        self.chars += sum(map(len, words))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(size) - size)
        self.size = np.append(self.size, size)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), dtype=np.int32, count=size.sum()))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of each text's."""
        cut = [_MARKED_WORD.findall(" " + t.replace(MARKER, " ")) if t else [] for t in texts]
        if len(self.known) > HELD_WORDS or self.chars > HELD_CHARS:
            self.forget()
        ends = np.cumsum([0, *map(len, cut)])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), dtype=np.int64, count=ends[-1])
        if self.known.new:
            self.learn()
        size = self.size[at]
        total = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(self.first[at] - total[:-1], size) + np.arange(total[-1])]
        return ids, np.diff(total[ends])

    def decode(self, ids: np.ndarray) -> str:
        """Text of one array of ids."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.length)):
            raise ValueError("piece id outside the model")
        if not self.special[ids].any():
            parts = []
            for at in range(0, len(ids), BLOCK_IDS):
                some = ids[at : at + BLOCK_IDS]
                length = self.length[some]
                ends = np.cumsum(length)
                parts.append(self.bytes[np.repeat(self.start[some] - (ends - length), length) + np.arange(ends[-1])].tobytes())
            try:
                text = b"".join(parts).decode()
                return text[1:] if len(ids) and self.bytes[self.start[ids[0]]] == 32 and not self.model.is_byte(int(ids[0])) else text
            except UnicodeDecodeError:
                pass
        return self.model.decode(ids.tolist())  # special pieces, or bytes that are no text


@lru_cache(maxsize=2)
def _pieces(content: bytes) -> Pieces:
    return Pieces(content)


def model_content(spark: SparkSession, model_file: str | None = None):
    """Broadcast the content of a model file, about a megabyte, so that
    executors need no copy of it. Default: ``MODEL_FILE`` in ``TOKENIZER_DIR``."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, model) -> Column:
    """Piece ids of each text as an array of int, without begin or end ids.

    ``model`` comes from ``model_content``. Null and empty texts have an empty
    array, repeated texts the same one, and an empty table gives an empty
    result. Every text is encoded whole; one with a single endless word is
    segmented in one go."""

    @F.arrow_udf("array<int>")
    def piece_ids(texts: pa.Array) -> pa.Array:
        pieces = _pieces(model.value)
        ids, sizes, held, chars = [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)], [], 0
        for i, t in enumerate(texts):
            held.append(t.as_py() or "")
            chars += len(held[-1])
            if chars >= BLOCK_CHARS or i == len(texts) - 1:
                some, n = pieces.encode(held)
                ids.append(some)
                sizes.append(n)
                held, chars = [], 0
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(ids)))

    return piece_ids(text)


def decode(ids: Column, model) -> Column:
    """Text that each array of piece ids stands for. A null or empty array
    gives an empty text; an id outside the model fails the job."""

    @F.arrow_udf("string")
    def piece_text(arrays: pa.Array) -> pa.Array:
        pieces = _pieces(model.value)
        values = arrays.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.array(pc.fill_null(pc.list_value_length(arrays), 0), dtype=np.int64))
        return pa.array((pieces.decode(values[a:b]) for a, b in zip([0, *ends[:-1]], ends)), pa.string(), size=len(arrays))

    return piece_text(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece count of every document, with digests of its ids (decimal, joined
    by commas) and of the text that these decode to."""
    model = model_content(spark)
    return (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", encode(F.col("text"), model).alias("ids"))
        .select("doc_id", "ids", decode(F.col("ids"), model).alias("decoded"))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
            F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        )
    )
