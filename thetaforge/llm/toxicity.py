"""Toxic spans and documents by a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Words and word
beginnings that toxic training documents use significantly more often mark the
toxic tokens of those documents, and a two-state conditional random field
(clean, toxic) is trained on runs of tokens so marked. In a text, the
forward-backward marginals give each token's probability of being toxic; the
surest token gives the document's score, and probable ones its spans.

The model is trained on a bounded sample of labelled documents; every text is
scored whole. A text is read in runs of ``RUN`` tokens, each a chain of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge.llm.words import NOT_ALPHANUMERIC, Words, mix, text_blocks, words_of
from thetaforge.session import cut_lineage

SAMPLE_PER_LABEL = 2_000  # labelled documents of either kind to learn from, at most
RUN = 64  # tokens in a chain
BEGINNINGS = (4, 5, 6)  # bytes of a word's beginnings that are features beside the word
FEATURES = 1 + len(BEGINNINGS)
BUCKETS = 1 << 22  # many, so that few innocent words share one with a toxic feature
SIGNIFICANT = 30.0  # log-likelihood ratio of a mark; rare by chance even among millions of features
STEPS = 60
ROUNDS = 3  # trainings, each after the first with the clean runs that the last took for toxic
RATE = 0.3
SHRINKAGE = 1e-4
PREDICTED = 0.7


def features(words: Words) -> np.ndarray:
    """Hashes of each token and its beginnings, one row a token."""
    size = words.end - words.start
    first = np.zeros(len(size), dtype=np.uint64)
    out = np.empty((len(size), FEATURES), dtype=np.uint64)
    out[:, 0] = words.hash
    for k in range(max(BEGINNINGS)):
        some = size > k
        first[some] |= words.data[words.start[some] + k].astype(np.uint64) << np.uint64(8 * k)
        if k + 1 in BEGINNINGS:
            out[:, 1 + BEGINNINGS.index(k + 1)] = mix(first + np.uint64(k + 1))
    return out


def _buckets(found: np.ndarray) -> np.ndarray:
    return (found % np.uint64(BUCKETS)).astype(np.int64)


def _runs(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run and place in the run of every token, and the text of every run."""
    n = np.diff(first)
    runs = -(-n // RUN)
    within = np.arange(first[-1]) - np.repeat(first[:-1], n)
    return np.repeat(np.cumsum(runs) - runs, n) + within // RUN, within % RUN, np.repeat(np.arange(len(n)), runs)


@dataclass
class ChainModel:
    weights: np.ndarray  # of a feature's bucket for the toxic state
    start: np.ndarray  # log weights of the first state
    step: np.ndarray  # log weights of a state after another

    def marginals(self, emission: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the toxic state for each token of padded runs, and
        summed expected transitions."""
        rows, width = emission.shape
        pull, step = np.exp(np.clip(emission, -30, 30)), np.exp(self.step)
        ahead = np.empty((width, rows, 2))
        now = np.exp(self.start) * np.stack([np.ones(rows), pull[:, 0]], axis=1)
        for t in range(width):
            if t:
                now = now @ step
                now[:, 1] *= pull[:, t]
            now /= now.sum(axis=1, keepdims=True)
            ahead[t] = now
        chance = np.empty((rows, width))
        moves = np.zeros((2, 2))
        back = np.ones((rows, 2))
        for t in range(width - 1, -1, -1):
            last = length <= t + 1
            back[last] = 1.0
            both = ahead[t] * back
            chance[:, t] = both[:, 1] / both.sum(axis=1)
            if t:
                right = back * np.stack([np.ones(rows), pull[:, t]], axis=1)
                joint = ahead[t - 1][:, :, None] * step * right[:, None, :]
                joint /= joint.sum(axis=(1, 2), keepdims=True)
                moves += joint[length > t].sum(axis=0)
                back = right @ step.T
                back /= back.sum(axis=1, keepdims=True)
        return chance, moves


def train(buckets: np.ndarray, marks: np.ndarray, length: np.ndarray) -> ChainModel:
    """Fit the field to marked runs by gradient ascent on the log-likelihood.
    ``buckets``: runs x places x features; ``marks``: runs x places."""
    model = ChainModel(np.zeros(BUCKETS, dtype=np.float32), np.zeros(2), np.zeros((2, 2)))
    if not len(buckets):
        model.start[:] = model.step[:] = (0.0, -10.0)
        return model
    real = np.arange(marks.shape[1]) < length[:, None]
    marks = marks * real
    used, place = np.unique(buckets[real], return_inverse=True)
    place = place.reshape(-1, FEATURES)
    weights, steepness = np.zeros(len(used)), np.full(len(used), 1e-8)
    seen = np.array([[np.sum((marks[:, :-1] == a) & (marks[:, 1:] == b) & real[:, 1:]) for b in (0, 1)] for a in (0, 1)])
    model.start = np.log(np.bincount(marks[:, 0], minlength=2) + 1.0) - np.log(len(marks) + 2.0)
    chain_steepness = np.full((2, 2), 1e-8)
    for _ in range(STEPS):
        emission = np.zeros(marks.shape)
        emission[real] = weights[place].sum(axis=1)
        chance, moves = model.marginals(emission, length)
        wrong = (marks - chance)[real]
        slope = np.bincount(place.ravel(), np.repeat(wrong, FEATURES), minlength=len(used)) - SHRINKAGE * len(marks) * weights
        steepness += slope**2
        weights += RATE * slope / np.sqrt(steepness)
        slope = seen - moves - SHRINKAGE * len(marks) * model.step
        chain_steepness += slope**2
        model.step = model.step + RATE * slope / np.sqrt(chain_steepness)
    model.weights[used] = weights
    return model


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text"):
            words = words_of(block.column("text"), NOT_ALPHANUMERIC)
            found, toxic = features(words), block.column("toxic").to_numpy()
            own = [np.unique(found[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
            for label in (0, 1):
                some = [f for f, y in zip(own, toxic) if y == label]
                if some:
                    keys, n = np.unique(np.concatenate(some), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.astype(np.int64)), pa.array(np.full(len(keys), label, dtype=np.int32)), pa.array(n)], ["feature", "toxic", "n"]
                    )


def _marked_runs(marks: np.ndarray, model: ChainModel | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs to train on: those with a marked feature, which is a toxic token in
    toxic documents only, of every document the one in the middle, and those of
    clean documents in which ``model`` sees toxic tokens."""
    for batch in batches:
        for block in text_blocks(batch, "text"):
            words = words_of(block.column("text"), NOT_ALPHANUMERIC)
            found, toxic = features(words), block.column("toxic").to_numpy()
            run, _, text = _runs(words.first)
            suspect = np.isin(found, marks).any(axis=1)
            marked = suspect & (np.repeat(toxic, np.diff(words.first)) == 1)
            if model:
                suspect |= (_chances(model, words, found) >= 0.1) & (np.repeat(toxic, np.diff(words.first)) == 0)
            size = np.bincount(text, minlength=block.num_rows)
            middle = (np.cumsum(size) - size + size // 2)[size > 0]
            chosen = np.unique(np.concatenate([run[suspect], middle]))
            buckets = _buckets(found).astype(np.int32)
            begin = np.searchsorted(run, chosen)
            end = np.searchsorted(run, chosen, side="right")
            yield pa.RecordBatch.from_arrays(
                [pa.array([buckets[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()), pa.array([marked[a:b].tobytes() for a, b in zip(begin, end)], pa.binary())],
                ["buckets", "marks"],
            )


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> ChainModel:
    """Train on documents whose ``toxic`` label (0 or 1) ``labels`` gives.

    At most ``SAMPLE_PER_LABEL`` documents of either label are read, chosen by
    a hash of the id. Of documents with the same least hash of three words, which most
    near copies share, one counts, so that the words of an often copied toxic
    text do not pass for toxic. Rows without text, id or label are left out."""
    known = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id is not null")
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("id")).limit(SAMPLE_PER_LABEL) for y in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    triples = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    sample = cut_lineage(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .where("text is not null")
        .join(chosen, "id")
        .withColumn("words", F.split("text", r"\s+"))
        .groupBy(F.array_min(triples).alias("least"))
        .agg(F.min(F.struct("id", "text", "toxic")).alias("row"))
        .select("row.text", "row.toxic")
    )

    n = dict(sample.groupBy("toxic").count().collect())
    clean, toxic = float(n.get(0, 0)), float(n.get(1, 0))
    counts = sample.mapInArrow(_feature_counts, "feature long, toxic int, n long").groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).cast("double").alias("a"), F.sum("n").cast("double").alias("k")
    )
    share = toxic / max(toxic + clean, 1.0)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    a, k = F.col("a"), F.col("k")
    ratio = 2 * (part(a, k * share) + part(k - a, k * (1 - share)))
    marks = counts.where((a > k * max(0.5, share)) & (ratio >= SIGNIFICANT)).select("feature").toArrow()["feature"].to_numpy().astype(np.uint64) if toxic and clean else np.zeros(0, np.uint64)

    model = None
    for _ in range(ROUNDS if len(marks) else 1):
        runs = sample.mapInArrow(lambda batches, last=model: _marked_runs(marks, last, batches), "buckets binary, marks binary").toArrow()
        length = np.array([len(m) for m in runs["marks"].to_pylist()], dtype=np.int64)
        buckets = np.zeros((len(length), RUN, FEATURES), dtype=np.int32)
        marked = np.zeros((len(length), RUN), dtype=np.int64)
        for i, (c, m) in enumerate(zip(runs["buckets"].to_pylist(), runs["marks"].to_pylist())):
            buckets[i, : length[i]] = np.frombuffer(c, dtype=np.int32).reshape(-1, FEATURES)
            marked[i, : length[i]] = np.frombuffer(m, dtype=bool)
        model = train(buckets, marked, length)
    return model


def _chances(model: ChainModel, words: Words, found: np.ndarray) -> np.ndarray:
    """Probability of every token of a block to be toxic."""
    run, place, text = _runs(words.first)
    if not len(text):
        return np.zeros(0)
    emission = np.zeros((len(text), RUN))
    emission[run, place] = model.weights[_buckets(found)].sum(axis=1)
    return model.marginals(emission, np.bincount(run, minlength=len(text)))[0][run, place]


def _tag(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chain = model.value
    for batch in batches:
        for block in text_blocks(batch, "text"):
            words = words_of(block.column("text"), NOT_ALPHANUMERIC)
            chance = _chances(chain, words, features(words))
            score = np.zeros(block.num_rows)
            np.maximum.at(score, np.repeat(np.arange(block.num_rows), np.diff(words.first)), chance)
            toxic = np.flatnonzero(chance >= 0.5)
            points = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))  # code points before each byte
            owner = np.searchsorted(words.first, toxic, side="right") - 1
            base = points[words.offsets[owner]]
            spans = pa.StructArray.from_arrays(
                [pa.array((points[words.start[toxic]] - base).astype(np.int32)), pa.array((points[words.end[toxic]] - base).astype(np.int32))], ["start", "end"]
            )
            starts = np.searchsorted(toxic, words.first).astype(np.int32)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(score), pa.ListArray.from_arrays(pa.array(starts), spans)], ["doc_id", "score", "spans"])


def tag_toxic(docs: DataFrame, model: ChainModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text: ``doc_id``, ``score`` from 0 to 1, and ``spans`` of
    tokens that are toxic with probability 0.5 or more (start and end in code
    points, end exclusive).

    Null and empty texts, and texts without letters or digits, score 0 and
    have no spans. Repeated rows are scored alike; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _tag(shared, batches), f"doc_id {id_type}, score double, spans array<struct<start:int,end:int>>")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that never saw the labels of a
    third of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn(docs, labels.where(~_held_out(F.col("doc_id"))))
    return tag_toxic(docs, model).select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= PREDICTED).cast("int").alias("predicted"),
        "spans",
    )
