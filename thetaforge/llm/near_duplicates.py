"""Near-duplicate documents by MinHash banding and sequential verification.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold. The search runs in four steps:

1. Every text becomes a sorted set of hashed shingles and a MinHash
   signature. Texts with equal sets form one class, and only one member of
   each class goes on, so a text copied a billion times costs one row.
2. Signatures are cut into bands; classes that agree in a whole band are
   candidates. With ``BANDS`` bands of ``BAND_ROWS`` values, a pair at
   similarity 0.8 is missed with probability 5e-5.
3. Candidates are compared one batch of signature values after another. After
   each batch a pair is given up if, by the posterior of its similarity under
   a uniform prior, the chance that it reaches the threshold is below
   ``MISS_PROBABILITY``.
4. Survivors are confirmed on their full shingle sets.

Groups of candidates are compared in tiles (see ``tiles``) bounded by members
and shingles, so a large group of near copies spreads over many tasks, and no pair already known to be
connected is compared again or written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge.llm.graph import components
from thetaforge.llm.joins import broadcast_if_small, measured
from thetaforge.llm.tiles import Sets, each_tile, later_rows, tiled
from thetaforge.llm.words import mix, text_blocks, words_of
from thetaforge.session import cut_lineage

BANDS = 25
BAND_ROWS = 5
SIGNATURE = 128  # MinHash values per document; the bands use the first 125
BATCH = 32  # signature values compared before each decision
MISS_PROBABILITY = 1e-5

_FACTOR = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)
_CHAIN = np.uint64(0xD6E8FEB86659FD93)


def shingles(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of runs of ``words`` words. A text
    with fewer words has its whole sequence as its one shingle; one without
    words has none."""
    found = words_of(column)
    n = np.diff(found.first)
    chained = np.zeros(len(found.hash), dtype=np.uint64)
    for k in range(words):  # hash of the run of `words` words starting at each word
        later = found.hash[k:]
        chained[: len(later)] = chained[: len(later)] * _CHAIN + later
        chained[len(later) :] *= _CHAIN
    chained = mix(chained)
    out = []
    for i, count in enumerate(n):
        at = found.first[i]
        if count >= words:
            out.append(np.unique(chained[at : at + count - words + 1]))
        elif count:
            whole = np.uint64(count)
            for h in found.hash[at : at + count]:
                whole = np.uint64((int(whole) * int(_CHAIN) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            out.append(mix(np.array([whole])))
        else:
            out.append(chained[:0])
    return out


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values of a shingle set, as unsigned 32-bit numbers."""
    least = np.full(SIGNATURE, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(hashes), 4096):
        values = (hashes[at : at + 4096, None] * _FACTOR) >> np.uint64(32)
        np.minimum(least, values.min(axis=0).astype(np.uint32), out=least)
    return least


def _digest(hashes: np.ndarray) -> bytes:
    """128 bits that tell shingle sets apart."""
    with np.errstate(over="ignore"):
        return np.array([hashes.sum(dtype=np.uint64), mix(hashes ^ _CHAIN).sum(dtype=np.uint64)]).tobytes()


def _sign(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text"):
            sets = shingles(block.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id"),
                    block.column("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s) for s in sets], pa.binary()),
                    pa.array([signature(s).tobytes() for s in sets], pa.binary()),
                ],
                ["id", "text_hash", "n_shingles", "digest", "signature"],
            )


def least_matches(threshold: float) -> list[tuple[int, int]]:
    """(values compared, matches a pair needs to stay) after each batch.

    With m matches in n values and a uniform prior, the similarity has a
    Beta(m + 1, n - m + 1) posterior, whose mass above the threshold equals
    the chance of at most m successes in n + 1 trials at the threshold."""
    stops = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        chance, m = 0.0, -1
        while chance < MISS_PROBABILITY:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        stops.append((n, m))
    return stops


def _compare(percent: int, exact: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect each tile's similar members, without repeats of
    what earlier links of the tile already connect."""
    stops = least_matches(percent / 100)
    for tile in each_tile(batches):
        nodes, parts = tile["node"].to_numpy(), tile["part"].to_numpy()
        sizes, within = tile["n_shingles"].to_numpy(), tile["within"][0].as_py()
        signs = np.frombuffer(b"".join(tile["signature"].to_pylist()), dtype=np.uint32).reshape(-1, SIGNATURE)
        if exact:
            codes = np.frombuffer(b"".join(tile["shingles"].to_pylist()), dtype=np.uint64)
            codes = np.unique(codes, return_inverse=True)[1]
            starts = np.append(0, np.cumsum(sizes))
            marked = np.zeros(codes.max(initial=0) + 1, dtype=bool)
        known, links = Sets(len(nodes)), []
        for i in range(len(nodes)):
            later = later_rows(i, parts, within)
            later = later[known.root[later] != known.root[i]]
            small, large = np.minimum(sizes[later], sizes[i]), np.maximum(sizes[later], sizes[i])
            later = later[100 * small >= percent * large]
            same, at = np.zeros(len(later), dtype=np.int64), 0
            for n, least in stops:
                if not len(later):
                    break
                same += (signs[later, at:n] == signs[i, at:n]).sum(axis=1)
                stay = same >= least
                later, same, at = later[stay], same[stay], n
            if exact and len(later):
                marked[codes[starts[i] : starts[i + 1]]] = True
                shared = np.array([np.count_nonzero(marked[codes[starts[j] : starts[j + 1]]]) for j in later])
                marked[codes[starts[i] : starts[i + 1]]] = False
                later = later[100 * shared >= percent * (sizes[i] + sizes[later] - shared)]
            links += [(nodes[i], nodes[j]) for j in later if known.join(i, j)]
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _with_sets(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text"):
            sets = shingles(block.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("node"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([signature(s).tobytes() for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                ["node", "n_shingles", "signature", "shingles"],
            )


def _links(members: DataFrame, content: DataFrame, percent: int, exact: bool) -> DataFrame:
    rows = tiled(members, content)
    return rows.mapInArrow(lambda batches: _compare(percent, exact, batches), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents linked, directly or through others, by a similarity of
    at least ``percent`` / 100 between their sets of ``words``-word shingles.

    Returns one row per input row: ``doc_id`` (the id, under this name),
    ``text_hash`` (``xxhash64`` of the text), ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept`` (true for exactly one row of the group, one with that id).

    Null and empty texts have no shingles and are linked with nothing. A null
    id takes part like any other and is smallest only in a group without
    other ids. Rows with equal id and text stay separate rows of one group.
    Other columns of ``docs`` are not read.
    """
    text = F.col(text_column)
    docs = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    id_type = docs.schema["id"].dataType.simpleString()
    signed = cut_lineage(
        docs.mapInArrow(
            lambda batches: _sign(words, batches),
            f"id {id_type}, text_hash long, n_shingles long, digest binary, signature binary",
        ).withColumn("row", F.monotonically_increasing_id())
    )

    # One row stands for all with the same set.
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"))
    standing = signed.join(classes.select(F.col("node").alias("row")), "row")

    bands = F.array(*[
        F.xxhash64(F.lit(b), F.substring("signature", 4 * BAND_ROWS * b + 1, 4 * BAND_ROWS)) for b in range(BANDS)
    ])
    banded = standing.select(F.col("row").alias("node"), F.explode(bands).alias("grp"))
    # Bands that gather the same members are compared once.
    gathered = (
        banded.groupBy("grp")
        .agg(F.count("*").alias("n"), F.min("node").alias("least"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("all"))
        .where("n > 1")
        .groupBy("n", "least", "all")
        .agg(F.min("grp").alias("grp"))
        .select("grp")
    )
    signatures = standing.select(F.col("row").alias("node"), "n_shingles", "signature")
    likely = components(_links(banded.join(gathered, "grp"), signatures, percent, exact=False))

    # Only narrow rows meet the texts; signatures are made anew from the sets.
    wanted = cut_lineage(
        likely.join(signed.select(F.col("row").alias("node"), F.col("id").alias("own_id"), "text_hash", F.col("n_shingles").alias("weight")), "node")
    )
    sets = (
        docs.join(broadcast_if_small(wanted.select("node", "own_id", "text_hash")), "text_hash")
        .where(F.col("id").eqNullSafe(F.col("own_id")))
        .dropDuplicates(["node"])
        .select("node", "text")
        .mapInArrow(
            lambda batches: _with_sets(words, batches),
            "node long, n_shingles long, signature binary, shingles binary",
        )
    )
    linked = components(_links(wanted.select(F.col("component").alias("grp"), "node", "weight"), sets, percent, exact=True))

    joined = (
        signed.select("id", "text_hash", "row", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .join(linked, "node", "left")
        .withColumn("grp", F.coalesce("component", "node", "row"))
        .select("id", "text_hash", "row", "n_shingles", "grp")
    )
    first = joined.groupBy("grp").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return joined.join(first, "grp").select(
        F.col("id").alias("doc_id"),
        "text_hash",
        "n_shingles",
        F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, unchanged, without all but one of each group that
    ``near_duplicate_groups`` finds. Rows without words all stay."""
    groups = near_duplicate_groups(docs, id_column, text_column, words, percent)
    keys = cut_lineage(
        groups.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("stays"), F.count("*").alias("rows"), F.max("n_shingles").alias("shingles"))
    )
    keys = keys.select(F.struct("doc_id", "text_hash").alias("key"), "stays", "rows", "shingles")
    gone = measured(keys.where("not stays").select("key"))
    repeated = measured(keys.where("stays and rows > 1 and shingles > 0").select("key"))
    # The document travels as one column, so its own names can't clash.
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    same = F.col(f"document.{id_column}").eqNullSafe(F.col("key.doc_id")) & (F.xxhash64(f"document.{text_column}") == F.col("key.text_hash"))
    staying = rows.join(gone, same, "left_anti")
    once = staying.join(repeated, same, "left_semi").groupBy(f"document.{id_column}", f"document.{text_column}").agg(F.first("document").alias("document"))
    return staying.join(repeated, same, "left_anti").unionByName(once.select("document")).select("document.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their 4-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs, words=4).drop("text_hash")
