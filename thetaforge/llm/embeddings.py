"""Near-duplicate vectors by lattice hashing.

Each table projects unit vectors to eight random directions and decodes the
point to the nearest point of the E8 lattice, the densest packing there, so
near vectors tend to share a cell. A vector is also put in the
neighbouring cell that it lies closest to. Vectors that meet in a cell of any table are
compared by cosine in double precision.

Vectors of equal direction are one class, so copies cost one row. Cells are
compared in tiles (see ``tiles``), and only sums of links and enough links to
connect what is connected leave a tile, never all pairs. A pair that met in an
earlier table is passed over, so every link counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge.llm.graph import components
from thetaforge.llm.tiles import Sets, each_tile, later_rows, tiled
from thetaforge.llm.words import mix
from thetaforge.session import cut_lineage

TABLES = 12
CELL = 1.8  # width of a lattice cell in standard deviations of a far vector's projection
COSINE = 0.9
SEED = 8


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point to each row, doubled so that it is whole.

    E8 is D8, the whole points with an even sum, together with D8 moved by a
    half in every direction; the nearer of the two candidates wins."""

    def nearest_d8(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        off = y - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    whole, half = nearest_d8(x), nearest_d8(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.rint(2 * np.where(closer[:, None], half, whole)).astype(np.int64)


def cells(unit: np.ndarray) -> np.ndarray:
    """Hashed cells of unit vectors: rows x tables x (own, neighbouring).

    The neighbour is the cell reached by going on from the lattice point
    through the vector's own point and over the wall."""
    out = np.empty((len(unit), TABLES, 2), dtype=np.int64)
    width = unit.shape[1]
    for t in range(TABLES):
        directions = np.random.default_rng([SEED, t]).standard_normal((width, 8))
        x = unit @ directions / CELL
        own = nearest_e8(x)
        away = x - own / 2
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        for p, point in enumerate((own, nearest_e8(own / 2 + away))):
            h = np.full(len(unit), width * TABLES + t, dtype=np.uint64)
            for k in range(8):
                h = mix(h + point[:, k].astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
            out[:, t, p] = h.astype(np.int64)
    return out


def _unit(vectors: list[bytes], kind: str) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), dtype=kind).reshape(len(vectors), -1).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _read(kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes with a digest; none for what can't link."""
    for batch in batches:
        raw = []
        for vector in batch.column("vector"):
            values = vector.values.to_numpy(zero_copy_only=False).astype(kind) + 0 if vector.is_valid else np.zeros(0, kind)
            usable = len(values) and not vector.values.null_count and np.isfinite(values).all() and values.any()
            raw.append(values.tobytes() if usable else None)
        digests = [v and blake2b(v, digest_size=16).digest() for v in raw]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary()), pa.array(raw, pa.binary())], ["id", "digest", "vector"])


def _place(kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, raw = batch.column("node").to_numpy(), batch.column("vector").to_pylist()
        sizes = np.array([len(v) for v in raw])
        for size in np.unique(sizes):
            some = np.flatnonzero(sizes == size)
            found = cells(_unit([raw[i] for i in some], kind)).reshape(len(some), -1)
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), pa.array(np.repeat(nodes[some], found.shape[1]))], ["grp", "node"])


def _compare(kind: str, cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each tile, the number of vectors linked to each node, and links
    (with number 0) that connect what its links connect."""
    for tile in each_tile(batches):
        nodes, part, copies = (tile[c].to_numpy() for c in ("node", "part", "copies"))
        within, cell = tile["within"][0].as_py(), tile["grp"][0].as_py()
        unit = _unit(tile["vector"].to_pylist(), kind)
        near = unit @ unit.T >= cosine
        rows = [later_rows(i, part, within) for i in range(len(nodes))]
        a = np.repeat(np.arange(len(nodes)), [len(r) for r in rows])
        b = np.concatenate(rows)
        a, b = a[near[a, b]], b[near[a, b]]
        if not len(a):
            continue
        # A link counts in one cell: the first of its smaller node's in which both lie.
        a, b = np.where(nodes[a] < nodes[b], a, b), np.where(nodes[a] < nodes[b], b, a)
        involved, place = np.unique(np.append(a, b), return_inverse=True)
        found = cells(unit[involved]).reshape(len(involved), -1)
        first, settled = np.zeros(len(a), dtype=bool), np.zeros(len(a), dtype=bool)
        x, y = found[place[: len(a)]], found[place[len(a) :]]
        for k in range(x.shape[1]):
            shared = (y == x[:, k : k + 1]).any(axis=1) & ~settled
            first |= shared & (x[:, k] == cell)
            settled |= shared
        a, b = a[first], b[first]
        links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        known = Sets(len(nodes))
        joined = [(nodes[i], nodes[j]) for i, j in zip(a, b) if known.join(i, j)]
        some = np.flatnonzero(links)
        ends = [np.concatenate([nodes[some], np.array([l[k] for l in joined], dtype=np.int64)]) for k in (0, 1)]
        numbers = np.append(links[some], np.zeros(len(joined))).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1]), pa.array(numbers)], ["a", "b", "n"])


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more.

    Returns one row per input row: ``vec_id`` (the id), ``n_links`` (other
    rows linked directly), ``component_id`` (smallest id reachable by links)
    and ``kept`` (true for one row of each component, one with that id).

    A pair at cosine 0.9 is missed with a probability below 0.001, a closer
    one more rarely. Vectors that are null, empty or zero, or hold a null or
    non-finite number, link with nothing, and vectors of different lengths
    not with each other. Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    kind = "f4" if rows.schema["vector"].dataType.elementType.simpleString() == "float" else "f8"
    read = cut_lineage(
        rows.mapInArrow(lambda batches: _read(kind, batches), f"id {id_type}, digest binary, vector binary").withColumn("row", F.monotonically_increasing_id())
    )
    classes = read.where("digest is not null").groupBy("digest").agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    standing = read.select("row", "vector").join(classes.select("node", "copies"), F.col("row") == F.col("node")).select("node", "copies", "vector")
    placed = standing.mapInArrow(lambda batches: _place(kind, batches), "grp long, node long").distinct()
    compared = cut_lineage(tiled(placed, standing).mapInArrow(lambda batches: _compare(kind, cosine, batches), "a long, b long, n long"))

    linked = components(compared.where("a != b").select("a", "b"))
    others = compared.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    joined = (
        read.select("id", "row", "digest")
        .join(classes, "digest", "left")
        .join(others, "node", "left")
        .join(linked, "node", "left")
        .select(
            "id",
            "row",
            (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "node", "row").alias("grp"),
        )
    )
    first = joined.groupBy("grp").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return joined.join(first, "grp").select(
        F.col("id").alias("vec_id"), "n_links", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept")
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9 or more."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
