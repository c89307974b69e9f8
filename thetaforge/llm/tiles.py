"""Comparing the members of groups of any size in tasks of bounded size.

A group of more than ``TILE_ROWS`` members, or of members that weigh more than
``TILE_WEIGHT`` together, is cut into parts, and every pair of parts becomes a
tile of its own. So no task holds more than two parts of a group however large
it is, and every two members meet in one tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 512
TILE_WEIGHT = 1 << 20


def tiled(members: DataFrame, content: DataFrame, tile_rows: int = TILE_ROWS, tile_weight: int = TILE_WEIGHT) -> DataFrame:
    """Place the members of groups in tiles.

    ``members`` has long columns ``grp`` and ``node``, ``content`` one row for
    each ``node`` with what is compared. A column ``weight`` of ``members``
    says how much of a tile a member takes up, where they differ. The result has the columns of
    ``content``, ``grp``, ``tile``, ``part`` and ``within``, sorted by tile
    within partitions. In a tile where ``within`` holds, every two rows are to
    be compared; in others, those of part 0 with those of part 1. Groups of
    one member are left out.
    """
    weight = F.sum("weight") if "weight" in members.columns else F.lit(0)
    parts = F.ceil(F.greatest(F.count("*") / tile_rows, weight / tile_weight))
    sizes = members.groupBy("grp").agg(F.count("*").alias("members"), F.least(parts, F.count("*")).cast("int").alias("parts")).where("members > 1")
    parts = F.col("parts")
    placed = (
        members.join(sizes, "grp")
        .withColumn("own", F.pmod(F.xxhash64("node"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "grp",
            "node",
            F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
            (F.col("own") > F.col("other")).cast("int").alias("part"),
            (F.col("own") == F.col("other")).alias("within"),
        )
    )
    return placed.join(content, "node").repartition("tile").sortWithinPartitions("tile")


def each_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, from batches sorted by ``tile``."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table["tile"].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1]["tile"][-1].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        start = 0
        for cut in cuts:
            yield pa.concat_tables([*held, table.slice(start, cut - start)])
            held, start = [], cut
        held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held)


def later_rows(i: int, part: np.ndarray, within: bool) -> np.ndarray:
    """Rows of a tile that row ``i`` is to be compared with."""
    if within:
        return np.arange(i + 1, len(part))
    return np.flatnonzero(part) if not part[i] else part[:0]


class Sets:
    """Disjoint sets of 0..n-1, with every member's root kept current."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.members = [[i] for i in range(n)]

    def join(self, i: int, j: int) -> bool:
        a, b = self.root[i], self.root[j]
        if a == b:
            return False
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        self.root[self.members[b]] = a
        self.members[a] += self.members[b]
        self.members[b] = []
        return True
