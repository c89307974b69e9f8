"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetaforge.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. Returns ``node`` and ``component`` for every
    node with a link to another; an empty table gives an empty result.

    Each pass hangs every node's larger neighbours, then its smaller ones,
    on its smallest neighbour, until only stars remain. Passes grow with the
    logarithm of the longest path. Every pass is checkpointed to the shared
    folder, and only a row count and a checksum reach the driver.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = cut_lineage(edges)
    before, state = None, _state(edges)
    while state != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        hung = (
            both.join(least, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
            .distinct()
        )
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        edges = cut_lineage(
            hung.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a > b")
            .distinct()
        )
        state = _state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
