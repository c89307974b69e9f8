"""Joins of wide rows with tables that are small as a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetaforge.session import cut_lineage

BROADCAST_ROWS = 200_000


def broadcast_if_small(table: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The table, marked for broadcast if it has ``most_rows`` rows or fewer;
    else Spark joins it by a shuffle, with the same result. For materialised
    tables of narrow rows, as it is counted."""
    return F.broadcast(table) if table.count() <= most_rows else table


def measured(table: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The table, materialised, to join wide rows with, and broadcast if small."""
    return broadcast_if_small(cut_lineage(table), most_rows)
