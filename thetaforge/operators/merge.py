"""Keyed merges into partitioned Parquet tables.

Without a transactional table format, a merge rewrites whole partitions:
the rows of the partitions the incoming batch touches are read (the semi
join on the partition column lets Spark prune the others), combined with the
batch, reduced to one row per key, materialised in the shared checkpoint
folder so the plan no longer reads the target, and written back with
dynamic partition overwrite, which replaces exactly the partitions present
in the output. Partitions the batch does not touch are never read or
rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thetaforge.operators.layout import gathered_by
from thetaforge.operators.versions import current_rows
from thetaforge.session import cut_lineage


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table back with the columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; leave the rest."""
    (
        gathered_by(df, partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def merge_by_key(
    spark: SparkSession,
    target: str,
    incoming: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    order: Sequence[Column],
    schema: StructType,
) -> None:
    """Upsert ``incoming`` into ``target``: per key, the row first in ``order``
    among the target's row and the incoming rows wins.

    ``order`` may use the column ``_incoming`` (1 for batch rows, 0 for
    target rows) to let the batch win outright.
    """
    columns = [f.name for f in schema.fields]
    batch = incoming.filter(F.col(partition_col).isNotNull()).select(
        *columns, F.lit(1).alias("_incoming")
    )
    if table_exists(spark, target):
        batch = cut_lineage(batch)  # read twice: for its partitions and its rows
        touched = batch.select(partition_col).distinct()
        existing = read_partitioned(spark, target, schema).join(
            touched, partition_col, "left_semi"
        ).select(*columns, F.lit(0).alias("_incoming"))
        combined = existing.unionByName(batch)
    else:
        combined = batch
    merged = current_rows(combined, keys, order).drop("_incoming")
    overwrite_partitions(cut_lineage(merged), target, partition_col)
