"""Session-level settings the jobs read.

Jobs never create or stop a session: the caller owns it. Two folders come
from the session:

- the checkpoint folder, ``spark.checkpoint.dir``, which must be on storage
  every executor can reach; iterative jobs cut their lineage there. When
  the session names none, a folder under the output root is used.
- the output root, ``thetaforge.output.root`` (else the SQL warehouse
  folder), under which a job that is not given a target writes a fresh
  folder of its own. On a cluster it must be on storage that every executor
  reaches, as the warehouse is for any table that Spark writes there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "thetaforge.output.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"

# Settings suggested for large runs; all are standard Spark options.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def output_root(spark: SparkSession) -> str:
    """The folder that ``thetaforge.output.root`` names, else the SQL
    warehouse, wherever the session has it."""
    return (spark.conf.get(OUTPUT_ROOT_CONF, None) or spark.conf.get(WAREHOUSE_CONF)).rstrip("/")


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the output root."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the context has no checkpoint folder yet, it is pointed at the
    session's ``spark.checkpoint.dir``; when the session names none, at a
    ``_checkpoints`` folder under the output root, which like the warehouse
    lives on storage every executor reaches. A machine-local temporary
    folder is never used: it would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    sc.setCheckpointDir(configured or f"{output_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a
    DataFrame that reads it back, so later stages and retries do not replay
    the plan that produced it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
