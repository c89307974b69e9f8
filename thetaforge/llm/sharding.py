"""A uniform shuffle of a table into shards of exact size.

Two permutations around one exchange give every order of the rows the same
chance. The first needs no exchange: for every input partition and shard, the
number of rows that go from one to the other is drawn from the multivariate
hypergeometric distribution, and each partition deals its rows out by its own
drawn numbers. Row counts of partitions are all that reaches the driver.
After the exchange, the rows of each shard are put in random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from thetaforge.session import cut_lineage

SHARDS = 24
SEED = 20260301
RUN_ROWS = 250_000  # rows of a shard that one task puts in order


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Number of good items among ``draws`` taken without replacement.

    The distribution is summed from the exact ratio of neighbouring
    probabilities, which holds for counts of any size; what lies over 12
    standard deviations from the mean is beyond double precision."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mean = draws * good / (good + bad)
    spread = 12 * (mean * bad / (good + bad)) ** 0.5 + 50
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    chance = np.append(0, np.cumsum(steps))
    total = np.cumsum(np.exp(chance - chance.max()))
    return low + min(int(np.searchsorted(total, rng.random() * total[-1], side="right")), high - low)


def communication_matrix(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that go from each partition (of ``sizes`` rows) to each shard.
    Row sums are the partitions' sizes; column sums differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(sizes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(sizes), shards), dtype=np.int64)
    for p, left in enumerate(sizes):
        others = sum(room)
        for s in range(shards):
            others -= room[s]
            matrix[p, s] = draw_hypergeometric(rng, room[s], others, left)
            left -= matrix[p, s]
        room = [r - int(m) for r, m in zip(room, matrix[p])]
    return matrix


def _deal(matrix, seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each row of this partition a shard, by the drawn numbers in random
    order, and a random key for its place there."""
    partition = TaskContext.get().partitionId()
    counts = matrix.value[partition]
    rng = np.random.default_rng([seed, partition])
    shards = rng.permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))
    at = 0
    for batch in batches:
        keys = rng.integers(0, 2**62, size=batch.num_rows)
        some = shards[at : at + batch.num_rows]
        at += batch.num_rows
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(some), pa.array(keys)], ["row", "place", "shard", "key"])


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """All rows with ``shard`` (from 0) and ``slot``, a gapless number from 0
    in random order within the shard. Shard sizes differ by one row at most.

    The same input partitions and seed give the same result. Nulls, repeated
    rows and texts of any length are rows like others; columns already named
    ``shard`` or ``slot`` are replaced; an empty table gives an empty result.
    The input is checkpointed once, so that a repeated task sees the same
    rows in the same order.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    held = cut_lineage(rows.select(F.struct(*rows.columns).alias("row"), F.monotonically_increasing_id().alias("place")))
    counted = dict(held.groupBy(F.spark_partition_id().alias("p")).count().collect())
    sizes = [counted.get(p, 0) for p in range(max(counted, default=-1) + 1)]
    matrix = spark.sparkContext.broadcast(communication_matrix(sizes, shards, seed))

    schema = StructType([*held.schema.fields]).add("shard", IntegerType()).add("key", LongType())
    runs = max(1, -(-sum(sizes) // (shards * RUN_ROWS)))
    dealt = held.mapInArrow(lambda batches: _deal(matrix, seed, batches), schema).withColumn(
        "run", F.floor(F.col("key") / F.lit(2**62 / runs))
    )
    ordered = dealt.withColumn("at", F.row_number().over(Window.partitionBy("shard", "run").orderBy("key", "place")) - 1)
    if runs > 1:
        before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        starts = dealt.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
        ordered = ordered.join(starts, ["shard", "run"]).withColumn("at", F.col("at") + F.col("start"))
    return ordered.select("row.*", "shard", F.col("at").cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a uniform shuffle over 24 shards, with its
    stored size and the checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
