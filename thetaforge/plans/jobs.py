"""Write jobs over the probability, item and ability tables: point-in-time
scoring, incremental re-scoring, partition-replacing writes, keyed merges
and a restartable scoring run.

Targets default to a fresh folder under the output root; production callers
pass their table paths.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from thetaforge import schemas
from thetaforge.functions.audit import with_audit_columns, write_time
from thetaforge.functions.irt import correct_probability
from thetaforge.operators.checks import require_rows
from thetaforge.operators.merge import (
    merge_by_key,
    overwrite_partitions,
    read_partitioned,
    table_exists,
)
from thetaforge.operators.scoring import pair_by_test, score
from thetaforge.operators.versions import (
    ABILITY_KEY,
    ITEM_KEY,
    current_abilities,
    current_item_parameters,
    current_rows,
    newest_first,
    rows_as_of,
    with_item_time,
)
from thetaforge.plans import inputs
from thetaforge.plans.common_sql import CURRENT_ABILITIES, CURRENT_ITEMS, ITEM_TIME, PROBABILITY
from thetaforge.session import cut_lineage, fresh_output
from thetaforge.sources.tables import read_abilities, read_item_parameters

PROBABILITY_ROWS = StructType(
    [
        StructField("stu_id", StringType()),
        StructField("test_id", IntegerType()),
        StructField("ques_id", StringType()),
        StructField("probability", schemas.DoubleType()),
    ]
)
CURRENT_ITEMS_TABLE = schemas.ITEM_PARAMETERS_WRITTEN


def _ts(value: str | datetime) -> F.Column:
    if isinstance(value, datetime):
        return F.lit(value).cast("timestamp")
    return F.concat(F.lit(value), F.lit("Z")).cast("timestamp")


def scoring_as_of(
    spark: SparkSession, data_dir: str, as_of: str | datetime = "2026-05-01 00:00:00"
) -> DataFrame:
    """Probabilities as they stood at ``as_of`` (UTC): only calibrations and
    abilities written by then take part, each key's newest such row wins."""
    t = _ts(as_of)
    items = rows_as_of(
        with_item_time(inputs.items(spark, data_dir).filter(F.col("test_id").isNotNull())),
        "reg_dttm", t,
    )
    abilities = rows_as_of(
        inputs.abilities(spark, data_dir).filter(F.col("test_id").isNotNull()), "reg_dttm", t
    )
    return score(current_rows(items, ITEM_KEY), current_rows(abilities, ABILITY_KEY))


SCORING_AS_OF_SQL = f"""
WITH it AS (SELECT *, {ITEM_TIME} AS ts FROM irt_3pl WHERE test_id IS NOT NULL),
ci AS (SELECT * FROM it WHERE ts <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
       QUALIFY row_number() OVER (PARTITION BY test_id, ques_id ORDER BY ts DESC, uuid DESC) = 1),
ca AS (SELECT * FROM irt_ability
       WHERE test_id IS NOT NULL AND reg_dttm <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
       QUALIFY row_number() OVER (PARTITION BY stu_id, test_id ORDER BY reg_dttm DESC, uuid DESC) = 1)
SELECT a.stu_id, i.test_id, i.ques_id,
       i.guessing + (1 - i.guessing)
         / (1 + EXP(-1.702e0 * i.discrimination * (a.ability - i.difficulty))) AS probability
FROM ci AS i JOIN ca AS a ON i.test_id = a.test_id
"""


def rescored_pairs(items: DataFrame, abilities: DataFrame, cutoff: F.Column) -> DataFrame:
    """Current pairs where the item or the ability was written after ``cutoff``.

    Changed items are paired with every current ability of their test, and
    changed abilities with the unchanged items only, so the two parts are
    disjoint and nothing else is paired.
    """
    item_changed = F.coalesce(F.col("reg_dttm") > cutoff, F.lit(False))
    items = items.withColumn("_item_changed", item_changed).drop("reg_dttm", "uuid")
    abilities = abilities.withColumn("_ability_changed", F.col("reg_dttm") > cutoff).drop("reg_dttm", "uuid")
    by_item = pair_by_test(items.filter("_item_changed"), abilities)
    by_ability = pair_by_test(
        items.filter(~F.col("_item_changed")), abilities.filter("_ability_changed")
    )
    pairs = by_item.unionByName(by_ability)
    changed_by = (
        F.when(F.col("_item_changed") & F.col("_ability_changed"), F.lit("both"))
        .when(F.col("_item_changed"), F.lit("item"))
        .otherwise(F.lit("ability"))
    )
    return pairs.select(
        "stu_id", "test_id", "ques_id",
        correct_probability("ability", "discrimination", "difficulty", "guessing").alias(
            "probability"
        ),
        changed_by.alias("changed_by"),
    )


def incremental_scoring(
    spark: SparkSession,
    data_dir: str,
    cutoff: str | datetime = "2026-06-01 00:00:00",
    target: str | None = None,
) -> DataFrame:
    """Re-score the pairs changed after ``cutoff`` and merge them into the
    probability table by key; return the re-scored rows."""
    items = current_item_parameters(inputs.items(spark, data_dir)).select(
        "test_id", "ques_id", "difficulty", "discrimination", "guessing", "uuid", "reg_dttm"
    )
    abilities = current_abilities(inputs.abilities(spark, data_dir)).select(
        "stu_id", "test_id", "ability", "uuid", "reg_dttm"
    )
    rows = cut_lineage(rescored_pairs(items, abilities, _ts(cutoff)))
    target = target or fresh_output(spark, "probabilities")
    stamped = with_audit_columns(rows.drop("changed_by"), write_time())
    merge_by_key(
        spark, target, stamped, ["stu_id", "test_id", "ques_id"], "test_id",
        [F.col("_incoming").desc()], schemas.PROBABILITIES,
    )
    return rows


INCREMENTAL_SCORING_SQL = "WITH " + CURRENT_ITEMS + "," + CURRENT_ABILITIES + f""",
p AS (SELECT a.stu_id, i.test_id, i.ques_id, i.difficulty, i.discrimination, i.guessing,
             a.ability,
             coalesce(i.reg_dttm > TIMESTAMPTZ '2026-06-01 00:00:00+00', false) AS ic,
             a.reg_dttm > TIMESTAMPTZ '2026-06-01 00:00:00+00' AS ac
      FROM cur_items i JOIN cur_abilities a ON i.test_id = a.test_id)
SELECT stu_id, test_id, ques_id, {PROBABILITY} AS probability,
       CASE WHEN ic AND ac THEN 'both' WHEN ic THEN 'item' ELSE 'ability' END AS changed_by
FROM p WHERE ic OR ac
"""


def write_probabilities_by_test(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write latest-only probabilities partitioned by test, replacing only
    the folders of the tests scored; return the table read back."""
    target = target or fresh_output(spark, "probabilities_by_test")
    rows = score(
        current_item_parameters(inputs.items(spark, data_dir)),
        current_abilities(inputs.abilities(spark, data_dir)),
    )
    overwrite_partitions(rows, target, "test_id")
    return read_partitioned(spark, target, PROBABILITY_ROWS)


WRITE_PROBABILITIES_BY_TEST_SQL = "WITH " + CURRENT_ITEMS + "," + CURRENT_ABILITIES + """
SELECT a.stu_id, i.test_id, i.ques_id,
       i.guessing + (1 - i.guessing)
         / (1 + EXP(-1.702e0 * i.discrimination * (a.ability - i.difficulty))) AS probability
FROM cur_items i JOIN cur_abilities a ON i.test_id = a.test_id
"""


def merge_current_items(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge stored-form calibrations into a current-calibration table:
    an item is replaced only by a newer calibration; new items are inserted."""
    rows = with_item_time(batch).select(*[f.name for f in CURRENT_ITEMS_TABLE.fields])
    merge_by_key(
        spark, target, rows, list(ITEM_KEY), "test_id", newest_first(), CURRENT_ITEMS_TABLE
    )


def merge_current_abilities(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge ability estimates into a current-ability table by (stu_id, test_id)."""
    merge_by_key(
        spark, target, batch.select(*[f.name for f in schemas.ABILITIES.fields]),
        list(ABILITY_KEY), "test_id", newest_first(), schemas.ABILITIES,
    )


def upsert_current_item_parameters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge every stored calibration into a current-calibration table and
    return the table after the merge."""
    target = target or fresh_output(spark, "current_items")
    merge_current_items(spark, inputs.items(spark, data_dir), target)
    return read_partitioned(spark, target, CURRENT_ITEMS_TABLE)


UPSERT_CURRENT_ITEM_PARAMETERS_SQL = "WITH " + CURRENT_ITEMS + """
SELECT test_id, ques_id, difficulty, discrimination, guessing, uuid, reg_dttm FROM cur_items
"""


def upsert_current_abilities(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge every stored estimate into a current-ability table; return it."""
    target = target or fresh_output(spark, "current_abilities")
    merge_current_abilities(spark, inputs.abilities(spark, data_dir), target)
    return read_partitioned(spark, target, schemas.ABILITIES)


UPSERT_CURRENT_ABILITIES_SQL = "WITH " + CURRENT_ABILITIES + """
SELECT stu_id, test_id, ability, uuid, reg_dttm FROM cur_abilities
"""


def upsert_probabilities(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge latest-only probabilities into the probability table by key:
    a key of this run gets its probability, a fresh uuid and the run's
    write time; other keys are untouched. Returns the table after the merge."""
    target = target or fresh_output(spark, "probabilities")
    rows = score(
        current_item_parameters(inputs.items(spark, data_dir)),
        current_abilities(inputs.abilities(spark, data_dir)),
    )
    stamped = with_audit_columns(rows, write_time())
    merge_by_key(
        spark, target, stamped, ["stu_id", "test_id", "ques_id"], "test_id",
        [F.col("_incoming").desc()], schemas.PROBABILITIES,
    )
    return read_partitioned(spark, target, schemas.PROBABILITIES)


PROGRESS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("chunk", IntegerType()),
        StructField("committed_at", TimestampType()),
    ]
)


def _committed_chunks(spark: SparkSession, progress: str, run_id: str) -> set[int]:
    if not table_exists(spark, progress):
        return set()
    done = (
        spark.read.schema(PROGRESS).parquet(progress)
        .filter(F.col("run_id") == run_id).select("chunk").distinct().collect()
    )
    return {r["chunk"] for r in done}


def _fingerprint(table: DataFrame) -> str:
    """Row count and checksum of a table's content."""
    n, mark = table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*table.columns))).first()
    return f"{n}:{mark}"


def run_restartable_scoring(
    spark: SparkSession,
    items_table: str,
    abilities_table: str,
    target: str,
    chunks: int = 16,
    stop_after: int | None = None,
) -> None:
    """Latest-only scoring that survives being stopped at any point.

    Tests are split into ``chunks`` by a hash of test_id. Each chunk is
    written as its own job with dynamic partition overwrite, so a chunk's
    test folders are replaced whole at job commit, and a committed chunk is
    then recorded in ``<target>/_progress``. A restart skips recorded
    chunks and redoes the rest; redoing a chunk whose write committed but
    whose record was lost replaces the same folders, so no row is ever
    doubled or left half-written. A finished run started again does nothing.
    ``stop_after`` ends the run early after that many chunks.

    A restart goes on only with the same input rows and number of chunks.
    After new calibrations or estimates, or with other chunks, all tests are
    scored anew. Both inputs are only ever appended to, so every test folder
    of an earlier run is then replaced.
    """
    progress = f"{target.rstrip('/')}/_progress"
    items = read_item_parameters(spark, items_table)
    abilities = read_abilities(spark, abilities_table)
    run_id = hashlib.sha256(f"{_fingerprint(items)}|{_fingerprint(abilities)}|{chunks}".encode()).hexdigest()
    require_rows(items, "item parameters", allow_empty=True)
    require_rows(abilities, "abilities", allow_empty=False)
    # Current rows are found once; every chunk reads them from the checkpoint.
    scored = score(cut_lineage(current_item_parameters(items)), cut_lineage(current_abilities(abilities)))
    chunk_of = F.pmod(F.xxhash64("test_id"), F.lit(chunks))
    done = _committed_chunks(spark, progress, run_id)
    written = 0
    for chunk in range(chunks):
        if chunk in done:
            continue
        if stop_after is not None and written >= stop_after:
            return
        written_at = write_time()
        part = with_audit_columns(scored.filter(chunk_of == chunk), written_at)
        overwrite_partitions(part, target, "test_id")
        spark.createDataFrame([(run_id, chunk, written_at)], PROGRESS).write.mode(
            "append"
        ).parquet(progress)
        written += 1


def scoring_job_restart(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the restartable latest-only scoring into ``target``; return the table."""
    target = target or fresh_output(spark, "probabilities")
    run_restartable_scoring(
        spark, inputs.table_path(data_dir, inputs.ITEMS),
        inputs.table_path(data_dir, inputs.ABILITIES), target,
    )
    return read_partitioned(spark, target, schemas.PROBABILITIES)
