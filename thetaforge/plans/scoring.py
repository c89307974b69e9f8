"""The scoring jobs: 3PL probabilities for every student-item pair of a test.

``run_scoring`` is the production entry point. It reads the item and
ability tables with their schemas, guards both row counts before anything
is written, pairs and scores them, and appends the result with audit
stamps. A failed read or check raises before the write, so nothing is
written after a failure.

By default every stored version on both sides is scored (m item versions
and n ability versions give m x n rows with the same key), which keeps the
full history of what each calibration implied. ``latest_only=True`` keeps
only the current item calibration and current ability first, giving one
probability per student, test and item.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge import schemas
from thetaforge.functions.irt import SCALING_CONSTANT
from thetaforge.operators.checks import require_rows
from thetaforge.operators.scoring import score
from thetaforge.operators.scoring import student_item_pairs as paired_inputs
from thetaforge.operators.versions import current_abilities, current_item_parameters
from thetaforge.plans import inputs
from thetaforge.session import fresh_output
from thetaforge.sources.tables import (
    TableSpec,
    append_probabilities,
    read_abilities,
    read_item_parameters,
    read_table,
)


def run_scoring(
    spark: SparkSession,
    items_table: TableSpec | str,
    abilities_table: TableSpec | str,
    output_table: TableSpec | str,
    latest_only: bool = False,
    scale: float = SCALING_CONSTANT,
) -> datetime:
    """Score and append; return the write time stamped on the new rows.

    Fails, writing nothing, when the item table has exactly one row or the
    ability table fewer than two; an empty item table gives a successful
    empty write."""
    items = read_item_parameters(spark, items_table)
    abilities = read_abilities(spark, abilities_table)
    require_rows(items, "item parameters", allow_empty=True)
    require_rows(abilities, "abilities", allow_empty=False)
    if latest_only:
        items = current_item_parameters(items)
        abilities = current_abilities(abilities)
    return append_probabilities(score(items, abilities, scale), output_table)


def scoring_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score every stored version pair and return the rows appended to ``output``
    (a fresh folder under the output root when not given)."""
    target = output or fresh_output(spark, "probabilities")
    written_at = run_scoring(
        spark, inputs.table_path(data_dir, inputs.ITEMS),
        inputs.table_path(data_dir, inputs.ABILITIES), target,
    )
    return _written(spark, target, written_at)


def scoring_job_latest_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score current items against current abilities; one row per key."""
    target = output or fresh_output(spark, "probabilities")
    written_at = run_scoring(
        spark, inputs.table_path(data_dir, inputs.ITEMS),
        inputs.table_path(data_dir, inputs.ABILITIES), target, latest_only=True,
    )
    return _written(spark, target, written_at)


def _written(spark: SparkSession, target: str, written_at: datetime) -> DataFrame:
    """The rows of one write, found by their shared write time."""
    return read_table(spark, target, schemas.PROBABILITIES).filter(
        F.col("reg_dttm") == F.lit(written_at)
    )


def latest_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-only probabilities as a lazy DataFrame, without writing."""
    return score(
        current_item_parameters(inputs.items(spark, data_dir)),
        current_abilities(inputs.abilities(spark, data_dir)),
    )


def student_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student of a test with every item of that test and both sides'
    model inputs, all versions and copies included."""
    return paired_inputs(inputs.items(spark, data_dir), inputs.abilities(spark, data_dir))


SCORING_SQL = """
SELECT s.stu_id, i.test_id, i.ques_id,
       i.guessing + (1 - i.guessing)
         / (1 + EXP(-1.702e0 * i.discrimination * (s.ability - i.difficulty))) AS probability
FROM irt_3pl AS i JOIN irt_ability AS s ON i.test_id = s.test_id
"""

STUDENT_ITEM_PAIRS_SQL = """
SELECT s.stu_id, i.test_id, i.ques_id, s.ability, i.difficulty, i.discrimination, i.guessing
FROM irt_3pl AS i JOIN irt_ability AS s ON i.test_id = s.test_id
"""
