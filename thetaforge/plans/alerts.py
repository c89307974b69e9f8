"""Students whose probabilities a recalibration moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge.functions.irt import correct_probability
from thetaforge.operators.scoring import pair_by_test
from thetaforge.operators.versions import ITEM_KEY, current_abilities, current_and_previous, with_item_time
from thetaforge.plans import inputs
from thetaforge.plans.calibrations import DISTINCT_ITEM_VERSIONS
from thetaforge.plans.common_sql import CURRENT_ABILITIES

PARAMETERS = ("discrimination", "difficulty", "guessing")


def score_change_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Pairs of student and recalibrated item whose probability moved by more
    than ``threshold``, up or down, with the current ability on both sides."""
    items = with_item_time(inputs.items(spark, data_dir).where("test_id is not null"))
    versions = current_and_previous(items, ITEM_KEY, PARAMETERS)
    abilities = current_abilities(inputs.abilities(spark, data_dir)).select("stu_id", "test_id", "ability")
    p = lambda version: correct_probability("ability", *(f"{version}_{c}" for c in PARAMETERS)).alias(f"{version}_probability")
    change = F.col("current_probability") - F.col("previous_probability")
    return (
        pair_by_test(versions, abilities)
        .select("stu_id", "test_id", "ques_id", p("previous"), p("current"))
        .withColumn("change", change)
        .where((F.abs("change") > threshold) & ~F.isnan("change"))
    )


SCORE_CHANGE_ALERTS_SQL = "WITH " + DISTINCT_ITEM_VERSIONS + "," + CURRENT_ABILITIES + """,
p AS (SELECT a.stu_id, c.test_id, c.ques_id,
             b.guessing + (1 - b.guessing) / (1 + EXP(-1.702e0 * b.discrimination * (a.ability - b.difficulty))) AS previous_probability,
             c.guessing + (1 - c.guessing) / (1 + EXP(-1.702e0 * c.discrimination * (a.ability - c.difficulty))) AS current_probability
      FROM ranked c JOIN ranked b ON c.test_id = b.test_id AND c.ques_id = b.ques_id AND c.vr = 1 AND b.vr = 2
      JOIN cur_abilities a ON a.test_id = c.test_id)
SELECT *, current_probability - previous_probability AS change FROM p
WHERE abs(current_probability - previous_probability) > 0.1 AND NOT isnan(current_probability - previous_probability)
"""
