"""Ability estimation jobs: EAP, maximum likelihood, summed-score conversion,
and publishing new estimates.

Usable items are current calibrations that pass the item checks; scored
answers are final first-attempt answers to usable items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge import schemas
from thetaforge.operators.estimation import (
    eap_estimates,
    mle_estimates,
    quadrature_points,
    summed_score_table,
)
from thetaforge.operators.responses import first_attempt_answers
from thetaforge.plans import inputs
from thetaforge.plans.calibrations import CHECKED_ITEMS_CTE, usable_items
from thetaforge.plans.common_sql import FINAL_ANSWERS
from thetaforge.session import fresh_output
from thetaforge.sources.tables import append_abilities, read_table


def scored_on_usable_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored answers joined to their usable item's parameters."""
    answers = first_attempt_answers(inputs.typed_responses(spark, data_dir)).select(
        "stu_id", "test_id", "ques_id", "crt_yn"
    )
    return answers.join(usable_items(inputs.items(spark, data_dir)), ["test_id", "ques_id"])


def estimate_abilities_eap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior mean ability and posterior SD of every student in every test."""
    return eap_estimates(scored_on_usable_items(spark, data_dir), ["stu_id", "test_id"])


_GRID_SQL = "(SELECT CAST(round(-4.0 + i * 0.1, 10) AS DOUBLE) AS theta FROM range(0, 81) g(i))"

ESTIMATE_ABILITIES_EAP_SQL = (
    "WITH " + FINAL_ANSWERS + ", " + CHECKED_ITEMS_CTE[len("WITH "):] + f""",
sa AS (SELECT s.stu_id, s.test_id, s.crt_yn, c.difficulty, c.discrimination, c.guessing
       FROM scored s JOIN checked c ON s.test_id = c.test_id AND s.ques_id = c.ques_id
       WHERE c.reason IS NULL),
ll AS (SELECT stu_id, test_id, theta,
              sum(CASE WHEN crt_yn = 1 THEN ln(p) ELSE ln(1 - p) END) - theta * theta / 2 AS lp
       FROM (SELECT *, guessing + (1 - guessing)
                         / (1 + EXP(-1.702e0 * discrimination * (theta - difficulty))) AS p
             FROM sa, {_GRID_SQL})
       GROUP BY stu_id, test_id, theta),
w AS (SELECT *, exp(lp - max(lp) OVER (PARTITION BY stu_id, test_id)) AS wt FROM ll),
m AS (SELECT stu_id, test_id, sum(theta * wt) / sum(wt) AS ability FROM w GROUP BY stu_id, test_id),
n AS (SELECT stu_id, test_id, count(*) AS n_items FROM sa GROUP BY stu_id, test_id)
SELECT m.stu_id, m.test_id, m.ability,
       sqrt(sum((w.theta - m.ability) ^ 2 * w.wt) / sum(w.wt)) AS posterior_sd,
       any_value(n.n_items) AS n_items
FROM m JOIN w USING (stu_id, test_id) JOIN n USING (stu_id, test_id)
GROUP BY m.stu_id, m.test_id, m.ability
"""
)


def estimate_abilities_mle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood ability in [-6, 6] and its standard error."""
    return mle_estimates(scored_on_usable_items(spark, data_dir), ["stu_id", "test_id"])


def summed_score_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test, each number-correct score's probability and posterior mean
    ability under the current usable calibrations."""
    return summed_score_table(usable_items(inputs.items(spark, data_dir)))


def estimate_and_publish_abilities(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append EAP estimates to the ability table as new estimates; return the
    appended rows, which become the current abilities."""
    target = target or fresh_output(spark, "abilities")
    payload = estimate_abilities_eap(spark, data_dir).select("stu_id", "test_id", "ability")
    written_at = append_abilities(payload, target)
    return read_table(spark, target, schemas.ABILITIES).filter(
        F.col("reg_dttm") == F.lit(written_at)
    )


__all__ = [
    "estimate_abilities_eap",
    "estimate_abilities_mle",
    "estimate_and_publish_abilities",
    "quadrature_points",
    "summed_score_conversion",
]
