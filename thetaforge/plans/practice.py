"""Adaptive practice: what a student should be asked next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge.functions.irt import correct_probability, item_information
from thetaforge.operators.scoring import abilities_with_items
from thetaforge.plans import inputs
from thetaforge.plans.calibrations import CHECKED_ITEMS_CTE, usable_items, validated_abilities
from thetaforge.plans.common_sql import CURRENT_ABILITIES, TYPED_RESPONSES


def next_item_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open item that would tell most about each student in a test.

    An item is open while the student has no answer record for it, whatever
    its flag or attempt. The items of the test and the student's answered ones
    meet as two arrays in the student's row, where the choice is made, so no
    pair of student and item is ever shuffled. One row per usable current
    ability with an open item."""
    answered = (
        inputs.typed_responses(spark, data_dir)
        .where("test_id is not null")
        .groupBy("stu_id", "test_id")
        .agg(F.collect_set("ques_id").alias("answered"))
    )
    abilities = validated_abilities(inputs.abilities(spark, data_dir)).where("valid").select("stu_id", "test_id", "ability")
    students = abilities_with_items(usable_items(inputs.items(spark, data_dir)), abilities).join(answered, ["stu_id", "test_id"], "left")

    def candidate(item: Column) -> Column:
        p = correct_probability("ability", item["discrimination"], item["difficulty"], item["guessing"])
        information = item_information(p, item["discrimination"], item["guessing"])
        # The least candidate has most information, then the first id; unknown information comes last.
        return F.struct(
            F.coalesce(-information, F.lit(float("inf"))).alias("order"),
            item["ques_id"].alias("ques_id"),
            information.alias("information"),
            p.alias("probability"),
        )

    is_open = lambda item: ~F.array_contains(F.coalesce("answered", F.array().cast("array<string>")), item["ques_id"])
    return (
        students.select("stu_id", "test_id", "ability", F.filter("items", is_open).alias("open"))
        .where(F.size("open") > 0)
        .select("stu_id", "test_id", F.array_min(F.transform("open", candidate)).alias("best"), F.size("open").cast("long").alias("n_open"))
        .select("stu_id", "test_id", "best.ques_id", "best.information", "best.probability", "n_open")
    )


NEXT_ITEM_SELECTION_SQL = CHECKED_ITEMS_CTE + "," + CURRENT_ABILITIES + "," + TYPED_RESPONSES + """,
o AS (SELECT a.stu_id, a.test_id, i.ques_id, i.discrimination AS d, i.guessing AS c,
             i.guessing + (1 - i.guessing) / (1 + EXP(-1.702e0 * i.discrimination * (a.ability - i.difficulty))) AS p
      FROM cur_abilities a JOIN checked i ON a.test_id = i.test_id AND i.reason IS NULL
      ANTI JOIN typed t ON t.stu_id = a.stu_id AND t.test_id = a.test_id AND t.ques_id = i.ques_id
      WHERE a.ability IS NOT NULL AND NOT isnan(a.ability) AND NOT isinf(a.ability)),
f AS (SELECT *, CASE WHEN p <> 0 THEN (1.702e0 * d) ^ 2 * ((1 - p) / p) * ((p - c) / (1 - c)) ^ 2 END AS information FROM o)
SELECT stu_id, test_id, ques_id, information, p AS probability,
       count(*) OVER (PARTITION BY stu_id, test_id) AS n_open
FROM f
QUALIFY row_number() OVER (PARTITION BY stu_id, test_id ORDER BY information DESC NULLS LAST, ques_id) = 1
"""
