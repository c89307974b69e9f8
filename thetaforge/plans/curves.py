"""Curves, information and rankings from the current calibrations and
abilities.

Grids are generated per row with ``sequence`` and ``explode``; no table of
grid points is joined. Sums over a test's items for each student run within
the student's row, over the array of items that the scoring job uses too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thetaforge.functions.irt import (
    CURVE_LOW,
    CURVE_POINTS,
    CURVE_STEP,
    correct_probability,
    grid_theta,
    item_information,
)
from thetaforge.operators.ranking import counts_below
from thetaforge.operators.responses import first_attempt_answers
from thetaforge.operators.scoring import abilities_with_items
from thetaforge.operators.versions import current_abilities, current_item_parameters
from thetaforge.plans import inputs
from thetaforge.plans.common_sql import CURRENT_ABILITIES, CURRENT_ITEMS, FINAL_ANSWERS



def _p() -> Column:
    """P at the grid ability ``theta``."""
    return correct_probability("theta", "discrimination", "difficulty", "guessing")


def _current_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_item_parameters(inputs.items(spark, data_dir)).select(
        "test_id", "ques_id", "difficulty", "discrimination", "guessing"
    )


def _on_curve_grid(items: DataFrame) -> DataFrame:
    """Every item at each of the 17 reporting abilities."""
    return items.withColumn(
        "_i", F.explode(F.sequence(F.lit(0), F.lit(CURVE_POINTS - 1)))
    ).withColumn("theta", grid_theta("_i", CURVE_LOW, CURVE_STEP)).drop("_i")


_CURVE_GRID_SQL = "(SELECT CAST(-4.0 + i * 0.5 AS DOUBLE) AS theta FROM range(0, 17) t(i))"
_P_SQL = "(guessing + (1 - guessing) / (1 + EXP(-1.702e0 * discrimination * (theta - difficulty))))"


def item_characteristic_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(correct) of every current item at abilities -4.0, -3.5, ..., 4.0."""
    g = _on_curve_grid(_current_items(spark, data_dir))
    return g.select("test_id", "ques_id", "theta", _p().alias("probability"))


ITEM_CHARACTERISTIC_CURVES_SQL = "WITH " + CURRENT_ITEMS + f"""
SELECT test_id, ques_id, theta, {_P_SQL} AS probability FROM cur_items, {_CURVE_GRID_SQL}
"""


def item_information_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fisher information of every current item on the reporting grid."""
    g = _on_curve_grid(_current_items(spark, data_dir)).withColumn("p", _p())
    return g.select(
        "test_id", "ques_id", "theta",
        item_information("p", "discrimination", "guessing").alias("information"),
    )


_INFO_SQL = """CASE WHEN p = 0 OR guessing = 1 THEN NULL
  ELSE (1.702e0 * discrimination) ^ 2 * ((1 - p) / p) * ((p - guessing) / (1 - guessing)) ^ 2 END"""

ITEM_INFORMATION_CURVES_SQL = "WITH " + CURRENT_ITEMS + f""",
g AS (SELECT *, {_P_SQL} AS p FROM cur_items, {_CURVE_GRID_SQL})
SELECT test_id, ques_id, theta, {_INFO_SQL} AS information FROM g
"""


def test_characteristic_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected number correct of each test on the reporting grid."""
    g = _on_curve_grid(_current_items(spark, data_dir)).withColumn("p", _p())
    return g.groupBy("test_id", "theta").agg(
        F.sum("p").alias("expected_score"), F.count(F.lit(1)).alias("n_items")
    )


TEST_CHARACTERISTIC_CURVES_SQL = "WITH " + CURRENT_ITEMS + f""",
g AS (SELECT *, {_P_SQL} AS p FROM cur_items, {_CURVE_GRID_SQL})
SELECT test_id, theta, sum(p) AS expected_score, count(*) AS n_items FROM g GROUP BY ALL
"""


def _sum_over_items(value: Callable[[Column], Column]) -> Column:
    """Sum of ``value`` over a row's ``items``, NULLs left out, NULL if none is left."""
    add = lambda total, v: F.when(v.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + v)
    return F.aggregate(F.transform("items", value), F.lit(None).cast("double"), add)


def _p_of(item: Column) -> Column:
    return correct_probability("ability", item["discrimination"], item["difficulty"], item["guessing"])


def test_information_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test information at each finite current ability and its standard error."""
    abilities = current_abilities(inputs.abilities(spark, data_dir)).filter(_finite(F.col("ability")))

    def information(item: Column) -> Column:
        value = item_information(_p_of(item), item["discrimination"], item["guessing"])
        return F.when(~F.isnan(value), value)

    se = F.when(F.col("information") != 0, F.lit(1.0) / F.sqrt("information"))
    return (
        abilities_with_items(_current_items(spark, data_dir), abilities)
        .select("stu_id", "test_id", "ability", _sum_over_items(information).alias("information"))
        .withColumn("standard_error", se)
    )


TEST_INFORMATION_PER_STUDENT_SQL = "WITH " + CURRENT_ITEMS + "," + CURRENT_ABILITIES + f""",
g AS (SELECT a.stu_id, a.test_id, a.ability, i.discrimination, i.guessing,
             i.guessing + (1 - i.guessing)
               / (1 + EXP(-1.702e0 * i.discrimination * (a.ability - i.difficulty))) AS p
      FROM cur_abilities a JOIN cur_items i ON a.test_id = i.test_id
      WHERE a.ability IS NOT NULL AND NOT isnan(a.ability) AND NOT isinf(a.ability)),
s AS (SELECT stu_id, test_id, any_value(ability) AS ability,
             sum(CASE WHEN NOT isnan(info) THEN info END) AS information
      FROM (SELECT *, {_INFO_SQL} AS info FROM g) GROUP BY stu_id, test_id)
SELECT stu_id, test_id, ability, information,
       CASE WHEN information <> 0 THEN 1 / sqrt(information) END AS standard_error
FROM s
"""


def expected_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-expected number correct over a test's current items beside the
    observed first-attempt number correct on those items."""
    items = _current_items(spark, data_dir)
    expected = abilities_with_items(items, current_abilities(inputs.abilities(spark, data_dir))).select(
        "stu_id", "test_id", _sum_over_items(_p_of).alias("expected_score"), F.size("items").cast("long").alias("n_items")
    )
    observed = (
        first_attempt_answers(inputs.typed_responses(spark, data_dir))
        .filter(F.col("crt_yn") == 1)
        .join(items.select("test_id", "ques_id"), ["test_id", "ques_id"], "left_semi")
        .groupBy("stu_id", "test_id")
        .agg(F.count(F.lit(1)).alias("observed_score"))
    )
    return expected.join(observed, ["stu_id", "test_id"], "left").select(
        "stu_id", "test_id", "expected_score", "n_items",
        F.coalesce(F.col("observed_score"), F.lit(0)).cast("long").alias("observed_score"),
    )


EXPECTED_TEST_SCORES_SQL = "WITH " + FINAL_ANSWERS + "," + CURRENT_ITEMS + "," + CURRENT_ABILITIES + """,
e AS (SELECT a.stu_id, a.test_id,
             sum(i.guessing + (1 - i.guessing)
               / (1 + EXP(-1.702e0 * i.discrimination * (a.ability - i.difficulty)))) AS expected_score,
             count(*) AS n_items
      FROM cur_abilities a JOIN cur_items i ON a.test_id = i.test_id GROUP BY a.stu_id, a.test_id),
o AS (SELECT s.stu_id, s.test_id, count(*) AS observed_score FROM scored s
      JOIN cur_items i ON s.test_id = i.test_id AND s.ques_id = i.ques_id
      WHERE s.crt_yn = 1 GROUP BY ALL)
SELECT e.stu_id, e.test_id, e.expected_score, e.n_items, coalesce(o.observed_score, 0) AS observed_score
FROM e LEFT JOIN o USING (stu_id, test_id)
"""


def _difficulty_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    items = current_item_parameters(inputs.items(spark, data_dir)).filter(
        F.col("difficulty").isNotNull() & ~F.isnan("difficulty")
    )
    w = Window.partitionBy("test_id").orderBy(F.col("difficulty").desc())
    return items.withColumn("difficulty_rank", F.rank().over(w))


def item_difficulty_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current items of each test ranked from hardest (rank 1) to easiest.

    A test's window holds only its items, whose number does not grow with
    the number of students."""
    ranked = _difficulty_ranked(spark, data_dir)
    n = F.count(F.lit(1)).over(Window.partitionBy("test_id"))
    return ranked.select(
        "test_id", "ques_id", "difficulty", "difficulty_rank", n.alias("n_ranked")
    )


_RANKED_SQL = "WITH " + CURRENT_ITEMS + """,
r AS (SELECT *, CAST(rank() OVER (PARTITION BY test_id ORDER BY difficulty DESC) AS INTEGER)
                  AS difficulty_rank,
             count(*) OVER (PARTITION BY test_id) AS n_ranked
      FROM cur_items WHERE difficulty IS NOT NULL AND NOT isnan(difficulty))"""

ITEM_DIFFICULTY_RANKING_SQL = _RANKED_SQL + """
SELECT test_id, ques_id, difficulty, difficulty_rank, n_ranked FROM r
"""


def hardest_items_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k hardest current items of every test, ties at the boundary kept."""
    ranked = _difficulty_ranked(spark, data_dir).filter(F.col("difficulty_rank") <= k)
    return ranked.select(
        "test_id", "ques_id", "difficulty", "discrimination", "guessing", "difficulty_rank"
    )


HARDEST_ITEMS_TOP_K_SQL = _RANKED_SQL + """
SELECT test_id, ques_id, difficulty, discrimination, guessing, difficulty_rank
FROM r WHERE difficulty_rank <= 5
"""


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def ability_distribution_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread and range of current abilities per test."""
    cur = current_abilities(inputs.abilities(spark, data_dir))
    fin = _finite(F.col("ability"))
    v = F.when(fin, F.col("ability"))
    return cur.groupBy("test_id").agg(
        F.count_if(fin).alias("n"), F.count_if(~fin | F.col("ability").isNull()).alias("n_missing"),
        F.avg(v).alias("mean_ability"), F.stddev_samp(v).alias("sd_ability"),
        F.min(v).alias("min_ability"), F.max(v).alias("max_ability"),
    )


ABILITY_DISTRIBUTION_BY_TEST_SQL = "WITH " + CURRENT_ABILITIES + """,
c AS (SELECT test_id, CASE WHEN NOT isnan(ability) AND NOT isinf(ability) THEN ability END AS v
      FROM cur_abilities)
SELECT test_id, count(v) AS n, count(*) - count(v) AS n_missing, avg(v) AS mean_ability,
       stddev_samp(v) AS sd_ability, min(v) AS min_ability, max(v) AS max_ability
FROM c GROUP BY test_id
"""


def student_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank of each finite current ability within its test.

    Ranks come from :func:`counts_below`, so a test with a tenth of all
    students is never sorted in one task."""
    cur = current_abilities(inputs.abilities(spark, data_dir)).filter(_finite(F.col("ability")))
    ranks = counts_below(cur, ["test_id"], "ability", width=0.001)
    rank = (F.col("n_below") + 1).cast("int")
    out = cur.select("stu_id", "test_id", "ability").join(
        ranks.select("test_id", "ability", "n_below", F.col("n_group").alias("n")),
        ["test_id", "ability"],
    )
    pct = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(
        (rank - 1).cast("double") / (F.col("n") - 1).cast("double")
    )
    return out.select(
        "stu_id", "test_id", "ability", rank.alias("rank"), "n", pct.alias("percentile")
    )


STUDENT_PERCENTILE_RANK_SQL = "WITH " + CURRENT_ABILITIES + """,
f AS (SELECT * FROM cur_abilities WHERE NOT isnan(ability) AND NOT isinf(ability)),
r AS (SELECT stu_id, test_id, ability,
             CAST(rank() OVER (PARTITION BY test_id ORDER BY ability) AS INTEGER) AS rank,
             count(*) OVER (PARTITION BY test_id) AS n FROM f)
SELECT stu_id, test_id, ability, rank, n,
       CASE WHEN n = 1 THEN 0.0 ELSE (rank - 1) / (n - 1) END AS percentile
FROM r
"""
