"""Reports that compare groups of students by the enrolment register: items
that favour one group, and results by school and area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge.operators.responses import final_answers, first_attempt_answers
from thetaforge.plans import inputs
from thetaforge.plans.calibrations import validated_abilities
from thetaforge.plans.common_sql import CURRENT_ABILITIES, FINAL_ANSWERS

DELTA = -2.35  # puts a log odds ratio on the delta scale of item difficulty
CONTINUITY = 0.5  # correction of the chi-square for counts being whole


def _area() -> Column:
    """'urban' or 'rural' whatever the case and outer spaces, else NULL."""
    text = F.lower(F.trim("area"))
    return F.when(text.isin("urban", "rural"), text)


_AREA_SQL = "CASE WHEN lower(trim(area)) IN ('urban', 'rural') THEN lower(trim(area)) END"


def _settled(value: Column) -> Column:
    """Zero where only rounding keeps the value from it."""
    return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)


def mantel_haenszel(answers: DataFrame, keys: list[str]) -> DataFrame:
    """Mantel-Haenszel comparison of two groups within strata, per ``keys``.

    ``answers`` has ``stratum``, ``focal`` (true for one group, false for the
    other) and ``crt_yn``. Each stratum is reduced to four counts, partly
    before the shuffle, and these to sums per key. Returns ``n_focal``,
    ``n_reference``, ``odds_ratio`` of a correct answer in the focal group
    against the other, ``mh_delta`` and ``chi_square``; each is NULL where it
    has no value."""
    focal, right = F.col("focal"), F.col("crt_yn") == 1
    counts = answers.groupBy(*keys, "stratum").agg(
        *(F.count_if(c).cast("double").alias(n) for n, c in {"a": focal & right, "b": focal & ~right, "c": ~focal & right, "d": ~focal & ~right}.items())
    )
    a, b, c, d = map(F.col, "abcd")
    n = a + b + c + d
    variance = F.when(n > 1, (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))).otherwise(0.0)
    sums = counts.groupBy(*keys).agg(
        F.sum(a + b).cast("long").alias("n_focal"),
        F.sum(c + d).cast("long").alias("n_reference"),
        F.sum(a * d / n).alias("for_focal"),
        F.sum(b * c / n).alias("against_focal"),
        F.sum(a - (a + b) * (a + c) / n).alias("surplus"),
        F.sum(variance).alias("variance"),
    )
    odds = F.when(F.col("against_focal") > 0, F.col("for_focal") / F.col("against_focal"))
    excess = F.greatest(F.abs("surplus") - CONTINUITY, F.lit(0.0))
    return sums.select(
        *keys,
        "n_focal",
        "n_reference",
        _settled(odds).alias("odds_ratio"),
        _settled(F.when(odds > 0, DELTA * F.log(odds))).alias("mh_delta"),
        _settled(F.when(F.col("variance") > 0, excess * excess / F.col("variance"))).alias("chi_square"),
    )


def differential_item_functioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that urban and rural students of equal raw score answer unequally well.

    Students are matched by their number of correct first-attempt answers in
    the test. One row per item answered in both groups; an odds ratio above 1,
    or a negative delta, favours urban students."""
    areas = inputs.students(spark, data_dir).select("stu_id", _area().alias("area")).where("area is not null")
    answers = first_attempt_answers(inputs.typed_responses(spark, data_dir)).select("stu_id", "test_id", "ques_id", "crt_yn").join(areas, "stu_id")
    # A student's answers to a test are as many as its items, so they fit one row.
    per_student = answers.groupBy("stu_id", "test_id", (F.col("area") == "urban").alias("focal")).agg(
        F.sum("crt_yn").alias("stratum"), F.collect_list(F.struct("ques_id", "crt_yn")).alias("answers")
    )
    found = mantel_haenszel(per_student.select("test_id", "focal", "stratum", F.inline("answers")), ["test_id", "ques_id"])
    return (
        found.where("n_focal > 0 and n_reference > 0")
        .withColumnRenamed("n_focal", "n_urban")
        .withColumnRenamed("n_reference", "n_rural")
    )


DIFFERENTIAL_ITEM_FUNCTIONING_SQL = "WITH " + FINAL_ANSWERS + f""",
s AS (SELECT scored.*, {_AREA_SQL} AS grp,
             sum(crt_yn) OVER (PARTITION BY stu_id, test_id) AS raw
      FROM scored JOIN students USING (stu_id) WHERE {_AREA_SQL} IS NOT NULL),
t AS (SELECT test_id, ques_id, raw,
             count(*) FILTER (WHERE grp = 'urban' AND crt_yn = 1)::DOUBLE AS a,
             count(*) FILTER (WHERE grp = 'urban' AND crt_yn = 0)::DOUBLE AS b,
             count(*) FILTER (WHERE grp = 'rural' AND crt_yn = 1)::DOUBLE AS c,
             count(*) FILTER (WHERE grp = 'rural' AND crt_yn = 0)::DOUBLE AS d, a + b + c + d AS n
      FROM s GROUP BY ALL),
m AS (SELECT test_id, ques_id, sum(a + b)::BIGINT AS n_urban, sum(c + d)::BIGINT AS n_rural,
             sum(a * d / n) AS up, sum(b * c / n) AS down, sum(a - (a + b) * (a + c) / n) AS diff,
             sum(CASE WHEN n > 1 THEN (a + b) * (c + d) * (a + c) * (b + d) / (n ^ 2 * (n - 1)) ELSE 0 END) AS v
      FROM t GROUP BY ALL),
r AS (SELECT test_id, ques_id, n_urban, n_rural, CASE WHEN down > 0 THEN up / down END AS odds_ratio,
             CASE WHEN up > 0 AND down > 0 THEN -2.35 * ln(up / down) END AS mh_delta,
             CASE WHEN v > 0 THEN greatest(0, abs(diff) - 0.5) ^ 2 / v END AS chi_square
      FROM m WHERE n_urban > 0 AND n_rural > 0)
SELECT test_id, ques_id, n_urban, n_rural, odds_ratio,
       CASE WHEN abs(mh_delta) < 1e-9 THEN 0 ELSE mh_delta END AS mh_delta,
       CASE WHEN abs(chi_square) < 1e-9 THEN 0 ELSE chi_square END AS chi_square
FROM r
"""


def school_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of each test by school, by area and for all students.

    A result is a student's share of correct answers on the first attempt;
    each student weighs the same. The three levels come from one pass over the
    results. Students without a known school or area are left out of that
    level only."""
    finals = final_answers(inputs.typed_responses(spark, data_dir)).where("attempt = 1")
    results = finals.groupBy("stu_id", "test_id").agg(F.avg("crt_yn").alias("pct_correct"))
    abilities = validated_abilities(inputs.abilities(spark, data_dir)).where("valid").select("stu_id", "test_id", "ability")
    register = inputs.students(spark, data_dir).select("stu_id", "school_id", _area().alias("area"))
    rows = results.join(register, "stu_id", "left").join(abilities, ["stu_id", "test_id"], "left")
    test, school, area = F.col("test_id"), F.col("school_id"), F.col("area")
    level = F.when(F.grouping("school_id") == 0, "school").when(F.grouping("area") == 0, "area").otherwise("all")
    return (
        rows.groupingSets([[test, school], [test, area], [test]], test, school, area)
        .agg(
            level.alias("level"),
            F.count(F.lit(1)).alias("n_students"),
            F.avg("pct_correct").alias("mean_pct_correct"),
            F.avg("ability").alias("mean_ability"),
        )
        .withColumn("group_name", F.when(F.col("level") == "school", school).when(F.col("level") == "area", area).otherwise("all"))
        .where("group_name is not null")
        .select("test_id", "level", "group_name", "n_students", "mean_pct_correct", "mean_ability")
    )


SCHOOL_RESULTS_REPORT_SQL = "WITH " + FINAL_ANSWERS + "," + CURRENT_ABILITIES + f""",
r AS (SELECT stu_id, test_id, avg(crt_yn) AS pct FROM scored GROUP BY ALL),
j AS (SELECT r.*, st.school_id, {_AREA_SQL} AS grp, a.ability
      FROM r LEFT JOIN students st USING (stu_id)
      LEFT JOIN (SELECT * FROM cur_abilities WHERE NOT isnan(ability) AND NOT isinf(ability)) a
        ON r.stu_id = a.stu_id AND r.test_id = a.test_id),
l AS (SELECT *, 'school' AS level, school_id AS group_name FROM j
      UNION ALL SELECT *, 'area', grp FROM j UNION ALL SELECT *, 'all', 'all' FROM j)
SELECT test_id, level, group_name, count(*) AS n_students, avg(pct) AS mean_pct_correct, avg(ability) AS mean_ability
FROM l WHERE group_name IS NOT NULL GROUP BY ALL
"""
