"""Classical test theory statistics from scored (final first-attempt) answers.

Everything reduces to sums: per-student totals, per-item counts and per-test
moments, each an aggregation that combines map-side. Variances are formed
from integer sums, so a constant score is detected exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge.operators.responses import final_answers, first_attempt_answers
from thetaforge.plans import inputs
from thetaforge.plans.common_sql import FINAL_ANSWERS


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_attempt_answers(inputs.typed_responses(spark, data_dir)).select(
        "stu_id", "test_id", "ques_id", "crt_yn"
    )


def item_p_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored answers to each item that are correct."""
    return _scored(spark, data_dir).groupBy("test_id", "ques_id").agg(
        F.count(F.lit(1)).alias("n_answers"), F.count_if(F.col("crt_yn") == 1).alias("n_correct")
    ).withColumn("p_value", F.col("n_correct") / F.col("n_answers"))


ITEM_P_VALUES_SQL = "WITH " + FINAL_ANSWERS + """
SELECT test_id, ques_id, count(*) AS n_answers, count(*) FILTER (WHERE crt_yn = 1) AS n_correct,
       count(*) FILTER (WHERE crt_yn = 1) / count(*) AS p_value
FROM scored GROUP BY test_id, ques_id
"""


def _student_totals(scored: DataFrame) -> DataFrame:
    return scored.groupBy("stu_id", "test_id").agg(
        F.sum("crt_yn").cast("long").alias("total")
    )


def _moment(n: Column, sum_ab: str, sum_a: str, sum_b: str) -> Column:
    """n * sum(ab) - sum(a) * sum(b), exact: for a national test the products
    outgrow 64 bits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return wide(n) * wide(F.col(sum_ab)) - wide(F.col(sum_a)) * wide(F.col(sum_b))


def item_point_biserial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each item's answers with the rest score of the test."""
    scored = _scored(spark, data_dir)
    rows = scored.join(_student_totals(scored), ["stu_id", "test_id"]).select(
        "test_id", "ques_id", F.col("crt_yn").cast("long").alias("x"),
        (F.col("total") - F.col("crt_yn")).cast("long").alias("r"),
    )
    s = rows.groupBy("test_id", "ques_id").agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.sum("x").alias("sx"), F.sum("r").alias("sr"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("r") * F.col("r")).alias("srr"),
        F.sum(F.col("x") * F.col("r")).alias("sxr"),
    )
    n = F.col("n_answers")
    vx = _moment(n, "sxx", "sx", "sx")
    vr = _moment(n, "srr", "sr", "sr")
    cov = _moment(n, "sxr", "sx", "sr")
    r_rest = F.when(
        (n >= 2) & (vx > 0) & (vr > 0),
        cov.cast("double") / F.sqrt(vx.cast("double") * vr.cast("double")),
    )
    return s.select("test_id", "ques_id", "n_answers", r_rest.alias("r_rest"))


ITEM_POINT_BISERIAL_SQL = "WITH " + FINAL_ANSWERS + """,
t AS (SELECT stu_id, test_id, sum(crt_yn) AS total FROM scored GROUP BY stu_id, test_id),
r AS (SELECT s.test_id, s.ques_id, s.crt_yn AS x, t.total - s.crt_yn AS r
      FROM scored s JOIN t USING (stu_id, test_id))
SELECT test_id, ques_id, count(*) AS n_answers,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(r) > 0 THEN corr(x, r) END AS r_rest
FROM r GROUP BY test_id, ques_id
"""


def kr20_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kuder-Richardson 20 per test; unanswered items score 0."""
    scored = _scored(spark, data_dir)
    students = _student_totals(scored).groupBy("test_id").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.sum("total").alias("sum_x"),
        F.sum(F.col("total") * F.col("total")).alias("sum_xx"),
    )
    items = scored.groupBy("test_id", "ques_id").agg(
        F.sum("crt_yn").cast("long").alias("c")
    ).groupBy("test_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("c").alias("sum_c"),
        F.sum(F.col("c").cast("double") * F.col("c")).alias("sum_cc"),
    )
    t = students.join(items, "test_id")
    n = F.col("n_students").cast("double")
    k = F.col("n_items").cast("double")
    var_num = _moment(F.col("n_students"), "sum_xx", "sum_x", "sum_x")
    var_x = var_num.cast("double") / (n * n)
    pq = F.col("sum_c") / n - F.col("sum_cc") / (n * n)
    kr20 = F.when(
        (F.col("n_items") >= 2) & (var_num != 0), k / (k - 1) * (F.lit(1.0) - pq / var_x)
    )
    return t.select("test_id", "n_students", "n_items", kr20.alias("kr20"))


KR20_RELIABILITY_SQL = "WITH " + FINAL_ANSWERS + """,
x AS (SELECT test_id, stu_id, sum(crt_yn) AS total FROM scored GROUP BY ALL),
st AS (SELECT test_id, count(*) AS n_students, var_pop(total) AS var_x,
              sum(total * total) * count(*) - sum(total) * sum(total) AS var_num
       FROM x GROUP BY test_id),
it AS (SELECT test_id, ques_id, sum(crt_yn) AS c FROM scored GROUP BY ALL),
ik AS (SELECT it.test_id, count(*) AS n_items,
              sum((c / st.n_students) * (1 - c / st.n_students)) AS pq
       FROM it JOIN st USING (test_id) GROUP BY it.test_id)
SELECT st.test_id, st.n_students, ik.n_items,
       CASE WHEN ik.n_items >= 2 AND st.var_num <> 0
            THEN ik.n_items / (ik.n_items - 1) * (1 - ik.pq / st.var_x) END AS kr20
FROM st JOIN ik USING (test_id)
"""


def test_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of first-attempt raw scores over each test's students."""
    scored = _scored(spark, data_dir)
    scores = scored.groupBy("stu_id", "test_id").agg(
        F.count_if(F.col("crt_yn") == 1).alias("score")
    )
    per_test = scores.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.avg("score").alias("mean_score"),
        F.stddev_samp("score").alias("sd_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    items = scored.select("test_id", "ques_id").distinct().groupBy("test_id").agg(
        F.count(F.lit(1)).alias("n_items")
    )
    return per_test.join(items, "test_id").select(
        "test_id", "n_students", "n_items", "mean_score", "sd_score", "min_score", "max_score"
    )


TEST_SCORE_SUMMARY_SQL = "WITH " + FINAL_ANSWERS + """,
x AS (SELECT test_id, stu_id, count(*) FILTER (WHERE crt_yn = 1) AS score FROM scored GROUP BY ALL)
SELECT x.test_id, count(*) AS n_students,
       (SELECT count(DISTINCT ques_id) FROM scored s WHERE s.test_id = x.test_id) AS n_items,
       avg(score) AS mean_score, stddev_samp(score) AS sd_score,
       min(score) AS min_score, max(score) AS max_score
FROM x GROUP BY x.test_id
"""


def attempt_score_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean change in share correct from attempt 1 to attempt 2 per test."""
    finals = final_answers(inputs.typed_responses(spark, data_dir)).filter(
        F.col("attempt").isin(1, 2)
    )
    pct = finals.groupBy("stu_id", "test_id", "attempt").agg(
        (F.count_if(F.col("crt_yn") == 1) / F.count(F.lit(1))).alias("pct")
    )
    both = pct.groupBy("stu_id", "test_id").agg(
        F.max(F.when(F.col("attempt") == 1, F.col("pct"))).alias("pct1"),
        F.max(F.when(F.col("attempt") == 2, F.col("pct"))).alias("pct2"),
    ).filter(F.col("pct1").isNotNull() & F.col("pct2").isNotNull())
    return both.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.avg(F.col("pct2") - F.col("pct1")).alias("mean_gain"),
    )


ATTEMPT_SCORE_GAIN_SQL = "WITH " + FINAL_ANSWERS + """,
p AS (SELECT stu_id, test_id, attempt,
             count(*) FILTER (WHERE crt_yn = 1) / count(*) AS pct
      FROM final_answers WHERE attempt IN (1, 2) GROUP BY ALL)
SELECT a.test_id, count(*) AS n_students, avg(b.pct - a.pct) AS mean_gain
FROM p a JOIN p b ON a.stu_id = b.stu_id AND a.test_id = b.test_id
WHERE a.attempt = 1 AND b.attempt = 2
GROUP BY a.test_id
"""
