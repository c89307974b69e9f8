"""Approximate summaries: quantiles, distinct counts and heavy hitters.

Sketches replace exact global sorts or distinct sets where an error bound is
enough: ``percentile_approx`` (Greenwald-Khanna summaries, merged across
tasks), ``hll_sketch_agg`` (HyperLogLog sketches, 2^14 registers) and plain
map-side-combined counts, whose result for a group-by on a small key set is
already exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge.functions.irt import correct_probability
from thetaforge.operators.versions import current_abilities, current_item_parameters
from thetaforge.plans import inputs
from thetaforge.plans.common_sql import CURRENT_ABILITIES

QUANTILE_LEVELS = (0.1, 0.25, 0.5, 0.75, 0.9)
# Relative rank error 1e-4 of the quantile summaries; far inside 0.01.
QUANTILE_ACCURACY = 10_000
HLL_LG_K = 14
# Quantile points standing in for a test's abilities.
ABILITY_SKETCH_POINTS = 400


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def approx_ability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles and quartiles of finite current abilities per test.

    Below a few thousand values the summary keeps every value and answers
    with the exact value of rank ceil(q n); beyond, the rank error is at
    most n / 10000.
    """
    cur = current_abilities(inputs.abilities(spark, data_dir)).filter(_finite(F.col("ability")))
    q = F.percentile_approx("ability", list(QUANTILE_LEVELS), QUANTILE_ACCURACY)
    names = ["q10", "q25", "q50", "q75", "q90"]
    agg = cur.groupBy("test_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("test_id", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


APPROX_ABILITY_QUANTILES_SQL = "WITH " + CURRENT_ABILITIES + """,
f AS (SELECT test_id, ability, row_number() OVER (PARTITION BY test_id ORDER BY ability) AS r,
             count(*) OVER (PARTITION BY test_id) AS n
      FROM cur_abilities WHERE NOT isnan(ability) AND NOT isinf(ability))
SELECT test_id, any_value(n) AS n,
       any_value(ability) FILTER (WHERE r = CAST(ceil(0.1 * n) AS BIGINT)) AS q10,
       any_value(ability) FILTER (WHERE r = CAST(ceil(0.25 * n) AS BIGINT)) AS q25,
       any_value(ability) FILTER (WHERE r = CAST(ceil(0.5 * n) AS BIGINT)) AS q50,
       any_value(ability) FILTER (WHERE r = CAST(ceil(0.75 * n) AS BIGINT)) AS q75,
       any_value(ability) FILTER (WHERE r = CAST(ceil(0.9 * n) AS BIGINT)) AS q90
FROM f GROUP BY test_id
"""


def approx_distinct_students_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students per test from mergeable HLL sketches.

    Small sets stay in the sketch's exact coupon mode, so counts up to a
    few hundred are exact; larger ones carry about 0.8% standard error.
    """
    typed = inputs.typed_responses(spark, data_dir).filter(F.col("test_id").isNotNull())
    return typed.groupBy("test_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("stu_id", HLL_LG_K)).alias("n_students"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_top_tests_by_responses(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """The tests that carry the most answer records, with their share.

    A test's count is summed map-side and the number of tests is small, so
    the counts are exact (an error of zero is within any bound); only the
    top ``top`` rows are kept, ties broken by test id.
    """
    raw = inputs.raw_responses(spark, data_dir)
    test = F.trim(F.col("test_id"))
    key = F.when(test != F.lit(""), test)
    counts = raw.groupBy(key.alias("test_id")).agg(F.count(F.lit(1)).alias("est_rows"))
    # The stored row count is one number (Parquet answers it from footers).
    total = raw.count()
    top_rows = counts.orderBy(F.col("est_rows").desc(), F.col("test_id").asc_nulls_last()).limit(top)
    return top_rows.withColumn("est_share", F.col("est_rows") / F.lit(float(max(total, 1))))


APPROX_TOP_TESTS_BY_RESPONSES_SQL = """
WITH c AS (SELECT CASE WHEN trim(test_id) <> '' THEN trim(test_id) END AS test_id,
                  count(*) AS est_rows FROM responses GROUP BY 1)
SELECT test_id, est_rows, est_rows / (SELECT count(*) FROM responses) AS est_share
FROM c ORDER BY est_rows DESC, test_id ASC NULLS LAST LIMIT 10
"""


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of latest-only probabilities per test,
    without forming the student-item pairs.

    Each test's abilities are summarised by 400 quantile points, each
    standing for an equal share of its students. Every current item is
    evaluated at those points only; since P is monotone in ability, the
    points' probabilities carry the abilities' rank error over to the
    probabilities, and the quantiles of the item-by-point values are within
    about 1/800 + 1/10000 in rank of the exact ones. The count n is exact:
    per item, the students whose probability is defined.
    """
    items = current_item_parameters(inputs.items(spark, data_dir)).select(
        "test_id", "difficulty", "discrimination", "guessing"
    )
    abilities = current_abilities(inputs.abilities(spark, data_dir)).filter(
        F.col("ability").isNotNull() & ~F.isnan("ability")
    )
    k = ABILITY_SKETCH_POINTS
    levels = [(2 * j + 1) / (2 * k) for j in range(k)]
    inf = F.lit(float("inf"))
    sketches = abilities.groupBy("test_id").agg(
        F.percentile_approx("ability", levels, QUANTILE_ACCURACY).alias("_points"),
        F.count_if(F.abs(F.col("ability")) != inf).alias("_finite"),
        F.count_if(F.col("ability") == inf).alias("_plus_inf"),
        F.count_if(F.col("ability") == -inf).alias("_minus_inf"),
    )
    with_items = items.join(sketches, "test_id")

    def defined(theta: Column) -> Column:
        p = correct_probability(theta, "discrimination", "difficulty", "guessing")
        return F.when(p.isNotNull() & ~F.isnan(p), 1).otherwise(0)

    counted = with_items.groupBy("test_id").agg(
        F.sum(
            F.col("_finite") * defined(F.lit(0.0))
            + F.col("_plus_inf") * defined(inf)
            + F.col("_minus_inf") * defined(-inf)
        ).cast("long").alias("n")
    )
    values = with_items.select(
        "test_id", "discrimination", "difficulty", "guessing",
        F.explode("_points").alias("theta"),
    ).select(
        "test_id",
        correct_probability("theta", "discrimination", "difficulty", "guessing").alias("p"),
    ).filter(F.col("p").isNotNull() & ~F.isnan("p"))
    q = values.groupBy("test_id").agg(
        F.percentile_approx("p", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q")
    )
    return counted.filter(F.col("n") > 0).join(q, "test_id").select(
        "test_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
