"""Pairing students with items and scoring the pairs.

The scoring join pairs every ability row of a test with every item row of the
same test. The items of a test are first gathered into one array, whose length
is that of the test and does not grow with its students. Each ability row then
meets exactly one array row, and the pairs are unfolded where the ability row
already is: no pair is shuffled, and each table is scanned once. A nationwide
mock exam with a tenth of all students is a large key on the side of the
abilities only, which adaptive execution splits, sending the test's one array
to every part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thetaforge.functions.irt import SCALING_CONSTANT, correct_probability


def items_by_test(items: DataFrame) -> DataFrame:
    """One row per non-NULL test: ``items``, an array of its item rows."""
    fields = [c for c in items.columns if c != "test_id"]
    return items.filter(F.col("test_id").isNotNull()).groupBy("test_id").agg(F.collect_list(F.struct(*fields)).alias("items"))


def abilities_with_items(items: DataFrame, abilities: DataFrame) -> DataFrame:
    """Every ability row of a test that has items, with the array of these."""
    return abilities.filter(F.col("test_id").isNotNull()).join(items_by_test(items), "test_id")


def pair_by_test(items: DataFrame, abilities: DataFrame) -> DataFrame:
    """Inner equi-join of items and abilities on a non-NULL test_id.

    Every version and copy on both sides counts: m item rows and n ability
    rows of a test give m x n pairs. Columns of both sides are kept, with a
    single ``test_id``.
    """
    return abilities_with_items(items, abilities).select(*abilities.columns, F.inline("items"))


def with_probability(df: DataFrame, scale: float = SCALING_CONSTANT) -> DataFrame:
    """Add the 3PL ``probability`` from ability, discrimination, difficulty, guessing."""
    return df.withColumn(
        "probability",
        correct_probability("ability", "discrimination", "difficulty", "guessing", scale),
    )


def score(
    items: DataFrame,
    abilities: DataFrame,
    scale: float = SCALING_CONSTANT,
) -> DataFrame:
    """Probability of a correct answer for every student-item pair of a test.

    Output: stu_id, test_id, ques_id, probability; one row per pair, never
    clamped or rounded, duplicates kept.
    """
    item_cols = items.select(
        F.col("test_id").cast("int").alias("test_id"), "ques_id", "difficulty",
        "discrimination", "guessing",
    )
    ability_cols = abilities.select(
        "stu_id", F.col("test_id").cast("int").alias("test_id"), "ability"
    )
    pairs = pair_by_test(item_cols, ability_cols)
    return with_probability(pairs, scale).select("stu_id", "test_id", "ques_id", "probability")


def student_item_pairs(items: DataFrame, abilities: DataFrame) -> DataFrame:
    """Pairs with the model inputs of both sides, values copied unchanged."""
    item_cols = items.select(
        F.col("test_id").cast("int").alias("test_id"), "ques_id", "difficulty",
        "discrimination", "guessing",
    )
    ability_cols = abilities.select(
        "stu_id", F.col("test_id").cast("int").alias("test_id"), "ability"
    )
    return pair_by_test(item_cols, ability_cols).select(
        "stu_id", "test_id", "ques_id", "ability", "difficulty", "discrimination", "guessing"
    )


def model_rows(answers: DataFrame, items: DataFrame, abilities: DataFrame,
               scale: float = SCALING_CONSTANT) -> DataFrame:
    """Scored answers with their current item calibration and current ability.

    ``answers`` has stu_id, test_id, ques_id, crt_yn; ``items`` and
    ``abilities`` hold one current row per key. Both joins are inner, so an
    answer needs both a calibration and an ability. Rows whose probability is
    NULL or NaN are left out. Adds ``y`` (crt_yn as double) and ``p``.

    The item join is keyed by (test_id, ques_id); the mock exam's items are
    hot keys, which adaptive execution splits as skewed partitions (or
    broadcasts the item side when its measured size is small).
    """
    item_cols = items.select("test_id", "ques_id", "difficulty", "discrimination", "guessing")
    ability_cols = abilities.select("stu_id", "test_id", "ability")
    joined = (
        answers.select("stu_id", "test_id", "ques_id", "crt_yn")
        .join(item_cols, ["test_id", "ques_id"])
        .join(ability_cols, ["stu_id", "test_id"])
    )
    p = correct_probability("ability", "discrimination", "difficulty", "guessing", scale)
    return (
        joined.withColumn("p", p)
        .filter(F.col("p").isNotNull() & ~F.isnan("p"))
        .withColumn("y", F.col("crt_yn").cast("double"))
    )
