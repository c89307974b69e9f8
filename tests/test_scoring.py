from pyspark.sql import functions as F

from data_folders import sf_dir
from oracle import assert_same_rows
from thetaforge.operators.scoring import pair_by_test, score
from thetaforge.plans import inputs, scoring


def test_scoring_job_matches_sql(spark):
    d = sf_dir("sf0.01")
    out = scoring.scoring_job(spark, d)
    assert out.columns == ["stu_id", "test_id", "ques_id", "probability", "uuid", "reg_dttm"]
    assert_same_rows(out.drop("uuid", "reg_dttm"), d, scoring.SCORING_SQL)
    stamps = out.agg(
        F.count("*").alias("n"), F.count_distinct("uuid").alias("ids"),
        F.count_distinct("reg_dttm").alias("times"),
    ).first()
    assert stamps["n"] == stamps["ids"]
    assert stamps["times"] == 1


def test_student_item_pairs(spark):
    d = sf_dir("sf0.01")
    assert_same_rows(scoring.student_item_pairs(spark, d), d, scoring.STUDENT_ITEM_PAIRS_SQL)


def test_scoring_scans_each_table_once_and_shuffles_no_pairs(spark):
    d = sf_dir("sf0.01")
    scored = score(inputs.items(spark, d), inputs.abilities(spark, d))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    pairs = plan.index("Generate inline")
    assert "Exchange" not in plan[:pairs]
    assert plan.count("Exchange") <= 3  # items by test, and what the join needs


def test_versions_copies_and_missing_tests(spark):
    # Made-up tables: two versions of an item, a repeated ability, and rows without a test.
    items = spark.createDataFrame(
        [(1, "q1", 0.0, 1.0, 0.2), (1, "q1", 0.5, 1.0, 0.2), (2, "x1", 0.0, 1.0, 0.2), (None, "y", 0.0, 1.0, 0.2)],
        "test_id int, ques_id string, difficulty double, discrimination double, guessing double",
    )
    abilities = spark.createDataFrame(
        [("s", 1, 0.3), ("s", 1, 0.3), ("t", 3, 0.0), ("t", None, 0.0)], "stu_id string, test_id int, ability double"
    )
    pairs = pair_by_test(items, abilities)
    assert pairs.columns == ["stu_id", "test_id", "ability", "ques_id", "difficulty", "discrimination", "guessing"]
    assert sorted(tuple(r) for r in pairs.select("stu_id", "ques_id", "difficulty").collect()) == [
        ("s", "q1", 0.0), ("s", "q1", 0.0), ("s", "q1", 0.5), ("s", "q1", 0.5)
    ]
