"""Column functions on small rows built here, including odd values."""

import math
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thetaforge.functions.irt import correct_probability, item_information
from thetaforge.functions.parsing import encode_correctness, parse_item_time, whole_number
from thetaforge.operators.scoring import score

NAN, INF = float("nan"), float("inf")

# ability, discrimination, difficulty, guessing -> probability
FORMULA_CASES = [
    (1.0, 1.5, 1.0, 0.2, 0.6),
    (3.0, 0.0, -1.0, 0.2, 0.6),
    (1.0, 1.0, 0.0, 0.0, 0.8457957659328212),
    (1.0, 1.0, 0.0, 0.25, 0.8843468244496159),
    (1.0, -1.0, 0.0, 0.0, 0.1542042340671787),
    (-2.0, 1.0, 0.0, 1.0, 1.0),
    (-1000.0, 1.0, 0.0, 0.2, 0.2),
    (1000.0, 1.0, 0.0, 0.2, 1.0),
    (0.0, 1.0, 0.0, 1.5, 1.25),
    (None, 1.0, 0.0, 0.2, None),
    (NAN, 1.0, 0.0, 0.2, NAN),
    (INF, 0.0, 0.0, 0.2, NAN),
]


def test_probability_formula_cases(spark):
    df = spark.createDataFrame(
        [c[:4] for c in FORMULA_CASES], "ability double, a double, b double, c double"
    )
    got = df.select(correct_probability("ability", "a", "b", "c").alias("p")).collect()
    for row, case in zip(got, FORMULA_CASES):
        want = case[4]
        if want is None:
            assert row.p is None
        elif math.isnan(want):
            assert math.isnan(row.p)
        else:
            assert row.p == pytest.approx(want, abs=1e-12)


@settings(max_examples=25, deadline=None)
@given(
    st.floats(0.05, 4.0), st.floats(-4.0, 4.0), st.floats(0.0, 0.95),
    st.lists(st.floats(-6.0, 6.0), min_size=2, max_size=8),
)
def test_probability_properties(spark, a, b, c, thetas):
    thetas = sorted(thetas)
    df = spark.createDataFrame([(t,) for t in thetas + [b]], "theta double")
    ps = [r.p for r in df.select(correct_probability("theta", F.lit(a), F.lit(b), F.lit(c)).alias("p")).collect()]
    at_b = ps.pop()
    assert at_b == pytest.approx((1 + c) / 2, abs=1e-12)
    assert all(c - 1e-12 <= p <= 1 + 1e-12 for p in ps)
    assert all(p2 >= p1 - 1e-12 for p1, p2 in zip(ps, ps[1:]))


def test_item_information_nulls(spark):
    df = spark.createDataFrame(
        [(0.0, 1.0, 0.2), (0.5, 1.0, 1.0), (None, 1.0, 0.2), (0.6, 1.0, 0.2)],
        "p double, a double, c double",
    )
    got = [r.i for r in df.select(item_information("p", "a", "c").alias("i")).collect()]
    assert got[0] is None and got[1] is None and got[2] is None
    want = (1.702 ** 2) * (0.4 / 0.6) * ((0.6 - 0.2) / 0.8) ** 2
    assert got[3] == pytest.approx(want, rel=1e-12)


def test_typing_rules(spark):
    rows = [("Y",), ("N",), ("y",), (" Y",), ("",), (None,), ("O",)]
    flags = spark.createDataFrame(rows, "v string").select(encode_correctness("v").alias("f"))
    assert [r.f for r in flags.collect()] == [1, 0, None, None, None, None, None]
    nums = [("4",), (" 4 ",), ("n/a",), ("4.7",), ("3000000000",), ("01",), ("-1",), (None,)]
    got = spark.createDataFrame(nums, "v string").select(whole_number("v").alias("n")).collect()
    assert [r.n for r in got] == [4, 4, None, None, None, 1, None, None]


def test_item_time_parsing(spark):
    rows = [
        ("2026-04-01 10:00:00",), ("2026-04-01 10:00:00.250",), ("N/A",), ("",),
        ("01-04-2026",), ("2026/04/01 10:00",), ("bad",), (None,), ("2026-02-30 10:00:00",),
    ]
    got = spark.createDataFrame(rows, "v string").select(parse_item_time("v").alias("t")).collect()
    utc = timezone.utc
    assert got[0].t.astimezone(utc).replace(tzinfo=None) == datetime(2026, 4, 1, 10, 0, 0)
    assert got[1].t.astimezone(utc).replace(tzinfo=None) == datetime(2026, 4, 1, 10, 0, 0, 250000)
    assert all(r.t is None for r in got[2:])


def test_every_version_pair_is_scored(spark):
    items = spark.createDataFrame(
        [(1, "q1", 0.0, 1.0, 0.2), (1, "q1", 0.5, 1.0, 0.2), (2, "q9", 0.0, 1.0, 0.2),
         (None, "q0", 0.0, 1.0, 0.2)],
        "test_id int, ques_id string, difficulty double, discrimination double, guessing double",
    )
    abilities = spark.createDataFrame(
        [("s1", 1, 0.0, "u1"), ("s1", 1, 1.0, "u2"), ("s3", 3, 0.0, "u3"), ("s0", None, 0.0, "u4")],
        "stu_id string, test_id int, ability double, uuid string",
    )
    got = score(items, abilities).collect()
    assert len(got) == 4
    assert {(r.stu_id, r.test_id, r.ques_id) for r in got} == {("s1", 1, "q1")}


def test_scoring_plan_stays_in_the_jvm(spark):
    items = spark.createDataFrame(
        [(1, "q1", 0.0, 1.0, 0.2)],
        "test_id int, ques_id string, difficulty double, discrimination double, guessing double",
    )
    abilities = spark.createDataFrame(
        [("s1", 1, 0.0, "u1")], "stu_id string, test_id int, ability double, uuid string"
    )
    plan = score(items, abilities)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
