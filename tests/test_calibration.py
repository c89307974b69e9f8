"""Item calibration: Rasch against plain numpy EM on the stored answers,
2PL and 3PL by recovering known parameters from answers simulated in the
test (made-up students and items)."""

import numpy as np
import pyarrow as pa
import pytest
from data_folders import sf_dir

D = 1.702


def _simulated_answers(spark, three_pl: bool, seed: int = 3):
    # Made-up test: 3000 students answering 12 items with known parameters.
    rng = np.random.default_rng(seed)
    n_students, n_items = 3000, 12
    a = rng.uniform(0.7, 1.8, n_items)
    b = rng.normal(0.0, 1.0, n_items)
    c = rng.uniform(0.1, 0.25, n_items) if three_pl else np.zeros(n_items)
    theta = rng.normal(0.0, 1.0, n_students)
    p = c + (1 - c) / (1 + np.exp(-D * a * (theta[:, None] - b)))
    y = (rng.uniform(size=p.shape) < p).astype(int)
    rows = [
        (f"s{s:05d}", 7, f"{100 + i}", int(y[s, i]))
        for s in range(n_students) for i in range(n_items)
        if rng.uniform() > 0.05  # a few skipped items
    ]
    df = spark.createDataFrame(rows, "stu_id string, test_id int, ques_id string, crt_yn int")
    return df, a, b, c


def test_estimate_and_publish_abilities(spark, scratch_dir):
    from thetaforge.plans import estimation
    from oracle import assert_rows_equal, spark_rows

    d = sf_dir("sf0.01")
    added = estimation.estimate_and_publish_abilities(spark, d, scratch_dir + "/abilities")
    payload = estimation.estimate_abilities_eap(spark, d).select("stu_id", "test_id", "ability")
    assert_rows_equal(spark_rows(added.select("stu_id", "test_id", "ability")), spark_rows(payload))
    stamps = added.toPandas()
    assert stamps.uuid.is_unique and stamps.reg_dttm.nunique() == 1


def _made_up_sums(seed: int, n_items: int) -> dict:
    # Made-up state and expected counts of one test, as a task gathers them.
    rng = np.random.default_rng(seed)
    n = rng.uniform(5, 50, (n_items, 81))
    x = np.stack([rng.normal(size=n_items), 0.3 * rng.normal(size=n_items)], axis=1).ravel()
    moves = 0.1 * rng.normal(size=len(x))
    return {"test_id": seed, "n": n.ravel(), "r": (n * rng.uniform(0.1, 0.9, n.shape)).ravel(), "sum": -100.0, "reached": -90.0 if seed == 2 else -np.inf, "x": x, "points": x - moves, "moves": moves, "plain": x + 1}
