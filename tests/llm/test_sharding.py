"""Exact shard sizes, whole results, and chances of the drawn counts."""

from collections import Counter
from math import comb

import numpy as np
from pyspark.sql import functions as F

from thetaforge.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards


def test_every_row_lands_in_shards_of_equal_size(spark):
    rows = [(i % 90, None if i % 7 == 0 else "text" * (i % 5), "old") for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(9)
    found = shuffle_into_shards(docs, shards=24).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(24)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} == {1003 // 24, 1003 // 24 + 1}


def test_runs_of_a_large_shard_are_numbered_through(spark, monkeypatch):
    monkeypatch.setattr("thetaforge.llm.sharding.RUN_ROWS", 50)
    found = shuffle_into_shards(spark.range(2000), shards=4).collect()
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(4) for i in range(500)]


def test_fewer_rows_than_shards_and_none(spark):
    assert sorted(r.slot for r in shuffle_into_shards(spark.range(3), shards=24).collect()) == [0, 0, 0]
    assert shuffle_into_shards(spark.range(0).withColumn("text", F.lit(None))).collect() == []


def test_order_is_new_and_repeats_with_the_seed(spark):
    order = lambda seed: [r.id for r in shuffle_into_shards(spark.range(0, 400, 1, 4), 2, seed).orderBy("shard", "slot").collect()]
    assert order(1) == order(1) != order(2)
    assert abs(np.corrcoef(order(1), range(400))[0, 1]) < 0.2


def test_matrix_sums():
    sizes = [0, 5, 1000, 37, 1, 0, 420]
    matrix = communication_matrix(sizes, 8, 3)
    assert matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).max() - matrix.sum(axis=0).min() <= 1


def test_draws_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    good, bad, draws, n = 7, 12, 6, 20000
    seen = np.bincount([draw_hypergeometric(rng, good, bad, draws) for _ in range(n)], minlength=7) / n
    exact = np.array([comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws) for k in range(7)])
    assert np.abs(seen - exact).max() < 0.015
    assert draw_hypergeometric(rng, 10**13, 10**13, 10**12) > 4.9e11
