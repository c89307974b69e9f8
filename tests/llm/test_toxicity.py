"""Marginals against all state sequences, and tagging of made-up texts."""

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from thetaforge.llm.toxicity import ChainModel, learn, tag_toxic

INSULTS = ["grubling", "snotwad", "mudbrain"]  # made up for the tests


def test_marginals_equal_sums_over_all_sequences():
    rng = np.random.default_rng(0)
    model = ChainModel(np.zeros(1), rng.standard_normal(2), rng.standard_normal((2, 2)))
    emission, length = rng.standard_normal((3, 6)), np.array([6, 3, 1])
    chance, moves = model.marginals(emission, length)
    all_moves = np.zeros((2, 2))
    for row, n in enumerate(length):
        weights = {}
        for states in product((0, 1), repeat=int(n)):
            log = model.start[states[0]] + sum(emission[row, t] * s for t, s in enumerate(states))
            weights[states] = np.exp(log + sum(model.step[a, b] for a, b in zip(states, states[1:])))
        total = sum(weights.values())
        for t in range(n):
            assert np.isclose(chance[row, t], sum(w for s, w in weights.items() if s[t]) / total)
        for s, w in weights.items():
            for a, b in zip(s, s[1:]):
                all_moves[a, b] += w / total
    assert np.allclose(moves, all_moves)


def made_up_documents(n):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=6)) for _ in range(800)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randrange(20, 200))
        toxic = i % 4 == 0
        if toxic:
            for _ in range(4):
                text[rng.randrange(len(text))] = rng.choice(INSULTS)
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_documents_and_spans(spark):
    rows = made_up_documents(800)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn(docs.drop("toxic"), docs.where("doc_id < 500").select("doc_id", "toxic"))
    found = {r.doc_id: r for r in tag_toxic(docs.where("doc_id >= 500"), model).collect()}
    assert np.mean([(found[i].score >= 0.7) == bool(y) for i, _, y in rows[500:]]) > 0.98
    tagged = [rows[i][1][s.start : s.end] for i, r in found.items() for s in r.spans]
    assert np.mean([w in INSULTS for w in tagged]) > 0.95

    odd = [(1, None), (2, ""), (3, "!? \n"), (4, "Ä🙂 GRUBLING, snotwad"), (4, "Ä🙂 GRUBLING, snotwad"), (None, "x " * 40000)]
    odd = tag_toxic(spark.createDataFrame(odd, "doc_id long, text string").withColumn("score", F.lit("x")), model).collect()
    assert [(r.score, r.spans) for r in odd[:3]] == [(0.0, [])] * 3
    assert [(s.start, s.end) for s in odd[3].spans] == [(3, 11), (13, 20)] and odd[3] == odd[4]
    assert len(odd) == 6 and all(0 <= r.score <= 1 for r in odd)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert tag_toxic(docs, learn(docs, labels)).first().score < 0.5
    assert tag_toxic(docs.limit(0), learn(docs.limit(0), labels)).collect() == []
