"""Raked weights meet their targets, and draws follow the weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from thetaforge.llm.mixing import MARGINS, even_targets, mix_documents, rake


def test_raked_margins_meet_the_targets(spark):
    cells = [(f"s{i}", f"l{j}", f"t{k}", 1000 + 300 * i * j + 500 * k) for i in range(3) for j in range(2) for k in range(2)]
    cells = spark.createDataFrame(cells, "source string, language string, topic string, tokens long")
    shares = {"source": {"s0": 0.1, "s1": 0.4, "s2": 0.5}, "language": {"l0": 0.7, "l1": 0.3}, "topic": {"t0": 0.6, "t1": 0.4}}
    targets = {m: spark.createDataFrame(list(v.items()), f"{m} string, target double") for m, v in shares.items()}
    found = rake(cells, targets)
    total = found.agg(F.sum(F.col("tokens") * F.col("weight"))).first()[0]
    for margin in MARGINS:
        for value, weight in found.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("weight"))).collect():
            assert weight / total == pytest.approx(shares[margin][value], rel=1e-3)


def test_draws_even_out_sources(spark):
    rows = [(i, "text " * 100, "large" if i % 10 else "small", "en") for i in range(4000)]
    found = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")).collect()
    drawn = {s: np.mean([r.drawn for r in found if r.source == s]) for s in ("large", "small")}
    chance = {r.source: r.probability for r in found}
    assert drawn["small"] == chance["small"] == 1.0
    assert drawn["large"] == pytest.approx(chance["large"], abs=0.03)
    assert chance["large"] == pytest.approx((9**0.85 / 9), rel=1e-6)


def test_odd_rows_whose_targets_contradict_each_other(spark, monkeypatch):
    monkeypatch.setattr("thetaforge.llm.mixing.SWEEPS", 3)
    rows = [(1, None, None, None), (1, None, None, None), (None, "", "a", "x"), (2, "text " * 50000, "a", None), (3, "|" * 400, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    docs = docs.withColumns({c: F.lit("old") for c in ("topic", "tokens", "probability", "_source", "_topic", "row", "lot", "language")})
    found = mix_documents(docs).collect()
    assert len(found) == 5 and {r._topic + r.row + r.lot + r.language + r._source for r in found} == {"old" * 5}
    assert all(0 < r.probability <= 1 and r.tokens >= 1 for r in found)
    assert {r.topic for r in found} == {"note", "prose", "table"}


def test_unfinished_raking_says_how_far_off_it_is(spark, monkeypatch):
    monkeypatch.setattr("thetaforge.llm.mixing.SWEEPS", 1)
    monkeypatch.setattr("thetaforge.llm.mixing.SWEEPS_AT_ONCE", 1)
    rows = [("a", "x", "t", 100), ("a", "y", "t", 900), ("b", "x", "t", 700), ("b", "y", "t", 10)]
    cells = spark.createDataFrame(rows, "source string, language string, topic string, tokens long")
    with pytest.warns(UserWarning, match="misses its target"):
        rake(cells, {m: even_targets(cells, m, evenness=0.2) for m in MARGINS})


def test_no_cell_vanishes_where_targets_contradict_each_other(spark):
    rows = [(f"s{i}", "en", "prose", 1000) for i in range(20)] + [("mixed", "fr", "prose", 10000), ("mixed", "en", "prose", 1000)]
    cells = spark.createDataFrame(rows, "source string, language string, topic string, tokens long")
    found = {(r.source, r.language): r.weight for r in rake(cells, {m: even_targets(cells, m) for m in MARGINS}).collect()}
    assert len(found) == 22 and min(found.values()) > 0.1


def test_a_tiny_cell_does_not_thin_out_the_rest(spark):
    rows = [(i, "text " * 100, f"s{i % 3}", "en") for i in range(3000)] + [(-1, "a", "tiny", "xx")]
    found = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), budget=0.9).collect()
    assert len(found) == 3001
    assert sum(r.tokens * r.probability for r in found) == pytest.approx(0.9 * sum(r.tokens for r in found), rel=1e-6)
    assert min(r.probability for r in found) > 0.85 and max(r.probability for r in found) == 1


def test_values_without_a_target_are_named(spark):
    docs = spark.createDataFrame([(1, "a", "s", "en"), (2, "b", "s", "fr")], "doc_id long, text string, source string, lang string")
    with pytest.raises(ValueError, match="language fr"):
        mix_documents(docs, targets={"language": spark.createDataFrame([("en", 1.0)], "language string, target double")})


def test_a_null_topic_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "s", "l")], "doc_id long, text string, source string, lang string")
    assert mix_documents(docs, topic=F.lit(None)).first().drawn
    assert mix_documents(docs.limit(0)).collect() == []
