"""Languages of held-out texts, and what places and claims add.
The languages are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from thetaforge.llm.languages import identify_languages, learn_trigrams, page_text

LETTERS = {"aa": ("aeiou", "lmnr"), "bb": ("aeiou", "kptz"), "cc": ("äöüiy", "hjsv")}


def sentence(rng, language, n):
    vowels, rest = LETTERS[language]
    return " ".join("".join(rng.choice(rest) + rng.choice(vowels) for _ in range(rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, k, 80), k) for i in range(60) for k in LETTERS] + [(None, "text", "aa"), (1000, None, "aa"), (1001, "text", None)]
    return learn_trigrams(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_texts(spark, model):
    rng = random.Random(2)
    rows = [(sentence(rng, k, 30), k) for _ in range(50) for k in LETTERS]
    found = identify_languages(spark.createDataFrame(rows, "text string, own string"), model, F.col("text")).collect()
    assert len(found) == len(rows)
    assert np.mean([r.accepted and r.language == r.own for r in found]) > 0.98


def test_the_host_decides_for_a_text_that_says_little(spark, model):
    rng = random.Random(3)
    rows = [(sentence(rng, k, 40), f"{k}.example", k) for _ in range(40) for k in LETTERS] + [("a", f"{k}.example", k) for k in LETTERS]
    pages = spark.createDataFrame(rows, "text string, host string, declared string")
    found = identify_languages(pages, model, F.col("text"), claims=[F.col("declared")], places=[F.col("host")]).collect()
    assert all(r.language == r.declared for r in found if r.text == "a")


def test_odd_rows(spark, model):
    rows = [(None, None), ("", "x"), (" 123 !?", None), ("漢字" * 400, "x"), ("漢字" * 400, "x"), ("lamo " * 30000, None)]
    docs = spark.createDataFrame(rows, "text string, language string").withColumns({c: F.lit("x") for c in ("confidence", "_text", "_row", "_mine")})
    found = identify_languages(docs, model, F.col("text"), claims=[F.lit(None)], places=[F.col("language")]).collect()
    assert len(found) == len(rows) and {r._text + r._row + r._mine for r in found} == {"xxx"}
    assert [bool(r.accepted) for r in sorted(found, key=lambda r: len(r.text or ""))] == [False] * 5 + [True]
    assert all(r.language in LETTERS and 0 <= r.confidence <= 1 for r in found)


def test_empty_tables(spark, model):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify_languages(docs, model, F.col("text"), claims=[F.col("lang")], places=[F.col("lang")]).collect() == []
    alone = learn_trigrams(docs)
    assert identify_languages(spark.createDataFrame([("text",)], "text string"), alone, F.col("text")).first().language == "und"


def test_page_text(spark):
    html = "<html><style>p {}</style><p>one&nbsp;two</p><!-- no > --><script>x < 1</script></html>"
    assert spark.range(1).select(page_text(F.lit(html))).first()[0].split() == ["one", "two"]
