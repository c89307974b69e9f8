"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from thetaforge.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_counts():
    rng = random.Random(3)
    alphabet = "abcdeéþÿ"
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices(alphabet, k=rng.randrange(7, 12)))
        counts[word] = rng.choice([2, 30, 400, 5000, 5000])
        for _ in range(8):
            at, new = rng.randrange(len(word)), rng.choice(alphabet)
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + new + word[at:], word[:at] + new + word[at + 1 :]])
            counts[word] = rng.choice([2, 2, 3, 20, 30, 300])
    return {w: n for w, n in counts.items() if w} | {"a" * 400: 2, "a" * 401: 20, "a" * 402: 200, "x": 1, "y": 10}


@pytest.mark.parametrize("symbols", [1, 3, spellings.SYMBOLS])
def test_variants_equal_comparison_of_all_pairs(spark, symbols):
    counts = made_up_counts()
    words = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("form", F.lit(1))
    found = spellings.group_variants(words, symbols=symbols).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == plain_variants(counts)


def test_count_words(spark):
    texts = ["Straße straßen STRASSEN", "strassen, straßen-strassen", None, "", "short été", "Élèvement×7 élèvement×", "x" * 50000, "x" * 50000]
    found = spellings.count_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    runs = Counter()
    for t in filter(None, texts):
        runs.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) if len(w) >= 7)
    assert dict(found) == {w: n for w, n in runs.items() if n >= 2}


def test_no_words(spark):
    assert spellings.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_each_neighbouring_pair_is_generated_once(spark):
    words = ["".join(w) for w in __import__("itertools").product("abc", repeat=4)] + ["aaa", "aba", "aaaaa"]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    # With these symbols, every letter keeps a symbol of its own.
    symbols = next(k for k in range(3, 50) if len({int(x) for x in spellings._symbols(__import__("pyarrow").array(["abc"]), k)[0]}) == 3)
    hashes = {r.h: r.word for r in frame.select("word", spellings.reduced(F.col("word"), symbols).alias("h")).collect()}
    pairs = Counter(frozenset((hashes[r.a], hashes[r.b])) for r in spellings.neighbourhoods(frame, symbols).collect() if r.b in hashes)
    assert set(pairs.values()) == {1}
    assert set(pairs) == {frozenset((a, b)) for a in words for b in words if a == b or one_edit(a, b)}
