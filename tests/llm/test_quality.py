"""Text measures against plain Python, and verdicts on made-up texts."""

import random
import re
from collections import Counter

import pytest

from thetaforge.llm.quality import judge_quality

SPACE = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(SPACE, text)
    lines = Counter(line for line in text.split("\n") if re.search(SPACE, line))
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(covered), failed)


def prose(rng, n):
    return " ".join(rng.choice(["running", "houses", "quietly", "between", "stones", "of", "the", "walked"]) + rng.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b c", "a b c a b c", "a a a a a", " x   y é🙂", "l\nl\n\nl\n m\n m", "x\r\nx\r\n", " lead and trail \n"]
    texts += [prose(rng, n) for n in (49, 50, 51, 200, 5000)]
    texts += ["\n".join(rng.choices(["one line here", "two | lines", "#$%&", ""], k=80)) for _ in range(5)]
    return list(enumerate(texts))


def test_measures_equal_those_of_python(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, words string, score int")
    trusted = spark.createDataFrame([(14,), (14,), (None,)], "doc_id long")
    found = judge_quality(docs, trusted).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found} == {
        i: measures(t) for i, t in rows
    }
    assert not any(r.kept and r.base_failed for r in found)


def test_junk_fails_and_unseen_prose_stays(spark):
    rng = random.Random(4)
    junk = lambda: " ".join("".join(rng.choices("#$%&|<>xqz01", k=6)) for _ in range(120))
    varied = lambda: " ".join("".join(rng.choices("aeioulnrst", k=5)) + rng.choice(["ing", "ed", "er", "ly"]) for _ in range(120))
    rows = [(i, varied() if i % 4 else junk()) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(200) if i % 4], "doc_id long")
    found = {r.doc_id: r.kept for r in judge_quality(docs, trusted).collect()}
    assert all(found[i] == bool(i % 4) for i in range(200, 400))


def test_empty_tables(spark, rows):
    none, docs = spark.createDataFrame([], "doc_id long"), spark.createDataFrame(rows, "doc_id long, text string")
    assert judge_quality(docs.limit(0), none).collect() == []
    assert judge_quality(docs, none).count() == len(rows)
