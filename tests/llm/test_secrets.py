"""Secret spans against Python's regular expressions, and what the ledger saves.
All credentials here are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from thetaforge.llm import secrets

BASE = {
    "assign": (r"""(?a:((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
KEY = "AKIA" + "ABCDEFGH12345678"
TEXTS = [
    None,
    "",
    "nothing here",
    f"id {KEY}",
    f"{KEY}{KEY} {KEY[:-1]}",
    "password: short password = 'long-enough' PASSWORD=abcdef",
    "token=token=token=abcdef secret: abc secret: abcdefg",
    "api_key=apikey:0123456789abcdef0123456789abcdef",
    "🙂é" + "0123456789abcdef" * 2 + " g" + "f" * 23 + " " + "f" * 24,
    "passwd\" :  \"AbC+/_.=-\n" * 40,
    "a" * 30 + "AKIA" + "9" * 16 + "a" * 30,
    "word " * 20000 + "secret='ending-of-a-long-text'",
]


def expected(text):
    spans = []
    for place, (kind, (pattern, holds)) in enumerate(BASE.items()):
        spans += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text or "") if holds(m)]
    return sorted(spans)


def test_base_spans_equal_those_of_python(spark, scratch_dir):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3]), (99, TEXTS[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"blob": F.lit("x"), "spans": F.lit(1)})
    found = secrets.find_secrets(docs, f"{scratch_dir}/ledger").collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for row in found:
        assert [tuple(s) for s in row.spans if s.place < 3] == expected(texts[row.doc_id])


def test_only_unseen_blobs_and_rules_are_scanned(spark, scratch_dir):
    ledger = f"{scratch_dir}/ledger"
    docs = lambda *texts: spark.createDataFrame([(t,) for t in texts], "text string")
    scanned = lambda: sorted((len(r.rules), len(r.findings)) for r in spark.read.parquet(ledger).collect())
    secrets.update_ledger(docs(KEY, KEY, "plain"), ledger, rules=secrets.BASE_RULES)
    assert scanned() == [(3, 0), (3, 1)]
    secrets.update_ledger(docs(KEY, "new"), ledger, rules=secrets.BASE_RULES)
    assert scanned() == [(3, 0), (3, 0), (3, 1)]
    more = (*secrets.BASE_RULES, secrets.Rule("shout", r"[!]{3,}"))
    secrets.update_ledger(docs(KEY), ledger, rules=more)
    assert scanned() == [(1, 0), (3, 0), (3, 0), (3, 1)]
    assert secrets.ledger_findings(spark, ledger, more).count() == 1


def test_redaction_keeps_every_row_and_all_other_text(spark, scratch_dir):
    rows = [(1, f"before {KEY} after"), (2, None), (3, ""), (4, "plain"), (4, "plain"), (5, f"token={'0123456789abcdef' * 2}.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("kept"))
    left = secrets.without_secrets(docs, f"{scratch_dir}/ledger")
    assert left.columns == docs.columns
    found = sorted((r.doc_id, r.text) for r in left.collect() if r.text is not None)
    assert found == [(1, "before [secret] after"), (3, ""), (4, "plain"), (4, "plain"), (5, "[secret]")]
    assert left.where("text is null").count() == 1


@pytest.mark.parametrize("job", [secrets.find_secrets, secrets.without_secrets])
def test_empty_table(spark, scratch_dir, job):
    assert job(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/ledger").collect() == []
