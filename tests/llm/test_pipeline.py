"""The corpus pipeline over stored documents and over odd ones.
The credential here is made up for the test."""

import os

import pytest

import corpus_pipeline

SECRET = "AKIA" + "ABCDEFGH12345678"


def test_stages_over_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and all(r.decodes and r.n_tokens == len(r.token_ids) for r in found)
    assert len({r.doc_id for r in found}) == len(found) and {r.doc_id for r in found} <= ids


@pytest.fixture
def docs(spark):
    prose = "the river runs past the old mill and the children watch the boats go by in the evening light "
    rows = [(1, prose * 3, "en", "web", 10), (2, prose * 3, "en", "web", 10), (3, f"{prose} {SECRET}", "en", "web", 10)]
    rows += [(4, None, None, None, None), (5, "", "en", "web", 0), (3, f"{prose} {SECRET}", "en", "web", 10)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.mark.parametrize("rows", [None, 0])
def test_every_stage_takes_odd_and_no_documents(spark, docs, rows, monkeypatch):
    monkeypatch.setattr("thetaforge.llm.mixing.SWEEPS", 3)
    docs = docs if rows is None else docs.limit(rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() <= docs.count(), name
    assert corpus_pipeline.encode_texts(spark, docs, "").count() == docs.count()


def test_decisions_take_effect(spark, docs):
    known = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert known == {1, 2, 3}
    single = sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert single == [1, 3, 4, 5]
    clean = corpus_pipeline.redact_secrets(spark, docs, "").collect()
    assert len(clean) == 6 and not any(SECRET in (r.text or "") for r in clean)
