"""Piece ids against the sentencepiece library, and decoding as a round trip."""

import hashlib
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from thetaforge.llm import sentence_pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE))


def odd_texts():
    rng = random.Random(1)
    alphabet = "aeinrst   \n\t'.,-_09éßЖ漢字🙂́▁\x00\r　<>"
    texts = [None, "", " ", "  ", "a ", " a", "▁", "a▁b", "<s> </s> <unk>", "<0x41>", "a" * 3000, " " * 700, "x " * 900, "\n\n  b"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(1, 300))) for _ in range(300)]
    return [*texts, "segmenting ordinary prose, repeated " * 9000, "again", "again"]


def test_ids_equal_the_library_and_decode_alike(spark, library):
    model = sentence_pieces.model_content(spark)
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")
    rows = docs.withColumn("ids", sentence_pieces.encode(F.col("text"), model)).withColumn("back", sentence_pieces.decode(F.col("ids"), model))
    for row in rows.collect():
        assert row.ids == library.encode(row.text or ""), row.text
        assert row.back == library.decode(row.ids)


def test_any_ids_decode_as_the_library_does(spark, library):
    rng = random.Random(2)
    arrays = [None, [], [29871], [29871, 29871], [0], [1, 15043], [1, 2], [35], [198, 200], [229, 153, 132, 15043]]
    arrays += [[rng.choice([rng.randrange(260), rng.randrange(32000)]) for _ in range(rng.randrange(1, 12))] for _ in range(400)]
    model = sentence_pieces.model_content(spark)
    rows = spark.createDataFrame([(a,) for a in arrays], "ids array<int>").withColumn("text", sentence_pieces.decode(F.col("ids"), model))
    for row in rows.collect():
        assert row.text == library.decode(row.ids or []), row.ids


def test_word_table_is_emptied_when_full(library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "HELD_WORDS", 5)
    pieces = sentence_pieces.Pieces(library.serialized_model_proto())
    for text in ["one two three", "four five six", "one six seven eight nine ten", "one two"]:
        assert pieces.encode([text, ""])[0].tolist() == library.encode(text)


def test_empty_table_and_unknown_id(spark):
    model = sentence_pieces.model_content(spark)
    assert spark.createDataFrame([], "text string").select(sentence_pieces.encode(F.col("text"), model)).collect() == []
    with pytest.raises(Exception, match="outside the model"):
        spark.createDataFrame([([70000],)], "ids array<int>").select(sentence_pieces.decode(F.col("ids"), model)).collect()


def test_encoded_documents(spark, library, scratch_dir):
    texts = {1: "Hello there, tokens", 2: None, 3: "", 4: "two  spaces"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in sentence_pieces.encoded_documents(spark, scratch_dir).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row[1:] == (len(ids), sha(",".join(map(str, ids))), sha(texts[row.doc_id] or ""))
