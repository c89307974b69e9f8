"""Token ids against the tiktoken library, and decoding as a round trip."""

import base64
import gc
import os
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from thetaforge.llm import byte_pairs


def plain_encoding(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding(name, pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(1)
    alphabet = "aeist  \n\t'.,-_09éßЖ漢字🙂́ \x00"
    texts = [None, "", " ", "  \n ", "it's we'll I'D", "<|endoftext|>", "a" * 3000, "ab" * 2000, " " * 1500, "=-" * 900 + "x"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(1, 300))) for _ in range(200)]
    return [*texts, "tokenisation of ordinary prose, repeated " * 3000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_tiktoken_and_decode_to_the_text(spark, name):
    texts = odd_texts()
    ranks = byte_pairs.rank_content(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.withColumn("ids", byte_pairs.encode(F.col("text"), ranks)).withColumn("back", byte_pairs.decode(F.col("ids"), ranks))
    encoding = plain_encoding(name)
    for row in rows.collect():
        assert row.ids == encoding.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_empty_table_and_null_ids(spark):
    ranks = byte_pairs.rank_content(spark)
    docs = spark.createDataFrame([], "text string")
    assert docs.select(byte_pairs.encode(F.col("text"), ranks)).collect() == []
    ids = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [bytes(r[0]) for r in ids.select(byte_pairs.decode(F.col("ids"), ranks)).collect()] == [b"", b""]


def test_unknown_id_fails(spark):
    ids = spark.createDataFrame([([70000],)], "ids array<int>")
    with pytest.raises(Exception, match="outside the vocabulary"):
        ids.select(byte_pairs.decode(F.col("ids"), byte_pairs.rank_content(spark))).collect()


def test_pieces_are_joined_once_and_long_ones_do_not_pile_up(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE), "rb") as f:
        vocabulary = byte_pairs.Vocabulary(f.read())
    learnt, learn = [], vocabulary.learn
    monkeypatch.setattr(vocabulary, "learn", lambda pieces: learnt.append(len(pieces)) or learn(pieces))
    split, rng = regex.compile(byte_pairs.PATTERN), random.Random(2)
    words = sorted({"".join(rng.choices("abcdefgh", k=6)) for _ in range(120_000)})
    texts = [" " + " ".join(words[i::4]) for i in range(4)]
    first = [vocabulary.encode([t], split)[0].tolist() for t in texts]
    assert [vocabulary.encode([t], split)[0].tolist() for t in texts] == first
    assert sum(learnt) == len(words)
    monkeypatch.setattr(byte_pairs, "HELD_CHARS", 10_000)
    vocabulary.encode(["x" * 9_000], split)
    vocabulary.encode(["y" * 9_000], split)
    assert list(vocabulary.known) == ["y" * 9_000]


def test_workers_give_up_the_vocabulary_after_encoding(spark):
    texts = spark.range(0, 64, 1, 8).select(F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"))
    texts.select(byte_pairs.encode(F.col("text"), byte_pairs.rank_content(spark)).alias("ids")).collect()

    @F.arrow_udf("long")
    def held(ids: pa.Array) -> pa.Array:
        from thetaforge.llm import byte_pairs

        gc.collect()
        return pa.array([len(byte_pairs._vocabularies)] * len(ids), pa.int64())

    assert {r.held for r in spark.range(0, 64, 1, 8).select(held("id").alias("held")).collect()} == {0}
