"""Grouping of spelling variants: words that differ by one letter.

The letters of every word are hashed to a few symbols. Two words one edit
apart then have reduced words that are equal or one edit apart themselves. So
the one-edit neighbourhood of each distinct reduced word is generated, which
is far smaller over a few symbols than over all letters, joined to the reduced
words that exist, and the words behind them are compared letter by letter.

A reduced word is a 64-bit polynomial hash of its symbols, so that each
neighbour's hash follows from it without writing the neighbour out. Words that
share a hash by chance are told apart by the final comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thetaforge.session import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
DOMINANCE = 10  # how many times as frequent the form of a word must be
SYMBOLS = 6
BLOCK_CODES = 1 << 17  # letters whose neighbours are generated at once

_BASE = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct words of all texts, ``word``, with their occurrences ``n``.

    A word is a maximal run of ``LETTERS`` with ``A-Z`` lower-cased. Those
    shorter than ``least_length`` or rarer than ``least_count`` are left out.
    Null and empty texts have no words; repeated rows count again."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(F.col(text), upper, upper.lower()), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _symbols(words: pa.Array, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all words end to end, from 1, and each word's length."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    scattered = (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    return scattered % np.uint64(symbols) + np.uint64(1), pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hashes(codes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each symbol its word and its term in that word's hash; the hashes;
    and each word's first place."""
    first = np.cumsum(length) - length
    word = np.repeat(np.arange(len(length)), length)
    terms = codes * _powers(int(length.max()), _BASE)[np.arange(len(codes)) - first[word]]
    return word, terms, np.add.reduceat(terms, first), first


def reduced(word: Column, symbols: int = SYMBOLS) -> Column:
    """Hash of a word's letters after each is hashed to one of ``symbols``."""

    @F.arrow_udf("long")
    def reduced_word(words: pa.Array) -> pa.Array:
        if not len(words):
            return pa.array([], pa.int64())
        return pa.array(_hashes(*_symbols(words, symbols))[2].view(np.int64))

    return reduced_word(word)


def neighbourhoods(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs of hashes of reduced words no more than one edit apart.

    ``words`` has ``word``, one for each distinct reduced word. Every pair is
    generated once: from its longer word by a deletion, or from the word with
    the lower of the two differing symbols by a replacement. Returns ``a``,
    the hash of a given word, and ``b``, that of a neighbour or of itself."""

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.utf8_length(batch.column(0)).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(ends):
                stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK_CODES)))
                yield from _neighbours(*_symbols(batch.column(0).slice(start, stop - start), symbols), symbols)
                start = stop

    return words.select("word").mapInArrow(generate, "a long, b long")


def _neighbours(codes: np.ndarray, length: np.ndarray, symbols: int) -> Iterator[pa.RecordBatch]:
    word, terms, whole, first = _hashes(codes, length)
    rows = lambda a, b: pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
    yield rows(whole, whole)
    # Deletion: what follows moves one place down. In a run of one symbol, any place gives the same word.
    upto = np.cumsum(terms)
    before = upto - terms - (upto[first] - terms[first])[word]
    after = whole[word] - before - terms
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (word[1:] != word[:-1])
    yield rows(whole[word[new]], (before + after * np.uint64(_INVERSE))[new])
    power = _powers(int(length.max()), _BASE)[np.arange(len(codes)) - first[word]]
    for step in range(1, symbols):
        some = codes + np.uint64(step) <= symbols
        yield rows(whole[word[some]], whole[word[some]] + np.uint64(step) * power[some])


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced
    code point, each once: ``word``, ``n``, ``other`` and ``other_n``.

    ``words`` has distinct non-empty words, ``word``, with a count ``n``."""
    words = cut_lineage(words.select("word", "n", reduced(F.col("word"), symbols).alias("hash")))
    known = words.groupBy("hash").agg(F.min("word").alias("word"))
    near = neighbourhoods(known, symbols).join(known.select(F.col("hash").alias("b")), "b")
    left = near.join(words.select(F.col("hash").alias("a"), "word", "n"), "a")
    right = words.select("hash", F.col("word").alias("other"), F.col("n").alias("other_n"))
    once = (F.col("a") != F.col("b")) | (F.col("word") < F.col("other"))
    one_edit = F.levenshtein("word", "other", 1) == 1
    return left.join(right, (F.col("b") == F.col("hash")) & once & one_edit).select("word", "n", "other", "other_n")


def group_variants(words: DataFrame, dominance: int = DOMINANCE, symbols: int = SYMBOLS) -> DataFrame:
    """The form that each word is a variant of.

    ``words`` has distinct words, ``word``, with their counts ``n``; other
    columns are left out. A word's form is the most frequent word one edit
    away (of equals, the first in code-point order), if it occurs
    ``dominance`` times as often or more. Returns one row per word: ``word``,
    ``form`` (null if none), ``root`` (the last of the chain of forms, or the
    word itself), ``n``, ``n_near`` (words one edit away) and ``form_n``. An
    empty table gives an empty result."""
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent, or chains of forms might not end")
    words = cut_lineage(words.select("word", "n"))
    pairs = near_words(words, symbols)
    ends = [F.struct(F.col(a).alias("word"), F.struct((-F.col(m)).alias("less"), F.col(b).alias("form")).alias("near")) for a, b, m in (("word", "other", "other_n"), ("other", "word", "n"))]
    best = (
        pairs.select(F.explode(F.array(*ends)).alias("end"))
        .groupBy("end.word")
        .agg(F.count("*").alias("n_near"), F.min("end.near").alias("near"))
    )
    wins = -F.col("near.less") >= dominance * F.col("n")
    found = cut_lineage(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(wins, F.col("near.form")).alias("form"),
            F.when(wins, -F.col("near.less")).alias("form_n"),
        )
    )
    return found.join(_roots(found.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Last word of each chain of forms. Counts grow along a chain, so it is
    short and has an end; each pass doubles the part of it that is known."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = cut_lineage(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots
