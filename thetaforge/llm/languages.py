"""Language of texts by Bayesian fusion of evidence.

Three kinds of evidence are multiplied. Byte trigrams of the text give a
likelihood under every language. Claims about the text, such as the language
that its markup declares or the suffix of its address, count by how often they
go with each language. The place a text comes from gives the prior: shares of
languages at its host, smoothed with those of the domain, and these with those
of all texts. Claims and priors are learnt from the very texts at hand by
grouped sums of what the trigrams alone say, each text's own part taken out of
its prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thetaforge.llm.joins import measured
from thetaforge.llm.words import NOT_ALPHANUMERIC, text_blocks, text_bytes
from thetaforge.session import cut_lineage

SLICES = 64  # of a language's texts, each sampled by itself first
SAMPLE_PER_LANGUAGE = 2_000  # labelled texts of each language to learn trigrams from, at most
BUCKETS = 1 << 16
TEXT_WEIGHT = 50.0  # trigrams that a long text counts for; neighbours repeat each other's evidence
HOST_WEIGHT = 5.0  # texts that the wider place counts for in a host's shares
LEAST_CONFIDENCE = 0.5
LEAST_FIT = -10.5  # mean log likelihood of a trigram, below which a text is in no known language

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[NOT_ALPHANUMERIC & (np.arange(256) != 0) & ~np.isin(np.arange(256), np.arange(65, 91))] = 32
_FOLD[48:58] = 32


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams of each text's letters, white space and
    signs as one space, and the number of each text's."""
    data, offsets = text_bytes(column)
    data = _FOLD[data]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = (data != 32) | np.append(True, data[:-1] != 32)
    data, text = data[keep].astype(np.uint32), text[keep]
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(len(column), dtype=np.int64)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    whole = text[2:] == text[:-2]
    buckets = ((codes * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
    return buckets[whole], np.bincount(text[2:][whole], minlength=len(column))


@dataclass
class TrigramModel:
    languages: list[str]
    logs: np.ndarray  # buckets x languages


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text"):
            buckets, n = _trigrams(block.column("text"))
            names, own = np.unique(np.array(block.column("language").to_pylist(), dtype=object).astype(str), return_inverse=True)
            keys, counts = np.unique(np.repeat(own, n) * BUCKETS + buckets, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names[keys // BUCKETS]), pa.array(keys % BUCKETS), pa.array(counts)], ["language", "bucket", "n"])


def learn_trigrams(docs: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id") -> TrigramModel:
    """Trigram frequencies of each language from labelled texts, chosen by a
    hash of their id; rows without text or language are left out."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    rows = rows.where("text is not null and language is not null and id is not null")
    chosen = rows.select("id", "language", F.xxhash64("id").alias("lot")).withColumn("slice", F.pmod("lot", F.lit(SLICES)))
    for part in (["language", "slice"], ["language"]):  # what a slice of a language leaves out, the language would too
        place = F.row_number().over(Window.partitionBy(*part).orderBy("lot"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= SAMPLE_PER_LANGUAGE)
    counts = (
        rows.join(measured(chosen.select("id").distinct()), "id")
        .select("text", "language")
        .mapInArrow(_count, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names, own = np.unique(np.array(counts["language"].to_pylist(), dtype=object).astype(str), return_inverse=True)
    table = np.full((BUCKETS, max(len(names), 1)), 0.05)
    table[counts["bucket"].to_numpy(), own] += counts["n"].to_numpy()
    return TrigramModel([str(n) for n in names] or ["und"], np.log(table / table.sum(axis=0)).astype(np.float32))


def _text_evidence(text: Column, model) -> Column:
    """Mean log likelihood of a text's trigrams under every language, and last
    their number."""

    @F.arrow_udf("array<double>")
    def means(texts: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            buckets, n = _trigrams(block.column("text"))
            sums = np.zeros((len(n), model.value.logs.shape[1]))
            some = np.flatnonzero(n)
            if len(some):
                starts = (np.cumsum(n) - n)[some]
                for k in range(sums.shape[1]):
                    sums[some, k] = np.add.reduceat(model.value.logs[buckets, k].astype(np.float64), starts)
            out.append(np.column_stack([sums / np.maximum(n, 1)[:, None], n]))
        values = np.concatenate(out) if out else np.zeros((0, 1))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))

    return means(text)


def _normal(logs: Column) -> Column:
    """Probabilities from log weights."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _sums(chances: str, languages: int) -> Column:
    return F.array(*[F.sum(F.get(chances, F.lit(k))) for k in range(languages)])


def _shares_of(others: Column, wider: Column) -> Column:
    """Shares of languages at a place, smoothed with those of the wider place."""
    count = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(others, wider, lambda n, p: (n + HOST_WEIGHT * p) / (count + HOST_WEIGHT))


def identify_languages(
    rows: DataFrame,
    model: TrigramModel,
    text: Column,
    claims: list[Column] | None = None,
    places: list[Column] | None = None,
) -> DataFrame:
    """All rows with ``language``, ``confidence`` (its posterior probability)
    and ``accepted``.

    ``claims`` are what is said of a text beside the text itself; ``places``
    where it comes from, the widest first. Nulls there say nothing.

    ``accepted`` is false if the text has no letters, is like no known
    language, or leaves its language in doubt. Null and empty texts are judged
    by claims and place alone, and not accepted. Ties go to the language first
    in order. Columns with the names of results are replaced.
    """
    size, shared = len(model.languages), rows.sparkSession.sparkContext.broadcast(model)
    claims, places = claims or [], places or []
    facts = {f"_claim{i}": c.cast("string") for i, c in enumerate(claims)} | {f"_place{i}": c.cast("string") for i, c in enumerate(places)}
    fit = F.slice("_text", 1, size)
    told = F.transform(fit, lambda x: x * F.least(F.lit(TEXT_WEIGHT), F.get("_text", F.lit(size))))
    kept = [c for c in rows.columns if c not in ("language", "confidence", "accepted")]
    # A row's own columns travel as one, so their names can't clash with those added here.
    rows = rows.select(F.struct(*rows.columns).alias("_row"), *(c.alias(name) for name, c in facts.items()), _text_evidence(text, shared).alias("_text"))
    rows = rows.withColumn("_told", told).withColumn("_own", _normal(F.col("_told")))

    sums = cut_lineage(rows.groupBy(*facts).agg(_sums("_own", size).alias("n")) if facts else rows.agg(_sums("_own", size).alias("n")))
    every = [x or 0.0 for x in (sums.agg(_sums("n", size)).first()[0] or [0.0] * size)]
    shares = F.array(*[F.lit((x + 1) / (sum(every) + size)) for x in every])
    logs = F.col("_told")
    for i in range(len(claims)):
        known = measured(sums.where(F.col(f"_claim{i}").isNotNull()).groupBy(f"_claim{i}").agg(_sums("n", size).alias(f"_says{i}")))
        rows = rows.join(known, f"_claim{i}", "left")
        weight = F.transform(F.coalesce(f"_says{i}", F.array(*[F.lit(0.0)] * size)), lambda n, k: F.log((n + 0.5) / (F.get(F.array(*map(F.lit, every)), k) + 1)))
        logs = F.zip_with(logs, F.when(F.col(f"_says{i}").isNotNull(), weight).otherwise(F.array(*[F.lit(0.0)] * size)), lambda a, b: a + b)
    prior = shares
    for i in range(len(places)):
        found = measured(sums.where(F.col(f"_place{i}").isNotNull()).groupBy(f"_place{i}").agg(_sums("n", size).alias(f"_here{i}")))
        rows = rows.join(found, f"_place{i}", "left")
        others = F.zip_with(F.coalesce(f"_here{i}", "_own"), "_own", lambda n, own: F.greatest(n - own, F.lit(0.0)))
        rows = rows.withColumn(f"_others{i}", others)
        rows = rows.withColumn(f"_prior{i}", _shares_of(F.col(f"_others{i}"), prior))
        prior = F.col(f"_prior{i}")
    rows = rows.withColumn("_logs", F.zip_with(logs, prior, lambda a, p: a + F.log(p))).withColumn("_chances", _normal(F.col("_logs")))
    best = F.array_position("_chances", F.array_max("_chances")).cast("int")
    rows = rows.withColumns({"language": F.get(F.array(*map(F.lit, model.languages)), best - 1), "confidence": F.array_max("_chances")})
    rows = rows.withColumn(
        "accepted", (F.get("_text", F.lit(size)) > 0) & (F.array_max(fit) >= LEAST_FIT) & (F.col("confidence") >= LEAST_CONFIDENCE)
    )
    return rows.select(*(F.col("_row")[c].alias(c) for c in kept), "language", "confidence", "accepted")


def page_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z]+;", " ")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page from its text, declared language, address
    suffix and host."""
    model = learn_trigrams(spark.read.parquet(f"{data_dir}/documents.parquet"))
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    host = F.when(host != "", host)
    declared = F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    found = identify_languages(
        pages.select("page_id", "url", "html"),
        model,
        page_text(F.col("html")),
        claims=[F.when(declared != "", declared), F.substring_index(host, ".", -1)],
        places=[F.substring_index(host, ".", -3), host],
    )
    return found.select("page_id", "language", "confidence", "accepted")
