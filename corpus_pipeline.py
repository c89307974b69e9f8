"""From raw documents to token ids for training.

Each stage takes the documents that the one before it kept and returns what it
keeps, with the columns of documents; the last returns token ids. Stages are
written as Parquet and read again, so a run can be followed, and a stage
repeated, one step at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge.llm import byte_pairs, languages, mixing, near_duplicates, secrets
from thetaforge.session import fresh_output

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let a batch of texts sent to Python end at 8 MB, unless the session has
    a bound of its own. Spark counts records otherwise, and 10,000 long texts
    can take more memory than an executor has."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "8m")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, and set ``lang`` to the language
    that text, stated language and source together say."""
    bound_batches(spark)
    model = languages.learn_trigrams(docs)
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    found = languages.identify_languages(
        rows,
        model,
        F.col("document.text"),
        claims=[F.col("document.lang")],
        places=[F.col("document.source")],
    )
    return found.where("accepted").select(F.col("document").withField("lang", F.col("language")).alias("document")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 0.8 of five-word shingles."""
    bound_batches(spark)
    return near_duplicates.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts. Every document stays."""
    clean = secrets.without_secrets(docs, fresh_output(spark, "secrets-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw nine tenths of the tokens, so that sources, languages and topics are more even."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct(*docs.columns).alias("document"))
    return mixing.mix_documents(rows, budget=mixing.BUDGET).where("drawn").select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    bound_batches(spark)
    ranks = byte_pairs.rank_content(spark)
    text = F.coalesce("text", F.lit(""))
    return (
        docs.select("doc_id", "source", "lang", text.alias("text"), byte_pairs.encode(F.col("text"), ranks).alias("token_ids"))
        .withColumn("decodes", byte_pairs.decode(F.col("token_ids"), ranks) == F.col("text").cast("binary"))
        .select("doc_id", "source", "lang", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "decodes")
    )


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        target = fresh_output(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
