"""Quality rules: text measures and a likelihood ratio against trusted text.

Two multinomials over hashed n-grams are counted, one from trusted documents
and one from the whole corpus. The score of a document is the mean, over its
n-grams, of the log ratio of the two, so long and short texts compare. N-grams
are of word endings (up to three last characters) and of pairs of neighbouring
endings. These carry letter case, punctuation, markup and inflection, and so
also judge words never seen before.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SMOOTHING = 1.0  # added to every bucket of both counts
LEAST_SCORE = -0.5  # mean log ratio below which a document fails
TRUSTED_SAMPLE = 50_000  # labelled documents that the target multinomial is counted from, at most

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null."""
    trimmed = F.btrim(text, F.lit(_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+", -1)).otherwise(F.array().cast("array<string>"))


def grams(tails: Column) -> Column:
    """Buckets of hashed word endings and of pairs of neighbours. The first
    word pairs with the start of the text."""
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    pairs = F.transform(tails, lambda h, i: bucket(F.xxhash64(h, F.when(i > 0, F.get(tails, i - 1)))))
    return F.concat(F.transform(tails, bucket), pairs)


def with_tails(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumn("words", words(text)).withColumn(
        "tails", F.transform("words", lambda w: F.xxhash64(F.right(w, F.lit(3))))
    )


def log_ratios(docs: DataFrame, trusted: DataFrame, id_column: str, text_column: str) -> Column:
    """Constant array with the log ratio of target to corpus for every bucket.

    ``trusted`` names target documents by ``id_column``. Up to
    ``TRUSTED_SAMPLE`` of them are counted, chosen by hash, so their list is
    small enough to broadcast. The corpus counts cover every document."""
    chosen = (
        trusted.select(F.col(id_column).alias("id"))
        .where("id is not null")
        .distinct()
        .orderBy(F.xxhash64("id"))
        .limit(TRUSTED_SAMPLE)
        .withColumn("trusted", F.lit(1))
    )
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id", "left")
    counts = (
        with_tails(rows, F.col("text"))
        .select("trusted", F.explode(grams(F.col("tails"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.count("trusted").alias("target"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    smooth = lambda c: F.coalesce(F.col(c), F.lit(0)) + SMOOTHING
    table = every.agg(
        F.array_sort(F.collect_list(F.struct("bucket", F.log(smooth("target") / smooth("corpus")).alias("ratio")))).alias("ratios"),
        F.log(F.sum(smooth("corpus")) / F.sum(smooth("target"))).alias("shift"),
    )
    listed = table.select(F.array_join(F.transform("ratios", lambda r: (r["ratio"] + F.col("shift")).cast("string")), ",")).first()[0]
    return F.split(F.lit(listed), ",").cast("array<double>")  # a constant that Spark folds once


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` lie in a window of three
    that occurs twice or more in the text."""
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    docs = docs.withColumn(
        "windows",
        F.when(F.size("words") > 2, F.transform(F.sequence(F.lit(0), F.size("words") - 3), window)).otherwise(F.array().cast("array<bigint>")),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("ordered", F.when(repeats, ordered))
    twin = lambda x, k: (F.get("ordered", k + 1)["h"] == x["h"]) | ((k > 0) & (F.get("ordered", k - 1)["h"] == x["h"]))
    places = F.sort_array(F.transform(F.filter("ordered", lambda x, k: F.coalesce(twin(x, k), F.lit(False))), lambda x: x["i"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "ordered")


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_score: float = LEAST_SCORE,
) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    Returns the id as ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``
    (markup characters), ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words``, ``base_failed`` (too few words, or too many repeated),
    ``score`` (mean log ratio; null without words) and ``kept``.

    Null and empty texts count as having no words, and fail. Repeated rows are
    judged alike. Without trusted documents both multinomials say the same of
    every n-gram but for the corpus's own weight, so give some. Other columns
    are not read.
    """
    ratios = log_ratios(docs, trusted, id_column, text_column)
    text = F.coalesce("text", F.lit(""))
    rows = with_tails(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), text)
    rows = with_repeated_words(rows).withColumn("lines", F.filter(F.split(text, "\n", -1), lambda l: l.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("grams", grams(F.col("tails"))).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        (F.aggregate("grams", F.lit(0.0), lambda acc, g: acc + F.get(ratios, g)) / F.nullif(F.size("grams"), F.lit(0))).alias("score"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce(F.col("score") >= least_score, F.lit(False)))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with those labelled good as trusted text."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), trusted)
