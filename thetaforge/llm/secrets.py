"""Secrets in every version of every text, by an incremental blob ledger.

A text is addressed by the SHA-256 of its bytes, so a version that many paths
share, or that comes back later, is one blob. The ledger is a Parquet table of
the blobs scanned so far with the rules applied to each. A run scans only the
pairs of blob and rule version that the ledger lacks, appends them, and joins
the findings back to all paths.

A rule's version is the digest of its definition: change a rule, and only that
rule runs again over the known blobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thetaforge.llm.joins import measured
from thetaforge.session import fresh_output

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of a Java pattern, leftmost first and without overlap, whose
    group ``value`` has ``least`` characters or more."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}@{sha256(repr(self).encode()).hexdigest()[:12]}"


#: A greedy run of one character class, asked for with its least length,
#: matches the same places as the run of any length with short ones dropped.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("git_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
)


def _places(text: Column, matches: Column, rule: Rule) -> Column:
    """Spans of a text's matches in code points, end exclusive: what lies
    between matches, and the matches, measured from the left."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    span = F.struct(F.lit(rule.version).alias("rule"), F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(0).alias("size"))
    found = F.aggregate(
        F.arrays_zip(matches.alias("match"), F.slice(between, 1, F.size(matches)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array(span).alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + m["gap"] + F.length(m["match"])).alias("at"),
            F.concat(
                done["spans"],
                F.array(
                    F.struct(
                        F.lit(rule.version).alias("rule"),
                        (done["at"] + m["gap"]).alias("start"),
                        (done["at"] + m["gap"] + F.length(m["match"])).alias("end"),
                        F.length(F.regexp_extract(m["match"], rule.pattern, rule.value)).alias("size"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda done: F.slice(done["spans"], 2, F.size(done["spans"])),
    )
    long_enough = F.filter(found, lambda s: s["size"] >= rule.least)
    return F.transform(long_enough, lambda s: F.struct(s["rule"].alias("rule"), s["start"].alias("start"), s["end"].alias("end")))


def scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``findings`` of ``text`` by the rules that the array ``done`` lacks."""
    nothing = F.lit(None).cast("array<string>")
    for rule in rules:
        texts = texts.withColumn(
            f"matches_{rule.kind}",
            F.when(~F.array_contains("done", rule.version), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))).otherwise(nothing),
        )
    none = F.array().cast("array<struct<rule:string,start:int,end:int>>")
    found = [
        F.when(F.size(m := F.col(f"matches_{rule.kind}")) > 0, _places(F.col("text"), m, rule)).otherwise(none) for rule in rules
    ]
    return texts.withColumn("findings", F.concat(*found))


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def update_ledger(versions: DataFrame, ledger: str, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the texts of ``versions`` and append what is new to the ledger
    folder. A run that fails appends nothing; the next one scans it again."""
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)  # so that a new ledger can be read
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    wanted = F.array(*[F.lit(r.version) for r in rules])
    texts = versions.groupBy(_blob(F.col(text_column)).alias("blob")).agg(F.any_value(F.coalesce(text_column, F.lit(""))).alias("text"))
    unseen = (
        texts.join(known, "blob", "left")
        .withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
        .withColumn("rules", F.array_except(wanted, F.col("done")))
        .where(F.size("rules") > 0)
    )
    scan(unseen, rules).select("blob", "rules", "findings").write.mode("append").parquet(ledger)


def ledger_findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Blobs with findings by the current rules: ``blob`` and ``spans``, an
    array of start, order of the rule, end and kind, sorted in that order."""
    current = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.version), F.struct(F.lit(i).alias("place"), F.lit(r.kind).alias("kind")))])
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.size("findings") > 0)
    spans = F.transform(
        F.filter("findings", lambda f: F.map_contains_key(current, f["rule"])),
        lambda f: F.struct(
            f["start"].alias("start"),
            current[f["rule"]]["place"].alias("place"),
            f["end"].alias("end"),
            current[f["rule"]]["kind"].alias("kind"),
        ),
    )
    return (
        rows.select("blob", spans.alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("blob")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    )


def find_secrets(
    versions: DataFrame,
    ledger: str,
    text_column: str = "text",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Every row of ``versions`` without its text, with ``spans``: the secrets
    in its text as (start, place of the rule, end, kind), in that order.

    ``start`` and ``end`` count code points, end exclusive. Null and empty
    texts have no spans. Equal texts are scanned once and all get the spans;
    repeated rows stay. Columns named ``blob`` or ``spans`` are replaced.
    """
    update_ledger(versions, ledger, text_column, rules)
    paths = versions.withColumn("blob", _blob(F.col(text_column))).drop(text_column, "spans")
    found = ledger_findings(versions.sparkSession, ledger, rules)
    none = F.array().cast(found.schema["spans"].dataType)
    return paths.join(found, "blob", "left").withColumn("spans", F.coalesce("spans", none)).drop("blob")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans are
    replaced together. ``spans`` are sorted by start, as ``find_secrets``
    returns them."""
    done = F.aggregate(
        spans,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)))
            .otherwise(acc["out"])
            .alias("out"),
            F.greatest(acc["at"], s["end"]).alias("at"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)


def without_secrets(versions: DataFrame, ledger: str, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``versions`` with every secret in their text redacted. A
    text without secrets stays as it is, null or empty included."""
    update_ledger(versions, ledger, text_column, rules)
    found = measured(ledger_findings(versions.sparkSession, ledger, rules))
    rows = versions.select(F.struct(*versions.columns).alias("version")).withColumn("blob", _blob(F.col(f"version.{text_column}")))
    text = F.when(F.col("spans").isNull(), F.col(f"version.{text_column}")).otherwise(redact(F.col(f"version.{text_column}"), F.col("spans")))
    return rows.join(found, "blob", "left").select(F.col("version").withField(text_column, text).alias("version")).select("version.*")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans in order."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fresh_output(spark, "secrets-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
