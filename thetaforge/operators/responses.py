"""Cleaning and selection of answer records.

Answer records are delivered at least once: about one in a hundred arrives
twice as an exact copy (same uuid), and a later correction arrives as a new
record with a later ``reg_dttm`` and the opposite flag. These operators turn
the raw stream into the record sets the reports use:

- :func:`dedupe_by_uuid`     every distinct record once
- :func:`final_answers`      one answer per student, test, item and attempt,
                             the latest record winning (corrections applied)
- :func:`first_attempt_answers`  the final answers of attempt 1 ("scored answers")

Every selection is a window or aggregation keyed by a record or answer key,
so no task ever holds more than one student's answers to one item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thetaforge.operators.versions import current_rows, newest_first
from thetaforge.sources.tables import typed_response_columns

ANSWER_KEY = ("stu_id", "test_id", "ques_id", "attempt")
STORED_COLUMNS = (
    "stu_id", "test_id", "ques_id", "ques_no", "crt_yn", "attempt",
    "answer_dttm", "uuid", "reg_dttm",
)


def typed_responses(raw: DataFrame) -> DataFrame:
    """Type the text fields of raw records; every row is kept."""
    return typed_response_columns(raw)


def dedupe_by_uuid(df: DataFrame, count_copies: bool = False) -> DataFrame:
    """One row per distinct uuid. Copies are identical in every column, so
    grouping by all columns keeps each record once; the hash aggregation on
    the whole row (its hash spreads evenly) combines copies map-side before
    the shuffle. With ``count_copies`` an ``n_copies`` column counts the
    stored rows of each uuid.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return counted if count_copies else counted.drop("n_copies")


def answerable(typed: DataFrame) -> DataFrame:
    """Records that can be a final answer: typed test_id, attempt and crt_yn set."""
    return typed.filter(
        F.col("test_id").isNotNull() & F.col("attempt").isNotNull() & F.col("crt_yn").isNotNull()
    )


def final_answers(typed: DataFrame) -> DataFrame:
    """Per (stu_id, test_id, ques_id, attempt) the latest record, ties to the
    greater uuid. A correction therefore replaces the flag it corrects."""
    return current_rows(answerable(typed), ANSWER_KEY, newest_first())


def first_attempt_answers(typed: DataFrame) -> DataFrame:
    """Scored answers: final answers of attempt 1."""
    return final_answers(answerable(typed).filter(F.col("attempt") == 1))


def latest_attempt_answers(typed: DataFrame) -> DataFrame:
    """Per student and item, the final answer of the highest attempt, with the
    number of attempts that have a final answer.

    One window partitioned by (stu_id, test_id, ques_id) does both jobs:
    ordered by attempt, then newest record, its first row is the final answer
    of the highest attempt, and a dense rank over attempts counts them.
    """
    return _latest_attempt(answerable(typed), ["stu_id", "test_id", "ques_id"])


def _latest_attempt(rows: DataFrame, key: list[str]) -> DataFrame:
    order = [F.col("attempt").desc(), *newest_first()]
    w = Window.partitionBy(*key).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A new attempt starts where the attempt differs from the previous row.
    prior = F.lag("attempt").over(w)
    return (
        rows.withColumn("_rn", F.row_number().over(w))
        .withColumn("_new_attempt", F.when(prior.isNull() | (prior != F.col("attempt")), 1).otherwise(0))
        .withColumn("attempts", F.sum("_new_attempt").over(whole).cast("long"))
        .filter(F.col("_rn") == 1)
        .drop("_rn", "_new_attempt")
    )


def record_groups(typed: DataFrame) -> DataFrame:
    """Per answer key, the distinct records (uuids) and how they disagree.

    Returns n_records, n_correct, n_wrong over distinct uuids with a typed
    flag, and final_crt_yn, the flag of the newest record. Copies share
    (reg_dttm, uuid), so they are adjacent in the newest-first order and a
    record is new where its uuid differs from the previous row's.
    """
    rows = answerable(typed)
    w = Window.partitionBy(*ANSWER_KEY).orderBy(*newest_first())
    prior = F.lag("uuid").over(w)
    marked = (
        rows.withColumn("_rn", F.row_number().over(w))
        .withColumn("_new", F.when(prior.isNull() | (prior != F.col("uuid")), 1).otherwise(0))
    )
    return marked.groupBy(*ANSWER_KEY).agg(
        F.sum("_new").cast("long").alias("n_records"),
        F.sum(F.when(F.col("crt_yn") == 1, F.col("_new")).otherwise(0)).cast("long").alias("n_correct"),
        F.sum(F.when(F.col("crt_yn") == 0, F.col("_new")).otherwise(0)).cast("long").alias("n_wrong"),
        F.max(F.when(F.col("_rn") == 1, F.col("crt_yn"))).alias("final_crt_yn"),
    )


def conflicting_answers(typed: DataFrame) -> DataFrame:
    """Answer keys whose distinct records hold both a correct and a wrong flag."""
    return record_groups(typed).filter((F.col("n_correct") > 0) & (F.col("n_wrong") > 0))


# First failing check of a typed record, in this order; NULL when valid.
def rejection_reason() -> F.Column:
    return (
        F.when(F.col("test_id").isNull(), F.lit("test_id"))
        .when(F.col("ques_no").isNull() | (F.col("ques_no") < 1), F.lit("ques_no"))
        .when(F.col("attempt").isNull() | (F.col("attempt") < 1), F.lit("attempt"))
        .when(F.col("crt_yn").isNull(), F.lit("crt_yn"))
        .when(F.col("answer_dttm").isNull(), F.lit("answer_dttm"))
    )


def validate_records(raw: DataFrame) -> DataFrame:
    """One row per distinct uuid with ``valid`` and the first failing ``reason``.

    The stored text of the typed fields is kept as raw_* columns next to the
    typed values, so a quarantined row can be inspected and repaired.
    """
    distinct = dedupe_by_uuid(raw)
    typed = distinct.select(
        "*",
        *[F.col(c).alias(f"raw_{c}") for c in ("test_id", "ques_no", "crt_yn", "attempt")],
    )
    typed = typed_response_columns(typed)
    return typed.withColumn("reason", rejection_reason()).withColumn(
        "valid", F.col("reason").isNull()
    )
