"""Version selection for append-only tables.

Item calibrations and ability estimates are never updated in place: each
recalibration or re-estimation appends a new row. The *current* row of a key
is the one with the latest write time, NULL times last, ties broken by the
greater uuid. Rows that share a uuid are exact copies, so versions are
counted as distinct uuids.

All selections are window functions partitioned by the entity key. A key
holds only its own versions, so no partition grows with the table, and a
bare ``row_number() == 1`` filter lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, which ships at most one row per key
from each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thetaforge.functions.parsing import parse_item_time

ITEM_KEY = ("test_id", "ques_id")
ABILITY_KEY = ("stu_id", "test_id")


def newest_first(time_col: str = "reg_dttm", id_col: str = "uuid") -> list[Column]:
    """Order: latest time first, NULL times last, then the greater id."""
    return [F.col(time_col).desc_nulls_last(), F.col(id_col).desc()]


def current_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None
) -> DataFrame:
    """Keep the first row of every key in ``order`` (newest version by default)."""
    w = Window.partitionBy(*keys).orderBy(*(order or newest_first()))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def ranked_versions(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None
) -> DataFrame:
    """Add ``version_rank`` (1 = current, copies share a rank), ``row_rank``
    and ``versions`` (distinct uuids of the key) to every row."""
    order = list(order or newest_first())
    w = Window.partitionBy(*keys).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        df.withColumn("version_rank", F.dense_rank().over(w))
        .withColumn("row_rank", F.row_number().over(w))
        .withColumn("versions", F.max("version_rank").over(whole).cast("long"))
    )


def with_item_time(items: DataFrame) -> DataFrame:
    """Replace the text write time of item calibrations by its parsed UTC time."""
    return items.withColumn("reg_dttm", parse_item_time("reg_dttm"))


def current_item_parameters(items: DataFrame, with_versions: bool = False) -> DataFrame:
    """The current calibration of every item with a non-NULL test_id.

    reg_dttm comes back parsed; text that does not parse ranks last.
    """
    typed = with_item_time(items.filter(F.col("test_id").isNotNull()))
    if not with_versions:
        return current_rows(typed, ITEM_KEY)
    return (
        ranked_versions(typed, ITEM_KEY)
        .filter(F.col("row_rank") == 1)
        .drop("version_rank", "row_rank")
    )


def current_abilities(abilities: DataFrame, with_versions: bool = False) -> DataFrame:
    """The current estimate of every student in every test (non-NULL test_id)."""
    kept = abilities.filter(F.col("test_id").isNotNull())
    if not with_versions:
        return current_rows(kept, ABILITY_KEY)
    return (
        ranked_versions(kept, ABILITY_KEY)
        .filter(F.col("row_rank") == 1)
        .drop("version_rank", "row_rank")
    )


def current_and_previous(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """For keys with at least two distinct versions, the current and previous
    values side by side as ``current_<v>`` and ``previous_<v>``.

    Both versions of a key sit in one window partition, so the pairing needs
    no self-join: ``lead`` over the distinct versions reads the previous one.
    Copies share their (time, uuid) and therefore their dense rank; only the
    first row of each rank is kept.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first())
    distinct_versions = (
        df.withColumn("version_rank", F.dense_rank().over(w))
        .withColumn("_prior_rank", F.lag("version_rank").over(w))
        .filter(
            F.col("_prior_rank").isNull() | (F.col("_prior_rank") != F.col("version_rank"))
        )
    )
    by_rank = Window.partitionBy(*keys).orderBy("version_rank")
    out = distinct_versions.withColumn("_next_rank", F.lead("version_rank").over(by_rank))
    for c in values:
        out = out.withColumn(f"previous_{c}", F.lead(c).over(by_rank))
    out = out.filter((F.col("version_rank") == 1) & F.col("_next_rank").isNotNull())
    return out.select(
        *keys,
        *[F.col(c).alias(f"current_{c}") for c in values],
        *[F.col(f"previous_{c}") for c in values],
    )


def rows_as_of(df: DataFrame, time_col: str, as_of: Column) -> DataFrame:
    """Rows written at or before ``as_of``; NULL times never count."""
    return df.filter(F.col(time_col).isNotNull() & (F.col(time_col) <= as_of))
