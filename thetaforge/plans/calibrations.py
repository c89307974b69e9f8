"""Reports and jobs on the version history of item calibrations and
ability estimates: current rows, history, drift, validation, publishing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thetaforge import schemas
from thetaforge.operators.versions import (
    ABILITY_KEY,
    ITEM_KEY,
    current_abilities,
    current_and_previous,
    current_item_parameters,
    with_item_time,
)
from thetaforge.plans import inputs
from thetaforge.plans.common_sql import CURRENT_ABILITIES, CURRENT_ITEMS, ITEM_TIME
from thetaforge.session import cut_lineage, fresh_output
from thetaforge.sources.tables import (
    append_abilities,
    append_item_parameters,
    read_item_parameters,
    read_table,
    write_table,
)


def latest_item_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current calibration of every item, with its count of versions."""
    cur = current_item_parameters(inputs.items(spark, data_dir), with_versions=True)
    return cur.select(
        "test_id", "ques_id", "difficulty", "discrimination", "guessing", "uuid",
        "reg_dttm", "versions",
    )


LATEST_ITEM_PARAMETERS_SQL = "WITH " + CURRENT_ITEMS + r"""
SELECT c.test_id, c.ques_id, c.difficulty, c.discrimination, c.guessing, c.uuid, c.reg_dttm,
       v.versions
FROM cur_items AS c
JOIN (SELECT test_id, ques_id, count(DISTINCT uuid) AS versions
      FROM irt_3pl WHERE test_id IS NOT NULL GROUP BY test_id, ques_id) AS v
  ON c.test_id = v.test_id AND c.ques_id = v.ques_id
"""


def latest_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ability estimate of every student in every test."""
    cur = current_abilities(inputs.abilities(spark, data_dir), with_versions=True)
    return cur.select(
        "stu_id", "test_id", "ability", "uuid", "reg_dttm", F.col("versions").alias("estimates")
    )


LATEST_ABILITIES_SQL = "WITH " + CURRENT_ABILITIES + r"""
SELECT c.stu_id, c.test_id, c.ability, c.uuid, c.reg_dttm, v.estimates
FROM cur_abilities AS c
JOIN (SELECT stu_id, test_id, count(DISTINCT uuid) AS estimates
      FROM irt_ability WHERE test_id IS NOT NULL GROUP BY stu_id, test_id) AS v
  ON c.stu_id = v.stu_id AND c.test_id = v.test_id
"""


def newest_calibration_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored calibration with its item's newest parsed write time in
    place of its own; no row is removed and NULL test_id is a group."""
    items = with_item_time(inputs.items(spark, data_dir))
    newest = F.max("reg_dttm").over(Window.partitionBy(*ITEM_KEY))
    return items.select(
        "test_id", "ques_id", "difficulty", "discrimination", "guessing",
        newest.alias("reg_dttm"),
    )


NEWEST_CALIBRATION_TIME_SQL = r"""
SELECT test_id, ques_id, difficulty, discrimination, guessing,
       max(""" + ITEM_TIME + r""") OVER (PARTITION BY test_id, ques_id) AS reg_dttm
FROM irt_3pl
"""


def item_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: distinct versions, first and last parsed write time, undated
    versions, and whether the newest time is shared by two versions."""
    items = with_item_time(inputs.items(spark, data_dir).filter(F.col("test_id").isNotNull()))
    # Copies share a uuid and a time: one row per distinct version.
    versions = items.groupBy(*ITEM_KEY, "uuid").agg(F.max("reg_dttm").alias("reg_dttm"))
    newest = F.max("reg_dttm").over(Window.partitionBy(*ITEM_KEY))
    return (
        versions.withColumn("_newest", newest)
        .groupBy(*ITEM_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("reg_dttm").alias("first_calibrated"),
            F.max("reg_dttm").alias("last_calibrated"),
            F.count_if(F.col("reg_dttm").isNull()).alias("undated_versions"),
            (F.count_if(F.col("reg_dttm") == F.col("_newest")) >= 2).alias("tied_newest"),
        )
    )


ITEM_VERSION_HISTORY_SQL = r"""
WITH v AS (
  SELECT test_id, ques_id, uuid, max(""" + ITEM_TIME + r""") AS ts
  FROM irt_3pl WHERE test_id IS NOT NULL GROUP BY test_id, ques_id, uuid
), m AS (SELECT *, max(ts) OVER (PARTITION BY test_id, ques_id) AS newest FROM v)
SELECT test_id, ques_id, count(*) AS versions, min(ts) AS first_calibrated,
       max(ts) AS last_calibrated, count(*) FILTER (WHERE ts IS NULL) AS undated_versions,
       count(*) FILTER (WHERE ts = newest) >= 2 AS tied_newest
FROM m GROUP BY test_id, ques_id
"""


def item_calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For items with two or more versions: current minus previous parameters."""
    items = with_item_time(inputs.items(spark, data_dir).filter(F.col("test_id").isNotNull()))
    pairs = current_and_previous(
        items, ITEM_KEY, ["difficulty", "discrimination", "guessing", "reg_dttm"]
    )
    return pairs.select(
        "test_id", "ques_id",
        *[
            (F.col(f"current_{c}") - F.col(f"previous_{c}")).alias(f"delta_{c}")
            for c in ("difficulty", "discrimination", "guessing")
        ],
        "current_reg_dttm", "previous_reg_dttm",
    )


DISTINCT_ITEM_VERSIONS = r"""
items_v AS (
  SELECT test_id, ques_id, uuid, any_value(difficulty) AS difficulty,
         any_value(discrimination) AS discrimination, any_value(guessing) AS guessing,
         any_value(""" + ITEM_TIME + r""") AS reg_dttm
  FROM irt_3pl WHERE test_id IS NOT NULL GROUP BY test_id, ques_id, uuid
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY test_id, ques_id
                               ORDER BY reg_dttm DESC NULLS LAST, uuid DESC) AS vr
  FROM items_v
)"""

ITEM_CALIBRATION_DRIFT_SQL = "WITH " + DISTINCT_ITEM_VERSIONS + r"""
SELECT c.test_id, c.ques_id,
       c.difficulty - p.difficulty AS delta_difficulty,
       c.discrimination - p.discrimination AS delta_discrimination,
       c.guessing - p.guessing AS delta_guessing,
       c.reg_dttm AS current_reg_dttm, p.reg_dttm AS previous_reg_dttm
FROM ranked AS c JOIN ranked AS p
  ON c.test_id = p.test_id AND c.ques_id = p.ques_id AND c.vr = 1 AND p.vr = 2
"""


def ability_estimate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For students estimated twice or more in a test: current, previous, change."""
    abilities = inputs.abilities(spark, data_dir).filter(F.col("test_id").isNotNull())
    pairs = current_and_previous(abilities, ABILITY_KEY, ["ability"])
    return pairs.select(
        "stu_id", "test_id", "current_ability", "previous_ability",
        (F.col("current_ability") - F.col("previous_ability")).alias("change"),
    )


ABILITY_ESTIMATE_CHANGES_SQL = r"""
WITH v AS (
  SELECT stu_id, test_id, uuid, any_value(ability) AS ability, any_value(reg_dttm) AS reg_dttm
  FROM irt_ability WHERE test_id IS NOT NULL GROUP BY stu_id, test_id, uuid
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stu_id, test_id
                               ORDER BY reg_dttm DESC NULLS LAST, uuid DESC) AS vr
  FROM v
)
SELECT c.stu_id, c.test_id, c.ability AS current_ability, p.ability AS previous_ability,
       c.ability - p.ability AS change
FROM ranked AS c JOIN ranked AS p
  ON c.stu_id = p.stu_id AND c.test_id = p.test_id AND c.vr = 1 AND p.vr = 2
"""


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def item_rejection_reason() -> Column:
    """First failing check of an item calibration, NULL when usable.

    Spark orders NaN above every number, so NaN is tested before any
    comparison."""
    b, a, c = F.col("difficulty"), F.col("discrimination"), F.col("guessing")
    return (
        F.when(~_finite(b), F.lit("difficulty"))
        .when(~_finite(a) | (a <= 0), F.lit("discrimination"))
        .when(c.isNull() | F.isnan(c) | (c < 0) | (c >= 1), F.lit("guessing"))
    )


def validated_items(items: DataFrame) -> DataFrame:
    """Current calibrations with ``valid`` and the first failing ``reason``."""
    cur = current_item_parameters(items)
    return cur.select(
        "test_id", "ques_id", "difficulty", "discrimination", "guessing",
    ).withColumn("reason", item_rejection_reason()).select(
        "test_id", "ques_id", "difficulty", "discrimination", "guessing",
        F.col("reason").isNull().alias("valid"), "reason",
    )


def usable_items(items: DataFrame) -> DataFrame:
    """Current calibrations the model can use."""
    return validated_items(items).filter(F.col("valid")).drop("valid", "reason")


def item_parameter_validation(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Check every current calibration; write failing ones to ``quarantine``,
    by default a fresh folder under the output root. Returns every checked item."""
    checked = cut_lineage(validated_items(inputs.items(spark, data_dir)))
    quarantine = quarantine or fresh_output(spark, "quarantined_items")
    write_table(checked.filter(~F.col("valid")), quarantine, mode="overwrite")
    return checked


CHECKED_ITEMS_CTE = "WITH " + CURRENT_ITEMS + r""",
checked AS (
  SELECT test_id, ques_id, difficulty, discrimination, guessing,
    CASE WHEN difficulty IS NULL OR isnan(difficulty) OR isinf(difficulty) THEN 'difficulty'
         WHEN discrimination IS NULL OR isnan(discrimination) OR isinf(discrimination)
              OR discrimination <= 0 THEN 'discrimination'
         WHEN guessing IS NULL OR isnan(guessing) OR guessing < 0 OR guessing >= 1
              THEN 'guessing' END AS reason
  FROM cur_items
)"""

ITEM_PARAMETER_VALIDATION_SQL = CHECKED_ITEMS_CTE + r"""
SELECT test_id, ques_id, difficulty, discrimination, guessing, reason IS NULL AS valid, reason
FROM checked
"""


def validated_abilities(abilities: DataFrame) -> DataFrame:
    cur = current_abilities(abilities)
    theta = F.col("ability")
    reason = (
        F.when(theta.isNull(), F.lit("null"))
        .when(F.isnan(theta), F.lit("nan"))
        .when(F.abs(theta) == F.lit(float("inf")), F.lit("infinite"))
    )
    return cur.select("stu_id", "test_id", "ability", reason.alias("reason")).select(
        "stu_id", "test_id", "ability", F.col("reason").isNull().alias("valid"), "reason"
    )


def ability_validation(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Flag current abilities that are NULL, NaN or infinite; write failing
    ones to ``quarantine``, by default a fresh folder under the output root."""
    checked = cut_lineage(validated_abilities(inputs.abilities(spark, data_dir)))
    quarantine = quarantine or fresh_output(spark, "quarantined_abilities")
    write_table(checked.filter(~F.col("valid")), quarantine, mode="overwrite")
    return checked


ABILITY_VALIDATION_SQL = "WITH " + CURRENT_ABILITIES + r"""
SELECT stu_id, test_id, ability, reason IS NULL AS valid, reason FROM (
  SELECT stu_id, test_id, ability,
         CASE WHEN ability IS NULL THEN 'null' WHEN isnan(ability) THEN 'nan'
              WHEN isinf(ability) THEN 'infinite' END AS reason
  FROM cur_abilities)
"""


def publish_item_parameters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append every stored calibration's parameters as a new version with a
    fresh uuid and one write time; return the rows this write added."""
    target = target or fresh_output(spark, "item_parameters")
    return published_items(spark, target, append_item_parameters(inputs.items(spark, data_dir), target))


def published_items(spark: SparkSession, table: str, written_at: datetime) -> DataFrame:
    """The calibrations that one write added, their write time parsed."""
    rows = with_item_time(read_item_parameters(spark, table)).filter(F.col("reg_dttm") == F.lit(written_at))
    return rows.select(*[f.name for f in schemas.ITEM_PARAMETERS_WRITTEN.fields])


def publish_abilities(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append every stored ability as a new estimate; return the rows added."""
    target = target or fresh_output(spark, "abilities")
    written_at = append_abilities(inputs.abilities(spark, data_dir), target)
    return read_table(spark, target, schemas.ABILITIES).filter(
        F.col("reg_dttm") == F.lit(written_at)
    )
