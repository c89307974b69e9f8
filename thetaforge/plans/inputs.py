"""Loading the input tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thetaforge import schemas
from thetaforge.sources.tables import read_abilities, read_item_parameters, read_responses, read_table

RESPONSES = "responses"
ITEMS = "irt_3pl"
ABILITIES = "irt_ability"
STUDENTS = "students"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, table_path(data_dir, RESPONSES), typed=False)


def typed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, table_path(data_dir, RESPONSES), typed=True)


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_item_parameters(spark, table_path(data_dir, ITEMS))


def abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_abilities(spark, table_path(data_dir, ABILITIES))


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, STUDENTS), schemas.STUDENTS)
