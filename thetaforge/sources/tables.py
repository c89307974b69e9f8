"""Table access through Spark's data source API.

A :class:`TableSpec` names a table by format and options, so the same job
reads Parquet folders in tests and, for example, a Cassandra keyspace in
production (``TableSpec("org.apache.spark.sql.cassandra", {"keyspace": ...,
"table": ...})``) with no code change. Readers select the columns they need
right after the load, so Catalyst prunes the scan to them, and they apply
an explicit schema where the format takes one.

Appenders stamp every row with a fresh ``uuid`` and one shared write time
inside the write call, append, and return the write time, by which the rows
of that write can be read back. Append mode never touches existing rows,
so a history of versions accumulates; the readers of current rows pick the
newest version.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thetaforge import schemas
from thetaforge.functions.audit import with_audit_columns, write_time
from thetaforge.functions.parsing import encode_correctness, whole_number

# Formats that read files and accept a user schema.
_FILE_FORMATS = {"parquet", "orc", "json", "csv", "avro"}


@dataclass(frozen=True)
class TableSpec:
    """Where a table lives: a data source format, a path and options."""

    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def parquet(cls, path: str) -> "TableSpec":
        return cls(path=path, format="parquet")


def _as_spec(table: TableSpec | str) -> TableSpec:
    return table if isinstance(table, TableSpec) else TableSpec.parquet(table)


def read_table(
    spark: SparkSession, table: TableSpec | str, schema: StructType | None = None
) -> DataFrame:
    """Load a table through its data source; the scan stays lazy."""
    spec = _as_spec(table)
    reader = spark.read.format(spec.format).options(**spec.options)
    if schema is not None and spec.format in _FILE_FORMATS:
        reader = reader.schema(schema)
    df = reader.load(spec.path) if spec.path is not None else reader.load()
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def typed_response_columns(df: DataFrame) -> DataFrame:
    """Type the text fields of answer records.

    test_id, ques_no and attempt are trimmed and read as whole numbers;
    crt_yn becomes 1 for exactly 'Y', 0 for exactly 'N', else NULL.
    stu_id and ques_id stay as stored. No row is removed.
    """
    return df.withColumns(
        {
            "test_id": whole_number("test_id"),
            "ques_no": whole_number("ques_no"),
            "crt_yn": encode_correctness("crt_yn"),
            "attempt": whole_number("attempt"),
        }
    )


def read_responses(spark: SparkSession, table: TableSpec | str, typed: bool = True) -> DataFrame:
    """Answer records with the stored schema, typed unless ``typed=False``."""
    raw = read_table(spark, table, schemas.RESPONSES)
    if not typed:
        return raw
    return typed_response_columns(raw).select(
        "stu_id", "test_id", "ques_id", "ques_no", "crt_yn", "attempt",
        "answer_dttm", "uuid", "reg_dttm",
    )


def read_item_parameters(spark: SparkSession, table: TableSpec | str) -> DataFrame:
    """Item calibrations, one row per stored calibration, reg_dttm as text."""
    return read_table(spark, table, schemas.ITEM_PARAMETERS)


def read_abilities(spark: SparkSession, table: TableSpec | str) -> DataFrame:
    """Ability estimates, one row per stored estimate."""
    return read_table(spark, table, schemas.ABILITIES)


def _writer(df: DataFrame, spec: TableSpec, mode: str, partition_by: list[str] | None = None):
    w = df.write.format(spec.format).options(**spec.options).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_table(
    df: DataFrame,
    table: TableSpec | str,
    mode: str = "append",
    partition_by: list[str] | None = None,
) -> None:
    """Write a DataFrame through its data source."""
    spec = _as_spec(table)
    w = _writer(df, spec, mode, partition_by)
    if spec.path is not None:
        w.save(spec.path)
    else:
        w.save()


def append_with_audit(df: DataFrame, table: TableSpec | str, payload: list[str]) -> datetime:
    """Append ``payload`` columns plus a fresh uuid per row and one write
    time shared by the write; return that write time."""
    written_at = write_time()
    write_table(with_audit_columns(df.select(*payload), written_at), table, mode="append")
    return written_at


def append_item_parameters(df: DataFrame, table: TableSpec | str) -> datetime:
    """Append item calibrations as new versions (old ids and times are replaced).

    The write time is stored as the table holds it: as UTC text with its
    fraction, so that readers of the table find the new versions newest."""
    written_at = write_time()
    payload = df.select(
        F.col("test_id").cast("int"), "ques_id", "difficulty", "discrimination", "guessing"
    )
    stored = written_at.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    write_table(with_audit_columns(payload, written_at).withColumn("reg_dttm", F.lit(stored)), table)
    return written_at


def append_abilities(df: DataFrame, table: TableSpec | str) -> datetime:
    """Append ability estimates as new estimates."""
    return append_with_audit(
        df.select("stu_id", F.col("test_id").cast("int"), "ability"),
        table,
        ["stu_id", "test_id", "ability"],
    )


def append_probabilities(df: DataFrame, table: TableSpec | str) -> datetime:
    """Append scored probabilities."""
    return append_with_audit(
        df.select("stu_id", F.col("test_id").cast("int"), "ques_id", "probability"),
        table,
        ["stu_id", "test_id", "ques_id", "probability"],
    )
