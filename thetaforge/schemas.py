"""Explicit schemas of the stored and typed tables.

Readers apply these instead of inferring types, so a job fails fast on a
table whose layout drifted, and a streaming source knows its columns before
the first file arrives.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw answer records as stored: every field is text except the two times.
RESPONSES = _schema(
    ("stu_id", StringType()),
    ("test_id", StringType()),
    ("ques_id", StringType()),
    ("ques_no", StringType()),
    ("crt_yn", StringType()),
    ("attempt", StringType()),
    ("answer_dttm", TimestampType()),
    ("uuid", StringType()),
    ("reg_dttm", TimestampType()),
)

# Answer records after typing.
TYPED_RESPONSES = _schema(
    ("uuid", StringType()),
    ("stu_id", StringType()),
    ("test_id", IntegerType()),
    ("ques_id", StringType()),
    ("ques_no", IntegerType()),
    ("crt_yn", IntegerType()),
    ("attempt", IntegerType()),
    ("answer_dttm", TimestampType()),
    ("reg_dttm", TimestampType()),
)

# Item calibrations as stored; the write time is text.
ITEM_PARAMETERS = _schema(
    ("test_id", IntegerType()),
    ("ques_id", StringType()),
    ("difficulty", DoubleType()),
    ("discrimination", DoubleType()),
    ("guessing", DoubleType()),
    ("uuid", StringType()),
    ("reg_dttm", StringType()),
)

# Item calibrations as the item sink writes them.
ITEM_PARAMETERS_WRITTEN = _schema(
    ("test_id", IntegerType()),
    ("ques_id", StringType()),
    ("difficulty", DoubleType()),
    ("discrimination", DoubleType()),
    ("guessing", DoubleType()),
    ("uuid", StringType()),
    ("reg_dttm", TimestampType()),
)

# Ability estimates, one row per estimate of a student in a test.
ABILITIES = _schema(
    ("stu_id", StringType()),
    ("test_id", IntegerType()),
    ("ability", DoubleType()),
    ("uuid", StringType()),
    ("reg_dttm", TimestampType()),
)

# Scored output: probability of a correct answer, with audit stamps.
PROBABILITIES = _schema(
    ("stu_id", StringType()),
    ("test_id", IntegerType()),
    ("ques_id", StringType()),
    ("probability", DoubleType()),
    ("uuid", StringType()),
    ("reg_dttm", TimestampType()),
)

# Enrolment register, one row per student.
STUDENTS = _schema(
    ("stu_id", StringType()),
    ("school_id", StringType()),
    ("area", StringType()),
)
