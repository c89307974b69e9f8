"""Output layout for partitioned writes.

Writing a table partitioned by test from tasks that each hold a random mix of
tests makes one file per task and test. Dealing rows out by test alone would
instead put a nationwide exam into one writer task. A rebalance deals them out
by test and lets adaptive execution, which knows the measured sizes, join small
tests in one task and split a large one over several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def gathered_by(df: DataFrame, key: str) -> DataFrame:
    """The same rows, those of a key value in as few tasks as their size needs."""
    return df.hint("rebalance", key)
