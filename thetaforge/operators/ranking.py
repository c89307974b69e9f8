"""Exact ranks within groups without one task per group.

A window ``rank() OVER (PARTITION BY test ORDER BY value)`` sorts a whole
group in one task, and the mock exam holds a tenth of all students. Ranks
here are built from prefix sums in two levels instead:

1. rows collapse to distinct (group, value) with their counts, combined
   map-side, so repeated values (extreme abilities, equal probabilities)
   cost one row each;
2. values fall into fixed-width buckets; per-bucket totals (bounded by the
   value range over the bucket width, not by the data) give each bucket the
   count of everything below it;
3. a window over (group, bucket) adds the counts below a value inside its
   bucket.

Only step 3 sorts data, one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_LIMIT = 1e12


def value_bucket(value: Column, width: float) -> Column:
    """Monotone bucket number of a value; infinities go to the end buckets."""
    lo, hi = -_BUCKET_LIMIT / width, _BUCKET_LIMIT / width
    clipped = F.least(F.greatest(value, F.lit(-_BUCKET_LIMIT)), F.lit(_BUCKET_LIMIT))
    return (
        F.when(value == F.lit(float("inf")), F.lit(int(hi) + 1))
        .when(value == F.lit(float("-inf")), F.lit(int(lo) - 1))
        .otherwise(F.floor(clipped / F.lit(width)))
        .cast("long")
    )


def counts_below(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    weights: dict[str, Column] | None = None,
    width: float = 0.001,
) -> DataFrame:
    """Distinct (group, value) rows with, for every weight w, ``w`` (its total
    at this value), ``w_below`` (total at smaller values of the group) and
    ``w_group`` (total of the group). The default weight ``n`` counts rows.

    Values must not be NULL or NaN.
    """
    weights = weights or {"n": F.lit(1)}
    names = list(weights)
    distinct = df.groupBy(*group, value).agg(
        *[F.sum(expr).cast("long").alias(name) for name, expr in weights.items()]
    ).withColumn("_bucket", value_bucket(F.col(value), width))
    per_bucket = distinct.groupBy(*group, "_bucket").agg(
        *[F.sum(n).alias(f"_{n}_bucket") for n in names]
    )
    by_bucket = Window.partitionBy(*group).orderBy("_bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_bucket.select(
        *group, "_bucket",
        *[F.coalesce(F.sum(f"_{n}_bucket").over(earlier), F.lit(0)).alias(f"_{n}_offset")
          for n in names],
        *[F.sum(f"_{n}_bucket").over(whole).cast("long").alias(f"{n}_group") for n in names],
    )
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = distinct.join(offsets, [*group, "_bucket"])
    return joined.select(
        *group, value, *names,
        *[
            (F.col(f"_{n}_offset") + F.coalesce(F.sum(n).over(in_bucket), F.lit(0)))
            .cast("long").alias(f"{n}_below")
            for n in names
        ],
        *[f"{n}_group" for n in names],
    )
