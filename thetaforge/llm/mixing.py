"""Mixing sources to target weights by iterative proportional fitting.

The corpus is summed to cells of source, language and topic. Cell weights are
raked: scaled to the target share of every source, then of every language,
then of every topic, and again, until all three hold. A document is then drawn
with the probability that its cell's weight calls for, at a rate that a budget
of tokens sets.

Everything runs as DataFrame expressions; only totals reach the driver. Raking
works on one row for each combination that occurs, never on documents.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thetaforge.llm.joins import measured
from thetaforge.session import cut_lineage

MARGINS = ("source", "language", "topic")
EVENNESS = 0.85  # power of a value's present share that gives its target; 1 keeps shares, 0 makes them equal
TOLERANCE = 1e-4  # relative error of a margin, or change of a weight, at which raking ends
SWEEPS = 60
SWEEPS_AT_ONCE = 4  # between two looks at how far weights moved
LEAST_PART = 0.25  # of the weight that a cell's values call for, taken each by itself; no cell falls below it
BUDGET = 0.9  # share of all tokens that a mixture of stored documents draws
SEED = 3

UNKNOWN = "(none)"


def text_form(text: Column) -> Column:
    """Topic by the form of a text, where no other topics are known: ``table``,
    ``markup``, ``exclamations``, ``note`` (short) or ``prose``."""
    length = F.length(text)
    count = lambda signs: sum((length - F.length(F.replace(text, F.lit(s), F.lit("")))) for s in signs)
    return (
        F.when(length < 300, "note")
        .when(100 * count("|") > length, "table")
        .when(100 * count("#$%") > length, "markup")
        .when(100 * count("!") > length, "exclamations")
        .when(text.isNull(), "note")
        .otherwise("prose")
    )


def even_targets(cells: DataFrame, margin: str, evenness: float = EVENNESS) -> DataFrame:
    """Target of every value of a margin: its tokens to the power of ``evenness``."""
    return cells.groupBy(margin).agg((F.sum("tokens") ** evenness).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, most: float = float("inf")) -> DataFrame:
    """Add ``weight`` to ``cells``, so that tokens times weight are shared out
    by the targets in every margin. ``targets`` has a table of value and
    ``target``, in any unit, for each margin; a value of ``cells`` that it lacks
    is an error.

    Targets can contradict each other where values occur only together: a
    language found in one source alone can't have a larger share than that
    source. Plain raking would then drive other cells to zero. So no cell's
    weight falls below ``LEAST_PART`` of the product of what its source, its
    language and its topic call for, each by itself. Sweeps end once the
    weights stand still, and the margins hold as nearly as that bound allows.
    After ``SWEEPS`` of them a warning names the largest miss. Only a target of zero removes cells.

    No weight exceeds ``most``; what a cell at that bound falls short of goes to
    the others of its values."""
    total = cells.agg(F.sum("tokens")).first()[0]
    cells = cells.withColumns({"weight": F.lit(1.0), "least": F.lit(LEAST_PART)})
    if not total:
        return cells.drop("least")
    for margin, target in targets.items():
        unit = target.agg(F.sum("target")).first()[0] / total
        cells = cells.join(target.select(margin, (F.col("target") / unit).alias(f"wanted_{margin}")), margin, "left")
        present = F.sum("tokens").over(Window.partitionBy(margin))
        cells = cells.withColumn("least", F.col("least") * F.col(f"wanted_{margin}") / present)
    lacking = cells.agg(*[F.collect_set(F.when(F.col(f"wanted_{m}").isNull(), F.col(m))).alias(m) for m in targets]).first().asDict()
    if any(lacking.values()):
        raise ValueError("no target for " + "; ".join(f"{m} {', '.join(sorted(v))}" for m, v in lacking.items() if v))
    for _ in range(0, SWEEPS, SWEEPS_AT_ONCE):
        for _ in range(SWEEPS_AT_ONCE):
            cells = cells.withColumn("last", F.col("weight"))
            for margin in targets:
                now = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(margin))
                scale = F.coalesce(F.try_divide(F.col(f"wanted_{margin}"), now), F.lit(0.0))
                cells = cells.withColumn("weight", F.least(F.greatest(F.col("weight") * scale, "least"), F.lit(most)))
        cells = cut_lineage(cells)
        moved = cells.agg(F.max(F.abs(F.try_divide("weight", "last") - 1))).first()[0]
        if not moved or moved <= tolerance:
            break
    else:
        errors = [
            cells.groupBy(m).agg(F.abs(F.try_divide(F.sum(F.col("tokens") * F.col("weight")), F.first(f"wanted_{m}")) - 1).alias("error")).agg(F.max("error")).first()[0]
            for m in targets
        ]
        warnings.warn(f"weights still moved after {SWEEPS} sweeps; a margin misses its target by up to {max(e or 0 for e in errors):.2%}")
    return cells.drop("last", "least", *[f"wanted_{margin}" for margin in targets])


def chances(cells: DataFrame, budget: float | None) -> DataFrame:
    """Add ``probability`` to raked cells: in proportion to ``weight``, at most
    1, and so that the share ``budget`` of all tokens is expected to be drawn.
    Without a budget, the cell of the largest weight has 1."""
    if budget is None:
        return cells.withColumn("probability", F.col("weight") / (cells.agg(F.max("weight")).first()[0] or 1.0))
    rate, whole = 0.0, -1
    while True:  # cells at 1 only become more, and the rate only grows
        full = F.col("weight") * rate >= 1
        total, taken, rest, n = cells.agg(
            F.sum("tokens"), F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("tokens") * F.col("weight"))), F.count_if(full)
        ).first()
        if n <= whole or not rest:
            break
        rate, whole = (budget * total - (taken or 0)) / rest, n
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * rate))


def mix_documents(
    docs: DataFrame,
    topic: Column | None = None,
    targets: dict[str, DataFrame] | None = None,
    budget: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All rows with ``topic``, ``tokens`` (a quarter of the text's bytes, at
    least one), ``probability`` and ``drawn``.

    ``budget`` is the share of all tokens to draw. Cells that would need more
    documents than they have are taken whole, and the others make up for them.
    Without a budget, probabilities are in exact proportion to the cells'
    weights, and 1 in the cell of the largest: the shares are those of the
    targets, but one small, much wanted cell then lowers the rate of all.

    ``docs`` has columns ``source`` and ``lang``; a null there is a value of
    its own, as is a null topic. ``drawn`` depends on the id and a fixed seed,
    so a run repeats, and rows of one id are drawn together. Null and empty
    texts weigh one token. Columns with the names of results are replaced.
    """
    named = lambda c: F.coalesce(c.cast("string"), F.lit(UNKNOWN))
    topic = text_form(F.col(text_column)) if topic is None else topic
    results = ["topic", "tokens", "probability", "drawn"]
    tokens = F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text_column), F.lit(0)) / 4)).cast("long")
    lot = F.pmod(F.xxhash64(F.col(id_column), F.lit(SEED)), F.lit(1 << 53)) / float(1 << 53)
    # A row's own columns travel as one, so their names can't clash with those added here.
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), named(F.col("source")).alias("source"), named(F.col("lang")).alias("language"), named(topic).alias("topic"), tokens.alias("tokens"), lot.alias("lot")
    )
    cells = cut_lineage(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    targets = targets or {m: cut_lineage(even_targets(cells, m)) for m in MARGINS}
    cells = chances(rake(cells, targets, most=1 / budget if budget else float("inf")), budget)
    return (
        rows.join(measured(cells.select(*MARGINS, "probability")), list(MARGINS))
        .withColumn("drawn", F.col("lot") < F.col("probability"))
        .select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in results), *results)
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and draw of every document in a more even mixture."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_documents(docs, budget=BUDGET).select("doc_id", "source", "lang", "topic", "tokens", "probability", "drawn")
