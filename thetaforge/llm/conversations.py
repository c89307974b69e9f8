"""Repair of conversations whose turns are out of order, empty or repeated.

A repaired conversation may open with a system turn and then alternates user
and assistant turns, ending with an assistant's. Turns may be kept, given
another role, deleted or inserted, each at a cost. All ways to repair a run of
turns make a lattice: a node for each turn reached and each state of the
repaired conversation so far, and an arc of integer cost for each edit.

The cheapest way is found by an auction. Every node has a price, a lower bound
on the cost from there to the end. A path grows from the first node along the
arc with the least cost and price; where that exceeds the price of its last
node, the price is raised and the path shrinks by one node. When the path
reaches the end, an arc can lie on a cheapest path only if its cost equals the
fall in price along it. These tight arcs are followed in the order of their
letters, which gives the first of the cheapest repairs.

No task holds a whole conversation. Turns are read in order, ``SEGMENT`` at a
time, and written again as they are repaired. A conversation longer than that
first has the cost of crossing each segment worked out by auctions of its own,
which give the prices at which the earlier segments end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thetaforge.session import cut_lineage

SEGMENT = 64
SPACES = " \t\n\r\v\f"

DELETE, REROLE, INSERT, CUT_SHORT = 2, 1, 5, 5  # costs; keeping a turn is free

# States: nothing yet, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (0, None, None, 0)  # cost of ending in each state; None: not allowed

EDITS = "conv_id long, step long, edit string, turn long, role string, text string, cost long"


def arcs(turns: list[tuple[str, str]], ends: tuple, node: tuple[int, int] | None) -> list[tuple[str, int, tuple[int, int] | None]]:
    """Edits possible at a node (turns passed, state), in the order of their
    letters: letter, cost and next node. ``turns`` has the initial of each
    role and the fault; the end of all paths is ``None``."""
    at, state = node
    wanted = ASSISTANT if state == USER else USER
    out = [("I", INSERT, (at, wanted))]
    if at == len(turns):
        return out if ends[state] is None else [("", ends[state], None), *out]
    initial, fault = turns[at]
    if fault not in ("blank", "duplicate"):
        extra = CUT_SHORT if fault == "truncated" else 0
        if initial in NEXT[state]:
            out.append(("K", extra, (at + 1, NEXT[state][initial])))
        out.append(("R", REROLE + extra, (at + 1, wanted)))
    return [("D", DELETE, (at + 1, state)), *out]


def auction(turns: list[tuple[str, str]], ends: tuple, state: int) -> dict:
    """Prices of all nodes, once a path from ``state`` before the first turn
    has reached the end. ``ends`` has the cost of ending in each state.

    The first prices are what the turns left cost at least by themselves."""
    least = min(e for e in ends if e is not None)
    prices = {None: 0}
    for at in range(len(turns), -1, -1):
        if at < len(turns):
            least += 0 if turns[at][1] == "" else DELETE
        prices |= {(at, s): least for s in STATES}
    path = [(0, state)]
    while path[-1] is not None:
        node = path[-1]
        best, follower = min(((cost + prices[to], to) for _, cost, to in arcs(turns, ends, node)), key=lambda x: x[0])
        if prices[node] < best:
            prices[node] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(follower)
    return prices


def first_repair(turns: list[tuple[str, str]], ends: tuple, state: int) -> tuple[list[tuple[str, int, int]], int]:
    """The cheapest edits whose letters come first in ASCII order, each with
    its cost and the state after it; and the state at the end."""
    prices = auction(turns, ends, state)
    dead = set()  # nodes from which no tight arcs lead to the end
    edits, node = [], (0, state)
    trail = []
    while True:
        tight = [(letter, cost, to) for letter, cost, to in arcs(turns, ends, node) if prices[node] == cost + prices[to] and to not in dead]
        if not tight:
            dead.add(node)
            edits.pop()
            node = trail.pop()
            continue
        letter, cost, to = tight[0]
        if to is None:
            return edits, node[1]
        trail.append(node)
        edits.append((letter, cost, to[1]))
        node = to


def crossing_costs(turns: list[tuple[str, str]]) -> list[list[int | None]]:
    """Least cost of passing all turns from each state into each other."""
    opens = any(initial == "s" and fault in ("", "truncated") for initial, fault in turns)
    reachable = lambda a, b: a == b or b in (USER, ASSISTANT) or (a, b) == (START, SYSTEM) and opens
    only = lambda state: tuple(0 if s == state else None for s in STATES)
    return [[auction(turns, only(b), a)[0, a] if reachable(a, b) else None for b in STATES] for a in STATES]


def _trimmed(text: Column) -> Column:
    return F.rtrim(text, F.lit(SPACES))


def find_faults(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, each with its first fault.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out, and so are rows without a ``conv_id``. A null role or text
    counts as one space. Turns are ordered
    by ``turn``, nulls first, then by role and text. Adds ``place``, from 0,
    and ``fault``: ``blank`` (white space only), ``duplicate`` (role and text
    stood before), ``truncated`` (the last character but white space is none
    of ``.!?``), or an empty string. All turns of a conversation meet in one
    task, which sorts them on disk if need be and never holds them together."""
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    trimmed = _trimmed(F.col("text"))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = F.when(trimmed == "", "blank").when(F.col("repeat") > 1, "duplicate").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    return (
        rows.repartition("conv_id")
        .withColumn("repeat", repeat)
        .withColumn("fault", fault)
        .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order, "repeat")) - F.lit(1).cast("long"))
        .drop("repeat")
    )


def _segment_prices(turns: DataFrame, segment: int) -> DataFrame:
    """For each segment but the last of longer conversations, the cost of
    everything behind it from each state: ``conv_id``, ``segment``, ``ends``."""

    def cross(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        costs = crossing_costs(list(zip(rows["initial"], rows["fault"])))
        return pd.DataFrame({"conv_id": [key[0]], "segment": [key[1]], "costs": [[-1 if c is None else c for row in costs for c in row]]})

    def price(rows: pd.DataFrame) -> pd.DataFrame:
        ends, found = list(COMPLETE), []
        rows = rows.sort_values("segment", ascending=False)
        for number, costs in zip(rows["segment"], rows["costs"]):
            ways = [[costs[4 * a + b] + ends[b] for b in STATES if costs[4 * a + b] >= 0 and ends[b] is not None] for a in STATES]
            ends = [min(w, default=None) for w in ways]
            found.append((rows["conv_id"].iloc[0], number - 1, [-1 if e is None else e for e in ends]))
        return pd.DataFrame(found, columns=["conv_id", "segment", "ends"])

    number = F.floor(F.col("place") / segment)
    long_ones = turns.groupBy("conv_id").agg(F.count("*").alias("size")).where(F.col("size") > segment).select("conv_id")
    return (
        turns.select("conv_id", "place", number.alias("segment"), F.left("role", F.lit(1)).alias("initial"), "fault")
        .join(long_ones, "conv_id")
        .where("segment > 0")
        .groupBy("conv_id", "segment")
        .applyInPandas(cross, "conv_id long, segment long, costs array<long>")
        .groupBy("conv_id")
        .applyInPandas(price, "conv_id long, segment long, ends array<long>")
    )


def repair(turns: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """The cheapest edits that mend each conversation.

    ``turns`` comes from ``find_faults``, written or checkpointed, as it is
    read twice. Keeping a turn is free, another role (user or assistant)
    costs 1, deleting 2, inserting an empty turn 5, and every truncated turn
    left adds 5; blank and duplicate turns must be deleted. Of equally cheap
    repairs, the one whose letters come first counts. Returns one row per
    edit: ``conv_id``, ``step`` (from 0), ``edit`` (``D``, ``I``, ``K`` or
    ``R``), ``turn`` (null if inserted), ``role`` and ``text`` after the edit,
    and ``cost``. Rows without ``D``, by ``step``, are the repaired
    conversation. An empty table gives an empty result."""
    if segment < 1:
        raise ValueError("a segment has one turn or more")

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, state, step = None, [], START, 0

        def settle() -> pa.RecordBatch:
            nonlocal state, step
            ends = held[-1]["ends"]
            ends = COMPLETE if ends is None else tuple(None if e < 0 else e for e in ends)
            edits, last = first_repair([(t["role"][:1], t["fault"]) for t in held], ends, state)
            left, out = iter(held), []
            for letter, cost, after in edits:
                t = {"turn": None, "text": ""} if letter == "I" else next(left)
                role = ROLES[after] if letter in "IR" else t["role"]
                out.append({"conv_id": now, "step": step, "edit": letter, "turn": t["turn"], "role": role, "text": t["text"], "cost": cost})
                step += 1
            state = last
            return pa.RecordBatch.from_pylist(out, schema)

        for batch in batches:
            for row in batch.to_pylist():
                if held and (row["conv_id"] != now or row["place"] % segment == 0):
                    yield settle()
                    held = []
                if row["place"] == 0:
                    now, state, step = row["conv_id"], START, 0
                held.append(row)
        if held:
            yield settle()

    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("cost", pa.int64())])
    prices = _segment_prices(turns, segment).withColumnRenamed("segment", "number").withColumnRenamed("conv_id", "conv")
    # The price stands with the last turn of each segment that it belongs to.
    last = (F.col("place") + 1) % segment == 0
    return (
        turns.join(prices, (F.col("conv_id") == F.col("conv")) & (F.floor(F.col("place") / segment) == F.col("number")) & last, "left")
        .select("conv_id", "place", "turn", "role", "text", "fault", "ends")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(mend, EDITS)
    )


def digest_lines(lines: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines joined by newlines.

    ``lines`` has ``conv_id``, ``step`` and ``line``. They pass through a task
    in order, which keeps no more than the state of one digest."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        done = lambda: pa.RecordBatch.from_pydict({"conv_id": pa.array([now], pa.int64()), "sha256": [state.hexdigest()]})
        for batch in batches:
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is None or conv != now:
                    if state is not None:
                        yield done()
                    now, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
        if state is not None:
            yield done()

    return lines.select("conv_id", "step", "line").repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "line").mapInArrow(digest, "conv_id long, sha256 string")


def audit(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits that mend it, and a
    digest of the result.

    ``conversations`` has every ``conv_id`` to report, repeats allowed, and
    ``turns`` the turns as for ``find_faults``. ``gaps`` counts turn numbers
    missing between the first and the last, ``illegal`` neighbours whose roles
    may not follow each other, and ``blank``, ``duplicate`` and ``truncated``
    turns by their first fault. A conversation without turns has zeros."""
    turns = cut_lineage(find_faults(turns))
    before = F.lag("role").over(Window.partitionBy("conv_id").orderBy("place"))
    pair = F.concat(F.left(before, F.lit(1)), F.left("role", F.lit(1)))
    faults = (
        turns.withColumn("illegal", before.isNotNull() & ~pair.isin("su", "ua", "au"))
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
            F.count_if("illegal").alias("illegal"),
        )
    )
    edits = cut_lineage(repair(turns).withColumn("line", F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text"))).drop("text"))
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("step", "edit"))), lambda e: e["edit"]), "")
    costs = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), letters.alias("audit"))
    digests = digest_lines(edits.where("line is not null"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        conversations.select("conv_id")
        .where("conv_id is not null")
        .distinct()
        .join(faults, "conv_id", "left")
        .join(costs, "conv_id", "left")
        .join(digests, "conv_id", "left")
        .select(
            "conv_id",
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
        )
    )
