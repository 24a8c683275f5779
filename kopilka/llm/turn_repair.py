"""Repair of conversations whose turns are missing, blank, repeated, cut off or wrongly attributed.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn; an empty one is sound too.  Turns are kept (K), given the role that
is due (R), deleted (D) or put in without text (I), at the least cost.

While edits are chosen, a conversation is in one of four states, so the way through it is found by
divide and conquer: the costs from its start to each state in the middle meet those from
there to its end, the best crossing is taken, and both halves are solved alike.  Only
four costs are held for each half, and one letter for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from kopilka.plans.common import materialize

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
# The state after a turn: nothing yet, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_DUE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
_AFTER = {"user": USER, "assistant": ASSISTANT}
# What is still to be inserted after the last turn.
_CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

_BLANKS = " \t\n\x0b\x0c\r"
Edit = tuple[str, int, int]


def _edits(kind: str, state: int) -> list[Edit]:
    """(letters, cost, next state) of all sensible edits of a turn in a state.

    ``kind`` is the initial of the turn's role, as a capital if its text is cut off, or '-' if the turn must go.
    """
    edits = [("D", DELETE, state)]
    if kind == "-":
        return edits
    extra = CUT_OFF if kind.isupper() else 0
    if kind in "sS" and state == NOTHING:
        edits.append(("K", extra, SYSTEM))
    after_due = _AFTER[_DUE[state]]
    for inserted, cost, now in (("", 0, state), ("I", INSERT, after_due)):
        due = _DUE[now]
        edits.append((inserted + "R", cost + REROLE + extra, _AFTER[due]))
        if kind.lower() == due[0]:
            edits.append((inserted + "K", cost + extra, _AFTER[due]))
    return edits


_EDITS = {kind: [_edits(kind, state) for state in range(4)] for kind in "suaxSUAX-"}


def _forward(kinds: str, start: int) -> dict[int, tuple[int, int]]:
    """For each state that can be reached: the least cost, and how its edits' letters rank among all states' ones.

    Each turn's letters end with its own edit, so none of these texts begins another one, and
    what follows can't change their order.
    """
    reached = {start: (0, 0)}
    for kind in kinds:
        best: dict[int, tuple[int, int, str]] = {}
        for state, (cost, rank) in reached.items():
            for letters, more, after in _EDITS[kind][state]:
                found = (cost + more, rank, letters)
                if after not in best or found < best[after]:
                    best[after] = found
        order = sorted(b[1:] for b in best.values())
        reached = {state: (b[0], order.index(b[1:])) for state, b in best.items()}
    return reached


def _backward(kinds: str, end: dict[int, int]) -> dict[int, int]:
    """The least cost from each state through all turns, given the cost of each state after them."""
    for kind in reversed(kinds):
        end = {state: min((more + end[after] for _, more, after in _EDITS[kind][state] if after in end), default=None)
               for state in range(4)}
        end = {state: cost for state, cost in end.items() if cost is not None}
    return end


def _way(kinds: str, start: int, end: dict[int, int]) -> tuple[str, int]:
    """The letters of the cheapest edits, the first in ASCII order among equals, and the state after them."""
    if len(kinds) < 2:
        found = [(more + end[after], letters, after) for kind in kinds for letters, more, after in _EDITS[kind][start] if after in end]
        return min(found)[1:] if found else ("", start)
    middle = len(kinds) // 2
    before, rest = _forward(kinds[:middle], start), _backward(kinds[middle:], end)
    crossing = min((before[s][0] + rest[s], before[s][1], s) for s in before if s in rest)[2]
    first, _ = _way(kinds[:middle], start, {crossing: 0})
    second, last = _way(kinds[middle:], crossing, end)
    return first + second, last


@lru_cache(maxsize=1 << 14)
def cheapest_edits(kinds: str) -> tuple[int, str]:
    """(cost, letters) of the cheapest edits for turns of the given kinds; of equal ones, the first in ASCII order."""
    letters, last = _way(kinds, NOTHING, {s: INSERT * len(more) for s, more in _CLOSING.items()})
    cost = _backward(kinds, {s: INSERT * len(more) for s, more in _CLOSING.items()})[NOTHING]
    return cost, letters + _CLOSING[last]


def _repaired(kinds: str, letters: str) -> list[tuple[int | None, str | None]]:
    """(position of the turn, or None for an inserted one; its role if it isn't its own) of every turn that remains."""
    turns: list[tuple[int | None, str | None]] = []
    position, state = 0, NOTHING
    for letter in letters:
        position += letter != "I"
        if letter == "D":
            continue
        role = _DUE[state]
        kept_system = letter == "K" and kinds[position - 1] in "sS"
        turns.append((None if letter == "I" else position, None if letter == "K" else role))
        state = SYSTEM if kept_system else _AFTER[role]
    return turns


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) with their ``position`` from 1, ``fault``, ``kind``, ``illegal`` and ``new_turn``.

    Turns are ordered by number, null ones first, and by role and text where numbers repeat.  The fault
    is 'blank', 'duplicate' (role and text as before), 'truncated' (no '.', '!' or '?' at the end) or null.
    ``illegal`` marks a role that can't follow the one before, and ``new_turn`` the first row of each number.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_BLANKS))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    pair = F.concat(F.lag(initial).over(in_order), initial)
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", "role", "text", F.row_number().over(in_order).alias("position"),
        (~pair.isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"))
    fault = (F.when(text == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    rows = rows.withColumn("fault", fault)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    return rows.withColumn("kind", kind)


def repair_plans(marked: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its edits (``audit``) and the ``turns`` that remain.

    Only a letter for each turn is gathered here, never texts.
    """

    @F.arrow_udf("cost long, audit string, turns array<struct<position: int, role: string>>")
    def planned(kinds: pa.Array) -> pa.Array:
        found = [cheapest_edits(k) for k in kinds.to_pylist()]
        turns = [[{"position": p, "role": r} for p, r in _repaired(k, letters)] for k, (_, letters) in zip(kinds.to_pylist(), found)]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string()),
             pa.array(turns, pa.list_(pa.struct([("position", pa.int32()), ("role", pa.string())])))], names=["cost", "audit", "turns"])

    def number(fault: str):
        return F.count(F.when(F.col("fault") == fault, 1)).alias(fault)

    kinds = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "kind"))), lambda t: t["kind"]), "")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count(F.when(F.col("new_turn"), 1)), F.lit(0)).cast("long")
    return (marked.groupBy("conv_id").agg(gaps.alias("gaps"), number("blank"), number("duplicate"), number("truncated"),
                                          F.count(F.when(F.col("illegal"), 1)).alias("illegal"), kinds.alias("kinds"))
            .withColumn("plan", planned("kinds")).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.*"))


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, turn (from 0), role and text."""
    planned = (plans.select("conv_id", F.posexplode("turns").alias("number", "t"))
               .select("conv_id", "number", "t.position", F.col("t.role").alias("given")))
    return (planned.join(marked.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left")
            .select("conv_id", F.col("number").alias("turn"), F.coalesce("given", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's turns as ``role:text`` lines; a long conversation is hashed as it passes by."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or conv_id != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield _pairs(done)
        if running is not None:
            yield _pairs([(current, running.hexdigest())])

    def _pairs(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                          names=["conv_id", "sha256"])

    lines = turns.select(F.col("conv_id").cast("long"), "turn", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn").select("conv_id", "line")
            .mapInArrow(digests, "conv_id long, sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, edits and the digest of the repaired turns of every conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, gaps (numbers missing between the first and the last turn), blank, duplicate, truncated and illegal
    (turns), cost, audit and repaired_sha256.  ``conversations`` (conv_id) names further ones, which have no turns.  A null
    text is blank, a null role is none of the known ones, rows without a conv_id belong to no conversation, repeated
    rows are duplicates, an empty table gives an empty result, and other columns are ignored.
    """
    marked = materialize(marked_turns(turns))
    plans = materialize(repair_plans(marked))
    digests = conversation_digests(repaired_turns(marked, plans))
    every = plans.drop("turns").join(digests, "conv_id", "left")
    if conversations is not None:
        every = conversations.where("conv_id is not null").select("conv_id").distinct().join(every, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
