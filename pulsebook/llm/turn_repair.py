"""Conversation repair: the cheapest edits that make the turns of every conversation alternate.

A conversation is sound if an optional system turn is followed by pairs of a user and an assistant turn. Turns may be kept,
given another role, deleted, or inserted empty; blank and repeated turns have to go, and keeping one that breaks off costs as
much as an insertion. Of equally cheap repairs the one whose edit letters come first wins.

The least costs to finish, one for each state a conversation can be in, change from turn to turn in a way that only depends on
the kind of turn and on their differences. Both have few values, so a table holds the result for every block of ``BLOCK``
turns from every set of differences. Conversations are walked from the end, block by block, and each block is opened again to
tell its edits from the front.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pulsebook.session import written

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# A turn's kind is one hexadecimal digit: 4 * role + fault. Roles are system, user, assistant and others, told by their first
# letter; faults are none, truncated, duplicate and blank.
#: Before any turn, after the system turn, after a user turn, after an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
BLOCK = 3
NEVER = 1 << 20
#: Turns of one stretch; a conversation's stretches are joined to one letter a turn, as its audit has.
STRETCH_BITS = 12


def _reply(state: int) -> int:
    """Where the only user or assistant turn that may come next leads."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _kept(state: int, role: int) -> int | None:
    """Where a kept turn leads, or None if it may not stand there."""
    if role == 0:
        return AFTER_SYSTEM if state == START else None
    return _reply(state) if role == (2 if state == AFTER_USER else 1) else None


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(c, INSERT + costs[_reply(q)]) for q, c in enumerate(costs)]
    return tuple(costs)


FINISHED = _with_insertions([0, NEVER, NEVER, 0])


def _before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs to finish from each state before a turn, from those after it."""
    role, fault = divmod(kind, 4)
    best = []
    for state in range(4):
        options = [DELETE + after[state]]
        if fault < 2:
            options.append(REROLE + fault * TRUNCATED + after[_reply(state)])
            if (kept := _kept(state, role)) is not None:
                options.append(KEEP + fault * TRUNCATED + after[kept])
        best.append(min(options))
    return _with_insertions(best)


@cache
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(differences, next by turn, cost by turn, next by block, cost by block), where next numbers the differences."""
    found, steps, costs = [FINISHED], [], []
    for differences in found:
        row = [_before(kind, differences) for kind in range(16)]
        lowest = [min(v) for v in row]
        row = [tuple(c - low for c in v) for v, low in zip(row, lowest, strict=True)]
        found.extend(v for v in dict.fromkeys(row) if v not in found)
        steps.append([found.index(v) for v in row])
        costs.append(lowest)
    step, cost = np.array(steps), np.array(costs)
    far, paid = np.arange(len(found))[:, None], np.zeros((len(found), 1), np.int64)
    for _ in range(BLOCK):
        # One more turn in front of all that a block has so far.
        paid = (paid[:, None, :] + cost[far].transpose(0, 2, 1)).reshape(len(found), -1)
        far = step[far].transpose(0, 2, 1).reshape(len(found), -1)
    return found, step, cost, far, paid


@lru_cache(1 << 16)
def _edits(kinds: str, after: int, state: int) -> tuple[str, int]:
    """(edit letters, state) after some turns, if differences number ``after`` follow them."""
    found, step, cost, _, _ = block_tables()
    behind = [(after, 0)]
    for kind in reversed(kinds):
        number, paid = behind[-1]
        behind.append((int(step[number, int(kind, 16)]), paid + int(cost[number, int(kind, 16)])))
    left = [[c + paid for c in found[number]] for number, paid in reversed(behind)]
    letters = []
    for kind, now, then in zip(kinds, left, left[1:], strict=False):
        role, fault = divmod(int(kind, 16), 4)
        while True:
            if DELETE + then[state] == now[state]:
                letters.append("D")
            elif INSERT + now[_reply(state)] == now[state]:
                letters.append("I")
                state = _reply(state)
                continue
            elif (kept := _kept(state, role)) is not None and KEEP + fault * TRUNCATED + then[kept] == now[state]:
                letters.append("K")
                state = kept
            else:
                letters.append("R")
                state = _reply(state)
            break
    return "".join(letters), state


def repair(kinds: str) -> tuple[int, str]:
    """(cost, edit letters) of the cheapest repair of a conversation; one letter a turn, and I for each inserted one."""
    found, step, cost, far, paid = block_tables()
    whole = len(kinds) - len(kinds) % BLOCK
    after, total, numbers = 0, 0, [0]
    for kind in reversed(kinds[whole:]):
        total += int(cost[after, int(kind, 16)])
        after = int(step[after, int(kind, 16)])
    for start in range(whole - BLOCK, -1, -BLOCK):
        numbers.append(after)
        block = int(kinds[start:start + BLOCK], 16)
        total += int(paid[after, block])
        after = int(far[after, block])
    total += found[after][START]
    letters, state = [], START
    for start in range(0, whole, BLOCK):
        edits, state = _edits(kinds[start:start + BLOCK], numbers.pop(), state)
        letters.append(edits)
    edits, state = _edits(kinds[whole:], 0, state)
    return total, "".join([*letters, edits, "I" * (FINISHED[state] // INSERT)])


def ordered_turns(turns: DataFrame, conversation_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns in order, with ``place`` rising along every conversation. A long one spreads over several parts of the table."""
    named = turns.select(F.col(f"`{conversation_col}`").alias("conversation"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
                         F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"),
                         F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    order = [F.asc_nulls_first("conversation"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    return written(named.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _with_kinds(ordered: DataFrame) -> DataFrame:
    """The ``kind`` of each turn in place of its role and text."""
    same = F.md5(F.concat_ws(":", F.col("conversation").isNull(), "conversation", F.char_length("role"), "role", "text"))
    keyed = ordered.withColumn("same", F.unhex(same))
    repeats = keyed.groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    bare = F.btrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (F.when(bare == "", 3).when(F.col("place") > F.col("first"), 2)
             .when(F.substring(bare, -1, 1).isin(".", "!", "?"), 0).otherwise(1))
    role = F.substring("role", 1, 1)
    number = F.when(role == "s", 0).when(role == "u", 4).when(role == "a", 8).otherwise(12)
    return keyed.join(repeats, "same", "left").select("conversation", "turn", "place", F.lower(F.hex(number + fault)).alias("kind"))


PLANNED = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
ROLE_OF = str.maketrans("0123456789abcdef", "ssssuuuuaaaa----")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for parts in batch.column("stretches").to_pylist():
            kinds = "".join(p["kinds"] for p in parts)
            faults = [sum(map(kinds.count, "0123456789abcdef"[fault::4])) for fault in (3, 2, 1)]
            roles = kinds.translate(ROLE_OF)
            sound = sum(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
            rows.append((*faults, len(kinds) - 1 - sound, *repair(kinds)))
        added = [pa.array([r[i] for r in rows], pa.string() if i == 5 else pa.int64()) for i in range(6)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added],
                                         [*batch.schema.names, *(c.split()[0] for c in PLANNED.split(", "))])


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """One row for each conversation of ``ordered_turns``: its faults, the cost of the cheapest repair, and its edit letters."""
    kinds = _with_kinds(ordered)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "kind"))), lambda turn: turn["kind"])
    stretches = (kinds.groupBy("conversation", F.shiftright("place", STRETCH_BITS).alias("stretch"))
                 .agg(F.min("place").alias("first"), F.array_join(in_order, "").alias("kinds"),
                      F.min("turn").alias("low"), F.max("turn").alias("high")))
    whole = stretches.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("first", "kinds"))).alias("stretches"),
        (F.max("high") - F.min("low") + 1).alias("span"))
    turns = (ordered.groupBy("conversation", "turn").agg(F.lit(1)).groupBy(F.col("conversation").alias("other"))
             .agg(F.count("turn").alias("turns")))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema)
    solved = whole.mapInArrow(_solve, f"{schema}, {PLANNED}")
    return (solved.join(turns, F.col("conversation").eqNullSafe(F.col("other")))
            .withColumn("gaps", F.coalesce(F.col("span") - F.col("turns"), F.lit(0))).drop("other", "span", "turns"))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which turn stands where after the repair, and its role if it is a new one."""
    for batch in batches:
        which, numbers, places, roles, edits = [], [], [], [], []
        for row, (parts, audit) in enumerate(zip(batch.column("stretches").to_pylist(), batch.column("audit").to_pylist(), strict=True)):
            turns = ((p["first"] + i, kind) for p in parts for i, kind in enumerate(p["kinds"]))
            state, number = START, 0
            for edit in audit:
                place, kind = (None, None) if edit == "I" else next(turns)
                if edit == "D":
                    continue
                system = edit == "K" and ROLE_OF[ord(kind)] == ord("s")
                state = AFTER_SYSTEM if system else _reply(state)
                which.append(row)
                numbers.append(number)
                places.append(place)
                roles.append(None if edit == "K" else "user" if state == AFTER_USER else "assistant")
                edits.append(edit)
                number += 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation").take(pa.array(which, pa.int64())), pa.array(numbers, pa.int64()), pa.array(places, pa.int64()),
             pa.array(roles, pa.string()), pa.array(edits, pa.string())], ["conversation", "number", "place", "new_role", "edit"])


def repaired_turns(ordered: DataFrame, plan: DataFrame) -> DataFrame:
    """(conversation, number, role, text, edit) of every turn that stands after the repair; numbers count from 0."""
    kind = plan.schema["conversation"].dataType.simpleString()
    placed = plan.select("conversation", "stretches", "audit").mapInArrow(
        _placed, f"conversation {kind}, number long, place long, new_role string, edit string")
    return placed.join(ordered.select("place", "role", "text"), "place", "left").select(
        "conversation", "number", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")


def repair_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(plan, turns after the repair) of every conversation.

    Turns stand by number, those without one first, and those that share one by role and text. A null role fits no place
    and a null text is blank. Repeated rows are duplicates. Rows without a conversation form one. Other columns are left out,
    whatever their names; an empty table gives two empty ones.
    """
    ordered = ordered_turns(turns, conversation_col, turn_col, role_col, text_col)
    plan = written(plan_repairs(ordered), "repair-plan")
    return plan.drop("stretches"), repaired_turns(ordered, plan)


def transcript_hashes(turns: DataFrame) -> DataFrame:
    """(conversation, sha256) of the turns as lines ``role:text``. Texts stream through, so a long conversation needs no memory."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            keys, found = batch.column("conversation").to_pylist(), []
            for key, line in zip(keys, batch.column("line").to_pylist(), strict=True):
                if running is None or key != current:
                    if running is not None:
                        found.append((current, running.hexdigest()))
                    current, running = key, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield result(found)
        if running is not None:
            yield result([(current, running.hexdigest())])

    def result(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], kind), pa.array([h for _, h in found], pa.string())],
                                          ["conversation", "sha256"])

    field = turns.schema["conversation"]
    kind = to_arrow_type(field.dataType)
    lines = turns.select("conversation", "number", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conversation").sortWithinPartitions("conversation", "number")
            .mapInArrow(digest, f"conversation {field.dataType.simpleString()}, sha256 string"))
