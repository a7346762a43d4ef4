"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing at all. The cheapest edits that make one sound are
found by depth-first branch-and-bound: an explicit stack of partial repairs, a
lower bound for the turns still ahead, the best repair so far as incumbent, and
for each node (turns done, role of the last turn) the best prefix that reached
it. Repairs are compared by cost, then by their letters, so the result is unique.

Turns stream through in order and are searched in segments. All repairs still
possible at the end of a segment go on into the next, and what they agree on is
passed on, so a task never holds a whole conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = " \t\n\x0b\x0c\r"
SEGMENT = 256
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# What may follow: nothing yet, or a turn of that initial.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
# Changing over from the state of one repair to that of another costs no more than
# an inserted turn and a deleted system turn.
DETOUR = INSERT_COST + DELETE_COST
NAMES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")

Turn = tuple[str, str, str | None]  # role, text, fault


def lower_bounds(turns: list[Turn]) -> list[int]:
    """For each position, a cost that the turns from there on need in any case.

    Each turn costs what its own fault costs at least. Two neighbours that do not
    follow one another need an edit besides; such pairs count where they do not overlap.
    """
    bounds, ahead = [0] * (len(turns) + 1), None  # ahead: the next turn that may stay
    for i in range(len(turns) - 1, -1, -1):
        role, _, fault = turns[i]
        if fault in ("blank", "duplicate"):
            bounds[i] = DELETE_COST + bounds[i + 1]
            continue
        own = TRUNCATED_COST * (fault == "truncated")
        bounds[i] = own + bounds[i + 1]
        if ahead is not None:
            after, cut = turns[ahead][0], turns[ahead][2] is not None
            if after[:1] not in FOLLOWS.get(role[:1], "") or not role:
                # Deleting a truncated turn costs little more than keeping it.
                edit = DELETE_COST - TRUNCATED_COST if own or cut else REROLE_COST
                between = bounds[i + 1] - bounds[ahead]
                bounds[i] = max(bounds[i], own + between + TRUNCATED_COST * cut + edit + bounds[ahead + 1])
        ahead = i
    return bounds


def search(turns: list[Turn], entries: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """The best repair of ``turns`` for each state it may end in, as (cost, letters).

    ``entries`` has the best repair of what came before for each state. With
    ``last``, only sound ends count, and only the best of them is exact.
    """
    bounds, size = lower_bounds(turns), len(turns)
    best: dict[tuple[int, str], tuple[int, str]] = {}
    incumbent: tuple[int, str] | None = None
    stack = [(cost, letters, 0, state) for state, (cost, letters) in entries.items()]
    stack.sort(reverse=True)
    while stack:
        cost, letters, i, state = stack.pop()
        known = best.get((i, state))
        if known is not None and known <= (cost, letters):
            continue  # a prefix that is no worse got here before
        if incumbent is not None:
            least = cost + bounds[i]
            if (least, letters) > incumbent if last else least > incumbent[0] + DETOUR:
                continue
        best[i, state] = cost, letters
        if i == size and (not last or state in ENDS) and (incumbent is None or (cost, letters) < incumbent):
            incumbent = cost, letters
        # Users and assistants can be made up; a system turn can only be kept.
        made = FOLLOWS[state][-1]
        ways = [(cost + INSERT_COST, letters + INSERT, i, made)]
        if i < size:
            role, _, fault = turns[i]
            ways.append((cost + DELETE_COST, letters + DELETE, i + 1, state))
            if fault not in ("blank", "duplicate"):
                stay = cost + TRUNCATED_COST * (fault == "truncated")
                ways.append((stay + REROLE_COST, letters + REROLE, i + 1, made))
                if role and role[0] in FOLLOWS[state]:
                    ways.append((stay, letters + KEEP, i + 1, role[0]))
        ways.sort(key=lambda way: (way[0] + bounds[way[2]], way[1]), reverse=True)
        stack += ways
    return {state: repair for (i, state), repair in best.items()
            if i == size and (state in ENDS or not last)}


def apply_edits(turns: list[Turn], letters: str, state: str) -> tuple[list[tuple[str, str | None, str | None]], str]:
    """(letter, role, text) of every edit, where deleted turns have neither, and the state reached."""
    steps, at = [], 0
    for letter in letters:
        if letter == INSERT:
            role, text = NAMES[FOLLOWS[state][-1]], ""
        else:
            role, text, _ = turns[at]
            at += 1
            if letter == REROLE:
                role = NAMES[FOLLOWS[state][-1]]
        if letter == DELETE:
            steps.append((letter, None, None))
        else:
            steps.append((letter, role, text))
            state = role[0]
    return steps, state


def repair(turns: Iterator[Turn], segment: int = SEGMENT) -> Iterator[tuple[int, list]]:
    """Repair one conversation; yields (cost, steps) for one stretch after another.

    Only the costs' sum has a meaning of its own. Memory is bounded by a segment
    and what the repairs still possible disagree on.
    """
    open_: list[Turn] = []  # turns from where the repairs begin to differ
    state, repairs, last = "", {"": (0, "")}, False
    while not last:
        chunk = list(islice(turns, segment))
        last = len(chunk) < segment
        repairs = search(chunk, repairs, last)
        open_ += chunk
        if last:
            cost, agreed = min(repairs.values())
        else:
            cost, agreed = 0, commonprefix([letters for _, letters in repairs.values()])
        steps, state = apply_edits(open_, agreed, state)
        open_ = open_[len(agreed) - agreed.count(INSERT):]
        repairs = {end: (c, letters[len(agreed):]) for end, (c, letters) in repairs.items()}
        yield cost, steps


def ordered_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """(key, turn, role, text, fault) with each conversation together and in order.

    A turn's fault is the first that applies: blank (nothing but white space),
    duplicate (role and text occurred before) or truncated (the last character is no
    full stop, exclamation or question mark). Turns without a number come first,
    those of one number by role and text. Null roles and texts count as empty.
    """
    end = F.substring(F.rtrim(F.col("text"), F.lit(SPACE)), -1, 1)
    before = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    fault = (F.when(end == "", FAULTS[0]).when(before, FAULTS[1])
             .when(~end.isin(".", "!", "?"), FAULTS[2]))
    return (turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                         F.coalesce(F.col(role), F.lit("")).alias("role"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
            .repartition("key").withColumn("fault", fault)
            .sortWithinPartitions("key", "turn", "role", "text"))


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(key, its rows without the key) of ordered rows; take all rows of one before the next."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    row = next(rows, None)

    def own(key: object) -> Iterator[tuple]:
        nonlocal row
        while row is not None and row[0] == key:
            this, row = row, next(rows, None)
            yield this[1:]

    while row is not None:
        yield row[0], own(row[0])


def in_batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows`` whose last column holds about ``limit`` characters at most."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[-1] or "") + 100
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)


def repaired_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """(key, step, edit, role, text): the turns of every repaired conversation and its deletions.

    ``edit`` is K (kept), R (other role), I (inserted, empty) or D (deleted: null
    role and text). An empty table gives an empty one.
    """
    fields = T.StructType([T.StructField(key, turns.schema[key].dataType), T.StructField("step", T.LongType()),
                           *(T.StructField(c, T.StringType()) for c in ("edit", "role", "text"))])
    schema = to_arrow_schema(fields)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches((
            (name, number, *step) for name, rows in conversations(batches)
            for number, step in enumerate(s for _, part in repair(row[1:] for row in rows) for s in part)), schema)

    return ordered_turns(turns, key, turn, role, text).mapInArrow(steps, fields)


COUNTS = ["gaps", *FAULTS, "illegal", "cost"]


def report(rows: Iterator[tuple]) -> tuple:
    """Counts, edit letters and digest of one conversation from its ordered rows."""
    counts, last_number, last_role = dict.fromkeys(COUNTS, 0), None, None

    def seen() -> Iterator[Turn]:
        nonlocal last_number, last_role
        for number, role, text, fault in rows:
            if number is not None:
                if last_number is not None:
                    counts["gaps"] += max(0, number - last_number - 1)
                last_number = number
            if fault:
                counts[fault] += 1
            if last_role is not None:
                counts["illegal"] += last_role[:1] + role[:1] not in ("su", "ua", "au")
            last_role = role
            yield role, text, fault

    digest, letters, joint = hashlib.sha256(), [], ""
    for cost, steps in repair(seen()):
        counts["cost"] += cost
        letters += [letter for letter, *_ in steps]
        for _, role, text in steps:
            if role is not None:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
    return *counts.values(), digest.hexdigest(), "".join(letters)


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and a digest of the result.

    gaps counts missing turn numbers between the first and the last; blank,
    duplicate and truncated count turns by fault; illegal counts neighbours that do
    not follow one another; audit has the letters of all edits; repaired_sha256 is
    the digest of the repaired turns as ``role:text`` lines.
    """
    fields = T.StructType([T.StructField(key, turns.schema[key].dataType),
                           *(T.StructField(c, T.LongType()) for c in COUNTS),
                           T.StructField("repaired_sha256", T.StringType()), T.StructField("audit", T.StringType())])
    schema = to_arrow_schema(fields)

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(((name, *report(rows)) for name, rows in conversations(batches)), schema)

    return ordered_turns(turns, key, turn, role, text).mapInArrow(reports, fields)
