"""Find and repair faults in the structure of conversations, with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn.
Each turn can be kept, given another role or deleted, and empty turns can be inserted. The cheapest
edits are a shortest path through a lattice: a node is (turn, role that came last), an arc is an
edit with its cost.

The path is found by auction. Every node has a price that never exceeds its distance to the end.
A path grows from the origin along arcs whose cost equals the difference in price. Where none leads
on, the last node's price rises to the least that its arcs ask for and the path draws back by one
node. Once the path arrives, prices along it are exact distances. Of several cheapest paths the
one whose edits come first in the alphabet is traced over such tight arcs.

Conversations are solved from the last block of turns to the first. A block hands only the prices
of its entry nodes on, so the work is in proportion to the number of turns. Every turn reaches its
task twice: first one character that tells its role and fault, then its text. The edits are thus
known when the texts stream by, and however long a conversation is, none but its characters
are kept.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from barlake.llm.tables import map_batches

BLOCK = 16  # turns solved at once
BATCH_ROWS = 2000

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn costs nothing

# What came last: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

# A turn is one character: its role's initial (or "-"), in upper case if it is truncated.
# "x" is a turn that has to go, "." the end of the conversation.
END = "."


def _arcs(turn: str, last: int) -> list[tuple[str, int, int, int]]:
    """(edit, cost, 1 if the turn is passed, role that comes last then), by edit."""
    follows = FOLLOWS[last]
    insert = ("I", INSERT, 0, follows)
    if turn == END:
        return [insert] if last in (SYSTEM, USER) else [("", 0, 1, last)]
    arcs = [("D", DELETE, 1, last), insert]
    if turn != "x":
        extra = TRUNCATED if turn.isupper() else 0
        role = INITIALS.get(turn.lower())
        if role == follows or (last, role) == (NOTHING, SYSTEM):
            arcs.append(("K", extra, 1, role))
        arcs.append(("R", REROLE + extra, 1, follows))
    return arcs


class Auction:
    """Node prices of one block of turns, given the exact distances from its exit nodes on."""

    def __init__(self, turns: str, exits: tuple[int, ...]):
        self.turns = turns
        self.prices = [[min(exits)] * 4 for _ in turns] + [list(exits)]

    def distance(self, turn: int, last: int) -> int:
        """The exact distance of a node, which becomes its price."""
        path = [(turn, last)]
        while path[-1][0] < len(self.turns):
            at, last = path[-1]
            least, best = min(
                (cost + self.prices[at + passed][role], (at + passed, role))
                for _, cost, passed, role in _arcs(self.turns[at], last))
            if self.prices[at][last] < least:
                self.prices[at][last] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        return self.prices[path[0][0]][path[0][1]]

    def trace(self, last: int) -> tuple[tuple[tuple[str, int, int], ...], int]:
        """((edit, cost, role), ...) of the first cheapest path from ``last``, and its exit's role."""
        at, edits = 0, []
        left = self.distance(at, last)
        while at < len(self.turns):
            for edit, cost, passed, role in _arcs(self.turns[at], last):
                tight = cost + self.prices[at + passed][role] == left
                if tight and cost + self.distance(at + passed, role) == left:
                    break
            at, last, left = at + passed, role, left - cost
            if edit:
                edits.append((edit, cost, role))
        return tuple(edits), last


@lru_cache(1 << 16)
def entry_distances(turns: str, exits: tuple[int, ...]) -> tuple[int, ...]:
    auction = Auction(turns, exits)
    return tuple(auction.distance(0, last) for last in range(4))


@lru_cache(1 << 16)
def traced(turns: str, exits: tuple[int, ...], last: int) -> tuple[tuple[tuple[str, int, int], ...], int]:
    return Auction(turns, exits).trace(last)


def cheapest_edits(turns: str) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, role afterwards) in order, for a conversation of one character a turn."""
    turns += END
    blocks = range(0, len(turns), BLOCK)
    # Distances are kept less the smallest of them, so equal blocks are solved once.
    exits, later = (0,) * 4, []
    for low in reversed(blocks):
        later.append(exits)
        entry = entry_distances(turns[low: low + BLOCK], exits)
        exits = tuple(d - min(entry) for d in entry)
    last = NOTHING
    for low in blocks:
        edits, last = traced(turns[low: low + BLOCK], later.pop(), last)
        yield from edits


def diagnosed(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and name the first fault of each.

    Takes conv_id, turn, role and text; other columns are left out. Turns are in order of ``turn``
    (nulls first), equal ones by role and text. ``fault`` is blank (no visible text), duplicate (role
    and text came before in the conversation), truncated (the text doesn't end in ``.``, ``!`` or
    ``?``) or null. ``illegal`` says that the role may not follow the one before. A null role or text
    counts as empty. Turns without a conv_id make up one conversation.
    """
    # All later steps work on whole conversations and need no further shuffle.
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("number")
    initial = F.substring("role", 1, 1)
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("nth") > 1, "duplicate") \
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    return rows.withColumn("number", F.row_number().over(ordered)).withColumn(
        "illegal", (F.col("number") > 1) & ~F.concat(F.lag(initial).over(ordered), initial).isin("su", "ua", "au")
    ).withColumn("nth", F.row_number().over(same)).withColumn("fault", fault).drop("nth")


def _passed_twice(turns: DataFrame) -> DataFrame:
    """Diagnosed turns in order: of each conversation first all codes, then all texts."""
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*INITIALS), initial).otherwise("t")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(
        F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    return turns.withColumn("code", code).withColumn("again", F.explode(F.array(F.lit(False), F.lit(True)))) \
        .withColumn("text", F.when(F.col("again"), F.col("text"))) \
        .sortWithinPartitions("conv_id", "again", "number")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple]]]:
    """(first row, (edit, cost, role, text) ...) of each conversation."""
    def edited(rows):
        codes, first = [], None
        for first in rows:
            if first["again"]:
                break
            codes.append(first["code"])
        for edit, cost, last in cheapest_edits("".join(codes)):
            if edit == "I":
                yield edit, cost, ROLES[last], ""
                continue
            row = first or next(rows)
            first = None
            yield edit, cost, ROLES[last] if edit == "R" else row["role"], row["text"]

    rows = (row for batch in batches for row in batch.to_pylist())
    for _, turns in groupby(rows, key=itemgetter("conv_id")):
        first = next(turns)
        yield first, edited(chain([first], turns))


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _repaired(id_type: pa.DataType):
    names = ["conv_id", "place", "edit", "role", "text"]
    types = [id_type, pa.int64(), pa.string(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for first, edits in _edits(batches):
            place = 0
            for edit, _, role, text in edits:
                if edit != "D":
                    rows.append((first["conv_id"], place, edit, role, text))
                    place += 1
                if len(rows) == BATCH_ROWS:
                    yield _batch(rows, names, types)
                    rows = []
        if rows:
            yield _batch(rows, names, types)
    return run


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]


def _reported(id_type: pa.DataType):
    names = ["conv_id", *COUNTS, "cost", "audit", "repaired_sha256"]
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for first, edits in _edits(batches):
            total, audit, digest, between = 0, [], hashlib.sha256(), ""
            for edit, cost, role, text in edits:
                total += cost
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            rows.append((first["conv_id"], *[first[c] for c in COUNTS], total, "".join(audit), digest.hexdigest()))
            if len(rows) == BATCH_ROWS:
                yield _batch(rows, names, types)
                rows = []
        if rows:
            yield _batch(rows, names, types)
    return run


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations, turn by turn: conv_id, place (from 0), edit, role, text.

    ``edit`` is K for a turn that was kept, R for one with a new role and I for an inserted, empty
    one. A conversation of which nothing is left has no rows. See ``diagnosed`` for odd input.
    """
    rows = _passed_twice(diagnosed(turns)).select("conv_id", "again", "code", "role", "text")
    kind = turns.schema["conv_id"].dataType
    return rows.transform(map_batches, _repaired(to_arrow_type(kind)),
                          f"conv_id {kind.simpleString()}, place bigint, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the edits that repair it.

    Returns conv_id, gaps (turn numbers missing between the first and the last), the number of blank,
    duplicate and truncated turns, illegal (turns whose role may not follow the one before), the
    edits' cost, audit (their initials in order: D, I, K, R) and repaired_sha256 (of the repaired
    ``role:text`` lines). See ``diagnosed`` for odd input.
    """
    whole = Window.partitionBy("conv_id")
    # Turns are in order, so a turn number is new where it differs from the one before.
    rows = diagnosed(turns).withColumn("fresh", ~F.col("turn").eqNullSafe(F.lag("turn").over(whole.orderBy("number"))))
    span = F.max("turn").over(whole) - F.min("turn").over(whole) + 1
    rows = rows.withColumn("gaps", F.coalesce(
        span - F.count_if(F.col("fresh") & F.col("turn").isNotNull()).over(whole), F.lit(0)))
    for fault in ("blank", "duplicate", "truncated"):
        rows = rows.withColumn(fault, F.count_if(F.col("fault") == fault).over(whole))
    rows = rows.withColumn("illegal", F.count_if("illegal").over(whole))
    kind = turns.schema["conv_id"].dataType
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    return _passed_twice(rows).select("conv_id", "again", "code", "role", "text", *COUNTS).transform(
        map_batches, _reported(to_arrow_type(kind)),
        f"conv_id {kind.simpleString()}, {counts}, cost bigint, audit string, repaired_sha256 string")
