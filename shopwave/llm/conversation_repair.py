"""Repair conversations at the least cost, so that roles alternate and no turn is broken.

A repaired conversation has an optional system turn and then pairs of user and assistant. Turns
can be kept, deleted, given another role, or inserted. The cheapest edits come from a Viterbi
search from the last turn back. A long conversation is cut into chunks that are searched side by
side, each from a guess of the costs after it. Only differences between these costs matter:
where a chunk's guess and the costs its successor found differ by a constant, its result
stands, otherwise it is searched again from the found costs. After that, the stitched costs
lead a forward pass to the least edits among equally cheap ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwave.session import drop_stored, stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
CHUNK_TURNS = 128

#: A turn is one byte: four times its fault plus its role's place in this string, 3 if missing.
ROLES = "sua"
FAULTS = ("none", "truncated", "duplicate", "blank")

# States say what the repaired conversation ends with: nothing, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the state after an inserted turn or one with a new role
#: Costs after the last turn: only nothing and an assistant turn may end a conversation.
END = (0, 2 * INSERT_COST, INSERT_COST, 0)

SPACES = " \t\n\v\f\r"
Costs = tuple[int, int, int, int]


@lru_cache(1 << 16)
def step(turn: int, after: Costs) -> tuple[Costs, int, tuple[tuple[str, int], ...]]:
    """Costs before a turn, given those after it: as differences to the least, the least, and
    per state the edits that lead through the turn, with the state they reach."""
    fault, role = divmod(turn, 4)
    late = TRUNCATED_COST if fault == 1 else 0
    options: list[list[tuple[int, str, int]]] = []
    for state in range(4):
        found = [(DELETE_COST + after[state], DELETE, state)]
        if fault < 2:
            keeps = SYSTEM if role == 0 and state == START else role + 1 if role + 1 == NEXT[state] else None
            if keeps is not None:
                found.append((late + after[keeps], KEEP, keeps))
            found.append((late + REROLE_COST + after[NEXT[state]], REROLE, NEXT[state]))
        options.append(found)
    costs = [min(found)[0] for found in options]
    for _ in range(2):
        costs = [min(costs[state], INSERT_COST + costs[NEXT[state]]) for state in range(4)]
    edits = []
    for state in range(4):
        text, at = "", state
        while True:  # the least letter that keeps the cost
            choices = [(letter, to) for cost, letter, to in options[at] if cost == costs[at]]
            if costs[at] == INSERT_COST + costs[NEXT[at]]:
                choices.append((INSERT, NEXT[at]))
            letter, at = min(choices)
            text += letter
            if letter != INSERT:
                break
        edits.append((text, at))
    least = min(costs)
    return tuple(c - least for c in costs), least, tuple(edits)


def search(turns: bytes, after: Costs) -> tuple[Costs, int]:
    """Costs before a chunk as differences to the least, and that least cost."""
    total = 0
    for turn in reversed(turns):
        after, least, _ = step(turn, after)
        total += least
    return after, total


def trace(turns: bytes, after: Costs) -> list[tuple[str, int]]:
    """Per state before a chunk, its least edits and the state they reach."""
    moves = []
    for turn in reversed(turns):
        after, _, edits = step(turn, after)
        moves.append(edits)
    out = []
    for state in range(4):
        text = []
        for edits in reversed(moves):
            edit, state = edits[state]
            text.append(edit)
        out.append(("".join(text), state))
    return out


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)


_CHUNKS = "conv_id long, chunk long, turns binary, after array<long>, before array<long>, least long"


def _chunks(length: int):
    """Cut ordered turns into chunks, where conversations change and every ``length`` turns."""
    names = ["conv_id", "chunk", "turns", "after", "before", "least"]

    def row(conv_id: int, chunk: int, turns: bytearray) -> tuple:
        before, least = search(bytes(turns), END)
        return conv_id, chunk, bytes(turns), list(END), list(before), least

    def run(batches):
        conv_id, chunk, turns, rows = None, 0, bytearray(), []
        for batch in batches:
            for key, part, code in zip(*(c.to_pylist() for c in batch.columns)):
                if turns and (key != conv_id or len(turns) == length):
                    rows.append(row(conv_id, chunk, turns))
                    chunk, turns = chunk + 1, bytearray()
                if not turns:
                    conv_id, chunk = key, max(chunk, part << 32)
                turns.append(code)
            if rows:
                yield _batch(rows, names)
                rows = []
        if turns:
            yield _batch([row(conv_id, chunk, turns)], names)
    return run


def _again(batches):
    """Search chunks again from the costs that their successors found."""
    for batch in batches:
        rows = []
        for conv_id, chunk, turns, after, before, least, found in zip(*(c.to_pylist() for c in batch.columns)):
            if found is not None and found != after:
                after, (before, least) = found, search(turns, tuple(found))
            rows.append((conv_id, chunk, turns, list(after), list(before), least))
        if rows:
            yield _batch(rows, ["conv_id", "chunk", "turns", "after", "before", "least"])


def _settled(chunks: DataFrame) -> DataFrame:
    """Fix-up passes until every chunk started from its successor's costs, up to a constant."""
    following = F.lead("before").over(Window.partitionBy("conv_id").orderBy("chunk"))
    while True:
        found = chunks.withColumn("found", following)
        if found.where("found <> after").isEmpty():
            return chunks
        last, chunks = chunks, stored(found.mapInArrow(_again, _CHUNKS))
        drop_stored(chunks.sparkSession, last)


_AUDITS = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audit(batches):
    """Join the chunks of each conversation, which come in order, to its edits and faults."""
    names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def row(conv_id: int, chunks: list[tuple]) -> tuple:
        state, edits = START, []
        for turns, after, _, _ in chunks:
            edit, state = trace(turns, tuple(after))[state]
            edits.append(edit)
        edits.append(INSERT * (END[state] // INSERT_COST))
        codes = np.frombuffer(b"".join(c[0] for c in chunks), np.uint8)
        faults, roles = np.bincount(codes // 4, minlength=4), codes % 4
        pairs = roles[:-1] * 4 + roles[1:]
        legal = np.isin(pairs, [4 * ROLES.index(a) + ROLES.index(b) for a, b in ("su", "ua", "au")])
        cost = chunks[0][2][START] + sum(c[3] for c in chunks)
        return conv_id, int(faults[3]), int(faults[2]), int(faults[1]), int((~legal).sum()), cost, "".join(edits)

    key, chunks = None, []
    for batch in batches:
        rows = []
        for conv_id, *chunk in zip(*(c.to_pylist() for c in batch.columns)):
            if chunks and conv_id != key:
                rows.append(row(key, chunks))
                chunks = []
            key = conv_id
            chunks.append(chunk)
        if rows:
            yield _batch(rows, names)
    if chunks:
        yield _batch([row(key, chunks)], names)


_TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


class _Repair:
    """Writes repaired turns of one conversation after another."""

    def __init__(self):
        self.rows: list[tuple] = []
        self.begin(None, "")

    def begin(self, conv_id: int | None, audit: str) -> None:
        self._conv_id, self._edits, self._place, self._state = conv_id, iter(audit), 0, START

    def _add(self, role: str, text: str) -> None:
        self.rows.append((self._conv_id, self._place, role, text))
        self._place += 1

    def _next_role(self) -> str:
        self._state = NEXT[self._state]
        return "assistant" if self._state == ASSISTANT else "user"

    def turn(self, role: str, text: str) -> None:
        while (edit := next(self._edits)) == INSERT:
            self._add(self._next_role(), "")
        if edit == KEEP:
            self._state = ROLES.index(role[0]) + 1
            self._add(role, text)
        elif edit == REROLE:
            self._add(self._next_role(), text)

    def end(self) -> None:
        """What follows the last turn can only be insertions."""
        for _ in self._edits:
            self._add(self._next_role(), "")

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [()] * 4
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TURNS.types)], schema=_TURNS)


def _apply(batches):
    """Apply each conversation's edits, which come before its turns."""
    repair = _Repair()
    for batch in batches:
        for conv_id, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                repair.end()
                repair.begin(conv_id, audit)
            else:
                repair.turn(role, text)
        yield repair.take()
    repair.end()
    yield repair.take()


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Repair ``conv_id, turn, role, text``. Returns an audit of each conversation and the
    repaired turns.

    A turn's first fault counts: blank (nothing but white space), duplicate (role and text came
    before in the conversation), truncated (no ``.``, ``!`` or ``?`` at the end). Blank and
    duplicate turns are deleted. Keeping a truncated turn costs as much as an insertion. Inserted
    turns are empty.

    Audits: ``conv_id, gaps`` (missing numbers between the first and last turn), ``blank,
    duplicate, truncated, illegal`` (neighbours whose roles cannot follow each other), ``cost``
    and ``audit``, the edits' initials in order; of equally cheap edits the least in ASCII. Turns:
    ``conv_id, place, role, text``; the rows of a conversation lie together and in order.

    Null turns come first; turns of one number go by role and text (by its first 64 characters,
    then by a hash). Null roles and texts are empty. Rows without conv_id are left out. A
    conversation's turns meet in one task as one byte each; its texts pass through one in order.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    body = F.rtrim(text, F.lit(SPACES))
    order = ["conv_id", "turn", "role", "head", "digest"]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.substring(text, 1, 64).alias("head"), F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("digest"),
        F.when(body == "", 3).when(F.right(body, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1).alias("fault"))
    slim = rows.drop("text")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn")))
    fault = F.when((F.col("fault") < 3) & (copy > 1), 2).otherwise(F.col("fault"))
    place = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    code = 4 * fault + F.when((F.col("role") == "") | (place == 0), 3).otherwise(place - 1)
    ordered = slim.withColumn("code", code).repartitionByRange(*order).sortWithinPartitions(*order)
    cut = ordered.select("conv_id", F.spark_partition_id().cast("long").alias("part"), "code").mapInArrow(_chunks(chunk_turns), _CHUNKS)
    chunks = _settled(stored(cut))

    audits = stored(chunks.select("conv_id", "turns", "after", "before", "least", "chunk").repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
                    .drop("chunk").mapInArrow(_audit, _AUDITS))
    gaps = slim.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    together = audits.select("conv_id", "audit").unionByName(rows.drop("fault"), allowMissingColumns=True)
    repaired = (together.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order[1:])
                .select("conv_id", "audit", "role", "text").mapInArrow(_apply, "conv_id long, place long, role string, text string"))
    return gaps.join(audits, "conv_id"), repaired
