"""Repair of chat conversations by secondary-sorted streaming.

Rows are dealt out by conversation and sorted by turn, so one pass sees each conversation from its
first row to its last, over as many Arrow batches as it takes. The pass carries the cheapest edits
that lead to each stage of a well-formed conversation: an optional system turn, then user and
assistant in alternation. Of a conversation it holds these few costs, a running hash for each stage
and four bytes a row to trace the edits back; those go to a file once they are many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from tempfile import SpooledTemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters that count as white space.
SPACE = " \t\n\x0b\x0c\r"
#: Costs of the edits, and of leaving a truncated row in place.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Stages: nothing yet, after the system turn, after a user, after an assistant; by role initial the stage that follows.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NAMES = {"u": "user", "a": "assistant"}
#: What stands before the next row or the end: up to two inserted turns and the edit of the row.
LABELS = ("", "I", "II", "D", "K", "R", "IK", "IR", "IIK", "IIR")
#: What can be wrong with a row. Of equal rows the repeated ones come last in this order.
FAULTS = ("none", "truncated", "blank", "duplicate")
#: Bytes of trace that stay in memory, and rows of it that are read at once.
HELD, TRACE_ROWS = 16 << 20, 1 << 16

Row = tuple[int, int] | None  # of a stage: cost above the cheapest stage, rank of its edits in ASCII order


def _due(stage: int) -> str:
    """The role that an inserted or changed turn takes after a stage."""
    return "a" if stage == 2 else "u"


@lru_cache(maxsize=None)
def step(stages: tuple[Row, ...], role: str, fault: int) -> tuple[tuple[Row, ...], int, tuple]:
    """The stages after one more row, the cost that all share, and how each is reached: (stage before, edits) or None.

    Relative costs are bounded, so only few different ``stages`` exist and nearly every call is a lookup.
    """
    found: list = [None] * len(NEXT)

    def offer(stage: int, cost: int, before: int, label: str) -> None:
        new = (cost, stages[before][1], label, before)
        if found[stage] is None or new < found[stage]:
            found[stage] = new

    for before, known in enumerate(stages):
        if known is None:
            continue
        offer(before, known[0] + DELETE, before, "D")
        at, cost = before, known[0]
        for inserted in range(3 if before < 2 else 2):  # more would lead back to a stage passed already
            if fault < 2:
                left = cost + TRUNCATED * fault
                if role in NEXT[at]:
                    offer(NEXT[at][role], left, before, "I" * inserted + "K")
                offer(NEXT[at][_due(at)], left + REROLE, before, "I" * inserted + "R")
            at, cost = NEXT[at][_due(at)], cost + INSERT
    least = min(x[0] for x in found if x)
    order = sorted((x[1:3], i) for i, x in enumerate(found) if x)
    rank = {i: k for k, (_, i) in enumerate(order)}
    return (tuple(x and (x[0] - least, rank[i]) for i, x in enumerate(found)), least, tuple(x and (x[3], x[2]) for x in found))


class _Conversation:
    """What the pass carries of the conversation that it is in."""

    def __init__(self, key: str | None):
        self.key = key
        self.stages: tuple[Row, ...] = ((0, 0), None, None, None)
        self.cost = self.rows = self.illegal = self.turns = 0
        self.faults = np.zeros(4, np.int64)
        self.first = self.last = None
        self.before = ""
        self.hashes: list = [None] * len(NEXT)
        self.trace = SpooledTemporaryFile(max_size=HELD)

    def _hash(self, stage: int, label: str, line: tuple[str, str]):
        """The hash of the repaired text once the edits of ``label`` follow ``stage``."""
        known = self.hashes[stage]
        if label in ("", "D"):
            return known
        known = known.copy() if known else None
        for edit in label:
            role = line[0] if edit == "K" else NAMES[_due(stage)]
            text = f"{role}:{'' if edit == 'I' else line[1]}".encode("utf-8", "surrogatepass")
            if known:
                known.update(b"\n" + text)
            else:
                known = hashlib.sha256(text)
            stage = NEXT[stage][role[0]]
        return known

    def take(self, frame: pd.DataFrame) -> None:
        """Go on with the next rows of the conversation."""
        turns = frame["turn"].to_numpy()[frame["has_turn"].to_numpy(bool)]
        if len(turns):
            self.turns += int(np.count_nonzero(np.diff(turns))) + (self.last is None or turns[0] != self.last)
            self.first, self.last = turns[0] if self.first is None else self.first, turns[-1]
        self.faults += np.bincount(frame["fault"], minlength=4)
        trace = bytearray()
        for role, text, fault in zip(frame["role"], frame["text"], frame["fault"]):
            initial = role[:1]
            self.illegal += self.rows > 0 and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            self.stages, cost, moves = step(self.stages, initial if initial in ("s", "u", "a") else "", fault)
            self.cost += cost
            self.hashes = [m and self._hash(*m, (role, text)) for m in moves]
            trace += bytes(m[0] << 4 | LABELS.index(m[1]) if m else 0 for m in moves)
            self.rows += 1
        self.trace.write(trace)

    def report(self) -> tuple:
        """The row of the conversation once all its rows were taken."""
        ends = [(known[0] + INSERT * len(label), known[1], label, stage)
                for stage, label in ((0, ""), (1, "II"), (2, "I"), (3, "")) if (known := self.stages[stage])]
        cost, _, label, stage = min(ends)
        final = self._hash(stage, label, ("", "")) or hashlib.sha256()
        edits, end = [label], self.rows
        while end:
            begin = max(0, end - TRACE_ROWS)
            self.trace.seek(len(NEXT) * begin)
            moves = self.trace.read(len(NEXT) * (end - begin))
            for at in range(len(moves) - len(NEXT), -1, -len(NEXT)):
                move = moves[at + stage]
                edits.append(LABELS[move & 15])
                stage = move >> 4
            end = begin
        self.trace.close()
        gaps = 0 if self.first is None else int(self.last - self.first) + 1 - self.turns
        return (self.key, gaps, *self.faults[[2, 3, 1]].tolist(), self.illegal, self.cost + cost, "".join(reversed(edits)), final.hexdigest())


REPORT = "key string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _runs(frame: pd.DataFrame) -> Iterator[tuple[str | None, pd.DataFrame]]:
    """The rows of each conversation in a sorted batch."""
    keys = frame["key"].to_numpy(object)
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(frame)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield keys[a], frame.iloc[a:b]


def _reports(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in REPORT.split(", ")]
    current = None
    for frame in frames:
        done = []
        for key, rows in _runs(frame):
            if current is None or key != current.key:
                if current:
                    done.append(current.report())
                current = _Conversation(key)
            current.take(rows)
        if done:
            yield pd.DataFrame(done, columns=names)
    if current:
        yield pd.DataFrame([current.report()], columns=names)


def _filled(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("conv_id").cast("string").alias("key"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
                       F.col("turn").isNotNull().alias("has_turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _fault(text: Column, repeated: Column) -> Column:
    """The first fault of a row, as a position in ``FAULTS``."""
    trimmed = F.rtrim(text, F.lit(SPACE))
    return F.when(trimmed == "", 2).when(repeated, 3).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 1).otherwise(0)


def repair_reports(rows: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per ``conv_id``: ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` rows, each row counted for
    its first fault, ``illegal`` (neighbours that may not follow each other), ``cost``, ``audit`` and
    ``repaired_sha256`` (of the lines ``role:text``). ``audit`` has a letter for each edit in order:
    Keep, Rerole, Delete, Insert; of equally cheap ones the first in ASCII order. Null turns come
    first; rows of one turn are ordered by role and text. Null roles and texts count as empty, and
    rows without a ``conv_id`` form one conversation.
    """
    same = Window.partitionBy("key", "role", F.md5("text")).orderBy("has_turn", "turn")
    marked = _filled(rows).withColumn("fault", _fault(F.col("text"), F.row_number().over(same) > 1))
    found = (marked.repartition("key").sortWithinPartitions("key", "has_turn", "turn", "role", "text", "fault")
             .mapInPandas(_reports, REPORT))
    return found.select(F.col("key").cast(rows.schema["conv_id"].dataType).alias("conv_id"), *found.columns[1:])


def _edited(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Key, position, role, text and edit of each turn of the repaired conversations."""
    key, edits, stage, place = None, iter(""), 0, 0

    def turn(role: str, text: str, edit: str) -> tuple:
        nonlocal stage, place
        stage, place = NEXT[stage][role[0]], place + 1
        return key, place - 1, role, text, edit

    for frame in frames:
        for row_key, audit, role, text in zip(frame["key"], frame["audit"], frame["role"], frame["text"]):
            if audit is not None:  # stands before the rows of its conversation
                for edit in edits:
                    yield turn(NAMES[_due(stage)], "", edit)
                key, edits, stage, place = row_key, iter(audit), 0, 0
                continue
            while (edit := next(edits)) == "I":
                yield turn(NAMES[_due(stage)], "", edit)
            if edit != "D":
                yield turn(role if edit == "K" else NAMES[_due(stage)], text, edit)
    for edit in edits:
        yield turn(NAMES[_due(stage)], "", edit)


def _repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for turns in batched(_edited(frames), 1000):
        yield pd.DataFrame(turns, columns=["key", "position", "role", "text", "edit"])


def repaired_turns(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I).

    ``reports`` are the ``repair_reports`` of the same rows. The audit of a conversation is sorted
    in front of its rows, so they are edited in one pass as well.
    """
    none = F.lit(None).cast("string")
    audits = reports.select(F.col("conv_id").cast("string").alias("key"), F.lit(0).cast("long").alias("turn"), F.lit(False).alias("has_turn"),
                            F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    both = _filled(rows).withColumn("audit", none).unionByName(audits)
    found = (both.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), "has_turn", "turn", "role", "text")
             .mapInPandas(_repaired, "key string, position long, role string, text string, edit string"))
    return found.select(F.col("key").cast(rows.schema["conv_id"].dataType).alias("conv_id"), *found.columns[1:])
