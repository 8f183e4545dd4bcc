"""Repair of the turn order of conversations with the fewest edits.

A conversation is in order if it is empty or goes user, assistant, user, assistant and so on, with a
system turn before it or not. Turns can be kept, given another role or deleted, and empty turns can be
inserted; every edit has a cost. The cheapest repair follows from a table of costs: what it takes to set
right the rest of a conversation, given the kind of turn that came last.

Spark brings a conversation's turns together, last turn first, and a task reads them as a stream. Four costs
are all it carries from turn to turn, also from one batch to the next. For each turn it notes the best edit after
every kind of predecessor in one byte. When the first turn has been read, the notes are followed from the
first turn to the last. Notes and texts of a giant conversation wait on disk, so memory stays small.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # for a truncated turn that is not deleted
EDITS = DELETE + INSERT + KEEP + REROLE  # in alphabetical order: among equally cheap edits the first one wins

# What came last: 0 nothing, 1 a system turn, 2 a user turn, 3 an assistant turn.
NEXT_BY_ROLE = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NEXT_INSERTED = (2, 2, 3, 2)  # an inserted or renamed turn is a user's or an assistant's, whichever may follow
ROLE_OF = {2: "user", 3: "assistant"}
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)  # turns that are missing at the end

IN_MEMORY = 8 << 20  # bytes of a conversation that wait in memory
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


@functools.lru_cache(maxsize=100_000)
def _prepend(rest: tuple[int, ...], initial: str, must_go: bool, truncated: bool) -> tuple[int, tuple[int, ...], int]:
    """Costs with one more turn in front, less the smallest, which comes first; and the best edit in each state."""
    cost: list[float] = []
    for state in range(4):
        options = {DELETE: COSTS[DELETE] + rest[state]}
        if not must_go:
            options[REROLE] = COSTS[REROLE] + truncated * TRUNCATED_COST + rest[NEXT_INSERTED[state]]
            if initial in NEXT_BY_ROLE[state]:
                options[KEEP] = truncated * TRUNCATED_COST + rest[NEXT_BY_ROLE[state][initial]]
        cost.append(options)
    best = [min(options.values()) for options in cost]
    for _ in range(3):  # insertions may follow each other
        best = [min(b, COSTS[INSERT] + best[NEXT_INSERTED[state]]) for state, b in enumerate(best)]
    note = 0
    for state, options in enumerate(cost):
        options[INSERT] = COSTS[INSERT] + best[NEXT_INSERTED[state]]
        note |= next(k for k, edit in enumerate(EDITS) if options.get(edit) == best[state]) << (2 * state)
    least = min(best)
    return least, tuple(b - least for b in best), note


class _Pile:
    """A stack of turns; all but the latest ones wait in a temporary file that ends with the task."""

    def __init__(self):
        self.top, self.size, self.file, self.ends = [], 0, None, []

    def put(self, note: int, role: str, text: str) -> None:
        self.top.append((note, role, text))
        self.size += len(text) + 100
        if self.size > IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            self.ends.append(self.file.tell())
            pickle.dump(self.top, self.file)
            self.top, self.size = [], 0

    def take_all(self) -> Iterator[tuple[int, str, str]]:
        yield from reversed(self.top)
        for start in reversed(self.ends):
            self.file.seek(start)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


class _Conversation:
    """What is known of a conversation while its turns arrive, last one first."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.rest, self.base, self.pile = conv_id, AT_END, 0, _Pile()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.later_initial: str | None = None
        self.least = self.most = self.before = None
        self.distinct = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        if fault:
            self.counts[fault] += 1
        if self.later_initial is not None and initial + self.later_initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.later_initial = initial
        if turn is not None:
            self.distinct += turn != self.before
            self.most = turn if self.most is None else self.most
            self.least = self.before = turn
        least, self.rest, note = _prepend(self.rest, initial, fault in ("blank", "duplicate"), fault == "truncated")
        self.base += least
        self.pile.put(note, role, text)

    @property
    def gaps(self) -> int:
        return self.most - self.least + 1 - self.distinct if self.distinct else 0

    @property
    def cost(self) -> int:
        return self.base + self.rest[0]

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) in order; deleted turns are among them, inserted ones have an empty text."""
        state = 0
        for note, role, text in self.pile.take_all():
            while (edit := EDITS[note >> (2 * state) & 3]) == INSERT:
                state = NEXT_INSERTED[state]
                yield INSERT, ROLE_OF[state], ""
            if edit == KEEP:
                state = NEXT_BY_ROLE[state][role[:1]]
            elif edit == REROLE:
                state = NEXT_INSERTED[state]
                role = ROLE_OF[state]
            yield edit, role, text
        while AT_END[state]:
            state = NEXT_INSERTED[state]
            yield INSERT, ROLE_OF[state], ""


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[_Conversation]:
    """Complete conversations of a partition; one may span many batches."""
    current = None
    for batch in batches:
        for conv_id, has_turn, turn, role, text, fault in zip(*(batch[c].array for c in (
                "conv_id", "has_turn", "turn", "role", "text", "fault"))):
            conv_id = None if pd.isna(conv_id) else int(conv_id)
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current
                current = _Conversation(conv_id)
            if has_turn:
                current.add(None if pd.isna(turn) else int(turn), role, text, fault or None)
    if current is not None:
        yield current


def _last_turn_first(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Turns with their first fault, gathered by conversation in descending order.

    Duplicates are found by a window over the same partitioning, so the rows are shuffled once.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("has_turn"),
                        F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    if conv_ids is not None:
        none = [F.lit(False).alias("has_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text")]
        rows = rows.unionByName(conv_ids.select(F.col("conv_id").cast("long").alias("conv_id"), *none))
    same = Window.partitionBy("conv_id", "has_turn", "said").orderBy(F.col("turn").asc_nulls_first())
    said = F.sha2(F.to_json(F.struct("role", "text")), 256)
    fault = F.when(~F.col("text").rlike(WORD_CHARACTER), "blank").when(F.col("nth") > 1, "duplicate").when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("")
    marked = rows.repartition("conv_id").withColumn("said", said).withColumn("nth", F.row_number().over(same))
    return marked.withColumn("fault", F.when(F.col("has_turn"), fault)).drop("said").sortWithinPartitions(
        "conv_id", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("nth"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after the cheapest repair: conv_id, position (from 0), edit, role, text.

    ``turns`` has conv_id, turn, role and text. Turns are taken by ``turn``, nulls first, and equal ones by role and text;
    null roles and texts count as empty. Only turns whose role starts with s, u or a can be kept. Blank turns and repetitions
    of an earlier turn (same role and text) must be deleted. Edits are K (keep), R (another role) and I (inserted); deleted turns
    are left out. Among equally cheap repairs, the one whose edits, deletions (D) included, come first in the alphabet is taken.
    """
    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for conversation in _conversations(batches):
            kept = (turn for turn in conversation.repaired() if turn[0] != DELETE)
            for position, (edit, role, text) in enumerate(kept):
                rows.append((conversation.conv_id, position, edit, role, text))
                size += len(text) + 100
                if size > IN_MEMORY:
                    yield _frame(rows, ["conv_id", "position", "edit", "role", "text"])
                    rows, size = [], 0
        yield _frame(rows, ["conv_id", "position", "edit", "role", "text"])

    return _last_turn_first(turns, None).mapInPandas(repair, "conv_id long, position long, edit string, role string, text string")


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})


AUDIT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def audit_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation on what is wrong with it and how ``repair_conversations`` mends it.

    gaps: turn numbers missing between the least and the greatest; blank, duplicate, truncated: turns by their first fault
    (truncated: not ending in a full stop, exclamation or question mark); illegal: neighbours that may not follow each
    other; cost and audit: the repair's cost and edits, one letter each; repaired_sha256: digest of its lines ``role:text``.

    ``conv_ids`` may name conversations (conv_id, repetitions allowed) that have a row even if no turn of them is left.
    """
    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conversation in _conversations(batches):
            edits, digest, between = [], hashlib.sha256(), b""
            for edit, role, text in conversation.repaired():
                edits.append(edit)
                if edit != DELETE:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            rows.append((conversation.conv_id, conversation.gaps, *conversation.counts.values(), conversation.cost,
                         "".join(edits), digest.hexdigest()))
            if len(rows) == 1000:
                yield _frame(rows, AUDIT)
                rows = []
        yield _frame(rows, AUDIT)

    texts = ("audit", "repaired_sha256")
    schema = ", ".join(f"{c} {'string' if c in texts else 'long'}" for c in AUDIT)
    return _last_turn_first(turns, conv_ids).mapInPandas(audit, schema)
