"""Repair the structure of conversations with the cheapest edits.

A sound conversation starts with an optional system turn, and then user and assistant take turns, the
assistant last. Turns are kept (K), given another role (R) or deleted (D), and empty ones are inserted
(I). The letters of a conversation's edits are its audit.

All turns of a conversation pass through one task in order, a batch at a time, so that no task holds a
whole conversation. A first pass from the last turn to the first one finds the least cost from every
point on. A second pass goes forwards. Among the edits that keep to that cost, it takes those with the
alphabetically least audit: the edits of a batch are ranked by their audits of 1, 2, 4, ... letters,
each rank made of two ranks of half the length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Edits in alphabetical order.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
#: What deletions, insertions and changes of a role cost, and a kept turn that breaks off.
DELETED, INSERTED, REROLED, TRUNCATED = 3, 2, 2, 1
#: States: nothing so far, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that an inserted turn or one with a changed role leads to.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: Cost to complete a conversation behind its last turn, from each state.
AT_END = np.array([0, 2 * INSERTED, INSERTED, 0])
NEVER = 1 << 20
WHITE = " \t\n\x0b\x0c\r"


def edit_costs(after: np.ndarray, role: np.ndarray, fault: np.ndarray) -> np.ndarray:
    """Least cost from each turn on, by state and first edit.

    ``after`` has the least costs behind each turn by state, ``role`` the state that its own role
    leads to (START for other roles), ``fault`` 2 if it has to be deleted and 1 if it breaks off.
    """
    costs = np.full((len(role), 4, 4), NEVER)
    costs[:, :, DELETE] = DELETED + after
    stays = (fault < 2)[:, None]
    extra = TRUNCATED * fault[:, None]
    fits = (role[:, None] == NEXT) | ((role[:, None] == SYSTEM) & (np.arange(4) == START))
    costs[:, :, KEEP] = np.where(stays & fits, extra + np.take_along_axis(after, role[:, None], 1), NEVER)
    costs[:, :, REROLE] = np.where(stays, REROLED + extra + after[:, NEXT], NEVER)
    for _ in range(3):
        costs[:, :, INSERT] = INSERTED + costs.min(2)[:, NEXT]
    return costs


@lru_cache(maxsize=None)
def _before(after: tuple[int, ...], role: int, fault: int) -> tuple[int, ...]:
    """Least costs before a turn, less the smallest of them, so that few cases ever occur."""
    least = edit_costs(np.array([after]), np.array([role]), np.array([fault])).min(2)[0]
    return tuple((least - least.min()).tolist())


def _with_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``after``, the relative costs behind each turn, and ``last``. Turns come last to first."""
    current, costs = object(), ()
    for batch in batches:
        found, last = [], []
        for conv, role, fault in zip(*(batch[x].to_pylist() for x in ("conv_id", "state", "weight"))):
            last.append(conv != current)
            if conv != current:
                current, costs = conv, tuple(AT_END.tolist())
            found.append(costs)
            costs = _before(costs, role, fault)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(found, pa.list_(pa.int32())), pa.array(last, pa.bool_())],
            [*batch.schema.names, "after", "last"])


def least_audits(cheapest: np.ndarray, goes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The edits with the alphabetically least audits from the given nodes on, one after another.

    ``cheapest`` says by node and edit whether the edit keeps to the least cost, and ``goes`` which
    node it leads to. Paths end at nodes without such an edit. An edit is numbered by its node times
    four plus its place in the alphabet.
    """
    ends = ~cheapest.any(1)
    rank = np.where(cheapest, np.arange(1, 5), 5)
    rank[ends] = 0
    goes = np.where(ends[:, None], np.arange(len(goes))[:, None], goes).ravel()
    best = rank.argmin(1)
    rank, follow, jumps = rank.ravel(), 4 * goes + best[goes], []
    while True:
        jumps.append(follow)
        # twice as many letters: those known so far and as many from the edit that follows them
        rank = np.unique(rank * (rank.max() + 1) + rank[follow], return_inverse=True)[1]
        if ends[follow // 4].all():
            break
        follow = follow[follow]
    path = 4 * starts + rank.reshape(-1, 4).argmin(1)[starts]
    for follow in reversed(jumps):
        path = np.stack((path, follow[path]), 1).ravel()
        path = path[~ends[path // 4]]
    return path


def _with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the rows of each conversation, first to last, into its edits."""
    state = START
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        last = batch["last"].to_numpy(zero_copy_only=False)
        role, fault = (batch[x].to_numpy().astype(np.int64) for x in ("state", "weight"))
        after = batch["after"].flatten().to_numpy().reshape(n, 4).astype(np.int64)
        # a place for each turn, one behind every conversation, and one where the batch ends
        place = np.arange(n) + np.cumsum(last) - last
        size = place[-1] + 2
        costs = np.full((size, 4, 4), NEVER)
        costs[place] = edit_costs(after, role, fault)
        behind = place[last] + 1
        costs[behind, :, INSERT] = INSERTED + AT_END[NEXT]
        least = costs.min(2)
        least[behind] = AT_END
        cheapest = (costs == least[:, :, None]) & (costs < NEVER)
        goes = np.zeros((size, 4, 4), np.int64)
        at = 4 * np.arange(size)[:, None]
        goes[:, :, DELETE], goes[:, :, INSERT], goes[:, :, REROLE] = at + 4 + np.arange(4), at + NEXT, at + 4 + NEXT
        goes[place, :, KEEP] = 4 * place[:, None] + 4 + role[:, None]
        starts = 4 * np.concatenate(([0], behind[behind < size - 1] + 1))
        starts[0] += state
        # behind the last place there is nothing, and no cheapest edit leads there
        goes = np.minimum(goes, 4 * size - 1)
        path = least_audits(cheapest.reshape(-1, 4), goes.reshape(-1, 4), starts)
        reached = goes.ravel()[path] % 4
        state = START if last[-1] else reached[-1]

        edit, row = path % 4, np.searchsorted(place, path // 16, "right") - 1
        inserted, own = edit == INSERT, pa.array(row)
        named = np.array([None, "system", "user", "assistant"], object)[reached]
        turn = pa.array(row, mask=inserted)
        role_before = batch["role"].take(turn)
        changed = pa.array(np.where(inserted | (edit == REROLE), named, None), pa.string())
        role_after = pc.if_else(pa.array(edit == KEEP), role_before, changed)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"].take(own), batch["turn"].take(turn), role_before, batch["text"].take(turn),
             batch["fault"].take(turn), pa.array(np.array(list(EDITS), object)[edit], pa.string()), role_after],
            ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"])


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order.

    ``conversations`` has ``conv_id``, ``turn`` (a number that orders the turns), ``role`` and
    ``text``; other columns play no part. Null turns come first; equal ones are ordered by role and
    text. A null role or text counts as an empty one. Roles are told apart by their first letter.

    A turn's ``fault`` is ``blank`` without any text but white space, else ``duplicate`` if an earlier
    turn of the conversation has the same role and text, else ``truncated`` if the text doesn't end
    with ``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted.

    Returns a row for each edit: ``conv_id``, ``turn``, ``role``, ``text`` and ``fault`` of the turn
    (null for inserted ones), the letter of the ``edit``, and ``new_role``, null for deleted turns.
    The rows of a conversation come together and in order within a partition.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    end, initial = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)), F.left("role", F.lit(1))
    rows = rows.withColumn("copy", F.row_number().over(same)).withColumn(
        "fault", F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")).withColumns({
            "weight": F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2),
            "state": F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
            .otherwise(START)})
    order = ("role", "text", "copy")
    costed = rows.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), *map(F.desc, order)).mapInArrow(
        _with_costs, rows.select("*", F.lit([0]).cast("array<int>").alias("after"), F.lit(True).alias("last")).schema)
    edits = rows.select("conv_id", "turn", "role", "text", "fault", F.lit("").alias("edit"),
                        F.lit("").alias("new_role")).schema
    for field in edits.fields:
        field.nullable = True
    return costed.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), *order).mapInArrow(_with_edits, edits)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Report:
    """What is known of a conversation after some of its edits."""

    def __init__(self, conv) -> None:
        self.conv, self.n, self.audit = conv, dict.fromkeys(COUNTS, 0), bytearray()
        self.turns: tuple | None = None
        self.role: str | None = None
        self.digest, self.joint = hashlib.sha256(), ""

    def add(self, turn, role, text, fault, edit, new_role) -> None:
        self.audit += edit.encode()
        self.n["cost"] += {"D": DELETED, "I": INSERTED, "R": REROLED, "K": 0}[edit]
        if edit != "I":
            if fault:
                self.n[fault] += 1
                self.n["cost"] += TRUNCATED * (fault == "truncated" and edit != "D")
            if self.role is not None:
                self.n["illegal"] += self.role[:1] + role[:1] not in ("su", "ua", "au")
            self.role = role
            if turn is not None:
                # turns come in order, so each one that differs from the last is new
                first, last = self.turns or (turn, turn)
                self.n["gaps"] += max(turn - last - 1, 0)
                self.turns = first, turn
        if new_role is not None:
            self.digest.update(f"{self.joint}{new_role}:{text or ''}".encode("utf-8", "surrogatepass"))
            self.joint = "\n"


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(done: list[_Report]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([x.conv for x in done], kind), *(pa.array([int(x.n[c]) for x in done], pa.int64()) for c in COUNTS),
             pa.array([x.audit.decode() for x in done], pa.string()),
             pa.array([x.digest.hexdigest() for x in done], pa.string())],
            ["conv_id", *COUNTS, "audit", "repaired_sha256"])

    current, kind = None, None
    for batch in batches:
        done, kind = [], batch["conv_id"].type
        for conv, *edit in zip(*(x.to_pylist() for x in batch.columns)):
            if current is None or conv != current.conv:
                done += [current] if current else []
                current = _Report(conv)
            current.add(*edit)
        yield rows(done)
    if current:
        yield rows([current])


def reports(edits: DataFrame) -> DataFrame:
    """One row for each conversation from the result of ``repair``, which must come as it was returned.

    ``gaps`` counts the numbers that are missing between its first and last ``turn``; ``blank``,
    ``duplicate`` and ``truncated`` its faults; ``illegal`` the neighbouring turns whose roles don't
    follow each other; ``cost`` and ``audit`` are those of its edits. ``repaired_sha256`` is the hash
    of the repaired turns, written as ``role:text`` and joined by line breaks.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInArrow(_reported, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
                            + ", audit string, repaired_sha256 string")
