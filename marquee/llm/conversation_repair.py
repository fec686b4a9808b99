"""Repair the turns of conversations with the cheapest edits.

A repaired conversation may start with a system turn and then alternates between
user and assistant, ending with the assistant. Turns are kept (K), get another
role (R), are deleted (D) or inserted (I). Of equally cheap repairs the one whose
edits read first in ASCII order is taken.

Turns are sorted over the whole table and cut into parts of bounded size, so a
conversation of any length is spread over many tasks. Costs run backwards over
states: what the reply so far allows next. Stretches that reach across the edge of
a part are first reduced to a table of costs between states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

TURNS_IN_PART = 100_000
WHITE = " \t\n\x0b\f\r"
ROLES = "sua"  # initials of system, user and assistant; any other role has number 3
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

START, SYSTEM, USER, ANSWERED = range(4)
NO = -1
KEPT = np.array([[SYSTEM, USER, NO, NO], [NO, USER, NO, NO], [NO, NO, ANSWERED, NO], [NO, USER, NO, NO]])  # by state and role
GIVEN = np.array([USER, USER, ANSWERED, USER])  # the state after an inserted turn or a new role
EDITS = "DIKR"
DELETED, INSERTED, NEW_ROLE, LEFT_TRUNCATED = 4, 3, 3, 3
AT_END = np.array([0, 2 * INSERTED, INSERTED, 0])
FAR = 1 << 40


def _options(after: np.ndarray, initial: np.ndarray, fault: np.ndarray) -> list[np.ndarray]:
    """The cost of deleting, keeping or renaming each turn in each state, given the costs after it."""
    extra = np.where(fault == TRUNCATED, LEFT_TRUNCATED, np.where(fault > 0, FAR, 0))[:, None]
    target = KEPT[:, initial].T
    kept = np.where(target == NO, FAR, np.take_along_axis(after, target.clip(0), 1) + extra)
    return [after + DELETED, kept, after[:, GIVEN] + NEW_ROLE + extra]


def costs_to_end(initial: np.ndarray, fault: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each turn's place, and the least cost from each place and state to the end of its stretch.

    Every stretch has one place more than turns; ``ends`` holds the costs there.
    All stretches are worked on together, the turns before last in one step and so on.
    """
    stretch = np.searchsorted(starts, np.arange(len(initial)), "right") - 1
    place = np.arange(len(initial)) + stretch
    last = np.append(starts[1:], len(initial)) + np.arange(len(starts))
    costs = np.full((len(initial) + len(starts), 4), FAR)
    costs[last] = ends
    from_end = last[stretch] - place
    for turns in np.split(np.argsort(from_end, kind="stable"), np.cumsum(np.bincount(from_end)[1:])[:-1]):
        best = np.minimum.reduce(_options(costs[place[turns] + 1], initial[turns], fault[turns]))
        for _ in range(2):
            best = np.minimum(best, best[:, GIVEN] + INSERTED)
        costs[place[turns]] = np.minimum(best, FAR)
    return place, costs


def cheapest_edits(initial: np.ndarray, fault: np.ndarray, place: np.ndarray, costs: np.ndarray, closed: np.ndarray) -> np.ndarray:
    """For each node (place and state) and edit, the node it leads to if the edit is part of a cheapest repair, else -1.

    ``closed`` are the places where a conversation ends; turns may be inserted there too.
    """
    targets = np.full((len(costs), 4, 4), NO)
    delete, keep, rename = _options(costs[place + 1], initial, fault)
    following = 4 * (place[:, None] + 1)
    for edit, cost, state in (("D", delete, np.arange(4)), ("K", keep, KEPT[:, initial].T), ("R", rename, GIVEN)):
        targets[place, :, EDITS.index(edit)] = np.where((cost == costs[place]) & (cost < FAR), following + state, NO)
    anywhere = np.concatenate([place, closed])
    inserted = costs[anywhere][:, GIVEN] + INSERTED
    targets[anywhere, :, EDITS.index("I")] = np.where(
        (inserted == costs[anywhere]) & (inserted < FAR), 4 * anywhere[:, None] + GIVEN, NO)
    return targets.reshape(-1, 4)


def least_paths(targets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The first edit of each node's least path (-1 at its end), and pointers 1, 2, 4, 8... edits ahead.

    Nodes are ranked by their next edit, then by their next two, four and so on:
    the rank of twice the length is that of the pair of ranks here and where the
    pointer leads. The ranks of whole paths then choose among the edits of a node,
    until no choice changes.
    """
    nodes, possible = np.arange(len(targets)), targets != NO
    stops = ~possible.any(axis=1)
    choice = possible.argmax(axis=1)
    while True:
        pointers = [np.where(stops, nodes, targets[nodes, choice])]
        rank = np.where(stops, 0, choice + 1)
        while (pointers[-1][pointers[-1]] != pointers[-1]).any():
            rank = np.unique(rank * (rank.max() + 1) + rank[pointers[-1]], return_inverse=True)[1]
            pointers.append(pointers[-1][pointers[-1]])
        least = np.where(possible, np.arange(4) * (rank.max() + 1) + rank[targets], np.iinfo(np.int64).max).argmin(axis=1)
        if (least == choice).all():
            return np.where(stops, NO, choice), pointers
        choice = least


def walk(first: np.ndarray, stops: np.ndarray, pointers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All nodes on the paths from ``first`` up to their stops, in order, and the number of the path they are on."""
    nodes, steps, path = first, np.zeros(len(first), np.int64), np.arange(len(first))
    nodes, steps, path = (values[~stops[first]] for values in (nodes, steps, path))
    for power in reversed(range(len(pointers))):
        ahead = pointers[power][nodes]
        on = ~stops[ahead]
        nodes, steps, path = (np.concatenate(both) for both in (
            (nodes, ahead[on]), (steps, steps[on] + (1 << power)), (path, path[on])))
    order = np.lexsort((steps, path))
    return nodes[order], path[order]


def _read(part: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A part in order, with its roles, faults and the first turn of each stretch."""
    part = part.sort_by("seq")
    ids = part["conv_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    starts = np.flatnonzero(np.diff(ids, prepend=-1))
    return part, part["initial"].to_numpy(), part["fault"].to_numpy(), starts


def _edges(part: pa.Table) -> pa.Table:
    """The costs between all states over the first and the last stretch of a part."""
    part, initial, fault, starts = _read(part)
    rows = []
    for stretch in sorted({0, len(starts) - 1}):
        turns = slice(starts[stretch], starts[stretch + 1] if stretch + 1 < len(starts) else len(part))
        n = turns.stop - turns.start
        ends = np.where(np.eye(4, dtype=bool), 0, FAR)
        _, costs = costs_to_end(np.tile(initial[turns], 4), np.tile(fault[turns], 4), n * np.arange(4), ends)
        rows.append((part["part"][0].as_py(), stretch > 0, part["conv_id"][turns.start].as_py(),
                     costs[(n + 1) * np.arange(4)].T.ravel().tolist()))
    types = [pa.int32(), pa.bool_(), part.schema.field("conv_id").type, pa.list_(pa.int64())]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["part", "later", "conv_id", "costs"])


def _costs_after(edges: pa.Table) -> pa.Table:
    """For the stretches of one conversation, the costs after each; the last one's are those of its end."""
    edges = edges.sort_by([("part", "ascending"), ("later", "ascending")])
    after, found = AT_END, []
    for costs in reversed(edges["costs"].to_pylist()):
        found.append(after.tolist())
        after = np.minimum((np.reshape(costs, (4, 4)) + after).min(axis=1), FAR)
    n = len(edges)
    return pa.table({"part": edges["part"], "later": edges["later"], "after": pa.array(found[::-1], pa.list_(pa.int64())),
                     "opens": pa.array([i == 0 for i in range(n)]), "closes": pa.array([i == n - 1 for i in range(n)])})


def _edits(part: pa.Table, edges: pa.Table) -> pa.Table:
    """The edits of a part. A stretch that continues an earlier part is given for each state it can start in.

    Rows without an edit tell in which state a stretch leaves the part.
    """
    part, initial, fault, starts = _read(part)
    edge = {(len(starts) - 1 if row["later"] else 0): row for row in edges.to_pylist()}
    ends = np.tile(AT_END, (len(starts), 1))
    for stretch, row in edge.items():
        ends[stretch] = row["after"]
    place, costs = costs_to_end(initial, fault, starts, ends)
    last = np.append(starts[1:], len(part)) + np.arange(len(starts))
    closes = edge[len(starts) - 1]["closes"]
    targets = cheapest_edits(initial, fault, place, costs, last if closes else last[:-1])
    choice, pointers = least_paths(targets)

    entries = [START] if edge[0]["opens"] else [START, SYSTEM, USER, ANSWERED]
    stretches = np.concatenate([np.zeros(len(entries) - 1, np.int64), np.arange(len(starts))])
    entry = np.array(entries + [START] * (len(starts) - 1))
    first = 4 * place[starts[stretches]] + entry
    nodes, path = walk(first, choice == NO, pointers)
    edit, state = choice[nodes], nodes % 4
    turn_at = np.full(len(costs), NO)
    turn_at[place] = np.arange(len(part))
    turn = np.where(edit == EDITS.index("I"), NO, turn_at[nodes // 4])
    renamed = np.isin(edit, [EDITS.index("I"), EDITS.index("R")])
    role = np.where(renamed, np.where(GIVEN[state] == USER, "user", "assistant"), None)

    # One more row for each path through an edge of the part, to tell where it leads.
    through = np.flatnonzero((stretches == 0) | (stretches == len(starts) - 1))
    whose = np.concatenate([path, through])
    turn = np.concatenate([turn, np.full(len(through), NO)])
    turns = pa.array(turn, mask=turn == NO)
    return pa.table({
        "part": pa.array(np.full(len(whose), part["part"][0].as_py()), pa.int32()), "step": pa.array(np.arange(len(whose))),
        "entry": pa.array(entry[whose], pa.int32(), mask=(stretches[whose] > 0) | (len(entries) == 1)),
        "conv_id": part["conv_id"].take(pa.array(starts[stretches[whose]])),
        "edit": pa.array([*(EDITS[e] for e in edit), *[None] * len(through)], pa.string()),
        "new_role": pa.array([*role, *[None] * len(through)], pa.string()),
        **{name: part[name].take(turns) for name in ("row", "turn", "initial", "fault")},
        "leaves_in": pa.array([*[None] * len(path), *(pointers[-1][first[through]] % 4).tolist()], pa.int32())})


def _entries(through: pa.Table) -> pa.Table:
    """The state in which one conversation enters each part after its first."""
    state, found = START, {}
    by_part: dict[int, dict] = {}
    for row in through.sort_by("part").to_pylist():
        by_part.setdefault(row["part"], {})[row["entry"]] = row["leaves_in"]
    for part, leaves in by_part.items():
        if None not in leaves:
            found[part] = state
        state = leaves.get(state, leaves.get(None))
    return pa.table({"part": pa.array(found, pa.int32()), "enters_in": pa.array(found.values(), pa.int32())})


def repair_edits(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of ``turns(conv_id, turn, role, text)``, with the repaired role and text.

    Turns count by ``turn``, null first; equal ones keep the table's order. A turn
    without text is blank, one that repeats an earlier role and text is a duplicate,
    and one that ends without ``.``, ``!`` or ``?`` is truncated; the first that
    applies is its ``fault`` (1, 2 or 3, else 0). Blank turns and duplicates must go. A
    null text is blank, a null role fits nowhere, and a null ``conv_id`` names a
    conversation like any other.

    Returns ``conv_id, part, step, edit, role, text, turn, initial, fault``;
    ``part`` and ``step`` give the order. Deleted turns keep their role and text.
    """
    text = F.rtrim("text", F.lit(WHITE))
    rows = stored(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").withColumn(
        "row", F.monotonically_increasing_id()), "turns")
    initial = F.coalesce(F.nullif(F.instr(F.lit(ROLES), F.left("role", F.lit(1))) * F.sign(F.length("role")), F.lit(0)) - 1, F.lit(3))
    facts = rows.select(
        "row", "conv_id", "turn", initial.cast("int").alias("initial"), (F.coalesce(F.length(text), F.lit(0)) == 0).alias("blank"),
        F.right(text, F.lit(1)).isin(".", "!", "?").alias("ended"))
    said = rows.where(F.length(text) > 0).groupBy("conv_id", "role", F.md5("text").alias("text"))
    originals = said.agg(F.min(F.struct("turn", "row")).alias("first")).select("first.row", F.lit(True).alias("original"))
    fault = (F.when(F.col("blank"), BLANK).when(F.col("original").isNull(), DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(0))
    order = ["conv_id", "turn", "row"]
    parts = -(-rows.count() // TURNS_IN_PART) or 1
    ordered = stored(
        facts.join(originals, "row", "left").select(*order, "initial", fault.cast("int").alias("fault"))
        .repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumns({"part": F.spark_partition_id(), "seq": F.monotonically_increasing_id()}), "ordered-turns")

    kind = turns.schema["conv_id"].dataType.simpleString()
    edges = ordered.groupBy("part").applyInArrow(_edges, f"part int, later boolean, conv_id {kind}, costs array<long>")
    after = edges.groupBy("conv_id").applyInArrow(
        _costs_after, "part int, later boolean, after array<long>, opens boolean, closes boolean")
    edits = stored(ordered.groupBy("part").cogroup(after.groupBy("part")).applyInArrow(_edits, (
        f"part int, step long, entry int, conv_id {kind}, edit string, new_role string, row long, turn long, initial int, "
        "fault int, leaves_in int")), "edits")
    entries = edits.where("edit is null").groupBy("conv_id").applyInArrow(_entries, "part int, enters_in int")
    taken = edits.where("edit is not null and entry is null").drop("entry").unionByName(
        edits.where("edit is not null").join(entries, "part").where("entry = enters_in").drop("entry", "enters_in"))
    return taken.join(rows.select("row", "role", "text"), "row", "left").select(
        "conv_id", "part", "step", "edit", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "turn", "initial", "fault")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, part, step, role, text``, ordered by ``part`` and ``step``."""
    return repair_edits(turns).where("edit <> 'D'").select("conv_id", "part", "step", "role", "text")


class _Report:
    """Counts, edits and digest of one conversation, fed edit by edit."""

    def __init__(self, conv_id):
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, [0, 0, 0, 0], 0, 0
        self.low = self.high = self.initial = None
        self.turns, self.audit, self.digest, self.empty = 0, [], hashlib.sha256(), True

    def add(self, edit, role, text, turn, initial, fault):
        self.audit.append(edit)
        self.cost += {"D": DELETED, "I": INSERTED, "K": 0, "R": NEW_ROLE}[edit]
        if edit != "I":
            self.faults[fault] += 1
            self.cost += LEFT_TRUNCATED * (fault == TRUNCATED and edit != "D")
            if self.initial is not None:
                self.illegal += (self.initial, initial) not in ((0, 1), (1, 2), (2, 1))
            self.initial = initial
            if turn is not None and turn != self.high:
                self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{'' if self.empty else '\n'}{role}:{text}".encode())
            self.empty = False

    def row(self):
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``: turn numbers left out, turns by fault, neighbours whose roles do
    not follow each other, the cost and letters of all edits, and the SHA-256 digest
    of the repaired ``role:text`` lines. A digest needs the texts in order, so each
    conversation passes through one task, as a stream that holds no texts.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            kinds = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            for conv_id, *edit in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "role", "text", "turn", "initial", "fault")),
                                      strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Report(conv_id)
                current.add(*edit)
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)], names)
                done = []
        if current:
            yield pa.record_batch([pa.array([c], t) for c, t in zip(current.row(), kinds, strict=True)], names)

    in_order = repair_edits(turns).repartition("conv_id").sortWithinPartitions("conv_id", "part", "step")
    counts = ", ".join(f"{name} long" for name in names[1:7])
    return in_order.mapInArrow(report, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
