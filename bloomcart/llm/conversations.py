"""Repair of damaged conversations at the least cost, so that user and assistant speak in turn.

A repair is an audit: one letter for every edit, in order. Rows are kept (``K``), get another role (``R``) or are
deleted (``D``), and empty turns are inserted (``I``) before them. Of the cheapest audits, the least in letters is chosen.

Conversations are cut into slices, so that a very long one is spread over many tasks. In a slice, costs are
found from its end for every state that the next slice may take over. The edits on cheapest ways form a graph, whose
nodes are ranked by the audits that start at them: first by one letter, then by two, four and so on, as the pointers to the
nodes that many edits ahead are doubled. The ranks decide between equally cheap ways through the slices, and the
doubled pointers read an audit out, all letters at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomcart.operators.ordering import with_position

SLICE_ROWS = 4096
BATCH_ROWS = 1 << 15  # rows whose slices are ranked together
SPACE = " \t\n\x0b\f\r"

FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = "sua"                     # of system, user and assistant; any other one fits nowhere
START, SYSTEM, USER, ASSISTANT = range(4)  # states: what the repaired rows so far end with
ACCEPTED = 4                         # instead of a state: the conversation may end here
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
SPOKEN = (USER, USER, ASSISTANT, USER)     # the state after the next free turn, by state
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; the last one is for a truncated row that stays
NEVER = 1 << 30


# ---------------------------------------------------------------- cheapest edits of one slice

def edits_before(code: int, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[int, ...], tuple[int, ...]]:
    """By state before a row: the least cost from there on, the least letter of a cheapest edit, and how many nodes
    ahead that edit leads. ``ahead`` holds the costs by state after the row. Its ``code`` is 4 * initial + fault.

    From a state, edits with one letter all lead to one node. So the least letter belongs to the least audit."""
    initial, fault = INITIALS[code // 4:code // 4 + 1], FAULTS[code % 4]
    stay = TRUNCATED * (fault == "truncated")
    edits = []
    for state in range(4):
        own = [(DELETE + ahead[state], "D", 4)]
        if fault not in ("blank", "duplicate"):
            own.append((RETYPE + stay + ahead[SPOKEN[state]], "R", 4 + SPOKEN[state] - state))
            if (state, initial) in KEPT:
                own.append((stay + ahead[KEPT[state, initial]], "K", 4 + KEPT[state, initial] - state))
        edits.append(own)
    return _cheapest(edits)


def edits_at_end() -> tuple[tuple[int, ...], tuple[int, ...], tuple[int, ...]]:
    """The same behind the last row of a conversation, where only insertions are left."""
    return _cheapest([[(0 if state in (START, ASSISTANT) else NEVER, "\0", 0)] for state in range(4)])


def _cheapest(edits: list[list[tuple[int, str, int]]]) -> tuple[tuple[int, ...], tuple[int, ...], tuple[int, ...]]:
    costs = [min(own)[0] for own in edits]
    for _ in range(3):  # no cheapest way inserts more in one place
        costs = [min(cost, INSERT + costs[SPOKEN[state]]) for state, cost in enumerate(costs)]
    letters, jumps = [], []
    for state, own in enumerate(edits):
        own = [*own, (INSERT + costs[SPOKEN[state]], "I", SPOKEN[state] - state)]
        letter, jump = min((letter, jump) for cost, letter, jump in own if cost == costs[state]) if costs[state] < NEVER else ("\0", 0)
        letters.append(ord(letter))
        jumps.append(jump)
    return tuple(min(cost, NEVER) for cost in costs), tuple(letters), tuple(jumps)


def edit_graph(codes: bytes, leave: int, column_before: Callable = edits_before) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Costs by state before a slice, and letter and jump of every node (4 * row + state), for the ways that end in the
    state ``leave`` behind its last row, or, if that is ACCEPTED, that end the conversation."""
    if leave == ACCEPTED:
        column = edits_at_end()
    else:
        column = tuple(0 if state == leave else NEVER for state in range(4)), (0,) * 4, (0,) * 4
    columns, paid, ahead = [column[1:]], 0, column[0]
    for code in reversed(codes):
        least = min(ahead)  # costs relative to the least one take few values, so most columns are known already
        paid += least
        column = column_before(code, tuple(cost - least if cost < NEVER else NEVER for cost in ahead))
        columns.append(column[1:])
        ahead = column[0]
    graph = np.array(columns[::-1], np.int64)
    return [cost + paid if cost < NEVER else NEVER for cost in ahead], graph[:, 0].ravel(), graph[:, 1].ravel()


# ---------------------------------------------------------------- ranks by doubled lengths

def ranked(letters: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Rank of every node among the audits that start at the nodes, their lengths, and the pointers to the node 1, 2, 4...
    edits on. ``ahead`` is the next node; an audit ends at a node with letter 0, which points to itself."""
    rank = np.unique(letters, return_inverse=True)[1]
    length, pointers = (letters > 0).astype(np.int64), [ahead]
    while letters[pointers[-1]].any():
        at = pointers[-1]
        rank = np.unique(rank * len(rank) + rank[at], return_inverse=True)[1]
        length = length + length[at]
        pointers.append(at[at])
    return rank, length, pointers


def audits(letters: np.ndarray, starts: np.ndarray, length: np.ndarray, pointers: list[np.ndarray]) -> list[str]:
    """The audits that start at the nodes ``starts``."""
    ends = np.cumsum(length[starts])
    step = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length[starts], length[starts])
    node = np.repeat(starts, length[starts])
    for k, pointer in enumerate(pointers):
        node = np.where(step >> k & 1, pointer[node], node)
    text = letters[node].astype(np.uint8).tobytes().decode("ascii")
    return [text[end - size:end] for end, size in zip(ends.tolist(), length[starts].tolist())]


WAYS = "entry int, leave int, cost long, rank long, edits string"


def ways_through(slices: list[tuple[bytes, bool, bool]]) -> list[list[tuple]]:
    """For each slice (codes, is the first one, is the last one of its conversation), its cheapest ways by the states
    before and behind it: (entry, leave, cost, rank, edits)."""
    graphs, starts, base, column_before = [], [], 0, cache(edits_before)
    for number, (codes, first, last) in enumerate(slices):
        for leave in [ACCEPTED] if last else range(4):
            costs, letters, jumps = edit_graph(codes, leave, column_before)
            starts += [(number, entry, leave, costs[entry], base + entry) for entry in ([START] if first else range(4))
                       if costs[entry] < NEVER]
            graphs.append((letters, jumps + np.arange(base, base + len(letters))))
            base += len(letters)
    letters, ahead = (np.concatenate(part) for part in zip(*graphs))
    rank, length, pointers = ranked(letters, ahead)
    nodes = np.array([start[-1] for start in starts])
    found = [[] for _ in slices]
    for (number, entry, leave, cost, node), edits in zip(starts, audits(letters, nodes, length, pointers)):
        found[number].append((entry, leave, cost, int(rank[node]), edits))
    return found


# ---------------------------------------------------------------- whole conversations

def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*part), schema)], schema)
            part = []
    if part:
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*part), schema)], schema)


SLICE_KEY = [("conv_id", pa.int64()), ("slice", pa.int64()), ("turn", pa.int64()), ("digest", pa.binary()), ("codes", pa.binary())]
SLICE_DDL = "conv_id long, slice long, turn long, digest binary, codes binary"


def _slice_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every slice with each of its cheapest ways."""
    schema = pa.schema([*SLICE_KEY, ("entry", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("rank", pa.int64()),
                        ("edits", pa.string())])

    def found(part: list[dict]) -> Iterator[tuple]:
        for row, ways in zip(part, ways_through([(row["codes"], row["first"], row["last"]) for row in part])):
            yield from ((*(row[name] for name, _ in SLICE_KEY), *way) for way in ways)

    def all_found() -> Iterator[tuple]:
        part, size = [], 0
        for row in _rows(batches):
            part.append(row)
            size += len(row["codes"])
            if size >= BATCH_ROWS:
                yield from found(part)
                part, size = [], 0
        if part:
            yield from found(part)

    return _batches(all_found(), schema)


def _best_by_entry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the last slice of a conversation to its first: by entry, the way that is the cheapest together with all that follows,
    and of equally cheap ones the one of least rank. (Ways from one entry never start with one another.)"""
    def best() -> Iterator[tuple]:
        for _, slices in groupby(_rows(batches), lambda row: row["conv_id"]):
            behind = {ACCEPTED: 0}
            for _, ways in groupby(slices, lambda row: row["slice"]):
                by_entry = {}
                for way in ways:
                    if way["leave"] in behind:
                        key = way["cost"] + behind[way["leave"]], way["rank"]
                        if way["entry"] not in by_entry or key < by_entry[way["entry"]][0]:
                            by_entry[way["entry"]] = key, way
                behind = {entry: key[0] for entry, (key, _) in by_entry.items()}
                yield from ((*(way[name] for name, _ in SLICE_KEY), entry, way["leave"], way["edits"]) for entry, (_, way) in by_entry.items())

    return _batches(best(), pa.schema([*SLICE_KEY, ("entry", pa.int32()), ("leave", pa.int32()), ("edits", pa.string())]))


def _taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the first slice to the last: the way that starts where the one before it ended."""
    def taken() -> Iterator[tuple]:
        for _, slices in groupby(_rows(batches), lambda row: row["conv_id"]):
            state = START
            for _, ways in groupby(slices, lambda row: row["slice"]):
                way = next(way for way in list(ways) if way["entry"] == state)
                state = way["leave"]
                yield (*(way[name] for name, _ in SLICE_KEY), way["edits"])

    return _batches(taken(), pa.schema([*SLICE_KEY, ("edits", pa.string())]))


REPAIRED = [("conv_id", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("turn", pa.int64()), ("role", pa.string()),
            ("new_role", pa.string()), ("text", pa.string())]
REPAIRED_DDL = "conv_id long, edit string, fault string, turn long, role string, new_role string, text string"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations row by row, with the edits of their slices, which come before the slices' rows."""
    def conversation(conv_id: int | None, rows: Iterator[dict]) -> Iterator[tuple]:
        edits, codes, at, row_at, spoken = "", b"", 0, 0, ""

        def inserted() -> Iterator[tuple]:
            nonlocal at, spoken
            while edits[at:at + 1] == "I":
                at, spoken = at + 1, "assistant" if spoken[:1] == "u" else "user"
                yield conv_id, "I", None, None, None, spoken, ""

        for row in rows:
            if row["edits"] is not None:
                edits, codes, at, row_at = edits[at:] + row["edits"], codes[row_at:] + row["codes"], 0, 0
                continue
            yield from inserted()
            edit, fault = edits[at], FAULTS[codes[row_at] % 4]
            at, row_at, role = at + 1, row_at + 1, None
            if edit != "D":
                role = spoken = row["role"] if edit == "K" else "assistant" if spoken[:1] == "u" else "user"
            yield conv_id, edit, fault or None, row["turn"], row["role"], role, row["text"]
        yield from inserted()

    conversations = groupby(_rows(batches), lambda row: row["conv_id"])
    return _batches((row for conv_id, rows in conversations for row in conversation(conv_id, rows)), pa.schema(REPAIRED), 500)


def _code(role: Column, text: Column) -> Column:
    """4 * initial + fault of a row, duplicates aside."""
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, INITIALS)), F.substring(role, 1, 1)), F.lit(0))
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", FAULTS.index("blank")).when(end.isin(".", "!", "?"), 0).otherwise(FAULTS.index("truncated"))
    return F.when(initial == 0, len(INITIALS)).otherwise(initial - 1) * 4 + fault


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its ``edit``, and the inserted rows: ``fault``
    (``blank``, ``duplicate``, ``truncated`` or null) and ``new_role``, which is null for deleted rows.

    Kept and inserted roles start with the letters ``(s?(ua)+)?`` in each conversation. Blank rows and repeats of an earlier role
    and text are deleted. The rows of one conversation come in order within one partition, by turn (nulls first) and, where turns
    are equal, by a digest of role and text. A null role or text counts as one space; null ids form one conversation. Other columns
    are ignored. Only codes of rows, no texts, are gathered to find the edits; texts pass through in order, one at a time."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         role.alias("role"), text.alias("text"))
    turns = turns.withColumn("digest", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))))
    order = [F.col("conv_id"), F.col("turn"), F.col("digest")]

    placed = with_position(turns.select("conv_id", "turn", "digest", _code(F.col("role"), F.col("text")).cast("byte").alias("code")), order, "at")
    earliest = placed.groupBy("conv_id", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    code = F.when(F.col("new").isNull() & (F.col("code") % 4 != FAULTS.index("blank")),
                  F.col("code") - F.col("code") % 4 + FAULTS.index("duplicate")).otherwise(F.col("code")).cast("int")
    slices = placed.join(earliest, "at", "left").groupBy("conv_id", F.floor(F.col("at") / SLICE_ROWS).alias("slice")).agg(
        F.min(F.struct("at", "turn", "digest")).alias("head"),
        F.array_sort(F.collect_list(F.struct("at", F.lpad(F.hex(code), 2, "0").alias("code")))).alias("rows"))
    near = Window.partitionBy("conv_id").orderBy("slice")
    slices = slices.select("conv_id", "slice", "head.turn", "head.digest", F.unhex(F.array_join("rows.code", "")).alias("codes")) \
        .withColumn("first", F.lag("slice").over(near).isNull()).withColumn("last", F.lead("slice").over(near).isNull())

    taken = slices.mapInArrow(_slice_ways, f"{SLICE_DDL}, {WAYS}") \
        .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("slice")) \
        .mapInArrow(_best_by_entry, f"{SLICE_DDL}, entry int, leave int, edits string").sortWithinPartitions("conv_id", "slice") \
        .mapInArrow(_taken, f"{SLICE_DDL}, edits string").select("conv_id", "slice", "turn", "digest", "codes", "edits")
    return turns.unionByName(taken, allowMissingColumns=True).repartition("conv_id") \
        .sortWithinPartitions(*order, F.asc_nulls_last("slice")).mapInArrow(_edited, REPAIRED_DDL)


# ---------------------------------------------------------------- reports

REPORT = [("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
          ("audit", pa.string()), ("repaired_sha256", pa.string())]
REPORT_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "repaired_sha256 string")


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def report(conv_id: int | None, rows: Iterator[dict]) -> tuple:
        faults, audit = dict.fromkeys(FAULTS[1:], 0), bytearray()
        digest, joint, before, lowest, turn, turns, illegal, cost = hashlib.sha256(), b"", None, None, None, 0, 0, 0
        for row in rows:
            audit += row["edit"].encode()
            cost += {"K": 0, "R": RETYPE, "D": DELETE, "I": INSERT}[row["edit"]]
            cost += TRUNCATED * (row["fault"] == "truncated" and row["edit"] != "D")
            if row["new_role"] is not None:
                digest.update(joint + f"{row['new_role']}:{row['text']}".encode())
                joint = b"\n"
            if row["edit"] == "I":
                continue
            if row["fault"]:
                faults[row["fault"]] += 1
            illegal += before is not None and before + row["role"][:1] not in ("su", "ua", "au")
            before = row["role"][:1]
            if row["turn"] is not None and row["turn"] != turn:
                turn, turns = row["turn"], turns + 1
                lowest = turn if lowest is None else lowest
        gaps = turn - lowest + 1 - turns if turns else 0
        return conv_id, gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()

    return _batches((report(*group) for group in groupby(_rows(batches), lambda row: row["conv_id"])), pa.schema(REPORT))


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: missing turn numbers (``gaps``), faulty rows by kind, neighbouring roles
    that don't follow each other (``illegal``), the ``cost`` and ``audit`` of its repair, and a digest of the repaired
    ``role:text`` lines. The digest is computed in order, so one task reads a conversation through, row by row."""
    return repair_conversations(turns).mapInArrow(_reported, REPORT_DDL)
