"""Repair of conversations whose turns were lost, repeated, cut off or given the wrong role.

A sound conversation is an optional system turn, then user and assistant in turn, ending with the
assistant. The cheapest edits that make one are found by divide and conquer: from the first turn
forwards and from the last backwards, the least cost to be in each of four states is carried to
the middle; the best crossing splits the conversation, and both halves are solved alone. Only the
current costs are kept, never a table of all turns.

A conversation can be of any length. Turns are numbered over the whole table and cut into blocks
of equal length. Each block gives the least cost from each state to each other; these are chained
for every conversation, and then each block is solved between its two states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.text import portions
from lethe.operators.ordered import rank_ascending
from lethe.session import work_dir

ROWS_PER_BLOCK = 1 << 16
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States: nothing written yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FAR = 1 << 40
KEEP, REROLE, DELETE, INSERT = b"K", b"R", b"D", b"I"
# A turn's code is its role (0: none of the three, else the state it leads to) and four times its fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
INSERTS = {START: ((0, b"", START), (2, b"I", USER), (4, b"II", ASSISTANT)),
           SYSTEM: ((0, b"", SYSTEM), (2, b"I", USER), (4, b"II", ASSISTANT)),
           USER: ((0, b"", USER), (2, b"I", ASSISTANT)), ASSISTANT: ((0, b"", ASSISTANT), (2, b"I", USER))}
FINISH = {START: (0, b""), SYSTEM: (4, b"II"), USER: (2, b"I"), ASSISTANT: (0, b"")}
FOLLOWS = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}


@cache
def steps(code: int, state: int) -> dict[int, tuple[int, bytes]]:
    """The cheapest edits (ties: the first by ASCII) from ``state`` over one turn to each state."""
    role, fault = code & 3, code >> 2
    found: dict[int, tuple[int, bytes]] = {}

    def offer(end: int, cost: int, edits: bytes) -> None:
        found[end] = min(found.get(end, (FAR, b"")), (cost, edits))

    for paid, inserts, now in INSERTS[state]:
        offer(now, paid + 3, inserts + DELETE)
        if fault in (SOUND, TRUNCATED):
            extra = paid + (fault == TRUNCATED)
            if role and now in FOLLOWS[role]:
                offer(role, extra, inserts + KEEP)
            for new in (USER, ASSISTANT):
                if now in FOLLOWS[new]:
                    offer(new, extra + 2, inserts + REROLE)
    return found


# Least costs to be in each state, less the smallest, and the order of the edits that lead there.
# Edits that end with the same turn are never the start of one another, so this order stays.
Vector = tuple[tuple[int, int], ...]


def origin(state: int) -> Vector:
    return tuple((0, 0) if s == state else (FAR, 0) for s in range(4))


@lru_cache(1 << 16)
def forward(vector: Vector, code: int) -> tuple[int, Vector]:
    """The vector after one more turn, and what its smallest cost grew by."""
    best = [(FAR, 0, b"")] * 4
    for state, (cost, rank) in enumerate(vector):
        if cost < FAR:
            for end, (more, edits) in steps(code, state).items():
                best[end] = min(best[end], (cost + more, rank, edits))
    ways = sorted({(rank, edits) for cost, rank, edits in best if cost < FAR})
    least = min(cost for cost, _, _ in best)
    return least, tuple((cost - least, ways.index((rank, edits))) if cost < FAR else (FAR, 0) for cost, rank, edits in best)


@lru_cache(1 << 16)
def backward(costs: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Least costs from each state before a turn to the end, less the smallest, from those after it."""
    found = [min((more + costs[end] for end, (more, _) in steps(code, state).items()), default=FAR) for state in range(4)]
    least = min(found)
    return tuple(min(c - least, FAR) for c in found)


def over(codes: bytes, state: int) -> tuple[int, Vector]:
    total, vector = 0, origin(state)
    for code in codes:
        more, vector = forward(vector, code)
        total += more
    return total, vector


def edits_between(codes: bytes, start: int, end: int) -> bytes:
    """The cheapest edits over the turns from one state to another, the first by ASCII of several."""
    return _short(codes, start, end) if len(codes) <= 16 else _halved(codes, start, end)


def _halved(codes: bytes, start: int, end: int) -> bytes:
    if len(codes) == 1:
        return steps(codes[0], start)[end][1]
    middle = len(codes) // 2
    _, before = over(codes[:middle], start)
    after = tuple(0 if s == end else FAR for s in range(4))
    for code in reversed(codes[middle:]):
        after = backward(after, code)
    crossing = min(range(4), key=lambda s: (before[s][0] + after[s], before[s][1]))
    return edits_between(codes[:middle], start, crossing) + edits_between(codes[middle:], crossing, end)


_short = lru_cache(1 << 16)(_halved)


@lru_cache(1 << 12)
def summary(codes: bytes) -> tuple[tuple[int, Vector], ...]:
    return tuple(over(codes, state) for state in range(4))


def crossings(pieces: list[tuple[tuple[int, Vector], ...]]) -> list[int]:
    """The states between the pieces of a conversation, from its start to its end."""
    now, came = [(0, 0) if s == START else (FAR, 0) for s in range(4)], []
    for piece in pieces:
        best = [(FAR, 0, 0, 0)] * 4
        for state, (cost, rank) in enumerate(now):
            total, vector = piece[state]
            for end, (more, way) in enumerate(vector):
                if cost < FAR and more < FAR:
                    best[end] = min(best[end], (cost + total + more, rank, way, state))
        ways = sorted({b[1:] for b in best if b[0] < FAR})
        came.append([b[3] for b in best])
        now = [(b[0], ways.index(b[1:])) if b[0] < FAR else (FAR, 0) for b in best]
    states = [min(range(4), key=lambda s: (now[s][0] + FINISH[s][0], now[s][1]))]
    for back in reversed(came):
        states.append(back[states[-1]])
    return states[::-1]


def _pieces(rows: pa.Table, firsts: pa.Table) -> pa.Table:
    """The codes of one block's turns, one row per conversation, with the block's costs."""
    rows = rows.sort_by("place")
    code = rows["code"].to_numpy().astype(np.uint8)
    again = ~np.isin(rows["place"].to_numpy(), firsts["place"].to_numpy())
    code = np.where(again & (code >> 2 != BLANK), (code & 3) + 4 * DUPLICATE, code).astype(np.uint8)
    ids = rows["conv_id"].combine_chunks()
    new = np.append(True, np.asarray(ids.is_null())[1:] != np.asarray(ids.is_null())[:-1]) if len(ids) else np.zeros(0, bool)
    value = np.asarray(ids.fill_null(0))
    new[1:] |= value[1:] != value[:-1]
    starts = np.flatnonzero(new)
    found = [code[a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(ids)))]
    costs = [[n for total, vector in summary(c) for n in (total, *(x for pair in vector for x in pair))] for c in found]
    return pa.table({"conv_id": ids.take(pa.array(starts)), "block": pa.array([rows["block"][0].as_py()] * len(found), pa.int64()),
                     "codes": pa.array(found, pa.binary()), "costs": pa.array(costs, pa.list_(pa.int64()))})


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each piece its first and last state. Pieces come by conversation, in order."""
    held: list[dict] = []

    def placed() -> pa.RecordBatch:
        done, at = [], 0
        while at < len(held):
            end = at + 1
            while end < len(held) and held[end]["conv_id"] == held[at]["conv_id"]:
                end += 1
            costs = [tuple((c[9 * s], tuple((c[9 * s + 1 + 2 * k], c[9 * s + 2 + 2 * k]) for k in range(4))) for s in range(4))
                     for c in (piece["costs"] for piece in held[at:end])]
            states = crossings(costs)
            done += [{"conv_id": p["conv_id"], "block": p["block"], "codes": p["codes"], "start": a, "end": b, "last": i == end - at - 1}
                     for i, (p, a, b) in enumerate(zip(held[at:end], states, states[1:]))]
            at = end
        return pa.RecordBatch.from_pylist(done, schema)

    schema = None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), ("block", pa.int64()), ("codes", pa.binary()),
                                      ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())])
        for row in batch.to_pylist():
            if len(held) >= 4096 and row["conv_id"] != held[-1]["conv_id"]:
                yield placed()
                held.clear()
            held.append(row)
    if held:
        yield placed()


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, starts, ends, lasts = (batch.column(name).to_pylist() for name in ("codes", "start", "end", "last"))
        edits = [edits_between(c, a, b) + (FINISH[b][1] if last else b"") for c, a, b, last in zip(codes, starts, ends, lasts)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"), batch.column("codes"),
                                          pa.array(edits, pa.binary())], ["conv_id", "block", "codes", "edits"])


def _plan(rows: DataFrame) -> DataFrame:
    """Turns by conversation and in order, each conversation's codes and edits before its turns."""
    spark = rows.sparkSession
    conv = rows.schema["conv_id"].dataType.simpleString()
    ending = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    fault = F.when(ending == "", BLANK).when(F.right(ending, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    # Turns of one number stand by role and text; the start of a text and its hash are enough for that.
    order = ["turn", "role", "opening", "content"]
    texts = rows.withColumns({"opening": F.left("text", F.lit(64)), "content": F.xxhash64("role", "text")})
    narrow = texts.select("conv_id", *order, (role + 4 * fault).alias("code"), F.monotonically_increasing_id().alias("spread"))
    placed = rank_ascending(narrow, ["conv_id", *order, "spread"], "place").select(
        "conv_id", "content", "code", "place", F.floor(F.col("place") / ROWS_PER_BLOCK).alias("block")).checkpoint()
    firsts = placed.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select(
        F.floor(F.col("place") / ROWS_PER_BLOCK).alias("block"), "place")
    pieces = placed.select("conv_id", "code", "place", "block").groupBy("block").cogroup(firsts.groupBy("block")).applyInArrow(
        _pieces, f"conv_id {conv}, block long, codes binary, costs array<long>")
    chained = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        _chained, f"conv_id {conv}, block long, codes binary, start int, end int, last boolean")
    solved = chained.repartition("conv_id", "block").mapInArrow(_solved, f"conv_id {conv}, block long, codes binary, edits binary")
    both = solved.unionByName(texts, allowMissingColumns=True)
    work_dir(spark)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("block").asc_nulls_last(), *order).select(
        "conv_id", "codes", "edits", "role", "text")


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, role, text)`` for each turn of the repaired conversations, and after the last one
    of each ``(conv_id, codes, edits, None)``."""
    now, codes, edits, at, state = None, bytearray(), bytearray(), 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while edits[at:at + 1] == INSERT:
            at, state = at + 1, ASSISTANT if state == USER else USER
            yield now, "assistant" if state == ASSISTANT else "user", ""

    for batch in portions(batches):
        for conv, more_codes, more_edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if more_edits is not None:
                if at or not edits or conv != now:
                    if edits:
                        yield from inserted()
                        yield now, bytes(codes), bytes(edits), None
                    now, codes, edits, at, state = conv, bytearray(), bytearray(), 0, START
                codes += more_codes
                edits += more_edits
                continue
            yield from inserted()
            edit, at = edits[at:at + 1], at + 1
            if edit == DELETE:
                continue
            if edit == REROLE:
                state = ASSISTANT if state == USER else USER
                role = "assistant" if state == ASSISTANT else "user"
            else:
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            yield now, role, text
    if edits:
        yield from inserted()
        yield now, bytes(codes), bytes(edits), None


def _prepared(rows: DataFrame) -> DataFrame:
    work_dir(rows.sparkSession)
    return _plan(rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                             F.coalesce("text", F.lit(" ")).alias("text")))


def repair(rows: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns of the repaired conversations, from place 1.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. See ``report`` for the edits.
    """
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size, place = [], 0, 0
        for event in _walk(batches):
            place = place + 1 if len(event) == 3 else 0
            if len(event) == 3:
                found.append({"conv_id": event[0], "place": place, "role": event[1], "text": event[2]})
                size += len(event[2])
            if len(found) >= 4096 or size > 1 << 22:
                yield pa.RecordBatch.from_pylist(found, schema)
                found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, schema)

    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]),
                        ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _prepared(rows).mapInArrow(turns, f"conv_id {kind}, place long, role string, text string")


def _figures(codes: bytes, edits: bytes) -> dict:
    code, edit = np.frombuffer(codes, np.uint8), np.frombuffer(edits, np.uint8)
    role, fault, on_turns = code & 3, code >> 2, edit[edit != INSERT[0]]
    sound = np.isin(role[:-1] * 4 + role[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
    cost = (2 * edits.count(INSERT) + 2 * edits.count(REROLE) + 3 * edits.count(DELETE)
            + int(((fault == TRUNCATED) & (on_turns != DELETE[0])).sum()))
    return {"blank": int((fault == BLANK).sum()), "duplicate": int((fault == DUPLICATE).sum()),
            "truncated": int((fault == TRUNCATED).sum()), "illegal": int((~sound).sum()), "cost": cost, "audit": edits.decode()}


def report(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``gaps``, ``blank``, ``duplicate``, ``truncated``,
    ``illegal``, ``cost``, ``audit``, ``repaired_sha256``.

    Turns stand by ``turn`` (null first), then by role and text. ``gaps`` counts missing turn
    numbers. The first fault of a turn counts: blank text, role and text seen earlier, or an end
    without ``.``, ``!`` or ``?``. ``illegal`` counts neighbours whose roles do not follow each other.
    ``audit`` names the cheapest edits in order: K keeps a turn, R gives it the role user or
    assistant (2), D deletes it (3, a must for blank and repeated turns), I inserts an empty one (2);
    a cut-off turn that stays costs 1. Of several ways the first by ASCII is taken. The digest is of
    the repaired ``role:text`` lines. A null role or text counts as one space; a role that starts
    with none of s, u and a fits nowhere; rows without ``conv_id`` form one conversation.

    The digest needs a conversation's texts in order, so they pass through one task, a portion at a
    time; the edits are found in blocks.
    """
    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, digest, first = [], hashlib.sha256(), True
        for event in _walk(batches):
            if len(event) == 3:
                digest.update(("" if first else "\n").encode() + f"{event[1]}:{event[2]}".encode("utf-8", "replace"))
                first = False
                continue
            done.append({"conv_id": event[0], **_figures(event[1], event[2]), "repaired_sha256": digest.hexdigest()})
            digest, first = hashlib.sha256(), True
            if len(done) >= 4096 or len(event[2]) > 1 << 20:
                yield pa.RecordBatch.from_pylist(done)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done)

    kind = rows.schema["conv_id"].dataType.simpleString()
    counted = _prepared(rows).mapInArrow(figures, f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, "
                                                  "cost long, audit string, repaired_sha256 string")
    turns = rows.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("__conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    return counted.join(turns, F.col("conv_id").eqNullSafe(F.col("__conv"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
