"""Repair of conversations whose turns were lost, emptied, cut short, repeated or given to the wrong speaker.

A sound conversation may open with a system turn and then alternates between
user and assistant, who has the last word.  The cheapest edits that make one
sound are found between four states: nothing said yet, or the last speaker.
As each turn only moves between states, the costs of reaching a turn and of
going on from it meet in the middle: the cheapest crossing splits the task in
two, and so on down to single turns, in memory that grows with the number of
turns alone.  Long conversations are first cut into segments in the same way,
which separate tasks then work on.

Edits, by their letters: K keeps a turn (0), R gives it to the user or the
assistant (1), D deletes it (2), I inserts an empty turn of one of them (5).
A turn cut short costs 5 more unless it is deleted; blank and repeated turns
have to be deleted.  Of equally cheap repairs the first in the order of
letters is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.operators.sizing import global_rank, reliable_checkpoint

#: Turns that one task repairs at a time.
SEGMENT_TURNS = 1 << 15
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEVER = 1 << 60
_END = "$"
Ways = tuple[tuple[int, int], ...]  # for each of the four states, a cost and the rank of its edits by letters


def _next_speaker(state: int) -> int:
    return _ASSISTANT if state == _USER else _USER


def _steps(initial: str, fault: str) -> list[list[tuple[int, str]]]:
    """Cheapest (cost, edits) from each state over one turn to each state; inserted turns come before it."""
    steps = [[(_NEVER, "")] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserted in range(4):
            more = 5 if fault == "truncated" else 0
            ways = [(2, "D", state)]
            if fault != "useless":
                ways.append((1 + more, "R", _next_speaker(state)))
                if initial == "s" and state == _START:
                    ways.append((more, "K", _SYSTEM))
                elif initial == ("a" if state == _USER else "u"):
                    ways.append((more, "K", _next_speaker(state)))
            for cost, letter, end in ways:
                steps[start][end] = min(steps[start][end], (5 * inserted + cost, "I" * inserted + letter))
            state = _next_speaker(state)
    return steps


_INITIALS, _FAULTS = "sua?", ["none", "useless", "truncated"]
#: A turn's kind is one character: its speaker's initial and its fault.
_KINDS = {chr(65 + 3 * i + f): (initial, fault) for i, initial in enumerate(_INITIALS) for f, fault in enumerate(_FAULTS)}
_STEPS = {kind: _steps(*traits) for kind, traits in _KINDS.items()}
#: Ends a conversation in state 0, after turns that are still missing.
_STEPS[_END] = [[(cost, "I" * (cost // 5)), *[(_NEVER, "")] * 3] for cost in (0, 10, 5, 0)]


def _from(state: int) -> Ways:
    return tuple((0 if s == state else _NEVER, s) for s in range(4))


def _ranked(best: list[tuple]) -> Ways:
    """``best`` holds (cost, rank so far, edits since) for each state."""
    order = sorted(range(4), key=lambda s: best[s][1:])
    return tuple((min(best[s][0], _NEVER), order.index(s)) for s in range(4))


def ways_forward(kinds: str, ways: Ways) -> Ways:
    """Cost of reaching each state after the turns.  Edits that end in different states differ, so ranks settle ties."""
    for kind in kinds:
        steps = _STEPS[kind]
        ways = _ranked([min((ways[s][0] + steps[s][end][0], ways[s][1], steps[s][end][1]) for s in range(4)) for end in range(4)])
    return ways


def costs_backward(kinds: str, end: int) -> list[int]:
    """Cost of going from each state over the turns to ``end``."""
    costs = [0 if s == end else _NEVER for s in range(4)]
    for kind in reversed(kinds):
        costs = [min(step[0] + cost for step, cost in zip(steps, costs)) for steps in _STEPS[kind]]
    return costs


def crossing(ways: Ways, onward: list[int]) -> int:
    """The state in which the cheapest repair, by letters the first of them, passes between two turns."""
    return min(range(4), key=lambda s: (ways[s][0] + onward[s], ways[s][1]))


def edits(kinds: str, start: int, end: int) -> str:
    """The letters of the cheapest edits of the turns, from one state to another."""
    if len(kinds) <= 1:
        return _STEPS[kinds][start][end][1] if kinds else ""
    middle = len(kinds) // 2
    state = crossing(ways_forward(kinds[:middle], _from(start)), costs_backward(kinds[middle:], end))
    return edits(kinds[:middle], start, state) + edits(kinds[middle:], state, end)


_short_edits = lru_cache(1 << 16)(edits)


def _misplaced(kinds: str) -> int:
    """Neighbouring turns whose speakers may not follow one another."""
    initials = [_KINDS[k][0] for k in kinds if k != _END]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and their cost for each segment."""
    for batch in batches:
        conv, segment, kinds, start, end, before = (batch.column(k).to_pylist() for k in range(6))
        letters = [(_short_edits if len(k) < 50 else edits)(k, s, e) for k, s, e in zip(kinds, start, end)]
        costs = []
        for done, held in zip(letters, kinds):
            on_turns = done.replace("I", "")
            cut_short = sum(a != "D" and _KINDS[k][1] == "truncated" for a, k in zip(on_turns, held))
            costs.append(5 * (len(done) - len(on_turns) + cut_short) + on_turns.count("R") + 2 * on_turns.count("D"))
        illegal = [_misplaced((b or "") + k) for b, k in zip(before, kinds)]
        yield pa.RecordBatch.from_arrays([pa.array(conv, pa.string()), pa.array(segment, pa.int64()), pa.array(letters, pa.string()),
                                          pa.array(costs, pa.int64()), pa.array(illegal, pa.int64())],
                                         ["conv", "segment", "audit", "cost", "illegal"])


def _segment_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each segment, the costs and ranks of the ways from each state to each state, and its last turn's kind."""
    for batch in batches:
        held = batch.column(2).to_pylist()
        ways = [[x for start in range(4) for way in ways_forward(kinds, _from(start)) for x in way] for kinds in held]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(ways, pa.list_(pa.int64())), pa.array([k[-1] for k in held], pa.string())],
            ["conv", "segment", "ways", "last"])


def _crossings(segments: pa.Table) -> pa.Table:
    """The states in which the cheapest repair of a long conversation enters and leaves its segments."""
    segments = segments.sort_by("segment")
    found = [[tuple(zip(w[8 * s : 8 * s + 8 : 2], w[8 * s + 1 : 8 * s + 8 : 2])) for s in range(4)] for w in segments["ways"].to_pylist()]
    onward = [[0, _NEVER, _NEVER, _NEVER]]
    for segment in reversed(found):
        onward.append([min(way[0] + cost for way, cost in zip(ways, onward[-1])) for ways in segment])
    ways, states = _from(_START), [_START]
    for segment, costs in zip(found, reversed(onward[:-1])):
        ways = _ranked([min((ways[s][0] + segment[s][end][0], ways[s][1], segment[s][end][1]) for s in range(4)) for end in range(4)])
        states.append(crossing(ways, costs))
    last = segments["last"].to_pylist()
    return pa.table({"conv": segments["conv"], "segment": segments["segment"], "start": pa.array(states[:-1], pa.int32()),
                     "end": pa.array(states[1:], pa.int32()), "before": pa.array([None, *last[:-1]], pa.string())})


_BLANK = r"[\\x20\\x09-\\x0D]"


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with nulls as a single blank, and a checksum that tells different ones apart."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    turns = conversations.select(text("conv_id").alias("conv"), F.col("turn").cast("bigint"), text("role").alias("role"), text("text").alias("text"))
    return turns.withColumn("sum", F.expr("unhex(md5(concat_ws(':', char_length(role), role, text)))"))


def repair_plans(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that repair it.

    ``conversations`` holds (conv_id, turn, role, text).  Turns are taken by
    number, those without one first, then by role and a checksum of role and
    text.  A turn is counted by its first fault: blank, duplicate (an earlier
    turn has the same role and text) or truncated (it doesn't end in a mark).
    Null roles and texts are a single blank; rows without a conv_id are one
    conversation.

    Returns conv_id, gaps (numbers missing between the first and the last),
    blank, duplicate, truncated, illegal (neighbours whose speakers may not
    follow one another), cost and audit, the letters of the edits.
    """
    known = _turns(conversations).select(
        "conv", "turn", "role", "sum", F.expr(f"NOT rlike(text, '[^\\\\x20\\\\x09-\\\\x0D]')").alias("blank"),
        F.expr(f"NOT rlike(text, '[.!?]{_BLANK}*\\\\z')").alias("truncated"), F.monotonically_increasing_id().alias("copy"))
    ranked = global_rank(known, ["conv", "turn", "role", "sum", "copy"], "at")
    ranked = reliable_checkpoint(ranked.select("conv", "turn", F.substring("role", 1, 1).alias("initial"), "sum", "blank", "truncated", "at"))
    firsts = ranked.groupBy("conv", "sum").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.expr("CASE WHEN blank THEN 'blank' WHEN first IS NULL THEN 'duplicate' WHEN truncated THEN 'truncated' END")
    marked = ranked.join(firsts, "at", "left").select("conv", "turn", "at", fault.alias("fault"), F.expr(
        f"char(65 + 3 * if(initial IN ('s', 'u', 'a'), instr('{_INITIALS}', initial) - 1, 3)"
        " + CASE WHEN blank OR first IS NULL THEN 1 WHEN truncated THEN 2 ELSE 0 END)").alias("kind"))

    # A segment is a run of consecutive turns, so only conversations that cross a border have several.
    segments = marked.groupBy("conv", F.expr(f"(at - 1) div {SEGMENT_TURNS}").alias("segment")).agg(
        F.expr("array_join(transform(sort_array(collect_list(struct(at, kind))), x -> x.kind), '')").alias("kinds"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    segments = reliable_checkpoint(segments)
    spans = segments.groupBy("conv").agg(F.min("segment").alias("first"), F.max("segment").alias("last"))
    pieces = segments.join(spans, "conv").withColumn("kinds", F.expr(f"if(segment = last, concat(kinds, '{_END}'), kinds)"))
    long = pieces.where("first < last").select("conv", "segment", "kinds").mapInArrow(
        _segment_ways, "conv string, segment bigint, ways array<bigint>, last string")
    states = long.groupBy("conv").applyInArrow(_crossings, "conv string, segment bigint, start int, end int, before string")
    whole = pieces.where("first = last").select("conv", "segment", "kinds", F.lit(0).alias("start"), F.lit(0).alias("end"),
                                                F.lit(None).cast("string").alias("before"))
    parts = whole.unionByName(pieces.where("first < last").select("conv", "segment", "kinds").join(states, ["conv", "segment"]))
    edited = parts.mapInArrow(_edited, "conv string, segment bigint, audit string, cost bigint, illegal bigint").groupBy("conv").agg(
        F.expr("array_join(transform(sort_array(collect_list(struct(segment, audit))), x -> x.audit), '')").alias("audit"),
        F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"))
    faults = segments.groupBy("conv").agg(*[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    numbers = marked.groupBy("conv", "turn").agg(F.lit(1).alias("one")).groupBy("conv").agg(
        F.expr("coalesce(max(turn) - min(turn) + 1 - count(turn), 0)").alias("gaps"))
    return reliable_checkpoint(edited.join(faults, "conv").join(numbers, "conv").select(
        _conv_id(conversations), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))


def _conv_id(conversations: DataFrame) -> F.Column:
    return F.expr("nullif(conv, ' ')").cast(conversations.schema["conv_id"].dataType).alias("conv_id")


def _sound_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, str] | tuple[str, None, None]]:
    """(conv, role, text) of each repaired turn, and (conv, None, None) before those of each conversation.

    A conversation's edits come first, then its turns in order.
    """
    conv, audit, at, state = None, "", 0, _START

    def inserted() -> Iterator[tuple[str, str, str]]:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            at, state = at + 1, _next_speaker(state)
            yield conv, "user" if state == _USER else "assistant", ""

    for batch in batches:
        for new_conv, new_audit, role, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
            if new_audit is not None:
                yield from inserted()
                conv, audit, at, state = new_conv, new_audit, 0, _START
                yield conv, None, None
                continue
            yield from inserted()
            letter, at = audit[at], at + 1
            if letter == "K" and role[0] == "s":
                state = _SYSTEM
            elif letter != "D":
                state = _next_speaker(state)
                role = role if letter == "K" else "user" if state == _USER else "assistant"
            if letter != "D":
                yield conv, role, text
    yield from inserted()


def _edits_and_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Conversations dealt to tasks, each with its edits ahead of its turns, which pass through one by one."""
    none = F.lit(None)
    audits = plans.select(F.coalesce(F.col("conv_id").cast("string"), F.lit(" ")).alias("conv"), "audit", none.cast("string").alias("role"),
                          none.cast("string").alias("text"), none.cast("bigint").alias("turn"), none.cast("binary").alias("sum"))
    rows = _turns(conversations).withColumn("audit", none.cast("string")).unionByName(audits)
    return rows.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "sum").select(
        "conv", "audit", "role", "text")


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of the repaired conversations, turns numbered from 0."""
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turn = [], 0
        for conv, role, text in _sound_turns(batches):
            turn = 0 if role is None else turn + 1
            if role is not None:
                held.append((conv, turn - 1, role, text))
            if len(held) == 1000:
                yield _rows(held)
                held = []
        if held:
            yield _rows(held)

    def _rows(held: list[tuple]) -> pa.RecordBatch:
        types = pa.string(), pa.int64(), pa.string(), pa.string()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], ["conv", "turn", "role", "text"])

    return _edits_and_turns(conversations, plans).mapInArrow(rebuild, "conv string, turn bigint, role string, text string").select(
        _conv_id(conversations), "turn", "role", "text")


def repaired_digests(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of each repaired conversation's ``role:text``, joined by newlines.

    Such a digest is made in order, so one task reads a conversation, a turn at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sha, gap = None, None, b""
        for new_conv, role, text in _sound_turns(batches):
            if role is None:
                if sha:
                    yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([sha.hexdigest()])], ["conv", "sha"])
                conv, sha, gap = new_conv, hashlib.sha256(), b""
            else:
                sha.update(gap + f"{role}:{text}".encode())
                gap = b"\n"
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([sha.hexdigest()])], ["conv", "sha"])

    return _edits_and_turns(conversations, plans).mapInArrow(digest, "conv string, sha string").select(
        _conv_id(conversations), F.col("sha").alias("repaired_sha256"))
