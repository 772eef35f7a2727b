"""Repair of chat transcripts: the cheapest edits after which a conversation alternates properly.

A proper conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn.  Each turn is kept (free), given another role (1) or deleted (2), and an empty turn can be inserted anywhere (5).  Blank
and repeated turns must be deleted; a truncated turn that stays costs 5 more.  The edits are a path over
a lattice of turns read and roles written, searched from both ends.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from mediaflow.shipping import ship_package

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# What was written last: nothing, or a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOTHING, ASSISTANT)
# The user or assistant turn that may follow, and the turns kept by their initial.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Turns searched at once; longer conversations are put together from such pieces.
PIECE = 400
LETTER = r"[^\x20\x09-\x0D]"


@cache
def moves(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """Ways over one turn: role written before and after, cost and edit."""
    found = [(state, state, DELETE_COST, DELETE) for state in NEXT]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        found += [(state, after, REROLE_COST + extra, REROLE) for state, after in NEXT.items()]
        found += [(state, after, extra, KEEP) for (state, kept), after in KEPT.items() if kept == initial]
    return found


def cheapest_edits(turns: list[tuple[str, str]], start: int = NOTHING, ends: tuple[int, ...] = ENDS) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of (initial, fault) turns, of equal ones the first in the alphabet.

    Two searches by cost, from the start and from the ends, run until no cheaper or equal path can be left
    between them.  Each node keeps its cheapest, then least, letters; every node that both reached is a crossing.
    """
    steps = [moves(*turn) for turn in turns]
    labels = [{(0, start): (0, "")}, {(len(turns), end): (0, "") for end in ends}]
    heaps = [[(*label, node) for node, label in side.items()] for side in labels]
    best = (float("inf"), "")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, letters, node = heapq.heappop(heaps[side])
        if labels[side][node] != (cost, letters):
            continue
        at, state = node
        if side == 0:
            found = [((at, NEXT[state]), INSERT_COST, INSERT)]
            found += [((at + 1, after), more, edit) for before, after, more, edit in (steps[at] if at < len(steps) else ()) if before == state]
        else:
            found = [((at, before), INSERT_COST, INSERT) for before, after in NEXT.items() if after == state]
            found += [((at - 1, before), more, edit) for before, after, more, edit in (steps[at - 1] if at else ()) if after == state]
        for reached, more, edit in found:
            label = (cost + more, edit + letters if side else letters + edit)
            if reached not in labels[side] or label < labels[side][reached]:
                labels[side][reached] = label
                heapq.heappush(heaps[side], (*label, reached))
                if reached in labels[1 - side]:
                    ahead, behind = labels[0][reached], labels[1][reached]
                    best = min(best, (ahead[0] + behind[0], ahead[1] + behind[1]))
        if node in labels[1 - side]:
            best = min(best, (labels[0][node][0] + labels[1][node][0], labels[0][node][1] + labels[1][node][1]))
    return best


def edits_of(turns: Iterator[tuple[str, str]]) -> tuple[int, str]:
    """As :func:`cheapest_edits`, for a conversation of any length, read piece by piece."""
    piece = list(islice(turns, PIECE))
    following = list(islice(turns, PIECE))
    if not following:
        return cheapest_edits(piece)
    written = {NOTHING: (0, "")}
    while piece:
        found = {}
        for end in NEXT:
            ways = ((cost, letters, cheapest_edits(piece, start, (end,))) for start, (cost, letters) in written.items())
            found[end] = min((cost + more, letters + edits) for cost, letters, (more, edits) in ways)
        written = {end: way for end, way in found.items() if way[0] < float("inf")}
        piece, following = following, list(islice(turns, PIECE))
    return min(written[end] for end in ENDS if end in written)


def named_turns(conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return conversations.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                                F.coalesce(F.col(role_col), F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def fault(text: Column) -> Column:
    """``blank``, ``truncated`` (no full stop, question or exclamation mark at the end) or empty."""
    return F.when(~text.rlike(LETTER), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("")


def repair_plans(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    Turns are read in the order of ``turn``, nulls first; those that share a number are ordered by role, then in a fixed order by
    text.  A null role or text is empty, and a null id is an id like others.  A turn is a duplicate if role
    and text occurred before in its conversation.  Other columns are ignored.  A conversation passes through one task in pieces of
    ``PIECE`` turns, without its texts.

    Returns ``id``, ``gaps`` (turn numbers missing between the least and the greatest), ``blank``, ``duplicate`` and ``truncated``
    (turns with that as their first fault), ``illegal`` (neighbouring roles that may not follow each other), ``cost`` and
    ``audit`` (a letter for each edit: K keep, R give another role, D delete, I insert).
    """
    ship_package(conversations.sparkSession)
    rows = named_turns(conversations, id_col, turn_col, role_col, text_col)
    light = rows.select("id", "turn", "role", "digest", fault(F.col("text")).alias("fault")).repartition("id")
    # A partition has whole conversations and so all repeats of a turn: the window needs no exchange of its own.
    earlier = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn")) > 1
    light = light.withColumn("again", earlier).sortWithinPartitions("id", "turn", "role", "digest", "again").select(
        "id", "turn", F.substring("role", 1, 1).alias("initial"),
        F.when(F.col("again") & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault")).alias("fault"))

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for key, group in groupby(turns(batches), key=lambda row: row[0]):
            found.append(judge(key, group))
            if len(found) == 1000:
                yield table(found)
                found = []
        yield table(found)

    def judge(key, group: Iterator[tuple]) -> tuple:
        counts = dict.fromkeys(("blank", "duplicate", "truncated", "", "illegal"), 0)
        numbers = {"first": None, "last": None, "distinct": 0}

        def watched() -> Iterator[tuple[str, str]]:
            before = None
            for _, turn, initial, wrong in group:
                counts[wrong] += 1
                counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != numbers["last"]:
                    numbers.update(first=turn if numbers["first"] is None else numbers["first"], last=turn, distinct=numbers["distinct"] + 1)
                yield initial, wrong

        cost, audit = edits_of(watched())
        gaps = 0 if numbers["first"] is None else numbers["last"] - numbers["first"] + 1 - numbers["distinct"]
        return key, gaps, counts["blank"], counts["duplicate"], counts["truncated"], counts["illegal"], cost, audit

    id_type = conversations.schema[id_col].dataType
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [to_arrow_type(id_type), *[pa.int64()] * 6, pa.string()]

    def table(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * len(names), types)], names)

    return light.mapInArrow(plan, f"id {id_type.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(conversations: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns that :func:`repair_plans` leaves: ``id``, ``position`` (from 0), ``role`` and ``text``.

    Each partition holds whole conversations in order.  Turns stream past their conversation's plan, so no
    conversation is held as a whole.
    """
    rows = named_turns(conversations, id_col, turn_col, role_col, text_col).withColumn("is_turn", F.lit(1))
    heads = plans.select("id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                         F.lit("").alias("digest"), F.lit(0).alias("is_turn"))
    stream = rows.unionByName(heads).repartition("id").sortWithinPartitions("id", "is_turn", "turn", "role", "digest")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position, key = "", 0, NOTHING, 0, None

        def inserted() -> Iterator[tuple]:
            nonlocal at, state, position
            while audit[at:at + 1] == INSERT:
                state = NEXT[state]
                yield key, position, ROLES[state], ""
                at, position = at + 1, position + 1

        for batch in batches:
            out = []
            for own, role, text, is_turn in zip(*(batch[c].to_pylist() for c in ("id", "role", "text", "is_turn"))):
                out += inserted()
                if not is_turn:
                    audit, at, state, position, key = text, 0, NOTHING, 0, own
                    continue
                edit, at = audit[at], at + 1
                if edit == DELETE:
                    continue
                state = KEPT[state, role[:1]] if edit == KEEP else NEXT[state]
                out.append((key, position, role if edit == KEEP else ROLES[state], text))
                position += 1
            yield table(out)
        yield table(list(inserted()))

    id_type = conversations.schema[id_col].dataType
    types = [to_arrow_type(id_type), pa.int64(), pa.string(), pa.string()]

    def table(out: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "position", "role", "text"])

    return stream.select("id", "role", "text", "is_turn").mapInArrow(repair, f"id {id_type.simpleString()}, position long, role string, text string")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines of ``role:text``, from the ordered partitions of :func:`repaired_turns`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for key, group in groupby(rows, key=lambda row: row[0]):
            total = hashlib.sha256()
            for _, position, role, text in group:
                total.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([key], key_type), pa.array([total.hexdigest()])], ["id", "sha256"])

    id_type = turns.schema["id"].dataType
    key_type = to_arrow_type(id_type)
    return turns.mapInArrow(digest, f"id {id_type.simpleString()}, sha256 string")
