"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A well-formed conversation is an optional system turn and then pairs of a user and an assistant
turn. A generalised LR parser of that grammar reads the roles. Besides keeping a turn, it may
delete it, give it another role or insert one, each at a cost; this makes several parses live at
once, each with its own stack. Stacks with equal contents go on as one: the one with the lowest
cost and, among those, the first edits in ASCII order.

Only short tuples of a conversation's turns pass through the parser. Texts are joined to the
turns that remain, so that a long conversation's texts are spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyframe.session import cut_lineage

# Costs of the edits, and of a cut-off turn that stays.
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1

_BLANKS = " \t\n\v\f\r"
_ROLES = {"u": "user", "a": "assistant"}

# The parser's moves. A symbol on top of a state gives the next state; a completed rule takes its
# symbols off the stack and puts its name on top of what lies below.
_MOVES = {
    ("start", "s"): "opened",
    ("start", "u"): "asked",
    ("start", "pair"): "first pair",
    ("start", "pairs"): "pairs",
    ("opened", "u"): "asked",
    ("opened", "pair"): "first pair",
    ("opened", "pairs"): "opened pairs",
    ("asked", "a"): "answered",
    ("pairs", "u"): "asked",
    ("pairs", "pair"): "next pair",
    ("opened pairs", "u"): "asked",
    ("opened pairs", "pair"): "next pair",
}
_RULES = {"answered": ("pair", 2), "first pair": ("pairs", 1), "next pair": ("pairs", 2)}
_COMPLETE = {"start", "pairs", "opened pairs"}

# From any stack the rest of a conversation costs at most this much more than from any other, so
# that a stack further behind the best one can't win any more.
_BEHIND = 12

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_START = (("start",), 0)


def _push(stack: tuple[str, ...], symbol: str) -> tuple[str, ...] | None:
    """The stack after reading ``symbol``, with every completed rule applied; None if it doesn't fit."""
    state = _MOVES.get((stack[-1], symbol))
    if state is None:
        return None
    stack += (state,)
    while stack[-1] in _RULES:
        name, size = _RULES[stack[-1]]
        stack = stack[:-size]
        stack += (_MOVES[stack[-1], name],)
    return stack


def _wanted(stack: tuple[str, ...]) -> str:
    return "a" if stack[-1] == "asked" else "u"


def _with_insertions(tops: tuple) -> Iterator[tuple[int, str, tuple[str, ...], int]]:
    """Every stack as it is and after one or two insertions; a third one only adds cost."""
    for number, (stack, cost) in enumerate(tops):
        for count in range(3):
            yield number, "I" * count, stack, cost + count * INSERT
            stack = _push(stack, _wanted(stack))


@lru_cache(maxsize=100_000)
def read_turn(tops: tuple, initial: str, fault: str | None) -> tuple[tuple, tuple, int]:
    """One step of all live stacks over a turn with this role initial and fault.

    ``tops`` holds (stack, cost) in the order of the edits that led there. Since all of them have
    read the same turns, no list of edits is the beginning of another, and this order and the new
    edits decide which comes first. Returns the next ``tops``, for each the number of its
    predecessor and the edits since, and the cost that all of them share.
    """
    found = {}
    for number, edits, stack, cost in _with_insertions(tops):
        options = [(stack, "D", DELETE)]
        if fault not in ("blank", "duplicate"):
            stays = TRUNCATED if fault == "truncated" else 0
            options.append((_push(stack, initial), "K", stays))
            options.append((_push(stack, _wanted(stack)), "R", stays + REROLE))
        for target, edit, price in options:
            if target is not None:
                found[target] = min(found.get(target, (1 << 60,)), (cost + price, number, edits + edit))
    best = min(found.values())[0]
    live = sorted((number, edits, cost - best, stack) for stack, (cost, number, edits) in found.items() if cost <= best + _BEHIND)
    return tuple((stack, cost) for _, _, cost, stack in live), tuple((number, edits) for number, edits, _, _ in live), best


class _Conversation:
    """What is known of one conversation while its turns are read in order."""

    def __init__(self, name):
        self.name, self.tops, self.cost = name, (_START,), 0
        self.steps, self.initials, self.keys = [], [], []
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
        self.illegal = self.different = 0
        self.lowest = self.turn = None

    def read(self, turn: int | None, initial: str, fault: str | None, key: int) -> None:
        self.tops, step, cost = read_turn(self.tops, initial, fault)
        self.cost += cost
        self.counts[fault] += 1
        self.illegal += bool(self.steps) and self.initials[-1] + initial not in ("su", "ua", "au")
        if turn is not None and turn != self.turn:
            self.lowest = turn if self.lowest is None else self.lowest
            self.turn, self.different = turn, self.different + 1
        self.steps.append(step)
        self.initials.append(initial)
        self.keys.append(key)

    def result(self) -> tuple[tuple, list[int | None], list[str | None]]:
        """The conversation's row, and for every turn of the repaired one its key and its new role."""
        cost, number, edits = min((cost, number, edits) for number, edits, stack, cost in _with_insertions(self.tops) if stack[-1] in _COMPLETE)
        parts = [edits]
        for step in reversed(self.steps):
            number, edits = step[number]
            parts.append(edits)
        audit = "".join(reversed(parts))
        keys, roles, read, wanted = [], [], 0, "u"
        for edit in audit:
            if edit in "KRI":
                keys.append(None if edit == "I" else self.keys[read])
                roles.append(None if edit == "K" else _ROLES[wanted])
                if edit != "K" or self.initials[read] != "s":
                    wanted = "a" if wanted == "u" else "u"
            read += edit != "I"
        gaps = 0 if self.turn is None else self.turn - self.lowest + 1 - self.different
        faults = (self.counts[f] for f in ("blank", "duplicate", "truncated"))
        return (self.name, gaps, *faults, self.illegal, self.cost + cost, audit), keys, roles


def _key(role: Column, text: Column) -> Column:
    return F.xxhash64(role, text)


def _filled(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))


def parse_conversations(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. A
    conversation's turns are read by ``turn``, nulls first, and then by role and a hash of the
    text, so that repeated rows lie side by side. A null role or text is read as one blank; null
    ids are one conversation. A turn has one fault at most, the first that fits: ``blank``
    (nothing but white space), ``duplicate`` (role and text came before) or ``truncated`` (doesn't
    end in a full stop, question or exclamation mark).

    Returns per conversation ``gaps`` in the turn numbers, the count of each fault, ``illegal``
    (neighbours whose roles may not follow each other), the repair's ``cost``, its edits as
    ``audit`` (D delete, I insert, K keep, R other role), and ``repaired``, the turns of the
    repaired conversation for ``repaired_turns``.
    """
    last = F.substring(F.rtrim("text", F.lit(_BLANKS)), -1, 1)
    rows = _filled(turns).select("conv_id", "turn", "role", _key(F.col("role"), F.col("text")).alias("key"), last.alias("last"))
    copies = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy(F.col("turn").asc_nulls_first()))
    fault = F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("last").isin(".", "?", "!"), "truncated")
    ordered = rows.repartition("conv_id").withColumn("copy", copies).withColumn("fault", fault)
    ordered = ordered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "key", "copy")
    schema = turns.select("conv_id").schema
    for name in _COUNTS:
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired", ArrayType(StructType().add("key", "long").add("role", "string")))

    def written(done: list[_Conversation]) -> pa.RecordBatch:
        rows, keys, roles = zip(*[c.result() for c in done])
        offsets = [0]
        for own in keys:
            offsets.append(offsets[-1] + len(own))
        flat = pa.StructArray.from_arrays(
            [pa.array([k for own in keys for k in own], pa.int64()), pa.array([r for own in roles for r in own], pa.string())], ["key", "role"]
        )
        columns = [pa.array(values) for values in zip(*rows)]
        columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat))
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, held = None, [], 0
        for batch in batches:
            for name, turn, initial, fault, key in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.name != name:
                    if held > 50_000:
                        yield written(done)
                        done, held = [], 0
                    current = _Conversation(name)
                    done.append(current)
                current.read(turn, initial, fault, key)
                held += 1
        if done:
            yield written(done)

    return ordered.select("conv_id", "turn", F.substring("role", 1, 1), "fault", "key").mapInArrow(parse, schema)


def repaired_turns(turns: DataFrame, parsed: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``step`` from 0, ``role`` and ``text``.

    ``parsed`` comes from ``parse_conversations`` on the same ``turns``. An inserted turn has an
    empty text. Rows of one conversation lie in one partition.
    """
    steps = parsed.select(F.col("conv_id"), F.posexplode("repaired").alias("step", "made"))
    steps = steps.select("conv_id", "step", F.col("made.key").alias("made_key"), F.col("made.role").alias("made_role"))
    texts = _filled(turns).select(F.col("conv_id").alias("said_in"), _key(F.col("role"), F.col("text")).alias("said_key"), "role", "text")
    same = F.col("conv_id").eqNullSafe(F.col("said_in")) & (F.col("made_key") == F.col("said_key"))
    kept = steps.where("made_key is not null").join(texts, same).select("conv_id", "step", F.coalesce("made_role", "role").alias("role"), "text")
    inserted = steps.where("made_key is null").select("conv_id", "step", F.col("made_role").alias("role"), F.lit("").alias("text"))
    # A kept turn finds the text of every row that repeats it.
    return kept.unionByName(inserted).repartition("conv_id").dropDuplicates(["conv_id", "step"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 per conversation of its ``role:text`` lines in the order of ``step``.

    The lines pass through one running digest, so that no conversation is held in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            names, digests = [], []
            for name, line in zip(*(c.to_pylist() for c in batch.columns)):
                if running is None or name != current:
                    if running is not None:
                        names.append(current)
                        digests.append(running.hexdigest())
                    current, running = name, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, batch.schema.types[0]), pa.array(digests, pa.string())], names=["conv_id", "digest"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.types[0]), pa.array([running.hexdigest()])], names=["conv_id", "digest"])

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", F.concat("role", F.lit(":"), "text"))
    return lines.mapInArrow(digest, turns.select("conv_id").schema.add("digest", "string"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and digest for every ``conv_id`` of ``conversations``, also those without turns."""
    parsed = cut_lineage(parse_conversations(turns))
    digests = conversation_digests(repaired_turns(turns, parsed)).select(F.col("conv_id").alias("digested"), "digest")
    names = conversations.select(F.col("conv_id").alias("asked_for")).distinct()
    found = names.join(parsed, F.col("asked_for").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("asked_for").eqNullSafe(F.col("digested")), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS]
    return found.select(
        F.col("asked_for").alias("conv_id"),
        *counts,
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
