"""Repairing the roles of chat turns at least cost, and rendering the result.

A conversation is legal when an optional system turn is followed by user and
assistant turns that alternate, user first and assistant last. Dynamic
programming over that automaton picks, for every turn, the role it gets:

* its own role, where that is legal, at no cost;
* the role of the turn before, which merges both turns (``MERGE``);
* another role (``RELABEL``, or ``UNKNOWN`` where the turn had no usable role);
* and before it an empty turn of the role that was missing (``INSERT``).

Costs of a stretch of turns form a small matrix between automaton states, and
matrices of neighbouring stretches combine. So a conversation of any length is
repaired in pieces on many machines, with the result of one pass over it.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from attemptflow.session import shared_dir

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = ("", *ROLES)
MERGE, RELABEL, UNKNOWN, INSERT = 1, 2, 1, 3
FAR = 10**15  # cost of what isn't allowed
MARKER = re.compile(r"<\|(im_start|im_end)\|>")  # in a text, it gets a blank, so that it opens or ends no turn


def _step(before: int, after: int) -> tuple[int, tuple[int, ...], bool]:
    """Cost of going from one state to the next, roles inserted on the way, and whether turns merge."""
    if before == after and before != START:
        return MERGE, (), True
    legal = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
    if after in legal[before]:
        return 0, (), False
    for between in legal[before]:
        if between != SYSTEM and after in legal[between]:
            return INSERT, (between,), False
    return FAR, (), False


STEPS = [[_step(a, b) for b in range(4)] for a in range(4)]
# What ends a conversation legally from each state: an empty assistant turn where it is missing.
ENDS = (0, 2 * INSERT, INSERT, 0)
ENDINGS = ((), (USER, ASSISTANT), (ASSISTANT,), ())


def _costs(role: str | None) -> tuple[int, ...]:
    known = role in ROLES
    return (FAR, *(0 if role == r else RELABEL if known else UNKNOWN for r in ROLES))


def forward(costs: list[int], roles: list[str | None]) -> tuple[list[int], list[list[int]]]:
    """Least cost of each state after the turns, and the state before each turn that gives it."""
    back = []
    for role in roles:
        own, new, origin = _costs(role), [], []
        for after in range(4):
            options = [costs[before] + STEPS[before][after][0] for before in range(4)]
            least = min(options)
            new.append(min(FAR, least + own[after]))
            origin.append(options.index(least))
        costs = new
        back.append(origin)
    return costs, back


def best_states(roles: list[str | None], entry: int, leave: int | None) -> list[int]:
    """The state of every turn, given the state before the first and, unless the turns end there, after the last."""
    costs, back = forward([0 if s == entry else FAR for s in range(4)], roles)
    if leave is None:
        totals = [c + e for c, e in zip(costs, ENDS)]
        leave = totals.index(min(totals))
    states = []
    for origin in reversed(back):
        states.append(leave)
        leave = origin[leave]
    return states[::-1]


def rendered(turns: list[tuple], states: list[int], entry: int, last: bool) -> Iterator[tuple]:
    """Output rows of a stretch of turns; its texts laid end to end are the conversation's."""
    before = entry
    for i, ((turn, role, text), state) in enumerate(zip(turns, states)):
        _, inserted, merged = STEPS[before][state]
        for missing in inserted:
            yield None, NAMES[missing], "insert", _opening(before, missing)
            before = missing
        action = "merge" if merged else "keep" if role == NAMES[state] else "relabel"
        yield turn, NAMES[state], action, ("\n" if merged else _opening(before, state)) + MARKER.sub(r"< |\1|>", text or "")
        before = state
    if last:
        for missing in ENDINGS[before]:
            yield None, NAMES[missing], "insert", _opening(before, missing)
        yield None, None, "end", "<|im_end|>\n"


def _opening(before: int, state: int) -> str:
    return ("" if before == START else "<|im_end|>\n") + f"<|im_start|>{NAMES[state]}\n"


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int | None, list[tuple]]]:
    """The conversations of sorted parts: part, place in the part, ``conv_id`` and turns."""
    names = ("part", "conv_id", "turn", "role", "text")
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names)))
    for part, own in itertools.groupby(rows, key=lambda row: row[0]):
        for place, (conv, turns) in enumerate(itertools.groupby(own, key=lambda row: row[1])):
            yield part, place, conv, [turn[2:] for turn in turns]


def _matrix(turns: list[tuple]) -> list[int]:
    roles = [role for _, role, _ in turns]
    return [c for s in range(4) for c in forward([0 if s == x else FAR for x in range(4)], roles)[0]]


EDGES = "part int, conv_id long, place int, costs array<long>"


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost matrices of a part's first and last conversation, which others may continue."""
    found, last = [], None
    for last in _conversations(batches):
        if last[1] == 0:
            found.append(last)
    if last and last[1] > 0:
        found.append(last)
    parts, places, convs, turns = zip(*found) if found else ((),) * 4
    yield pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), pa.array(convs, pa.int64()), pa.array(places, pa.int32()),
         pa.array(map(_matrix, turns), pa.list_(pa.int64()))], ["part", "conv_id", "place", "costs"])


def joined_states(stretches: list[list[int]]) -> list[tuple[int, int | None]]:
    """The states between the stretches of one conversation, from their cost matrices."""
    costs, back = [0, FAR, FAR, FAR], []
    for m in stretches:
        options = [[costs[a] + m[4 * a + b] for a in range(4)] for b in range(4)]
        back.append([o.index(min(o)) for o in options])
        costs = [min(FAR, min(o)) for o in options]
    totals = [c + e for c, e in zip(costs, ENDS)]
    leave, found = totals.index(min(totals)), []
    for origin in reversed(back):
        found.append((origin[leave], leave))
        leave = origin[leave]
    return found[::-1]


REPAIRED = "conv_id long, part int, line long, turn long, role string, action string, rendered string"


def repair_roles(turns: DataFrame) -> DataFrame:
    """Conversations with legal roles, as rendered turns.

    Takes ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.
    Turns are ordered by ``turn``, nulls first, and ties by role and text; a
    repeated row is a turn of its own and merges with its copy. Turn markers
    in a text lose their meaning by a blank after the ``<``. Roles other
    than system, user and assistant, in any letter case, count as unknown. Null
    text is empty. Rows with a null conv_id form one conversation. Returns, in
    the order of ``conv_id``, ``part``, ``line``, one row per turn plus one for
    each inserted turn and for each conversation's end: ``turn`` (null where
    there was none), the new ``role``, the ``action`` taken (keep, merge,
    relabel, insert, end) and the ``rendered`` text. A conversation's rendered
    texts laid end to end are its training text.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    keys = ["conv_id", "turn", "role", "text", "copy"]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.lower(F.trim("role")).alias("role"), F.col("text").cast("string").alias("text"),
        F.monotonically_increasing_id().alias("copy"))
    # The checkpoint keeps the parts and their order for the second pass, whatever task then reads them.
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("copy").withColumn(
        "part", F.spark_partition_id()).checkpoint()
    edges = sorted(dealt.mapInArrow(_edges, EDGES).collect(), key=lambda e: (e.part, e.place))
    # Two rows per part: the stretches of conversations that cross parts.
    chains: list[list] = []
    for e in edges:
        if chains and chains[-1][-1].conv_id == e.conv_id and chains[-1][-1].part != e.part:
            chains[-1].append(e)
        else:
            chains.append([e])
    fixed = {}
    for chain in chains:
        for i, (e, (entry, leave)) in enumerate(zip(chain, joined_states([e.costs for e in chain]))):
            fixed[e.part, e.place] = (entry, leave, i == len(chain) - 1)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for part, place, conv, own in _conversations(batches):
            entry, leave, last = fixed.get((part, place), (START, None, True))
            states = best_states([role for _, role, _ in own], entry, leave)
            out += [(conv, part, line, *row) for line, row in enumerate(rendered(own, states, entry, last))]
            if len(out) >= 5_000:
                yield _repaired_batch(out)
                out = []
        yield _repaired_batch(out)

    return dealt.mapInArrow(repaired, REPAIRED)


def _repaired_batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("line", pa.int64()), ("turn", pa.int64()),
                        ("role", pa.string()), ("action", pa.string()), ("rendered", pa.string())])
    columns = zip(*rows) if rows else ((),) * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
