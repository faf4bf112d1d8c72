"""Repair of chat conversations at the least cost.

The ways to repair a conversation form a lattice: a node stands for the turns
handled so far and the role of the last turn kept, an arc for one edit.  The
cheapest way is found by auction: every node has a price, a lower bound on the
cost that remains; a path grows along arcs that the prices allow, and shrinks
where a node turns out dearer than its price.  Once no price can rise, the arcs
whose cost equals the fall of the price are those of all cheapest ways.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, RELABEL, INSERT, TRUNCATED = 2, 1, 5, 5
#: What a turn can be: in order, cut off before its end, or of no use.
SOUND, CUT, USELESS = range(3)

_TEXT = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
_ROLES = {"u": "user", "a": "assistant"}
#: The roles that may follow the last one kept ("" before the first turn).
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_STATES = list(_NEXT)
_END = (-1, "")

RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, "
          "repaired array<struct<role:string,text:string>>")


def _arcs(node: tuple[int, str], turns: tuple[tuple[str, int], ...]) -> list[tuple[str, int, tuple[int, str]]]:
    """(edit, cost, next node) of every edit at a node, in the edits' alphabetical order; none ends the conversation."""
    at, last = node
    if at == len(turns):
        out = [("", 0, _END)] if last in ("", "a") else []
    else:
        out = [("D", DELETE, (at + 1, last))]
    out.append(("I", INSERT, (at, _NEXT[last][-1])))
    if at < len(turns) and turns[at][1] != USELESS:
        role, extra = turns[at][0], TRUNCATED * (turns[at][1] == CUT)
        if role and role in _NEXT[last]:
            out.append(("K", extra, (at + 1, role)))
        out.append(("R", RELABEL + extra, (at + 1, _NEXT[last][-1])))
    return out


def _settle(origin: tuple[int, str], prices: dict, turns: tuple[tuple[str, int], ...]) -> None:
    """Auction from ``origin``: afterwards its price is the least cost that remains.

    The prices of all later turns are final, so a path that reaches one is a cheapest way.
    """
    path = [origin]
    while path[-1][0] == origin[0]:
        node = path[-1]
        least, following = min((cost + prices[to], to) for _, cost, to in _arcs(node, turns))
        if prices[node] < least:
            prices[node] = least
            if len(path) > 1:
                path.pop()
        else:
            path.append(following)


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, of equally cheap ones the first in alphabetical order.

    A turn is given by the first letter of its role and by SOUND, CUT or
    USELESS.  The letters: D deletes a turn, I inserts an empty one, K keeps
    one, R keeps it under the other role.  What is left starts with at most one
    system turn, and users and assistants take turns, the assistant last.
    """
    # From the last turn to the first, so that every auction meets final prices one step ahead.
    # They start at the least of these: a lower bound, close enough that few raises are left.
    prices: dict[tuple[int, str], int] = defaultdict(int)
    for at in range(len(turns), -1, -1):
        least = min(prices[at + 1, last] for last in _STATES)
        prices.update({(at, last): least for last in _STATES})
        for last in _STATES:
            _settle((at, last), prices, turns)
    node, edits = (0, ""), []
    while node != _END:
        edit, node = next((edit, to) for edit, cost, to in _arcs(node, turns)
                          if prices[node] == cost + prices[to])
        edits.append(edit)
    return prices[0, ""], "".join(edits)


def repair(rows: list[dict]) -> dict:
    """The faults of one conversation, given as its turns in order, and its repaired form."""
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for row in rows:
        role, text = row["role"] or "", row["text"] or ""
        state = SOUND
        if not _TEXT.search(text):
            faults["blank"] += 1
            state = USELESS
        elif (role, text) in seen:
            faults["duplicate"] += 1
            state = USELESS
        elif _LAST.search(text)[1] not in ".!?":
            faults["truncated"] += 1
            state = CUT
        seen.add((role, text))
        turns.append((role[:1], state))
    cost, edits = cheapest_edits(tuple(turns))
    kept, at, last = [], 0, ""
    for edit in edits:
        if edit == "K":
            last = turns[at][0]
            kept.append({"role": rows[at]["role"], "text": rows[at]["text"]})
        elif edit != "D":
            last = _NEXT[last][-1]
            kept.append({"role": _ROLES[last], "text": "" if edit == "I" else rows[at]["text"]})
        at += edit != "I"
    numbers = {row["turn"] for row in rows} - {None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False)),
            "cost": cost, "edits": edits, "repaired": kept}


def repaired_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                           text: str = "text") -> DataFrame:
    """One row per conversation: its key, its faults, the cheapest edits and the repaired turns.

    A turn is blank without text, a duplicate if an earlier turn has its role
    and text, and truncated if its last character ends no sentence; its first
    fault counts.  ``gaps`` counts missing turn numbers, ``illegal`` the
    neighbours whose roles may not follow each other.  Turns go by number (null
    first), then by role and text.  Null roles and texts count as empty ones,
    and a null key is a conversation of its own.  A conversation is repaired as
    a whole, so its turns have to fit into one row.
    """
    columns = F.struct(F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    grouped = turns.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(columns)).alias("turns"))
    kind = dict(turns.dtypes)[key]
    schema = f"`{key}` {kind}, {RESULT}"
    names = [c.split()[0] for c in RESULT.split(", ")]
    repaired_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    types = [pa.int64()] * 6 + [pa.string(), repaired_type]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair(rows) for rows in batch.column(1).to_pylist()]
            columns = [pa.array([x[name] for x in found], t) for name, t in zip(names, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, *names])

    return grouped.mapInArrow(run, schema)
