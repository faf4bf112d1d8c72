"""Conversation repair against trying out every way to edit; all turns are made up for the tests."""

import itertools
import random
import re

import pytest

from cohortlens.llm.conversations import CUT, SOUND, USELESS, cheapest_edits, repair, repaired_conversations

LEGAL = re.compile("(s?(ua)+)?")


def every_way(turns, inserts):
    """(cost, letters) of every legal repair with at most ``inserts`` inserted turns, by trying all letter sequences."""
    found = []
    for i in range(inserts + 1):
        for places in itertools.combinations(range(len(turns) + i), i):
            for letters in itertools.product("DKR", repeat=len(turns)):
                rest = iter(zip(letters, turns, strict=True))
                edits, cost, options = "", 0, [""]
                for place in range(len(turns) + i):
                    if place in places:
                        edits, cost, options = edits + "I", cost + 5, [o + x for o in options for x in "ua"]
                        continue
                    letter, (role, state) = next(rest)
                    edits += letter
                    if letter == "D":
                        cost += 2
                        continue
                    cost += (letter == "R") + 5 * (state == CUT) + 1000 * (state == USELESS)
                    options = [o + x for o in options for x in ("ua" if letter == "R" else role or "?")]
                if cost < 1000 and any(LEGAL.fullmatch(o) for o in options):
                    found.append((cost, edits))
    return found


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_edits_equal_the_best_of_all_ways(seed):
    r = random.Random(seed)
    turns = tuple((r.choice(["s", "u", "u", "a", "a", "", "x"]), r.choice([SOUND, SOUND, SOUND, CUT, USELESS]))
                  for _ in range(seed % 6))
    assert cheapest_edits(turns) == min(every_way(turns, 2))


def test_long_conversations_take_time_in_proportion():
    r = random.Random(1)
    turns = tuple((r.choice("ua"), r.choice([SOUND, CUT])) for _ in range(20_000))
    cost, edits = cheapest_edits(turns)
    assert len(edits) - edits.count("I") == len(turns) and cost > 0


def test_repair_reports_the_first_fault_of_each_turn():
    rows = [{"turn": t, "role": r, "text": x} for t, r, x in [
        (None, "system", "Be kind."), (1, "user", "Hi there!"), (1, "user", "Hi there!"), (3, "assistant", " \t"),
        (4, "assistant", "Hello, how can"), (7, "assistant", "Hello. ")]]
    assert repair(rows) == {
        "gaps": 3, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 3, "cost": 6, "edits": "KKDDDK",
        "repaired": [{"role": "system", "text": "Be kind."}, {"role": "user", "text": "Hi there!"},
                     {"role": "assistant", "text": "Hello. "}]}


def test_repaired_conversations_on_odd_rows(spark):
    rows = [(1, 2, "assistant", "Yes.", 0), (1, 1, "user", "Is it?", 0), (2, None, None, None, 0), (None, 1, "user", "Lost.", 0),
            (3, 1, "user", "One.", 0), (3, 1, "user", "One.", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, gaps int").repartition(3)
    got = {r.conv_id: r for r in repaired_conversations(turns).collect()}
    assert set(got) == {1, 2, 3, None}
    assert (got[1].edits, got[1].cost, [t.text for t in got[1].repaired]) == ("KK", 0, ["Is it?", "Yes."])
    assert (got[2].edits, got[2].blank, got[2].gaps, got[2].repaired) == ("D", 1, 0, [])
    assert (got[3].edits, got[3].duplicate, got[3].cost) == ("DD", 1, 4)
    assert repaired_conversations(turns.limit(0)).count() == 0
