"""Conversation repair against an exhaustive search, on made-up turns."""

from __future__ import annotations

import random
import re

import pytest

from railyard.llm import conversation_repair as repair

INSERTS = ("", "u", "a", "ua", "au")


def cheapest(codes: list[str]) -> tuple[int, str]:
    """Tries every edit of every turn, with up to two inserted turns at every place."""
    found = []

    def go(rest: list[str], roles: str, cost: int, audit: str) -> None:
        for new in INSERTS:
            before, paid, edits = roles + new, cost + 3 * len(new), audit + "I" * len(new)
            if not rest:
                if re.fullmatch("(s?(ua)+)?", before):
                    found.append((paid, edits))
                continue
            role, fault = rest[0]
            go(rest[1:], before, paid + 4, edits + "D")
            if fault not in "bd":
                paid += 3 * (fault == "t")
                go(rest[1:], before + role, paid, edits + "K")
                for other in "ua":
                    go(rest[1:], before + other, paid + 3, edits + "R")

    go(codes, "", 0, "")
    return min(found)


def test_cheapest_repair():
    rng = random.Random(1)
    for n in range(250):
        codes = [rng.choice("suuaax") + rng.choice("---btd") for _ in range(1 + n % 4)]
        assert repair._finish(repair.parse("".join(codes))) == cheapest(codes), codes


def test_any_cut_gives_the_same_cells():
    rng = random.Random(2)
    turns = [repair.turn_cells(rng.choice("suax") + rng.choice("--btd")) for _ in range(40)]
    whole = repair.span_cells(turns)
    for cut in (1, 7, 39):
        assert repair.combine(repair.span_cells(turns[:cut]), repair.span_cells(turns[cut:])) == whole


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "cut off"), (2, 4, "assistant", " \n"),
    (3, None, None, None), (3, None, "user", "No number."), (4, 5, "", "?"), (None, 1, "assistant", "Alone."),
]


def repaired(spark, rows):
    ordered = repair.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3))
    report = repair.conversation_report(repair.judge_turns(ordered))
    turns: dict = {}
    for r in sorted(repair.repaired_turns(ordered, report).collect(), key=lambda r: r["turn"]):
        turns.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"]))
    return {r["conv_id"]: tuple(r)[1:8] for r in report.collect()}, turns


def test_repair(spark):
    report, turns = repaired(spark, TURNS)
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 14, "KDRD"), 3: (0, 1, 0, 0, 1, 7, "DKI"), 4: (0, 0, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    assert turns == {
        1: [("K", "system", "Be kind."), ("K", "user", "Hi!"), ("K", "assistant", "Hello.")],
        2: [("K", "user", "One."), ("R", "assistant", "cut off")], 3: [("K", "user", "No number."), ("I", "assistant", "")],
        None: [("I", "user", ""), ("K", "assistant", "Alone.")],
    }
    assert repaired(spark, [])[0] == {}


@pytest.mark.parametrize("block", [1, 4, 1024])
def test_blocks_are_combined(spark, monkeypatch, block):
    """A long conversation is repaired alike in blocks of any size."""
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    rng = random.Random(3)
    rows = [(1, i, rng.choice(["user", "assistant"]), f"turn {i}" + rng.choice([".", ""])) for i in range(300)]
    codes = "".join(role[0] + ("-" if text.endswith(".") else "t") for _, _, role, text in rows)
    report, turns = repaired(spark, rows)
    assert report[1][-2:] == repair._finish(repair.parse(codes))
    assert [t for e, _, t in turns[1] if e != "I"] == [r[3] for r, e in zip(rows, report[1][-1].replace("I", "")) if e != "D"]
