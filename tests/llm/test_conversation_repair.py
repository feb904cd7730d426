"""Cheapest repairs against a search of every edit, and whole conversations.  All turns are made up."""

import random
from functools import cache

import pytest

from leadlens.llm import conversation_repair as repair

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def search_every_edit(turns: str) -> tuple[int, str]:
    @cache
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if i < len(turns):
            turn = turns[i]
            ways.append((4, "D", i + 1, last, 0))
            for role in AFTER[last] if turn != "-" else ():
                if turn.lower() == role or role != "s":
                    price = (0 if turn.lower() == role else 3) + (3 if turn.isupper() else 0)
                    ways.append((price, "K" if turn.lower() == role else "R", i + 1, role, 0))
        if inserted < 3:
            ways += [(3, "I", i, role, inserted + 1) for role in AFTER[last] if role != "s"]
        full = []
        for way in ways:
            if len(way) == 2:
                full.append(way)
            else:
                cost, audit = best(*way[2:])
                full.append((way[0] + cost, way[1] + audit))
        return min(full, default=(10**9, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("stretch", [1, 3, 16])
def test_cheapest_repair_equals_a_search(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    repair.cheapest_repair.cache_clear()
    rng = random.Random(stretch)
    for _ in range(1500):
        turns = "".join(rng.choices("suaSUAxX-", [1, 6, 6, 1, 1, 1, 1, 1, 2], k=rng.randint(0, 9)))
        assert repair.cheapest_repair(turns) == search_every_edit(turns), turns
    repair.cheapest_repair.cache_clear()


def test_conversations(spark):
    rows = [
        (1, 0, "user", "Hello there.", False), (1, 1, "assistant", "Hi!", False),
        (2, 0, "system", "Be kind.", False), (2, 1, "user", "Why?", False), (2, 1, "user", "Why?", False), (2, 4, "assistant", "Because", False),
        (3, None, "user", "Late?", False), (3, 2, None, None, False),
        (4, 0, None, None, True),
        (5, 3, "user", " \t", False),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, absent boolean")
    found = {r["conv_id"]: r for r in repair.repair_conversations(df).collect()}
    short = {i: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for i, r in found.items()}
    assert short == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 1, 1, 7, "KKDK"),
        3: (0, 1, 0, 0, 1, 7, "KDI"),
        4: (0, 0, 0, 0, 0, 0, ""),
        5: (0, 1, 0, 0, 0, 4, "D"),
    }
    assert [tuple(t) for t in found[3]["turns"]] == [("user", "Late?"), ("assistant", "")]
    assert repair.repair_conversations(df.limit(0)).collect() == []
    assert len(repair.repair_conversations(df.drop("absent")).collect()) == 5
