"""Repair of conversations; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cohortkit.llm.conversation_repair import repair, report
from cohortkit.llm.turn_trellis import Costs, Repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str | None]], costs: Costs) -> tuple[int, str]:
    """Cost and edits of the best repair, by trying all."""
    best = []

    def go(i: int, end: str, cost: int, edits: str, inserted: int) -> None:
        if best and cost > best[0][0]:
            return
        if i == len(turns) and end in ("", "a"):
            best[:] = [min([*best, (cost, edits)])]
        added = NEXT[end][-1]
        if inserted < 2:
            go(i, added, cost + costs.insert, edits + "I", inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            go(i + 1, end, cost + costs.delete, edits + "D", 0)
            if fault in (None, "truncated"):
                cut = costs.truncated if fault else 0
                if role and role in NEXT[end]:
                    go(i + 1, role, cost + cut, edits + "K", 0)
                go(i + 1, added, cost + costs.rerole + cut, edits + "R", 0)

    go(0, "", 0, "", 0)
    return best[0]


@pytest.mark.parametrize("costs", [Costs(), Costs(1, 2, 1, 1), Costs(2, 3, 1, 1), Costs(1, 1, 1, 0), Costs(3, 4, 2, 5)])
def test_cheapest_edits_equal_brute_force(costs):
    pick = random.Random(str(costs))
    for _ in range(500):
        turns = [(pick.choice("suax"), pick.choice([None, None, None, "truncated", "blank"])) for _ in range(pick.randint(0, 7))]
        search = Repair(costs)
        edits = [e for i, turn in enumerate(turns) for e in search.add(i, *turn)] + list(search.finish())
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits)) == cheapest(turns, costs)
        assert [e.turn for e in edits if e.kind != "I"] == list(range(len(turns)))


def test_open_part_stays_small():
    search, most = Repair(), 0
    for i in range(20_000):
        for _ in search.add(i, "ua"[i % 2], "blank" if i % 7 > 4 else None):
            pass
        most = max(most, len(search.open_turns))
    assert most < 20 and len(search.parent) < 100


def expected(conv: list[tuple]) -> tuple:
    """The report of one conversation, from its (turn, role, text)."""
    conv = sorted(((t, r or "", x or "") for t, r, x in conv), key=lambda c: (c[0] is not None, c[0] or 0, c[1:]))
    faults, seen = [], set()
    for _, role, text in conv:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last[0] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit = cheapest([(role[:1], f) for (_, role, _), f in zip(conv, faults)], Costs())
    kept, end, rows = [], "", iter(conv)
    for edit in audit:
        role, text = next(rows)[1:] if edit != "I" else (None, "")
        if edit != "D":
            role = role if edit == "K" else {"u": "user", "a": "assistant"}[NEXT[end][-1]]
            end = role[0]
            kept.append(f"{role}:{text}")
    numbers = [t for t, _, _ in conv if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(conv, conv[1:]))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_report_equals_brute_force(spark):
    pick = random.Random(5)
    convs = {None: [(0, "user", "No id."), (1, "assistant", "Right!")], 1: [(None, None, None)], 2: [(3, "system", "Rules. \n")],
             3: [(0, "user", "Long. " * 30_000), (1, "assistant", "Yes\x0b")], 4: [(0, "user", "A."), (0, "user", "A."), (0, "user", "B!")]}
    for i in range(10, 50):
        convs[i] = [(pick.choice([None, *range(12)]), pick.choice(["system", "user", "user", "assistant", None]),
                     pick.choice(["Yes.", "No!", "Cut of", " \t", None, f"Text {pick.random()}?"])) for _ in range(pick.randint(1, 8))]
    rows = [(c, *turn, "x") for c, turns in convs.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step string")
    found = {r.conv_id: tuple(r)[1:] for r in report(repair(turns)).collect()}
    assert found == {c: expected(turns) for c, turns in convs.items()}


def test_edits_with_texts(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "How are you?"), (1, 3, "user", "   ")]
    found = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("step").collect()
    assert [(r.edit, r.fault, r.old_role, r.role, r.text) for r in found] == [
        ("K", None, "system", "system", "Be kind."), ("R", None, "assistant", "user", "Hello."),
        ("K", None, "assistant", "assistant", "How are you?"), ("D", "blank", "user", None, "   ")]


def test_empty_table(spark):
    assert report(repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).collect() == []
