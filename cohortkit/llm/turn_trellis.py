"""Cheapest repair of a sequence of turns, found while the turns stream by.

A repaired conversation is empty or an optional system turn followed by pairs of user and assistant
turns.  The search keeps, for each role that the repaired part can end with, the cheapest way to
get there: the survivors.  Their edits form a tree of backpointers in which each node counts its
children.  A node that no survivor builds on is dropped, and as soon as all survivors share the
first open node, its edits are final and leave the tree.

Of equally cheap repairs the one whose edits come first in the alphabet wins (Delete, Insert,
Keep, Rerole).  Survivors are kept in the order of their whole edit sequences: two that came from
different survivors are in these survivors' order, two from the same in that of their last edits.  So
whole open sequences are compared without walking them.
"""

from __future__ import annotations

from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

EMPTY, SYSTEM, USER, ASSISTANT = range(4)       # what the repaired part ends with
# Roles that can follow, by their initial, and what the part then ends with.
FOLLOWS = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (EMPTY, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}  # roles that can be given or inserted


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5      # added to a turn that stays though its text is cut off


class Edit(NamedTuple):
    kind: str               # K, R, D or I
    turn: object            # what was passed for the turn; None for an inserted one
    role: str | None        # the role given; None: unchanged
    cost: int


def _inserted(state: int) -> int:
    return USER if "u" in FOLLOWS[state] else ASSISTANT


def _insertions(state: int) -> list[tuple[int, str]]:
    """Where no, one or two inserted turns lead."""
    once = _inserted(state)
    return [(state, ""), (once, "I"), (_inserted(once), "II")]


@lru_cache(maxsize=4096)
def _moves(initial: str, fault: str | None, costs: Costs) -> tuple[tuple[int, int, int, str], ...]:
    """Best ways (start, end, cost, edits) over one turn."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    cut = costs.truncated if fault == "truncated" else 0
    for start in FOLLOWS:
        for state, inserted in _insertions(start):
            ways = [(state, costs.delete, "D")]
            if fault in (None, "truncated"):
                ways += [(end, cut, "K") for role, end in FOLLOWS[state].items() if role == initial]
                ways.append((_inserted(state), costs.rerole + cut, "R"))
            for end, cost, edit in ways:
                way = (cost + costs.insert * len(inserted), inserted + edit)
                best[start, end] = min(best.get((start, end), way), way)
    return tuple((start, end, *way) for (start, end), way in best.items())


def _bridges(costs: Costs) -> tuple[tuple[int, int, int], ...]:
    """(a, b, cost): from ``a``, all that can follow ``b`` can be had for so much more at most."""
    return ((ASSISTANT, EMPTY, costs.delete), (ASSISTANT, SYSTEM, 0), (ASSISTANT, USER, costs.insert), (USER, ASSISTANT, costs.insert),
            (EMPTY, SYSTEM, 0), (EMPTY, USER, costs.insert), (EMPTY, ASSISTANT, 2 * costs.insert),
            (SYSTEM, USER, costs.insert), (SYSTEM, ASSISTANT, 2 * costs.insert))


@lru_cache(maxsize=1 << 16)
def _step(survivors: tuple[tuple[int, int], ...], initial: str, fault: str | None, costs: Costs):
    """Survivors after one more turn, each with the place of the one it came from and its new edits.

    ``survivors`` are (state, cost above the cheapest), in the order of their edits.  As costs are
    relative, few different steps occur, and most calls are answered from the cache."""
    best: dict[int, tuple[int, int, str]] = {}
    for place, (state, cost) in enumerate(survivors):
        for start, end, more, edits in _moves(initial, fault, costs):
            if start == state:
                way = (cost + more, place, edits)
                best[end] = min(best.get(end, way), way)
    # One that costs more than going on from another in its place can't win, nor tie.
    for a, b, more in _bridges(costs):
        if a in best and b in best and best[b][0] > best[a][0] + more:
            del best[b]
    least = min(cost for cost, _, _ in best.values())
    order = sorted(best, key=lambda state: best[state][1:])
    return (tuple((state, best[state][0] - least) for state in order),
            tuple((best[state][1], survivors[best[state][1]][0], best[state][2]) for state in order))


class Repair:
    """One conversation.  Pass its turns to :meth:`add` in order, then call :meth:`finish`; both yield
    the edits that have become final, in order."""

    def __init__(self, costs: Costs = Costs()):
        self.costs = costs
        self.survivors = ((EMPTY, 0),)
        self.leaves = [0]
        # The tree.  A node with one child finds it as the sum of its children's numbers.
        self.parent, self.children, self.child_sum = array("q", [0]), array("q", [0]), array("q", [0])
        self.move: list[tuple[int, str] | None] = [None]
        self.free, self.root = array("q"), 0
        self.open_turns: deque = deque()

    def _node(self, parent: int, move: tuple[int, str]) -> int:
        if self.free:
            node = self.free.pop()
            self.parent[node], self.children[node], self.child_sum[node], self.move[node] = parent, 0, 0, move
        else:
            node = len(self.parent)
            self.parent.append(parent)
            self.children.append(0)
            self.child_sum.append(0)
            self.move.append(move)
        self.children[parent] += 1
        self.child_sum[parent] += node
        return node

    def _drop(self, node: int) -> None:
        while not self.children[node] and node != self.root:
            parent = self.parent[node]
            self.children[parent] -= 1
            self.child_sum[parent] -= node
            self.free.append(node)
            node = parent

    def _edits(self, node: int) -> Iterator[Edit]:
        """The final edits of a node: inserted turns, then what happens to the next open turn."""
        state, kinds = self.move[node]
        for kind in kinds[:-1]:
            state = _inserted(state)
            yield Edit(kind, None, NAMES[state], self.costs.insert)
        turn, fault = self.open_turns.popleft()
        cut = self.costs.truncated if fault == "truncated" else 0
        cost = {"D": self.costs.delete, "K": cut, "R": self.costs.rerole + cut}[kinds[-1]]
        yield Edit(kinds[-1], turn, NAMES[_inserted(state)] if kinds[-1] == "R" else None, cost)

    def add(self, turn: object, role: str, fault: str | None) -> Iterator[Edit]:
        """``fault``: None, "truncated", or another one for which the turn must go."""
        self.open_turns.append((turn, fault))
        before = self.leaves
        self.survivors, links = _step(self.survivors, role[:1], fault, self.costs)
        self.leaves = [self._node(before[place], (state, edits)) for place, state, edits in links]
        for leaf in before:
            self._drop(leaf)
        while self.children[self.root] == 1:
            self.free.append(self.root)
            self.root = self.child_sum[self.root]
            yield from self._edits(self.root)

    def finish(self) -> Iterator[Edit]:
        ends = []
        for place, (state, cost) in enumerate(self.survivors):
            ends += [(cost + self.costs.insert * len(more), place, state, more) for end, more in _insertions(state) if end in COMPLETE]
        _, place, state, more = min(ends)
        path, node = [], self.leaves[place]
        while node != self.root:
            path.append(node)
            node = self.parent[node]
        for node in reversed(path):
            yield from self._edits(node)
        for kind in more:
            state = _inserted(state)
            yield Edit(kind, None, NAMES[state], self.costs.insert)
