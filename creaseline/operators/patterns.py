"""Search innings for sequences of play given as regular expressions over the kinds of balls."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from re import _constants as kinds
from re import _parser as parser
from typing import Any

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Wicket, boundary, dot ball, and any other runs.
LETTERS = "WBDR"
Start = tuple[int, str, int]  # position and id of an occurrence's first ball, and the runs before it


class Automaton:
    """What Python's own parser makes of an expression, as states and the letters that lead from one to others."""

    def __init__(self, pattern: str) -> None:
        self.steps: list[dict[str, set[int]]] = []
        self.free: list[set[int]] = []
        first = self._state()
        self.end = self._add(parser.parse(pattern), first)
        self.first = self._reached({first})
        self.moves = {a: [frozenset(self._reached(s.get(a, set()))) for s in self.steps] for a in LETTERS}

    def _state(self) -> int:
        self.steps.append({})
        self.free.append(set())
        return len(self.steps) - 1

    def _reached(self, states: set[int]) -> set[int]:
        """The states and all that follow without a letter."""
        found, left = set(), list(states)
        while left:
            state = left.pop()
            if state not in found:
                found.add(state)
                left += self.free[state]
        return found

    def _joined(self, ends: list[int]) -> int:
        state = self._state()
        for end in ends:
            self.free[end].add(state)
        return state

    def _add(self, items: Any, at: int) -> int:
        """Add a part of the expression after state ``at``; returns the state at its end."""
        for kind, value in items:
            if kind in (kinds.LITERAL, kinds.NOT_LITERAL, kinds.ANY, kinds.IN):
                letters, state = {a for a in LETTERS if self._fits(kind, value, a)}, self._state()
                for letter in letters:
                    self.steps[at].setdefault(letter, set()).add(state)
                at = state
            elif kind is kinds.SUBPATTERN:
                at = self._add(value[-1], at)
            elif kind is kinds.BRANCH:
                at = self._joined([self._add(branch, at) for branch in value[1]])
            elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT):
                least, most, part = value
                for _ in range(least):
                    at = self._add(part, at)
                if most is kinds.MAXREPEAT:
                    at = self._joined([at])
                    self.free[self._add(part, at)].add(at)
                else:
                    ends = [at]
                    for _ in range(most - least):
                        ends.append(self._add(part, ends[-1]))
                    at = self._joined(ends)
            else:
                raise ValueError(f"patterns have letters, sets, groups, alternatives and repetition only, not {kind}")
        return at

    @staticmethod
    def _fits(kind: Any, value: Any, letter: str) -> bool:
        code = ord(letter)
        if kind is kinds.IN:
            negated = value[0][0] is kinds.NEGATE
            return negated != any(code == v if k is kinds.LITERAL else v[0] <= code <= v[1] for k, v in value[negated:])
        return kind is kinds.ANY or (code == value) == (kind is kinds.LITERAL)


def letter(ball: Any) -> str:
    return "W" if ball.is_wicket else "B" if ball.is_boundary else "D" if ball.is_dot else "R"


class PatternSearch:
    """Reports, for each pattern and ball, the shortest occurrence that ends there.

    For each state of a pattern's automaton, only the latest start that leads to it matters.
    """

    def __init__(self, patterns: dict[str, str]) -> None:
        self.automata = {name: Automaton(pattern) for name, pattern in patterns.items()}

    def start(self) -> dict[str, dict[int, Start]]:
        return {name: {} for name in self.automata}

    def read(self, state: dict[str, dict[int, Start]], ball: Any) -> tuple[dict[str, dict[int, Start]], list[tuple]]:
        found, moved, kind = [], {}, letter(ball)
        here = ball.position, ball.event_id, ball.cum_runs - ball.runs
        for name, automaton in self.automata.items():
            starts: dict[int, Start] = {}
            moves = automaton.moves[kind]
            for at, begun in (*state[name].items(), *((at, here) for at in automaton.first)):
                for to in moves[at]:
                    if to not in starts or starts[to] < begun:
                        starts[to] = begun
            if automaton.end in starts:
                position, event_id, before = starts[automaton.end]
                found.append((name, event_id, ball.event_id, ball.position - position + 1, ball.cum_runs - before))
            moved[name] = starts
        return moved, found

    def summary(self, balls: Iterator[Any]) -> tuple[dict[str, dict[int, Start]], dict[str, list[frozenset[int]]]]:
        """What begins within the piece, and the states to which each state leads across it."""
        own, ways = self.start(), {name: [frozenset([i]) for i in range(len(a.steps))] for name, a in self.automata.items()}
        for ball in balls:
            own, kind = self.read(own, ball)[0], letter(ball)
            for name, automaton in self.automata.items():
                moves = automaton.moves[kind]
                moved = {way: frozenset().union(*(moves[at] for at in way)) for way in set(ways[name])}
                ways[name] = [moved[way] for way in ways[name]]
        return own, ways

    def after(self, state: dict[str, dict[int, Start]], summary: tuple) -> dict[str, dict[int, Start]]:
        own, ways = summary
        for name, starts in state.items():
            for at, begun in starts.items():
                for to in ways[name][at]:
                    if to not in own[name] or own[name][to] < begun:
                        own[name][to] = begun
        return own
