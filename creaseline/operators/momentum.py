"""Turning points of an innings: balls at which boundaries or wickets have piled up."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import product
from typing import Any

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Weight of a boundary and of a wicket, what each ball takes off, and the sum that makes a turning point.
#: Three quick boundaries or two quick wickets reach it.
BOUNDARY, WICKET, FADE, LIMIT = 4, 6, 1, 9
INHERITED = 0
State = tuple[int, int, int, int]  # sums for rising and falling, and the first ball of each


class TurningPoints:
    """Two sums that never fall below zero, one for boundaries and one for wickets; both restart after a turning point."""

    def start(self) -> State:
        return 0, 0, INHERITED, INHERITED

    def read(self, state: State, ball: Any) -> tuple[State, list[tuple]]:
        up, down, up_since, down_since = state
        gain = BOUNDARY * bool(ball.is_boundary) - WICKET * bool(ball.is_wicket)
        up_since, down_since = up_since if up else ball.position, down_since if down else ball.position
        up, down = max(0, up + gain - FADE), max(0, down - gain - FADE)
        if up >= LIMIT or down >= LIMIT:
            rising = up >= LIMIT
            return self.start(), [(ball.event_id, ball.position, "rising" if rising else "falling", up_since if rising else down_since)]
        # Where a sum is zero, its first ball means nothing; naming none lets equal states meet.
        return (up, down, up_since if up else INHERITED, down_since if down else INHERITED), []

    def summary(self, balls: Iterator[Any]) -> dict[tuple[int, int], State]:
        """The end that each pair of sums leads to. Most pairs soon meet, and go on as one."""
        ends = {(up, down): (up, down, INHERITED, INHERITED) for up, down in product(range(LIMIT), repeat=2)}
        for ball in balls:
            moved = {state: self.read(state, ball)[0] for state in set(ends.values())}
            ends = {sums: moved[state] for sums, state in ends.items()}
        return ends

    def after(self, state: State, summary: dict[tuple[int, int], State]) -> State:
        up, down, up_since, down_since = summary[state[:2]]
        return up, down, up_since or state[2], down_since or state[3]
