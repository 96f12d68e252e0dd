"""State machines over the balls of an innings, in pieces that run side by side.

A machine reads balls in playing order and reports finds. An innings is cut into pieces of bounded size.
Where it has several, each piece first says what it would make of any state it might begin in. Chaining
these summaries gives every piece's true first state, and then all pieces run at once.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.operators.innings import INNINGS
from creaseline.session import saved_step

# Ship this module's code with its tasks, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE = 100_000
Rows = Iterator[pd.DataFrame]


class Machine(Protocol):
    """States and summaries must be picklable."""

    def start(self) -> Any:
        """The state at the start of an innings."""

    def read(self, state: Any, ball: Any) -> tuple[Any, list[tuple]]:
        """The state after a ball, and what it completes."""

    def summary(self, balls: Iterator[Any]) -> Any:
        """What a piece makes of any state, for ``after``."""

    def after(self, state: Any, summary: Any) -> Any:
        """The state after a piece."""


def _pieces(batches: Rows) -> Iterator[tuple[tuple, Iterator[Any]]]:
    """Balls of each piece in turn; each must be read to its end before the next."""
    balls = (ball for batch in batches for ball in batch.itertuples(index=False))
    ball = next(balls, None)

    def same_piece(key: tuple) -> Iterator[Any]:
        nonlocal ball
        while ball is not None and (ball.match_id, ball.innings, ball.piece) == key:
            yield ball
            ball = next(balls, None)

    while ball is not None:
        key = ball.match_id, ball.innings, ball.piece
        yield key, same_piece(key)


def _summarize(machine: Machine) -> Callable[[Rows], Rows]:
    def run(batches: Rows) -> Rows:
        for key, balls in _pieces(batches):
            yield pd.DataFrame([(*key, pickle.dumps(machine.summary(balls)))], columns=[*INNINGS, "piece", "summary"])
    return run


def _chain(machine: Machine) -> Callable[[Rows], Rows]:
    def run(batches: Rows) -> Rows:
        innings, state = None, None
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if (row.match_id, row.innings) != innings:
                    innings, state = (row.match_id, row.innings), machine.start()
                state = machine.after(state, pickle.loads(row.summary))
                found.append((*innings, row.piece + 1, pickle.dumps(state)))
            yield pd.DataFrame(found, columns=[*INNINGS, "piece", "state"])
    return run


def _report(machine: Machine, names: list[str]) -> Callable[[Rows], Rows]:
    def run(batches: Rows) -> Rows:
        found: list[tuple] = []
        for (match_id, innings, _), balls in _pieces(batches):
            state = None
            for ball in balls:
                if state is None:
                    state = machine.start() if ball.state is None else pickle.loads(ball.state)
                state, finds = machine.read(state, ball)
                found += [(match_id, innings, *find) for find in finds]
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=names)
                found = []
        if found:
            yield pd.DataFrame(found, columns=names)
    return run


def finds(balls: DataFrame, machine: Machine, schema: str, piece: int = PIECE) -> DataFrame:
    """All finds of a machine in the innings of ``balls``, which carry their ``position`` from 1.

    ``schema`` names the columns of a find; match_id and innings go before them.
    """
    cut = saved_step(balls.withColumn("piece", F.floor((F.col("position") - 1) / F.lit(piece))), "pieces")
    in_order = lambda rows: rows.repartition(*INNINGS, "piece").sortWithinPartitions(*INNINGS, "piece", "position")
    keys = "match_id string, innings int"
    long = saved_step(cut.filter((F.col("piece") > 0) & (F.col("position") % piece == (1 if piece > 1 else 0))).select(*INNINGS).distinct(), "long-innings")
    if long.isEmpty():
        ready = cut.withColumn("state", F.lit(None).cast("binary"))
    else:
        summaries = in_order(cut.join(long, INNINGS, "left_semi")).mapInPandas(_summarize(machine), f"{keys}, piece long, summary binary")
        states = saved_step(summaries.repartition(*INNINGS).sortWithinPartitions(*INNINGS, "piece")
                            .mapInPandas(_chain(machine), f"{keys}, piece long, state binary"), "states")
        ready = cut.join(states, [*INNINGS, "piece"], "left")
    names = [*INNINGS, *(c.split()[0] for c in schema.split(", "))]
    return in_order(ready).mapInPandas(_report(machine, names), f"{keys}, {schema}")
