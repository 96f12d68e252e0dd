"""Player ratings that account for the opponents faced.

The runs of a ball are taken as the mean, plus what the batter adds, minus what the bowler
saves. The best values for all players at once solve one large linear system. It is solved by
conjugate gradients over the totals of batter and bowler pairs: each round sends the batters'
values to the bowlers they faced and back, as two joins and two sums. Only a few sums over all
players pass through the driver.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.session import saved_step

#: Weight that draws ratings of players with few balls to the average, in balls.
RIDGE = 100.0
#: Largest error of a rating, in runs per ball.
TOLERANCE = 1e-7
ROUNDS = 1000


def _across(links: DataFrame, values: DataFrame, to: str) -> DataFrame:
    """Sum of weighted ``value``s that each player of role ``to`` gets from opponents."""
    return links.join(values, "batter" if to == "bowler" else "bowler").groupBy(to).agg(F.sum(F.col("weight") * F.col("value")).alias("value"))


def opponent_adjusted_ratings(pairs: DataFrame, ridge: float = RIDGE, tolerance: float = TOLERANCE) -> DataFrame:
    """(role, name_key, balls, raw_rating, rating) from totals (batter_key, bowler_key, balls, runs) of pairs.

    Minimises the squared error over all balls plus ``ridge`` times the squares of all players' values.
    """
    pairs = saved_step(pairs.select(F.col("batter_key").alias("batter"), F.col("bowler_key").alias("bowler"), "balls", "runs"), "pairs")
    balls, runs = pairs.agg(F.sum("balls"), F.sum("runs")).first()
    mean = (runs or 0) / (balls or 1)

    def role(name: str) -> DataFrame:
        # Values are scaled by the square root of the player's weight, which evens out players with many and few balls.
        totals = pairs.groupBy(name).agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"))
        scale = F.sqrt(F.col("balls") + F.lit(ridge))
        return saved_step(totals.select(name, "balls", "runs", scale.alias("scale"), ((F.col("runs") - F.col("balls") * mean) / scale).alias("surplus")), f"{name}s")

    batters, bowlers = role("batter"), role("bowler")
    links = saved_step(pairs.join(batters.select("batter", F.col("scale").alias("s")), "batter").join(bowlers.select("bowler", F.col("scale").alias("t")), "bowler")
                       .select("batter", "bowler", (F.col("balls") / F.col("s") / F.col("t")).alias("weight")), "links")
    from_bowlers = _across(links, bowlers.select("bowler", F.col("surplus").alias("value")), "batter")
    start = batters.join(from_bowlers, "batter").select("batter", (F.col("surplus") - F.col("value")).alias("residual"))
    state = start.select("batter", F.lit(0.0).alias("x"), "residual", F.col("residual").alias("way"))
    # The system's least eigenvalue bounds how far a residual can be from the solution.
    most = [x.agg(F.max("balls")).first()[0] or 0 for x in (batters, bowlers)]
    least = 1 - most[0] / (most[0] + ridge) * most[1] / (most[1] + ridge)
    for _ in range(ROUNDS):
        there = _across(links, state.select("batter", F.col("way").alias("value")), "bowler")
        back = _across(links, there, "batter")
        state = saved_step(state.join(back, "batter").withColumn("image", F.col("way") - F.col("value")).drop("value"), "ratings")
        dot = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
        square, along, cross, image = state.agg(dot("residual", "residual"), dot("way", "image"), dot("residual", "image"), dot("image", "image")).first()
        if sqrt(square) <= tolerance * least * sqrt(ridge) or not along:
            break
        step = square / along
        left = max(square - 2 * step * cross + step * step * image, 0.0)
        residual = F.col("residual") - F.col("image") * step
        state = state.select("batter", (F.col("x") + F.col("way") * step).alias("x"), residual.alias("residual"),
                             (residual + F.col("way") * (left / square)).alias("way"))
    else:
        raise RuntimeError(f"ratings have not settled after {ROUNDS} rounds")

    solved = _across(links, state.select("batter", F.col("x").alias("value")), "bowler")
    rated = [batters.join(state, "batter").select(F.lit("batter").alias("role"), F.col("batter").alias("name_key"), "balls", "runs",
                                                  (F.lit(mean) + F.col("x") / F.col("scale")).alias("value")),
             bowlers.join(solved, "bowler").select(F.lit("bowler").alias("role"), F.col("bowler").alias("name_key"), "balls", "runs",
                                                   (F.lit(mean) - (F.col("value") - F.col("surplus")) / F.col("scale")).alias("value"))]
    return rated[0].unionByName(rated[1]).select("role", "name_key", "balls", (100.0 * F.col("runs") / F.col("balls")).alias("raw_rating"),
                                                 (100.0 * F.col("value")).alias("rating"))
