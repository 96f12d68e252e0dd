"""Details as of each ball, projections, points tables and batting sides against plain Python."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from creaseline.plans import common, context, matches
from pyref import FALLBACK, PLACEHOLDERS, latest_info, player_key, team_key


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_details_as_of_ball(spark, data_root, scale):
    """With made-up snapshots in the middle of every match, and balls before the first one."""
    balls, info = common.balls(spark, f"{data_root}/{scale}"), common.match_info(spark, f"{data_root}/{scale}")
    middle = balls.groupBy("match_id").agg(F.timestamp_millis(F.expr("percentile(unix_millis(timestamp), 0.5)").cast("long")).alias("updated_at"))
    early = info.drop("updated_at").dropDuplicates(["match_id"]).join(middle, "match_id").withColumn("status", F.lit("in_progress")).withColumn("winner", F.lit(None).cast("string"))
    snapshots = info.unionByName(early.select(*info.columns))
    by_match = defaultdict(dict)
    for r in snapshots.collect():
        by_match[r.match_id][r.updated_at] = tuple(r[c] for c in context.DETAILS)
    expected = set()
    for b in balls.collect():
        at = max((t for t in by_match[b.match_id] if t <= b.timestamp), default=None)
        expected.add((b.event_id, b.match_id, b.timestamp, at, *(by_match[b.match_id][at] if at else [None] * 7)))
    got = context.details_as_of(balls, snapshots).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {r.snapshot_at is None for r in got} == {True, False}
    later = info.withColumn("updated_at", F.col("updated_at") + timedelta(days=9999)).withColumn("status", F.lit("changed"))
    assert context.details_as_of(balls, snapshots.unionByName(later)).exceptAll(context.details_as_of(balls, snapshots)).isEmpty()


def innings_of(spark, tables):
    rows = common.balls(spark, tables).filter("innings in (1, 2)").collect()
    rows.sort(key=lambda b: (b.match_id, b.innings, b.over, b.ball, b.event_id))
    return {key: list(balls) for key, balls in groupby(rows, key=lambda b: (b.match_id, b.innings))}


def test_resource_projection(spark, data_root):
    tables = f"{data_root}/sf0.01"
    info = {k: r for k, r in latest_info(spark, common.match_info(spark, tables)).items() if r.overs_per_side > 0}
    innings = {k: v for k, v in innings_of(spark, tables).items() if k[0] in info}
    cells = defaultdict(lambda: [0, 0, 0])
    for (match, number), balls in innings.items():
        lost = 0
        for i, b in enumerate(balls):
            if number == 1 and info[match].status == "complete":
                cell = cells[info[match].overs_per_side, max(6 * info[match].overs_per_side - i, 0), min(lost, 10)]
                for k, x in enumerate((1, b.runs, b.is_wicket)):
                    cell[k] += x
            lost += b.is_wicket
    worth = {}
    for overs in {k[0] for k in cells}:
        live = [c for (o, b, w), c in cells.items() if o == overs and b > 0 and w < 10]
        n, runs, out = (sum(c[i] for c in live) for i in range(3))
        for b in range(6 * overs + 1):
            for w in range(11):
                if b == 0 or w == 10:
                    worth[overs, b, w] = 0.0
                    continue
                cn, cr, cw = cells.get((overs, b, w), (0, 0, 0))
                q = (cw + 50 * out / n) / (cn + 50)
                worth[overs, b, w] = (cr + 50 * runs / n) / (cn + 50) + q * worth[overs, b - 1, w + 1] + (1 - q) * worth[overs, b - 1, w]
    got = {r.event_id: r for r in context.resource_projection(spark, tables).collect()}
    assert len(got) == sum(map(len, innings.values()))
    for (match, number), balls in innings.items():
        overs, total, lost, first = info[match].overs_per_side, 0, 0, innings.get((match, 1))
        for i, b in enumerate(balls, 1):
            total, lost = total + b.runs, lost + b.is_wicket
            left = worth[overs, max(6 * overs - i, 0), min(lost, 10)]
            par = sum(x.runs for x in first) * (1 - left / worth[overs, 6 * overs, 0]) if number == 2 and first else None
            assert (got[b.event_id].expected_runs, got[b.event_id].projected_total) == pytest.approx((left, total + left))
            assert got[b.event_id].par_score == (par if par is None else pytest.approx(par))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_series_points_table(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    innings, table = innings_of(spark, tables), defaultdict(lambda: [0] * 8)
    for r in latest_info(spark, common.match_info(spark, tables)).values():
        series, sides = (r.series or "").strip(), {"home": team_key(r.home_team), "away": team_key(r.away_team)}
        if r.status not in ("complete", "abandoned") or not series or sides["home"] == sides["away"]:
            continue
        for side, other in (("home", "away"), ("away", "home")):
            row = table[series, r.start_at.year, sides[side]]
            row[3 if r.status == "abandoned" else 2 if r.winner is None else 0 if r.winner == side else 1] += 1
            first, second = (innings.get((r.match_id, i)) for i in (1, 2))
            if r.status == "complete" and r.batting_first and first and second:
                own, their = (first, second) if r.batting_first == side else (second, first)
                for i, balls in ((4, own), (6, their)):
                    row[i] += sum(b.runs for b in balls)
                    row[i + 1] += r.overs_per_side * 6 if sum(b.is_wicket for b in balls) >= 10 else len(balls)
    expected = {}
    for key, (won, lost, tied, none, scored, faced, conceded, bowled) in table.items():
        rate = 6 * scored / faced - 6 * conceded / bowled if faced else None
        expected[key] = (won, lost, tied, none, 2 * won + tied + none, rate)
    ranked = sorted(expected, key=lambda k: (k[:2], -expected[k][4], expected[k][5] is None, -(expected[k][5] or 0), k[2]))
    places = {k: i for _, group in groupby(ranked, key=lambda k: k[:2]) for i, k in enumerate(group, 1)}
    got = {(r.series, r.season, r.team_key): r for r in matches.series_points_table(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for k, r in got.items():
        assert (r.won, r.lost, r.tied, r.no_result, r.points, r.position) == (*expected[k][:5], places[k])
        assert r.net_run_rate == (None if expected[k][5] is None else pytest.approx(expected[k][5], abs=1e-12))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batting_sides(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    info, loyal, votes = latest_info(spark, common.match_info(spark, tables)), Counter(), Counter()
    real = [b for b in common.balls(spark, tables).filter("innings in (1, 2)").collect()
            if b.match_id != FALLBACK and b.match_id in info and b.batsman and b.bowler and not {b.batsman, b.bowler} & PLACEHOLDERS]
    other = {"home": "away", "away": "home"}
    team = lambda r, side: team_key(r.home_team if side == "home" else r.away_team)
    for b in real:
        r = info[b.match_id]
        if r.batting_first in other:
            batting = r.batting_first if b.innings == 1 else other[r.batting_first]
            loyal[player_key(b.batsman), team(r, batting)] += 1
            loyal[player_key(b.bowler), team(r, other[batting])] += 1
    for b in real:
        r = info[b.match_id]
        if r.batting_first not in other:
            for player, bats in ((b.batsman, True), (b.bowler, False)):
                lead = loyal[player_key(player), team(r, "home")] - loyal[player_key(player), team(r, "away")]
                votes[b.match_id] += ((lead > 0) - (lead < 0)) * (1 if bats == (b.innings == 1) else -1)
    expected = {k: (r.batting_first, "recorded") if r.batting_first in other else ("home" if votes[k] > 0 else "away" if votes[k] < 0 else None, "players" if votes[k] else "unknown")
                for k, r in info.items()}
    assert {r.match_id: (r.batting_first, r.source) for r in matches.batting_side_recovery(spark, tables).collect()} == expected
    assert scale == "odd" or "players" in {s for _, s in expected.values()}
