"""Elo ratings against the recurrence run in plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyref import latest_info, team_key

from creaseline.operators.ratings import elo_ratings
from creaseline.plans import common, matches


def python_elo(matches_rows):
    r, n = defaultdict(lambda: 1500.0), defaultdict(int)
    for _, _, h, a, s in sorted(matches_rows, key=lambda m: (m[0], m[1].encode())):
        e = 1 / (1 + 10 ** ((r[a] - r[h]) / 400))
        d = 20 * (s - e)
        r[h], r[a] = r[h] + d, r[a] - d
        n[h] += 1
        n[a] += 1
    return {t: (r[t], n[t]) for t in r}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_elo_matches_python(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    rows = [(r.start_at, m, team_key(r.home_team.strip()), team_key(r.away_team.strip()),
             1.0 if r.winner == "home" else 0.0)
            for m, r in latest_info(spark, common.match_info(spark, d)).items()
            if r.status == "complete" and r.winner in ("home", "away")]
    got = {x.team_key: (x.rating, x.matches) for x in matches.team_elo_ratings(spark, d).collect()}
    assert got == python_elo(rows)


def test_slicing_does_not_change_ratings(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(base + dt.timedelta(days=i // 2), f"m{i:04d}", f"t{i % 5}", f"t{(i * 3 + 1) % 7}", float(i % 3 == 0))
            for i in range(300) if i % 5 != (i * 3 + 1) % 7]
    df = spark.createDataFrame(rows, "start_at timestamp, match_id string, home string, away string, home_won double")
    one = {r.team_key: (r.rating, r.matches) for r in elo_ratings(spark, df, slices=1).collect()}
    many = {r.team_key: (r.rating, r.matches) for r in elo_ratings(spark, df, slices=13).collect()}
    assert one == many == python_elo(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_season_starts_afresh(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    seasons = defaultdict(list)
    for r in matches.decided_matches(spark, d).collect():
        if r.home != r.away:
            utc = dt.datetime.fromtimestamp(r.start_at.timestamp(), dt.timezone.utc)
            seasons[utc.year].append((utc, r.match_id, r.home, r.away, r.home_won))
    expected = {(s, t): v for s, rows in seasons.items() for t, v in python_elo(rows).items()}
    got = {(r.season, r.team_key): (r.rating, r.matches) for r in matches.team_elo_ratings_by_season(spark, d).collect()}
    assert got == expected
