"""Name keys, display names and career batting against a plain Python version."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from creaseline.plans import common, players

PLACEHOLDERS = {"Unknown Batter", "Unknown Bowler"}


def key(name):
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def setup(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return d, common.balls(spark, d).toPandas()


def expected_names(balls):
    uses = Counter([n for n in balls["batsman"].tolist() + balls["bowler"].tolist() if n is not None])
    by_key = defaultdict(list)
    for s, u in uses.items():
        if key(s):
            by_key[key(s)].append((s, u))
    display = {k: min(v, key=lambda su: (-su[1], su[0].encode("utf-8")))[0] for k, v in by_key.items()}
    return {s: (key(s), display[key(s)], u) for s, u in uses.items() if key(s)}


def test_name_canonicalization(spark, setup):
    d, balls = setup
    got = {r.spelling: (r.name_key, r.display_name, r.uses)
           for r in players.player_name_canonicalization(spark, d).collect()}
    assert got == expected_names(balls)


def test_batter_career(spark, setup):
    d, balls = setup
    names = expected_names(balls)
    rows = balls[(balls["match_id"] != "mock-live-0") & balls["batsman"].notna()
                 & ~balls["batsman"].isin(PLACEHOLDERS)]
    per = defaultdict(lambda: defaultdict(lambda: [0, 0, 0]))
    for r in rows.itertuples():
        if r.batsman not in names:
            continue
        k = names[r.batsman][0]
        acc = per[k][(r.match_id, r.innings)]
        acc[0] += r.runs
        acc[1] += 1
        acc[2] += bool(r.is_wicket)
    expected = {k: (len(inns), sum(v[0] for v in inns.values()), sum(v[1] for v in inns.values()),
                    sum(v[2] for v in inns.values()), max(v[0] for v in inns.values()))
                for k, inns in per.items()}
    got = {r.name_key: (r.innings, r.runs, r.balls, r.dismissals, r.highest)
           for r in players.batter_career_stats(spark, d).collect()}
    assert got == expected
    sr = {r.name_key: r.strike_rate for r in players.batter_career_stats(spark, d).collect()}
    for k, (_, runs, n, _, _) in expected.items():
        assert sr[k] == round(runs * 100.0 / n, 2)


def test_player_impact_is_consistent(spark, setup):
    d, balls = setup
    rows = players.player_impact(spark, d).collect()
    assert len({(r.match_id, r.name_key) for r in rows}) == len(rows)
    runs = defaultdict(int)
    wickets = defaultdict(int)
    for b in balls.itertuples():
        if b.match_id == "mock-live-0":
            continue
        if b.batsman is not None and b.batsman not in PLACEHOLDERS and key(b.batsman):
            runs[(b.match_id, key(b.batsman))] += b.runs
        if b.bowler is not None and b.bowler not in PLACEHOLDERS and key(b.bowler):
            wickets[(b.match_id, key(b.bowler))] += bool(b.is_wicket)
    for r in rows:
        assert r.runs == runs.get((r.match_id, r.name_key), 0)
        assert r.wickets == wickets.get((r.match_id, r.name_key), 0)
        assert abs(r.impact - (r.batting_impact + r.bowling_impact)) <= 0.011
