"""Match, team and player jobs against plain-Python versions; approximate jobs
against their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyref import FALLBACK, PLACEHOLDERS, fmt, innings_totals, latest_info, player_key, team_key

from creaseline.plans import common, matches, players, sketches


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def env(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    balls = common.balls(spark, d).collect()
    info = latest_info(spark, common.match_info(spark, d))
    return d, balls, info


def test_result_reconciliation(spark, env):
    d, balls, info = env
    t = innings_totals(balls)
    expected = {}
    for m, r in info.items():
        if r.status != "complete" or r.batting_first is None or (m, 1) not in t or (m, 2) not in t:
            continue
        r1, r2 = t[(m, 1)]["runs"], t[(m, 2)]["runs"]
        chaser = "away" if r.batting_first == "home" else "home"
        derived = chaser if r2 > r1 else r.batting_first if r2 < r1 else "tie"
        expected[m] = (r1, r2, r.winner, derived, derived == r.winner)
    got = {x.match_id: (x.r1, x.r2, x.winner, x.derived_winner, x.agrees)
           for x in matches.result_reconciliation(spark, d).collect()}
    assert got == expected


def test_venue_profile(spark, env):
    d, balls, info = env
    t = innings_totals(balls)
    groups = defaultdict(list)
    for m, r in info.items():
        if r.venue is None or (m, 1) not in t:
            continue
        chased = (r.status == "complete" and r.batting_first is not None and r.winner in ("home", "away")
                  and r.winner != r.batting_first)
        groups[(r.venue.strip(), fmt(r.match_format))].append((t[(m, 1)]["runs"], chased))
    expected = {k: (len(v), sum(x for x, _ in v) / len(v), max(x for x, _ in v), sum(c for _, c in v))
                for k, v in groups.items()}
    got = {(x.venue, x.format): (x.matches, x.avg_first_innings, x.max_first_innings, x.chases_won)
           for x in matches.venue_scoring_profile(spark, d).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][0] == v[0] and got[k][2:] == v[2:] and math.isclose(got[k][1], v[1], rel_tol=1e-12)


def test_team_innings_records(spark, env):
    d, balls, info = env
    t = innings_totals(balls)
    rec = defaultdict(list)
    for m, r in info.items():
        if r.batting_first is None:
            continue
        for inn in (1, 2):
            if (m, inn) not in t:
                continue
            side = r.batting_first if inn == 1 else ("away" if r.batting_first == "home" else "home")
            team = (r.home_team if side == "home" else r.away_team).strip()
            rec[team_key(team)].append((t[(m, inn)]["runs"], t[(m, inn)]["wickets"]))
    expected = {k: (len(v), max(x for x, _ in v), min([x for x, w in v if w >= 10], default=None))
                for k, v in rec.items()}
    got = {x.team_key: (x.innings, x.highest_total, x.lowest_all_out)
           for x in matches.team_innings_records(spark, d).collect()}
    assert got == expected


def career_rows(balls, role):
    name = "batsman" if role == "bat" else "bowler"
    return [b for b in balls if b.match_id != FALLBACK and b[name] is not None and b[name] not in PLACEHOLDERS
            and player_key(b[name])]


def test_bowler_career(spark, env):
    d, balls, info = env
    per = defaultdict(lambda: defaultdict(lambda: [0, 0, 0, 0]))
    for b in career_rows(balls, "bowl"):
        x = per[player_key(b.bowler)][(b.match_id, b.innings)]
        x[0] += 1
        x[1] += b.runs
        x[2] += bool(b.is_wicket)
        x[3] += bool(b.is_dot)
    expected = {}
    for k, inns in per.items():
        n, r, w, dots = (sum(v[i] for v in inns.values()) for i in range(4))
        best = min(((-v[2], v[1]) for v in inns.values()))
        expected[k] = (n, r, w, dots, -best[0], best[1], round(r / (n / 6.0), 2), r / w if w else None)
    got = {x.name_key: (x.balls, x.runs_conceded, x.wickets, x.dots, x.best_wickets, x.best_runs, x.economy,
                        x.average) for x in players.bowler_career_stats(spark, d).collect()}
    assert got == expected


def test_batter_vs_bowler(spark, env):
    d, balls, info = env
    h = defaultdict(lambda: [0, 0, 0, 0, 0])
    for b in balls:
        if b.match_id == FALLBACK or b.batsman is None or b.bowler is None:
            continue
        if b.batsman in PLACEHOLDERS or b.bowler in PLACEHOLDERS:
            continue
        kb, kw = player_key(b.batsman), player_key(b.bowler)
        if not kb or not kw:
            continue
        x = h[(kb, kw)]
        x[0] += 1
        x[1] += b.runs
        x[2] += bool(b.is_dot)
        x[3] += bool(b.is_boundary)
        x[4] += bool(b.is_wicket)
    got = {(x.batter_key, x.bowler_key): [x.balls, x.runs, x.dots, x.boundaries, x.dismissals]
           for x in players.batter_vs_bowler(spark, d).collect()}
    assert got == dict(h)


def series_of(info):
    return {m: r.series.strip() for m, r in info.items() if r.series is not None and r.series.strip()}


def test_top_run_scorers(spark, env):
    d, balls, info = env
    series = series_of(info)
    runs = defaultdict(lambda: [0, 0])
    for b in career_rows(balls, "bat"):
        if b.match_id in series:
            x = runs[(series[b.match_id], player_key(b.batsman))]
            x[0] += b.runs
            x[1] += 1
    by_series = defaultdict(list)
    for (s, k), (r, n) in runs.items():
        by_series[s].append((-r, k.encode("utf-8"), k, r, n))
    expected = set()
    for s, rows in by_series.items():
        for rank, row in enumerate(sorted(rows)[:5], start=1):
            expected.add((s, rank, row[2], row[3], row[4]))
    got = {tuple(x) for x in players.top_run_scorers_by_series(spark, d).collect()}
    assert got == expected


def inn(t, m, i, field):
    return t[(m, i)][field] if (m, i) in t else None


def test_summary_report(spark, env):
    d, balls, info = env
    t = innings_totals(balls)
    bat, bowl = defaultdict(Counter), defaultdict(dict)
    for b in balls:
        if b.batsman is not None and b.batsman not in PLACEHOLDERS and player_key(b.batsman):
            bat[b.match_id][player_key(b.batsman)] += b.runs
        if b.bowler is not None and b.bowler not in PLACEHOLDERS and player_key(b.bowler):
            w, r = bowl[b.match_id].get(player_key(b.bowler), (0, 0))
            bowl[b.match_id][player_key(b.bowler)] = (w + bool(b.is_wicket), r + b.runs)
    expected = set()
    for m, r in info.items():
        top = min(bat[m].items(), key=lambda kv: (-kv[1], kv[0].encode()))[0] if bat[m] else None
        best = (min(bowl[m].items(), key=lambda kv: (-kv[1][0], kv[1][1], kv[0].encode()))[0]
                if bowl[m] else None)
        expected.add((m, r.home_team.strip(), r.away_team.strip(), r.status, r.winner, inn(t, m, 1, "runs"),
                      inn(t, m, 1, "wickets"), inn(t, m, 2, "runs"), inn(t, m, 2, "wickets"), top, best))
    got = {tuple(x) for x in matches.match_summary_report(spark, d).collect()}
    assert got == expected


def test_approximate_jobs_within_bounds(spark, env):
    d, balls, info = env
    series = series_of(info)
    exact = defaultdict(lambda: (set(), set()))
    for b in balls:
        if b.match_id in series:
            if b.batsman is not None and player_key(b.batsman):
                exact[series[b.match_id]][0].add(player_key(b.batsman))
            if b.bowler is not None and player_key(b.bowler):
                exact[series[b.match_id]][1].add(player_key(b.bowler))
    got = {x.series: (x.batters, x.bowlers) for x in sketches.approx_distinct_players_by_series(spark, d).collect()}
    assert got.keys() == exact.keys()
    for s, (a, b) in exact.items():
        assert abs(got[s][0] - len(a)) <= 0.05 * len(a) and abs(got[s][1] - len(b)) <= 0.05 * len(b)

    t = innings_totals(balls)
    by_format = defaultdict(list)
    for m, r in info.items():
        if (m, 1) in t:
            by_format[fmt(r.match_format)].append(t[(m, 1)]["runs"])
    q = {x.format: x for x in sketches.approx_first_innings_quantiles(spark, d).collect()}
    assert q.keys() == by_format.keys()
    for f, vals in by_format.items():
        vals.sort()
        n = len(vals)
        assert q[f].n == n
        for p, v in ((0.1, q[f].p10), (0.5, q[f].p50), (0.9, q[f].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9

    msgs = common.messages(spark, d).collect()
    counts = Counter(None if r.key is None else bytes(r.key).decode("utf-8", "replace") for r in msgs)
    hot = {x.key_text: x.est_records for x in sketches.approx_hot_keys(spark, d).collect()}
    total = len(msgs)
    for k, c in counts.items():
        if c / total >= 0.01:
            assert k in hot
    for k, est in hot.items():
        assert counts[k] / total >= 0.005 and abs(est - counts[k]) <= 0.001 * total
