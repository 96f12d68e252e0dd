"""Team results table against a plain Python version over the match list."""

from collections import Counter, defaultdict

import pytest

from creaseline.plans import common, matches


def team_key(name):
    return " ".join(name.casefold().split())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_team_results(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    info = common.match_info(spark, d).toPandas()
    latest = info.sort_values("updated_at").groupby("match_id").tail(1)
    spellings = Counter()
    table = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in latest.itertuples():
        for side, team in (("home", r.home_team), ("away", r.away_team)):
            t = team.strip()
            spellings[t] += 1
            row = table[team_key(t)]
            row[0] += r.status == "complete"
            row[1] += r.winner == side
            row[2] += r.winner in ("home", "away") and r.winner != side
            row[3] += r.status == "abandoned"
            row[4] += r.status == "in_progress"
    display = {}
    for t, n in spellings.items():
        k = team_key(t)
        best = display.get(k)
        if best is None or (-n, t.encode()) < (-spellings[best], best.encode()):
            display[k] = t
    expected = {k: (display[k], *v) for k, v in table.items()}
    got = {r.team_key: (r.display_name, r.played, r.won, r.lost, r.abandoned, r.in_progress)
           for r in matches.team_results_table(spark, d).collect()}
    assert got == expected
