"""The worked season: one player's lines and the facts they must give, in both formula sets."""

import datetime as dt

import pytest

from dugout.plans import facts
from dugout.schemas import BATTING_LOG, GAMES, PITCHING_LOG

D = dt.date
GAME_DATES = {1: D(2025, 3, 20), 2: D(2025, 4, 1), 3: D(2025, 4, 2), 4: D(2025, 4, 2), 5: D(2025, 4, 3), 6: D(2026, 4, 1)}
# Game 5 has a rejected game type, so it never reached the games table.
STORED_GAMES = [1, 2, 3, 4, 6]

BAT = {  # game_id: ab, runs, hits, doubles, triples, hr, rbi, sb, bb, k
    1: (0, 1, 0, 0, 0, 0, 0, 1, 0, 0),
    2: (4, 1, 2, 1, 0, 0, 1, 0, 1, 1),
    3: (3, 1, 1, 0, 0, 1, 2, 0, 0, 2),
    4: (3, 0, 1, 0, 1, 0, 0, 0, 1, 0),
    5: (5, 2, 5, 0, 0, 2, 4, 0, 0, 0),
    6: (4, 0, 1, 0, 0, 0, 0, 0, 0, 1),
}
PIT = {  # game_id: ip, hits, runs, earned_runs, bb, k, hr, pitches, strikes
    1: (0.0, 1, 1, 1, 1, 0, 0, 9, 4),
    2: (5.2, 4, 3, 2, 1, 6, 1, 88, 57),
    3: (1.2, 1, 0, 0, 0, 3, 0, 20, 14),
    4: (0.2, 0, 0, 0, 1, 1, 0, 11, 6),
    5: (9.0, 0, 0, 0, 0, 12, 0, 99, 70),
}

EXPECTED_BATTING = {
    "warehouse": [
        (D(2025, 3, 20), 1, 0, 1, 0, 0, 0, 0, 0, 1, 0, 0, None, None, None, None),
        (D(2025, 4, 1), 2, 4, 2, 2, 1, 0, 0, 1, 1, 1, 1, 0.4, 0.4, 0.6, 1.0),
        (D(2025, 4, 2), 4, 10, 3, 4, 1, 1, 1, 3, 1, 2, 3, 0.333333, 0.333333, 0.833333, 1.166667),
        (D(2026, 4, 1), 1, 4, 0, 1, 0, 0, 0, 0, 0, 0, 1, 0.25, 0.25, 0.25, 0.5),
    ],
    "standard": [
        (D(2025, 3, 20), 1, 0, 1, 0, 0, 0, 0, 0, 1, 0, 0, None, None, None, None),
        (D(2025, 4, 1), 2, 4, 2, 2, 1, 0, 0, 1, 1, 1, 1, 0.5, 0.6, 0.75, 1.35),
        (D(2025, 4, 2), 4, 10, 3, 4, 1, 1, 1, 3, 1, 2, 3, 0.4, 0.5, 1.0, 1.5),
        (D(2026, 4, 1), 1, 4, 0, 1, 0, 0, 0, 0, 0, 0, 1, 0.25, 0.25, 0.25, 0.5),
    ],
}
EXPECTED_PITCHING = {
    "warehouse": [
        (D(2025, 3, 20), 1, 0.0, 1, 1, 1, 1, 0, 0, 9, 4, None, None, None, None),
        (D(2025, 4, 1), 2, 5.2, 5, 4, 3, 2, 6, 1, 97, 61, 5.192308, 1.346154, 0.384615, 1.153846),
        (D(2025, 4, 2), 4, 6.6, 6, 4, 3, 3, 10, 1, 128, 81, 4.090909, 1.363636, 0.454545, 1.515152),
    ],
    "standard": [
        (D(2025, 3, 20), 1, 0.0, 1, 1, 1, 1, 0, 0, 9, 4, None, None, None, None),
        (D(2025, 4, 1), 2, 5.666667, 5, 4, 3, 2, 6, 1, 97, 61, 4.764706, 1.235294, 0.352941, 1.058824),
        (D(2025, 4, 2), 4, 8.0, 6, 4, 3, 3, 10, 1, 128, 81, 3.375, 1.125, 0.375, 1.25),
    ],
}


def games_df(spark):
    rows = [(g, 10, 20, 3, 2, 1, GAME_DATES[g], 9, 100) for g in STORED_GAMES]
    return spark.createDataFrame(rows, GAMES)


def batting_df(spark):
    rows = []
    for g, (ab, r, h, d2, d3, hr, rbi, sb, bb, k) in BAT.items():
        rows.append((7, GAME_DATES[g], g, 10, 20, 1, "1B", 300, ab, r, h, d2, d3, hr, rbi, sb, bb, k, 1, 0.3, 0.3, 0.4, 0.7))
    return spark.createDataFrame(rows, BATTING_LOG)


def pitching_df(spark):
    rows = []
    for g, (ip, h, r, er, bb, k, hr, p, s) in PIT.items():
        rows.append((8, GAME_DATES[g], g, 10, 20, 1, ip, h, r, er, bb, k, hr, 3.5, p, s))
    return spark.createDataFrame(rows, PITCHING_LOG)


def _approx(got, exp):
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        if b is None or isinstance(b, (dt.date, int)) and not isinstance(b, bool) and not isinstance(b, float):
            assert a == b, (got, exp)
        else:
            assert a == pytest.approx(b, abs=5e-7), (got, exp)


@pytest.mark.parametrize("formula", ["warehouse", "standard"])
def test_batting_golden(spark, formula):
    fact = facts.batting_to_date(batting_df(spark), games_df(spark), formula=formula).orderBy("game_date")
    rows = [tuple(r)[2:] for r in fact.collect()]
    assert [tuple(r)[:2] for r in fact.collect()] == [(7, d.year) for d, *_ in EXPECTED_BATTING[formula]]
    for got, exp in zip(rows, EXPECTED_BATTING[formula]):
        _approx(got, exp)
    assert len(rows) == len(EXPECTED_BATTING[formula])


@pytest.mark.parametrize("formula", ["warehouse", "standard"])
def test_pitching_golden(spark, formula):
    fact = facts.pitching_to_date(pitching_df(spark), games_df(spark), formula=formula).orderBy("game_date")
    rows = [tuple(r)[2:] for r in fact.collect()]
    assert len(rows) == len(EXPECTED_PITCHING[formula])
    for got, exp in zip(rows, EXPECTED_PITCHING[formula]):
        _approx(got, exp)


def test_warehouse_innings_sum_exactly(spark):
    fact = facts.pitching_to_date(pitching_df(spark), games_df(spark)).where("game_date = '2025-04-02'")
    assert fact.first().ip == 6.6


def test_season_totals_equal_last_fact_row(spark):
    totals = {(r.player_id, r.season): r for r in facts.season_batting_totals(batting_df(spark), games_df(spark)).collect()}
    fact = facts.batting_to_date(batting_df(spark), games_df(spark)).collect()
    last = {}
    for r in fact:
        k = (r.player_id, r.season)
        if k not in last or r.game_date > last[k].game_date:
            last[k] = r
    assert set(totals) == set(last)
    for k, r in last.items():
        t = totals[k]
        assert (t.games_played, t.ab, t.hits, t.avg) == (r.games_played, r.ab, r.hits, r.avg)
