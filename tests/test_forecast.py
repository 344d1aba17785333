"""The season forecast, compared with all outcomes of a small season made up for the test."""

import datetime as dt
from itertools import product

import pytest

from dugout.plans.forecast import season_win_forecast
from dugout.schemas import GAMES
from feeds_builder import T0, frames, listing

D = dt.date(2025, 5, 1)


def test_forecast_equals_all_outcomes(spark):
    results = [(1, 2, 5, 3), (1, 3, 2, 4), (2, 3, 1, 0), (3, 2, 4, 4), (1, 2, 6, 1)]
    games = [(i, h, a, hs, as_, 1, D, 9, 100) for i, (h, a, hs, as_) in enumerate(results)]
    games += [(20, 2, 1, 9, 0, 4, D, 9, 100), (21, 2, 1, 9, 0, 1, dt.date(2024, 5, 1), 9, 100)]  # spring and last season
    left = [(30, 2, 1), (31, 3, 1), (32, 2, 3), (33, 4, 1)]
    listed = [listing(g, "2025-08-01", home=(h, "H"), away=(a, "A")) for g, h, a in left]
    listed += [
        listing(0, "2025-08-01"), listing(40, "2025-08-01", game_type="S"), listing(41, "2026-04-01"), listing(42, "soon"), listing(43, "2025-08-01", home=(None, "H")),
        listing(44, "2025-08-01"), listing(44, "2025-08-02", game_type="F"),  # became a postseason game
        listing(30, "2025-08-01", home=(3, "H"), loaded=T0 - dt.timedelta(days=1)),  # an older listing
    ]
    got = {r.team_id: r for r in season_win_forecast(spark.createDataFrame(games, GAMES), frames(spark, listed)[0]).collect()}

    wins, losses = {1: 2, 2: 1, 3: 1, 4: 0}, {1: 1, 2: 2, 3: 1, 4: 0}
    strength = {t: (wins[t] + 1) / (wins[t] + losses[t] + 2) for t in wins}
    n_left = {1: 3, 2: 2, 3: 2, 4: 1}
    expected, odds, spread = dict.fromkeys(wins, 0.0), dict.fromkeys(wins, 0.0), {t: {} for t in wins}
    for outcome in product((True, False), repeat=len(left)):
        chance, final = 1.0, dict(wins)
        for home_wins, (_, h, a) in zip(outcome, left):
            p = strength[h] * (1 - strength[a]) / (strength[h] * (1 - strength[a]) + strength[a] * (1 - strength[h]))
            chance *= p if home_wins else 1 - p
            final[h if home_wins else a] += 1
        share = {t: final[t] / (wins[t] + losses[t] + n_left[t]) for t in wins}
        best = [t for t in wins if share[t] == max(share.values())]
        for t in wins:
            expected[t] += chance * final[t]
            spread[t][final[t]] = spread[t].get(final[t], 0) + chance
            odds[t] += chance / len(best) if t in best else 0
    assert got.keys() == wins.keys()
    for t, r in got.items():
        assert (r.season, r.wins, r.losses, r.games_left) == (2025, wins[t], losses[t], n_left[t])
        assert r.expected_wins == pytest.approx(expected[t])
        assert r.best_record_odds == pytest.approx(odds[t], abs=0.015)
        for value, level in ((r.low_wins, 0.05), (r.high_wins, 0.95)):
            exact = next(w for w in sorted(spread[t]) if sum(p for v, p in spread[t].items() if v <= w) >= level)
            assert abs(value - exact) <= 1
    assert sum(r.best_record_odds for r in got.values()) == pytest.approx(1)


def test_a_league_without_games_has_no_forecast(spark):
    assert season_win_forecast(spark.createDataFrame([], GAMES), frames(spark)[0]).count() == 0


def test_no_row_is_kept_per_team_and_draw(spark, monkeypatch):
    """A large league, made up for the test, whose teams all play on: only ranges and possible leaders are stored."""
    frame = type(spark.range(1))
    kept, checkpoint = [], frame.checkpoint

    def counted(df, *args, **kwargs):
        kept.append(checkpoint(df, *args, **kwargs))
        return kept[-1]

    monkeypatch.setattr(frame, "checkpoint", counted)
    teams, draws = range(1, 201), 1000
    games = [(t, t, t % 200 + 1, 5, 3, 1, D, 9, 100) for t in teams]
    listed = [listing(1000 * k + t, "2025-08-01", home=(t, "H"), away=((t + k) % 200 + 1, "A")) for t in teams for k in range(1, 6)]
    forecast = season_win_forecast(spark.createDataFrame(games, GAMES), frames(spark, listed)[0], draws=draws)
    assert forecast.count() == len(teams)
    assert forecast.agg({"best_record_odds": "sum"}).first()[0] == pytest.approx(1)
    assert max(df.count() for df in kept) < len(teams) * draws / 2
