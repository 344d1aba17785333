"""Run ratings of large leagues, compared with the direct solution."""

import datetime as dt
import random

import pytest

from dugout.plans import ratings
from dugout.schemas import GAMES


def test_large_leagues_get_the_direct_solution_without_a_dense_system(spark, monkeypatch):
    """Results are made up: two leagues that never meet, a pair of teams, and a team listed against itself."""
    draw, games = random.Random(3), []
    for season in (2024, 2025):
        for first, n in ((1, 40), (101, 15), (201, 2)):
            for _ in range(6 * n):
                home, away = draw.sample(range(first, first + n), 2)
                games.append((len(games), home, away, draw.randrange(9), draw.randrange(9), 1, dt.date(season, 5, 1), 9, 100))
        games.append((len(games), 3, 3, 4, 4, 1, dt.date(season, 5, 1), 9, 100))
    table = spark.createDataFrame(games, GAMES)
    found = lambda: {(r.season, r.team_id): (r.rating, r.games) for r in ratings.team_run_ratings(table).collect()}
    direct = found()
    monkeypatch.setattr(ratings, "DIRECT_TEAMS", 10)
    solved = found()
    assert solved.keys() == direct.keys() and len(solved) == 2 * 57
    for key, (rating, n) in direct.items():
        assert solved[key] == (pytest.approx(rating, abs=1e-9), n)
