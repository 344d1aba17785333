"""Restated logs, row comparison, profile periods and as-of joins, on rows made up for the tests."""

import datetime as dt

import pytest

from dugout import jobs
from dugout.operators.asof import join_as_of
from dugout.plans.history import BATTING_BY_SIDE_SQL, PLAYER_PROFILE_HISTORY_SQL, player_profile_history
from dugout.schemas import PROFILE_FEED
from conftest import assert_same_rows, duck_rows
from feeds_builder import T0, pitcher, profile

DAY = dt.date(2025, 7, 4)
LATER = T0 + dt.timedelta(days=3)


def bat_row(player, game, hits, home=1, date=DAY, **other):
    row = dict(position="1B", batting_order=100, ab=4, runs=0, hits=hits, doubles=0, triples=0, hr=0, rbi=0, sb=0, bb=0, k=1, lob=1, avg=0.25, obp=0.3, slg=0.4, ops=0.7) | other
    return (player, date, game, *((1, 2) if home else (2, 1)), home, *row.values())


def test_profile_periods(spark):
    at = lambda days: T0 + dt.timedelta(days=days)
    fetches = [profile(1, loaded=at(0)), profile(1, loaded=at(1)), profile(1, team=None, loaded=at(2)), profile(1, team=None, loaded=at(3)),
               profile(1, loaded=at(4)), profile(2, first="Ann ", loaded=at(0)), profile(2, first="Ann", loaded=at(1))]
    periods = player_profile_history(spark.createDataFrame(fetches, PROFILE_FEED)).orderBy("player_id", "valid_from").collect()
    assert [(r.player_id, r.valid_from, r.valid_to, r.current_team) for r in periods] == [
        (1, at(0), at(2), "Club One"), (1, at(2), at(4), None), (1, at(4), None, "Club One"), (2, at(0), at(1), "Club One"), (2, at(1), None, "Club One")
    ]


@pytest.mark.parametrize("job, sql", [(jobs.player_profile_history, PLAYER_PROFILE_HISTORY_SQL), (jobs.batting_by_side, BATTING_BY_SIDE_SQL)])
def test_histories_equal_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duck_rows(sf_small, sql))


def test_as_of_join_takes_the_latest_row_at_or_before(spark):
    left = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (1, 9, "b"), (1, 1, "c"), (2, 5, "d"), (1, None, "e")], "k int, t int, v string").selectExpr("k", "timestamp_seconds(t) as t", "v")
    right = spark.createDataFrame([(1, 2, "x"), (1, 5, "y"), (1, 9, None), (3, 1, "z"), (1, None, "n")], "k int, s int, w string").selectExpr("k", "timestamp_seconds(s) as s", "w")
    got = sorted((r.v, r.w) for r in join_as_of(left, right, ["k"], "t", "s").collect())
    assert got == [("a", "y"), ("a", "y"), ("b", None), ("c", None), ("d", None), ("e", None)]
