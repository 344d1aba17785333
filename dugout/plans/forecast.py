"""Forecast of the current season from the games left to play."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.parse import date_text, season_of
from dugout.operators.upsert import latest_per_key

# The seasons are played out in Python workers, which may not have this package
# installed; ship the functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DRAWS = 20_000
"""Times the rest of the season is played out; the odds are then within about 0.01."""
HELD = 4_000_000
"""Possible leaders that a task holds before it passes them on."""

PLAYED_OUT = "team_id long, low_wins int, high_wins int, draw int, share double"


def games_left(games: DataFrame, schedule: DataFrame, season: int) -> DataFrame:
    """(game_id, home, away) of regular games of the season that are listed and not yet stored.

    A game's latest listing decides, by valid date and then fetch time.
    """
    listings = schedule.select("game_id", date_text("game_date").alias("day"), "loaded_at", "game_type", F.col("home_id").alias("home"), F.col("away_id").alias("away"))
    latest = latest_per_key(listings.where("day is not null"), ["game_id"], ["day", "loaded_at", "game_type", "home", "away"])
    regular = latest.where((F.col("game_type") == "R") & F.col("home").isNotNull() & F.col("away").isNotNull() & (season_of("day") == season))
    return regular.join(games.select("game_id"), "game_id", "left_anti").select("game_id", "home", "away")


def _leaders(held: list[tuple[int, np.ndarray, np.ndarray]], best: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Of the held (team_id, draws, shares), those that no other team of the task beats."""
    kept = ((team, draw[share == best[draw]], share[share == best[draw]]) for team, draw, share in held)
    return [k for k in kept if len(k[1])]


def _leader_rows(held: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    team, draw, share = zip(*held)
    return pd.DataFrame({"team_id": np.repeat(team, [len(d) for d in draw]), "low_wins": None, "high_wins": None, "draw": np.concatenate(draw), "share": np.concatenate(share)})


def _play_out(batches: Iterator[pd.DataFrame], draws: int) -> Iterator[pd.DataFrame]:
    """Per team the likely range of final wins, and the draws in which no other team of the task has a better record.

    A game's results are made from its own seed, so the tasks of both its teams get the same.
    """
    low, high = (math.ceil(draws * level) - 1 for level in (0.05, 0.95))
    best, held = np.full(draws, -1.0), []
    for batch in batches:
        ranges = []
        for t in batch.itertuples():
            final = np.full(draws, t.wins, np.int32)
            for key, p, at_home in zip(t.seed, t.p, t.at_home) if t.seed is not None else ():
                home_wins = np.random.Generator(np.random.PCG64(int(key) & (2**64 - 1))).random(draws) < p
                final += home_wins == at_home
            ordered = np.partition(final, (low, high))
            ranges.append((t.team_id, ordered[low], ordered[high], None, None))
            if t.decided:
                share = final / t.decided
                ahead = np.flatnonzero(share >= best).astype(np.int32)
                best[ahead] = share[ahead]
                held.append((t.team_id, ahead, share[ahead]))
                if sum(len(draw) for _, draw, _ in held) > HELD:
                    held = _leaders(held, best)
                    if sum(len(draw) for _, draw, _ in held) > HELD // 2:
                        yield _leader_rows(held)
                        held = []
        yield pd.DataFrame(ranges, columns=["team_id", "low_wins", "high_wins", "draw", "share"])
    held = _leaders(held, best)
    if held:
        yield _leader_rows(held)


def season_win_forecast(games: DataFrame, schedule: DataFrame, draws: int = DRAWS, seed: int = 1) -> DataFrame:
    """Per team: the record so far, expected and likely final wins, and the odds of the best record.

    A team's strength is (wins + 1) / (wins + losses + 2), and the home team wins
    with the odds ratio of both strengths. The rest of the season is played out
    `draws` times. A game's results are made from a hash of its id, so the forecast
    is the same in every run, and each team's season is played out where the team
    is: no row is made for a single game of a draw. Of the draws, only possible
    leaders are passed on.
    """
    spark = games.sparkSession
    regular = games.where("game_type_id = 1").withColumn("season", season_of("game_date"))
    season = regular.agg(F.max("season")).first()[0]
    played = regular.where(F.col("season") == season)
    margin = F.col("home_score") - F.col("away_score")
    sides = F.explode(F.array(F.struct(F.col("home_team_id").alias("team_id"), margin.alias("by")), F.struct(F.col("away_team_id").alias("team_id"), (-margin).alias("by"))))
    record = played.select(sides.alias("s")).groupBy("s.team_id").agg(F.count_if(F.col("s.by") > 0).alias("wins"), F.count_if(F.col("s.by") < 0).alias("losses"))
    left = games_left(games, schedule, season).checkpoint() if season is not None else games.select("game_id", F.lit(0).alias("home"), F.lit(0).alias("away")).limit(0)
    to_play = left.select(F.explode(F.array("home", "away")).alias("team_id")).groupBy("team_id").agg(F.count("*").alias("games_left"))
    teams = record.join(to_play, "team_id", "full_outer").fillna(0).withColumn("strength", (F.col("wins") + 1) / (F.col("wins") + F.col("losses") + 2)).checkpoint()

    home, away = (teams.select(F.col("team_id").alias(side), F.col("strength").alias(s)) for side, s in (("home", "a"), ("away", "b")))
    a, b = F.col("a"), F.col("b")
    odds = left.join(home, "home").join(away, "away").withColumn("p", a * (1 - b) / (a * (1 - b) + b * (1 - a)))
    expected = odds.select(F.explode(F.array(F.struct(F.col("home").alias("team_id"), F.col("p").alias("w")), F.struct(F.col("away").alias("team_id"), (1 - F.col("p")).alias("w")))).alias("s"))
    expected = expected.groupBy("s.team_id").agg(F.sum("s.w").alias("more_wins"))

    key = F.xxhash64("game_id", F.lit(seed)).alias("seed")
    per_side = F.explode(F.array(*(F.struct(F.col(side).alias("team_id"), F.struct(key, "p", F.lit(side == "home").alias("at_home")).alias("game")) for side in ("home", "away"))))
    to_play = odds.select(per_side.alias("s")).groupBy("s.team_id").agg(F.collect_list("s.game").alias("to_play"))
    decided = (F.col("wins") + F.col("losses") + F.col("games_left")).alias("decided")
    seasons = teams.select("team_id", "wins", decided).join(to_play, "team_id", "left").select("team_id", "wins", "decided", "to_play.seed", "to_play.p", "to_play.at_home")
    # The rows are few but long to play out, so every core gets its part of them.
    spread = seasons.repartition(spark.sparkContext.defaultParallelism, "team_id")
    played_out = spread.mapInPandas(lambda batches: _play_out(batches, draws), PLAYED_OUT).checkpoint()
    ahead = played_out.where("draw is not null").select("draw", "team_id", "share")
    leaders = ahead.join(ahead.groupBy("draw").agg(F.max("share").alias("best")), "draw").where("share = best").select("draw", "team_id")
    tied = leaders.groupBy("draw").agg(F.count("*").alias("tied"))
    best_record = leaders.join(tied, "draw").groupBy("team_id").agg((F.sum(1 / F.col("tied")) / draws).alias("best_record_odds"))
    per_team = played_out.where("draw is null").select("team_id", "low_wins", "high_wins").join(best_record, "team_id", "left").fillna(0.0, ["best_record_odds"])
    whole = [F.col(c).cast("int").alias(c) for c in ("wins", "losses", "games_left")]
    return teams.join(expected, "team_id", "left").join(per_team, "team_id").select(
        "team_id", F.lit(season).cast("int").alias("season"), *whole, (F.col("wins") + F.coalesce("more_wins", F.lit(0.0))).alias("expected_wins"), "low_wins", "high_wins", "best_record_odds"
    )
