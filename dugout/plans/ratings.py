"""Team strength ratings: sequential Elo and least-squares run margins.

Both need the games of a group of teams that play each other together.
Connected components of the schedule graph split the work: teams that never
meet (separate leagues) are rated in parallel. Elo rates each component in one
pandas task, whose input is the component's games. Least squares does so for
components of a few hundred teams, from margin sums per pair; larger ones are
solved together by conjugate gradients, every step of which is a join.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.parse import season_of
from dugout.operators.components import connected_components

# The per-component functions run in Python workers, which may not have this
# package installed; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0

DIRECT_TEAMS = 500
"""Margins of components up to this size are solved as one dense system, whose memory grows with its square."""
PRECISION = 1e-12
"""Conjugate gradients end when the weighted residual is this small a part of the first one."""

ELO_SCHEMA = "team_id long, season int, rating double, games int"
RUN_SCHEMA = "team_id long, season int, rating double, games int"


def _elo_component(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["game_date", "game_id"], kind="mergesort")
    ratings: dict[int, float] = {}
    last: dict[tuple[int, int], float] = {}
    count: dict[tuple[int, int], int] = {}
    for h, a, hs, as_, season in zip(
        pdf["home_team_id"].to_numpy(),
        pdf["away_team_id"].to_numpy(),
        pdf["home_score"].to_numpy(),
        pdf["away_score"].to_numpy(),
        pdf["season"].to_numpy(),
    ):
        rh = ratings.get(h, ELO_START)
        ra = ratings.get(a, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / ELO_SCALE))
        result = 1.0 if hs > as_ else (0.0 if hs < as_ else 0.5)
        delta = ELO_K * (result - expected)
        ratings[h] = rh + delta
        ratings[a] = ra - delta
        for team in (h, a):
            key = (int(team), int(season))
            last[key] = ratings[team]
            count[key] = count.get(key, 0) + 1
    rows = [(t, s, r, count[(t, s)]) for (t, s), r in last.items()]
    return pd.DataFrame(rows, columns=["team_id", "season", "rating", "games"])


def team_elo_ratings(games: DataFrame) -> DataFrame:
    """Each team's Elo rating after its last game of each season."""
    g = games.select(
        "game_id", "game_date", "home_team_id", "away_team_id", "home_score", "away_score",
        season_of("game_date").alias("season"),
    )
    comp = connected_components(g.select(F.col("home_team_id").alias("src"), F.col("away_team_id").alias("dst")))
    labelled = g.join(
        comp.select(F.col("vertex").alias("home_team_id"), "component"), "home_team_id"
    )
    return labelled.groupBy("component").applyInPandas(_elo_component, ELO_SCHEMA)


def _margin_component(pdf: pd.DataFrame) -> pd.DataFrame:
    season = int(pdf["season"].iloc[0])
    teams = np.unique(np.concatenate([pdf["home_team_id"].to_numpy(), pdf["away_team_id"].to_numpy()]))
    index = {int(t): i for i, t in enumerate(teams)}
    n = len(teams)
    lap = np.zeros((n, n))
    rhs = np.zeros(n)
    games = np.zeros(n, dtype=int)
    for h, a, cnt, margin in zip(pdf["home_team_id"], pdf["away_team_id"], pdf["games"], pdf["margin"]):
        i, j = index[int(h)], index[int(a)]
        lap[i, i] += cnt
        lap[j, j] += cnt
        lap[i, j] -= cnt
        lap[j, i] -= cnt
        rhs[i] += margin
        rhs[j] -= margin
        games[i] += cnt
        games[j] += cnt
    # Normal equations of the least-squares fit plus the sum-to-zero condition.
    system = np.vstack([lap, np.ones((1, n))])
    target = np.concatenate([rhs, [0.0]])
    rating = np.linalg.lstsq(system, target, rcond=None)[0]
    return pd.DataFrame({"team_id": teams.astype("int64"), "season": season, "rating": rating, "games": games})


def _solve_margins(pairs: DataFrame) -> DataFrame:
    """Least-squares ratings of large components, from (season, component, home_team_id, away_team_id, games, margin).

    The normal equations of all components are one sparse system: a row per team
    and a link per pair. Conjugate gradients, scaled by the teams' numbers of
    games, solve it with one join and two sums a step. A league of teams that meet
    at random takes a dozen steps, a long chain of teams as many as it has teams.
    """
    team = ["season", "team_id"]
    home, away = F.col("home_team_id"), F.col("away_team_id")
    sides = F.explode(F.array(*(
        F.struct(a.alias("team_id"), b.alias("other"), "games", (sign * F.col("margin")).alias("margin")) for a, b, sign in ((home, away, 1), (away, home, -1))
    )))
    links = pairs.select("season", "component", sides.alias("s")).select("season", "component", "s.*").checkpoint()
    met = F.col("other") != F.col("team_id")
    teams = links.groupBy("season", "component", "team_id").agg(
        F.sum("games").alias("games"), F.sum(F.when(met, F.col("games")).otherwise(0)).alias("weight"), F.sum("margin").alias("residual")
    )
    zero = F.lit(0.0)
    links = links.where(met).groupBy("season", "team_id", "other").agg(F.sum("games").alias("times")).checkpoint()
    state = teams.select("*", *(zero.alias(c) for c in ("rating", "way", "change"))).checkpoint()
    scaled = F.when(F.col("weight") > 0, F.col("residual") / F.col("weight")).otherwise(0.0)
    first = before = length = None
    while True:
        around = links.join(state.select("season", F.col("team_id").alias("other"), scaled.alias("theirs")), ["season", "other"])
        around = around.groupBy(*team).agg(F.sum(F.col("times") * F.col("theirs")).alias("around"))
        state = state.join(around, team, "left").withColumn("product", F.col("weight") * scaled - F.coalesce("around", zero)).drop("around").checkpoint()
        error, curve = state.agg(F.sum(F.col("residual") * scaled), F.sum(F.col("product") * scaled)).first()
        first = error if first is None else first
        if not error > PRECISION**2 * first:
            break
        keep = 0.0 if before is None else error / before
        length = error / (curve - (keep * error / length if length else 0.0))
        before = error
        moved = state.withColumns({"way": scaled + keep * F.col("way"), "change": F.col("product") + keep * F.col("change")})
        state = moved.withColumns({"rating": F.col("rating") + length * F.col("way"), "residual": F.col("residual") - length * F.col("change")}).drop("product")
    middle = state.groupBy("season", "component").agg(F.avg("rating").alias("middle"))
    rated = state.join(middle, ["season", "component"])
    return rated.select("team_id", "season", (F.col("rating") - F.col("middle")).alias("rating"), F.col("games").cast("int").alias("games"))


def team_run_ratings(games: DataFrame) -> DataFrame:
    """Per season, least-squares margin ratings of regular-season games."""
    g = games.where(F.col("game_type_id") == 1).select(
        season_of("game_date").alias("season"), "home_team_id", "away_team_id",
        (F.col("home_score") - F.col("away_score")).alias("margin"),
    )
    pairs = g.groupBy("season", "home_team_id", "away_team_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("margin").cast("double").alias("margin")
    )
    comp = connected_components(
        pairs.select("season", F.col("home_team_id").alias("src"), F.col("away_team_id").alias("dst")), ["season"]
    )
    comp = comp.checkpoint()
    large = comp.groupBy("season", "component").count().where(F.col("count") > DIRECT_TEAMS).select("season", "component").checkpoint()
    labelled = pairs.join(
        comp.select("season", F.col("vertex").alias("home_team_id"), "component"), ["season", "home_team_id"]
    )
    small = labelled.join(large, ["season", "component"], "left_anti").groupBy("season", "component").applyInPandas(_margin_component, RUN_SCHEMA)
    if large.isEmpty():
        return small
    return small.unionByName(_solve_margins(labelled.join(large, ["season", "component"], "left_semi")))
