"""Predictive models trained on season-to-date form known before each game.

Features are built with windows that end just before the game (ordered by
date, then game id), so no outcome leaks into its own prediction. Models are
Spark ML estimators, trained on every season but the latest and scored on
all games; `split` tells training rows from the held-out season.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dugout.functions.parse import season_of
from dugout.functions.rates import outs_from_ip, safe_ratio
from dugout.plans.facts import counted_lines
from dugout.session import stored


def _prior(keys: list[str]) -> Window:
    """Rows of the same keys strictly before the current game."""
    return Window.partitionBy(*keys).orderBy("game_date", "game_id").rowsBetween(Window.unboundedPreceding, -1)


def _split(df: DataFrame) -> DataFrame:
    """Mark the latest season `test` and all earlier ones `train`; a single season is all `train`.

    The features are computed here, once; finding the seasons, training and scoring read them again.
    """
    df = stored(df, "features")
    first, latest = df.agg(F.min("season"), F.max("season")).first()
    held_out = (F.col("season") == latest) & F.lit(first != latest)
    return df.withColumn("split", F.when(held_out, "test").otherwise("train"))


def _fit_score(df: DataFrame, features: list[str], estimator, label: str) -> DataFrame:
    pipe = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), estimator])
    model = pipe.fit(df.where(F.col("split") == "train"))
    return model.transform(df)


def _line_form(log: DataFrame, games: DataFrame, name: str, over: Column, under: Column) -> DataFrame:
    """(game_id, team_id, name): a ratio of sums over a team's lines of the season before each game.

    Lines are summed per team and game first, so the window sees one row per game.
    """
    per_game = counted_lines(log, games).groupBy("team_id", "season", "game_id", "game_date").agg(F.sum(over).alias("over"), F.sum(under).alias("under"))
    w = _prior(["team_id", "season"])
    return per_game.select("game_id", "team_id", safe_ratio(F.sum("over").over(w), F.sum("under").over(w)).alias(name))


def home_win_features(games: DataFrame, batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Both teams' record, batting and pitching of the season as known before each game."""
    g = games.select(
        "game_id", "game_date", season_of("game_date").alias("season"),
        "home_team_id", "away_team_id", "home_score", "away_score",
    )
    sides = g.select(
        "game_id", "game_date", "season",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("home"), F.col("home_team_id").alias("team_id"),
                         (F.col("home_score") - F.col("away_score")).alias("margin")),
                F.struct(F.lit(0).alias("home"), F.col("away_team_id").alias("team_id"),
                         (F.col("away_score") - F.col("home_score")).alias("margin")),
            )
        ).alias("s"),
    ).select("game_id", "game_date", "season", "s.*")
    w = _prior(["team_id", "season"])
    form = sides.select(
        "game_id", "team_id", "home",
        F.count(F.lit(1)).over(w).alias("played"),
        F.sum(F.when(F.col("margin") > 0, 1).otherwise(0)).over(w).alias("wins"),
        F.sum("margin").over(w).alias("margin_sum"),
    ).join(_line_form(batting, games, "avg", F.col("hits"), F.col("ab")), ["game_id", "team_id"], "left").join(
        _line_form(pitching, games, "era", 27.0 * F.col("earned_runs"), outs_from_ip(F.col("ip"))), ["game_id", "team_id"], "left"
    ).select(
        "game_id", "home", *[F.coalesce(F.col(c).cast("double"), F.lit(usual)).alias(c) for c, usual in USUAL_FORM.items()],
        F.coalesce(safe_ratio(F.col("wins"), F.col("played")), F.lit(0.5)).alias("win_pct"),
        F.coalesce(safe_ratio(F.col("margin_sum"), F.col("played")), F.lit(0.0)).alias("margin_pg"),
        F.col("played").cast("double").alias("played"),
    )
    home, away = (form.where(F.col("home") == side).select("game_id", *[F.col(c).alias(f"{name}_{c}") for c in FORM]) for side, name in ((1, "home"), (0, "away")))
    return g.join(home, "game_id").join(away, "game_id").withColumn(
        "label", (F.col("home_score") > F.col("away_score")).cast("double")
    )


USUAL_FORM = {"avg": 0.25, "era": 4.0}
"""What a team's batting average and earned run average are taken to be before its first game."""
FORM = ("win_pct", "margin_pg", "avg", "era", "played")
HOME_WIN_FEATURES = [f"{side}_{c}" for c in FORM for side in ("home", "away")]


def home_win_model(games: DataFrame, batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Probability that the home team wins, from both teams' form before the game."""
    df = _split(home_win_features(games, batting, pitching))
    scored = _fit_score(df, HOME_WIN_FEATURES, LogisticRegression(maxIter=50, regParam=0.01), "label")
    return scored.select(
        "game_id", "game_date", "season", "home_team_id", "away_team_id", "split",
        *HOME_WIN_FEATURES,
        vector_to_array("probability")[1].alias("p_home_win"),
        F.col("label").cast("int").alias("home_won"),
    )


HIT_FEATURES = ["prior_games", "prior_avg", "prior_ab_pg", "order_slot", "is_home_d", "opp_hits_allowed_pg"]


def next_game_hit_model(batting: DataFrame, pitching: DataFrame, games: DataFrame) -> DataFrame:
    """Probability that a hitter gets a hit, from prior lines and the opponent's staff."""
    lines = counted_lines(batting, games).where(F.col("hits").isNotNull())
    w = _prior(["player_id", "season"])
    hitters = lines.select(
        "player_id", "game_id", "game_date", "season", "team_id", "opposing_team_id", "is_home", "batting_order",
        "hits",
        F.count(F.lit(1)).over(w).alias("n"),
        F.sum("hits").over(w).alias("h"),
        F.sum("ab").over(w).alias("ab_sum"),
    )
    # Hits allowed per game by each team's pitchers, to date, per team and season:
    # pre-aggregated to one row per team and game before the window.
    staff = (
        counted_lines(pitching, games)
        .groupBy("team_id", "season", "game_id", "game_date")
        .agg(F.sum("hits").alias("allowed"))
    )
    ws = _prior(["team_id", "season"])
    staff_form = staff.select(
        F.col("team_id").alias("opposing_team_id"), "season", "game_id",
        safe_ratio(F.sum("allowed").over(ws), F.count(F.lit(1)).over(ws)).alias("opp_hits_allowed_pg"),
    )
    df = hitters.join(staff_form, ["opposing_team_id", "season", "game_id"], "left").select(
        "player_id", "game_id", "game_date", "season", "opposing_team_id",
        F.col("n").cast("double").alias("prior_games"),
        F.coalesce(safe_ratio(F.col("h"), F.col("ab_sum")), F.lit(0.0)).alias("prior_avg"),
        F.coalesce(safe_ratio(F.col("ab_sum"), F.col("n")), F.lit(0.0)).alias("prior_ab_pg"),
        F.coalesce(F.col("batting_order") / 100.0, F.lit(0.0)).alias("order_slot"),
        F.col("is_home").cast("double").alias("is_home_d"),
        F.coalesce("opp_hits_allowed_pg", F.lit(0.0)).alias("opp_hits_allowed_pg"),
        (F.col("hits") > 0).cast("double").alias("label"),
    )
    scored = _fit_score(_split(df), HIT_FEATURES, LogisticRegression(maxIter=50, regParam=0.01), "label")
    return scored.select(
        "player_id", "game_id", "game_date", "season", "opposing_team_id", "split", *HIT_FEATURES,
        vector_to_array("probability")[1].alias("p_hit"),
        F.col("label").cast("int").alias("got_hit"),
    )


K_FEATURES = ["prior_apps", "prior_k_pa", "prior_k_per_out", "prior_pitches_pa", "rest_days_d"]


def strikeout_projection(pitching: DataFrame, games: DataFrame) -> DataFrame:
    """Projected strikeouts of each appearance from the pitcher's season to date."""
    lines = counted_lines(pitching, games).where(F.col("k").isNotNull())
    w = _prior(["player_id", "season"])
    last = Window.partitionBy("player_id", "season").orderBy("game_date", "game_id")
    df = lines.select(
        "player_id", "game_id", "game_date", "season", "k",
        F.count(F.lit(1)).over(w).alias("n"),
        F.sum("k").over(w).alias("k_sum"),
        F.sum(outs_from_ip(F.col("ip"))).over(w).alias("outs_sum"),
        F.sum("pitches").over(w).alias("p_sum"),
        F.datediff("game_date", F.lag("game_date").over(last)).alias("rest"),
    ).select(
        "player_id", "game_id", "game_date", "season",
        F.col("n").cast("double").alias("prior_apps"),
        F.coalesce(safe_ratio(F.col("k_sum"), F.col("n")), F.lit(0.0)).alias("prior_k_pa"),
        F.coalesce(safe_ratio(F.col("k_sum"), F.col("outs_sum")), F.lit(0.0)).alias("prior_k_per_out"),
        F.coalesce(safe_ratio(F.col("p_sum"), F.col("n")), F.lit(0.0)).alias("prior_pitches_pa"),
        F.coalesce(F.col("rest"), F.lit(0)).cast("double").alias("rest_days_d"),
        F.col("rest").isNull().cast("double").alias("no_rest_known"),
        F.col("k").cast("double").alias("label"),
    )
    scored = _fit_score(_split(df), [*K_FEATURES, "no_rest_known"], LinearRegression(maxIter=50, regParam=0.01), "label")
    return scored.select(
        "player_id", "game_id", "game_date", "season", "split", *K_FEATURES,
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("projected_k"),
        F.col("label").cast("int").alias("actual_k"),
    )
