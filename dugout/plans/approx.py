"""Approximate distinct counts and quantiles, mergeable map-side at any size.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are built per task and merged, so a team or season holding a large
share of the rows costs no more than its sketch. Group rows are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.parse import season_of
from dugout.plans.facts import season_batting_totals

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_players(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    cols = [F.col("team_id"), season_of("game_date").alias("season"), F.col("player_id")]
    both = batting.select(cols).unionByName(pitching.select(cols))
    return both.groupBy("team_id", "season").agg(
        F.approx_count_distinct("player_id", DISTINCT_RSD).cast("bigint").alias("players")
    )


def approx_pitch_count_quantiles(pitching: DataFrame) -> DataFrame:
    p = pitching.where(F.col("pitches").isNotNull()).select(season_of("game_date").alias("season"), "pitches")
    q = p.groupBy("season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("pitches", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "season",
        "lines",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_ops_distribution(batting: DataFrame, games: DataFrame, min_ab: int = 100) -> DataFrame:
    t = season_batting_totals(batting, games).where((F.col("ab") >= min_ab) & F.col("ops").isNotNull())
    q = t.groupBy("season").agg(
        F.count(F.lit(1)).alias("qualifiers"),
        F.percentile_approx("ops", [d / 10 for d in range(1, 10)], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select("season", F.posexplode("q").alias("pos", "ops_at"), "qualifiers").select(
        "season", (F.col("pos") + 1).cast("int").alias("decile"), "qualifiers", "ops_at"
    )
