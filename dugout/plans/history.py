"""What players looked like over time, which the players table overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dugout.operators.asof import join_as_of
from dugout.operators.upsert import latest_per_key
from dugout.plans.facts import counted_lines

VALUES = ["active", "first_name", "last_name", "current_team", "position", "bat_side", "pitch_hand"]

PLAYER_PROFILE_HISTORY_SQL = """
WITH fetches AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, loaded_at ORDER BY active DESC NULLS LAST,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, current_team DESC NULLS LAST, position DESC NULLS LAST,
      bat_side DESC NULLS LAST, pitch_hand DESC NULLS LAST) AS n
    FROM profile_feed) WHERE n = 1),
marked AS (
  SELECT *, row(active, first_name, last_name, current_team, position, bat_side, pitch_hand) AS v,
    lag(v) OVER w AS before, row_number() OVER w AS nth
  FROM fetches WINDOW w AS (PARTITION BY player_id ORDER BY loaded_at))
SELECT player_id, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY player_id ORDER BY loaded_at) AS valid_to,
  active, first_name, last_name, current_team, position, bat_side, pitch_hand
FROM marked WHERE nth = 1 OR v IS DISTINCT FROM before
"""

BATTING_BY_SIDE_SQL = f"""
WITH history AS ({PLAYER_PROFILE_HISTORY_SQL}),
periods AS (
  SELECT *, CASE WHEN valid_from > min(valid_from) OVER (PARTITION BY player_id) THEN valid_from END AS since FROM history),
lines AS (
  SELECT *, game_date + INTERVAL 1 DAY AS until FROM batting_log WHERE game_id IN (SELECT game_id FROM games))
SELECT year(game_date)::INT AS season, coalesce(bat_side, 'unknown') AS bat_side, count(*) AS lines, sum(ab)::BIGINT AS ab,
  sum(hits)::BIGINT AS hits, CASE WHEN sum(ab) > 0 THEN sum(hits) / sum(ab) END AS avg
FROM lines l LEFT JOIN periods p
  ON l.player_id = p.player_id AND (since IS NULL OR since < until) AND (valid_to IS NULL OR valid_to >= until)
GROUP BY ALL
"""


def player_profile_history(profiles: DataFrame) -> DataFrame:
    """One row per player and period in which the profile stayed the same.

    A period begins with the first fetch that shows its values and lasts until the
    player's next period; the last one has no end. Of different fetches at one time,
    the one that `latest_profiles` would take counts.
    """
    fetches = latest_per_key(profiles, ["player_id", "loaded_at"], VALUES)
    by_time = Window.partitionBy("player_id").orderBy("loaded_at")
    values = F.struct(*VALUES)
    # The first fetch has none before it, and a struct is never NULL itself.
    begins = fetches.withColumn("_new", ~values.eqNullSafe(F.lag(values).over(by_time))).where("_new")
    return begins.select("player_id", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_time).alias("valid_to"), *VALUES)


def batting_by_side(log: DataFrame, games: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per season, batting by the side the hitter batted from at the time of the game.

    Each line takes the profile valid at the end of its date, so a later switch
    doesn't rewrite earlier games. A player's first profile also holds for the
    time before it; players without a profile bat from an 'unknown' side.
    """
    lines = counted_lines(log, games).select("player_id", "season", "ab", "hits", F.expr("cast(game_date as timestamp) + interval 1 day - interval 1 microsecond").alias("at"))
    first = F.col("valid_from") == F.min("valid_from").over(Window.partitionBy("player_id"))
    since = F.when(first, F.lit("0001-01-01").cast("timestamp")).otherwise(F.col("valid_from"))
    history = player_profile_history(profiles).select("player_id", since.alias("valid_from"), "bat_side")
    sums = join_as_of(lines, history, ["player_id"], "at", "valid_from").groupBy("season", F.coalesce("bat_side", F.lit("unknown")).alias("bat_side")).agg(
        F.count("*").alias("lines"), F.sum("ab").alias("ab"), F.sum("hits").alias("hits")
    )
    return sums.withColumn("avg", F.when(F.col("ab") > 0, F.col("hits") / F.col("ab")))
