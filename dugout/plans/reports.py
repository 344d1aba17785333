"""Player, team and league reports over the stored logs and games.

All reports are aggregations or windows whose partitions are bounded by one
player's career or one team's season after a pre-aggregation, so a team or
player holding a large share of the lines is reduced map-side before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dugout.functions.parse import season_of
from dugout.functions.rates import outs_from_ip, safe_ratio
from dugout.plans.facts import (
    SEASON_BATTING_TOTALS_SQL,
    SEASON_PITCHING_TOTALS_SQL,
    counted_lines,
    season_batting_totals,
    season_pitching_totals,
)


def _sum_int(c: str):
    return F.sum(c).cast("int").alias(c)


def top_per_season(df: DataFrame, order: list, k: int = 10) -> DataFrame:
    """The first `k` rows per season under `order`, ranked 1..k.

    A row_number filter lets Spark insert a partial per-partition limit
    before the season shuffle, so only k rows per task move.
    """
    w = Window.partitionBy("season").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def batting_leaders(log: DataFrame, games: DataFrame, min_ab: int = 300) -> DataFrame:
    t = season_batting_totals(log, games).where((F.col("ab") >= min_ab) & F.col("ops").isNotNull())
    top = top_per_season(t, [F.desc("ops"), F.desc("ab"), F.asc("player_id")])
    return top.select("season", F.col("rank").cast("int"), "player_id", "ab", "ops")


def pitching_leaders(log: DataFrame, games: DataFrame, min_ip: float = 100) -> DataFrame:
    t = season_pitching_totals(log, games).where((F.col("ip") >= min_ip) & F.col("era").isNotNull())
    top = top_per_season(t, [F.asc("era"), F.desc("ip"), F.asc("player_id")])
    return top.select("season", F.col("rank").cast("int"), "player_id", "ip", "era")


def home_away_splits(log: DataFrame, games: DataFrame) -> DataFrame:
    lines = counted_lines(log, games)
    agg = lines.groupBy("player_id", "season", "is_home").agg(
        F.count(F.lit(1)).cast("int").alias("games"), *[_sum_int(c) for c in ("ab", "hits", "hr", "bb")]
    )
    return agg.select("*", safe_ratio(F.col("hits"), F.col("ab") + F.col("bb")).alias("avg"))


def opponent_splits(log: DataFrame, games: DataFrame) -> DataFrame:
    # Dealt first, lines are summed in shuffle partitions; a scan task would hold the totals of a whole file.
    lines = counted_lines(log, games).repartition("player_id", "season")
    agg = lines.groupBy("player_id", "season", "opposing_team_id").agg(
        F.count(F.lit(1)).cast("int").alias("games"), *[_sum_int(c) for c in ("ab", "hits", "hr", "k")]
    )
    return agg.select("*", safe_ratio(F.col("hits"), F.col("ab")).alias("avg"))


def hitting_streaks(log: DataFrame, games: DataFrame) -> DataFrame:
    """Longest run of games with a hit per player and season (gaps and islands).

    Lines with NULL hits, or no at-bat and no hit, are left out of the
    sequence. A running count of hitless games labels each streak; the
    longest label wins, the earliest on ties.
    """
    lines = counted_lines(log, games).select("player_id", "season", "game_date", "game_id", "ab", "hits")
    keys = ["player_id", "season"]
    seq = lines.where(F.col("hits").isNotNull() & ~(F.coalesce(F.col("ab") == 0, F.lit(False)) & (F.col("hits") == 0)))
    w = Window.partitionBy(*keys).orderBy("game_date", "game_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = seq.withColumn("streak", F.sum(F.when(F.col("hits") == 0, 1).otherwise(0)).over(w))
    streaks = (
        labelled.where(F.col("hits") > 0)
        .groupBy(*keys, "streak")
        .agg(F.count(F.lit(1)).alias("n"), F.min("game_date").alias("start_date"), F.max("game_date").alias("end_date"))
    )
    best = streaks.groupBy(*keys).agg(
        F.max_by(F.struct("start_date", "end_date", "n"), F.struct(F.col("n"), -F.col("streak"))).alias("b")
    )
    every = lines.select(*keys).distinct()
    return every.join(best, keys, "left").select(
        *keys,
        F.coalesce(F.col("b.n"), F.lit(0)).cast("int").alias("longest"),
        F.col("b.start_date").alias("start_date"),
        F.col("b.end_date").alias("end_date"),
    )


def rolling_form(log: DataFrame, games: DataFrame, days: int = 7) -> DataFrame:
    """Trailing `days`-day totals per hitter on each date played, across seasons."""
    # One exchange serves the daily totals and the window.
    lines = counted_lines(log, games).repartition("player_id")
    daily = lines.groupBy("player_id", "game_date").agg(
        F.count(F.lit(1)).alias("games"), F.sum("ab").alias("ab"), F.sum("hits").alias("hits"), F.sum("hr").alias("hr")
    )
    w = (
        Window.partitionBy("player_id")
        .orderBy(F.unix_date("game_date"))
        .rangeBetween(-(days - 1), 0)
    )
    roll = daily.select(
        "player_id",
        "game_date",
        *[F.sum(c).over(w).cast("int").alias(c) for c in ("games", "ab", "hits", "hr")],
    )
    return roll.select("*", safe_ratio(F.col("hits"), F.col("ab")).alias("avg7"))


def player_team_history(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    cols = ["player_id", "team_id", "game_id", "game_date"]
    both = batting.select(cols).unionByName(pitching.select(cols))
    return both.groupBy("player_id", "team_id").agg(
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.countDistinct("game_id").cast("int").alias("games"),
    )


def doubleheaders(batting: DataFrame, pitching: DataFrame, games: DataFrame) -> DataFrame:
    parts = []
    for name, log in (("batting", batting), ("pitching", pitching)):
        lines = counted_lines(log.select("player_id", "game_id", "game_date"), games)
        parts.append(
            lines.groupBy("player_id", "game_date")
            .agg(F.count(F.lit(1)).cast("int").alias("games"))
            .where(F.col("games") >= 2)
            .select(F.lit(name).alias("log"), "player_id", "game_date", "games")
        )
    return parts[0].unionByName(parts[1])


def pitch_efficiency(log: DataFrame, games: DataFrame) -> DataFrame:
    lines = counted_lines(log, games)
    agg = lines.groupBy("player_id", "season").agg(
        F.sum(outs_from_ip(F.col("ip"))).cast("int").alias("outs"), _sum_int("pitches"), _sum_int("strikes")
    )
    return agg.select(
        "*",
        safe_ratio(F.col("pitches"), F.col("outs")).alias("pitches_per_out"),
        safe_ratio(F.col("strikes"), F.col("pitches")).alias("strike_share"),
    )


def pitcher_rest_days(log: DataFrame, window_days: int = 7) -> DataFrame:
    p = log.select("player_id", "game_id", "game_date", "pitches")
    order = Window.partitionBy("player_id").orderBy("game_date", "game_id")
    recent = Window.partitionBy("player_id").orderBy(F.unix_date("game_date")).rangeBetween(-window_days, -1)
    return p.select(
        "player_id",
        "game_id",
        "game_date",
        F.datediff("game_date", F.lag("game_date").over(order)).cast("int").alias("rest_days"),
        "pitches",
        F.coalesce(F.sum("pitches").over(recent), F.lit(0)).cast("int").alias("pitches_last_7"),
    )


def _team_games(games: DataFrame) -> DataFrame:
    """Each game twice: once from the home team's side and once from the away team's."""
    sides = F.explode(
        F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("home_score").alias("own"), F.col("away_score").alias("opp")),
            F.struct(F.col("away_team_id").alias("team_id"), F.col("away_score").alias("own"), F.col("home_score").alias("opp")),
        )
    )
    return games.select(season_of("game_date").alias("season"), "game_type_id", sides.alias("s")).select(
        "s.team_id", "season", "game_type_id", "s.own", "s.opp"
    )


def team_standings(games: DataFrame) -> DataFrame:
    tg = _team_games(games)
    agg = tg.groupBy("team_id", "season", "game_type_id").agg(
        F.count(F.lit(1)).cast("int").alias("games"),
        F.sum(F.when(F.col("own") > F.col("opp"), 1).otherwise(0)).cast("int").alias("wins"),
        F.sum(F.when(F.col("own") < F.col("opp"), 1).otherwise(0)).cast("int").alias("losses"),
        F.sum(F.when(F.col("own") == F.col("opp"), 1).otherwise(0)).cast("int").alias("ties"),
        F.sum("own").cast("bigint").alias("runs_for"),
        F.sum("opp").cast("bigint").alias("runs_against"),
    )
    return agg.select("*", safe_ratio(F.col("wins"), F.col("wins") + F.col("losses")).alias("win_pct"))


def head_to_head(games: DataFrame) -> DataFrame:
    home_is_a = F.col("home_team_id") <= F.col("away_team_id")
    a_runs = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_runs = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    g = games.select(
        season_of("game_date").alias("season"),
        F.least("home_team_id", "away_team_id").alias("team_a"),
        F.greatest("home_team_id", "away_team_id").alias("team_b"),
        a_runs.alias("a"),
        b_runs.alias("b"),
    )
    return g.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).cast("int").alias("games"),
        F.sum(F.when(F.col("a") > F.col("b"), 1).otherwise(0)).cast("int").alias("a_wins"),
        F.sum(F.when(F.col("b") > F.col("a"), 1).otherwise(0)).cast("int").alias("b_wins"),
        F.sum("a").cast("bigint").alias("a_runs"),
        F.sum("b").cast("bigint").alias("b_runs"),
    )


def park_factors(games: DataFrame) -> DataFrame:
    """Regular-season runs per venue and season, against the league's runs per game."""
    g = games.where(F.col("game_type_id") == 1).select(
        "venue_id", season_of("game_date").alias("season"), (F.col("home_score") + F.col("away_score")).alias("runs")
    )
    per_venue = g.groupBy("venue_id", "season").agg(
        F.count(F.lit(1)).cast("int").alias("games"), F.sum("runs").cast("bigint").alias("runs")
    )
    league = g.groupBy("season").agg((F.sum("runs") / F.count(F.lit(1))).alias("league_rpg"))
    return per_venue.join(league, "season").select(
        "venue_id",
        "season",
        "games",
        "runs",
        safe_ratio(F.col("runs"), F.col("games")).alias("runs_per_game"),
        safe_ratio(F.col("runs") / F.col("games"), F.col("league_rpg")).alias("park_factor"),
    )


def venue_run_environment(games: DataFrame, venues: DataFrame) -> DataFrame:
    names = venues.groupBy("venue_id").agg(F.max("venue_name").alias("venue_name"))
    return park_factors(games).join(names, "venue_id", "left").select(
        "venue_id", "season", "venue_name", "games", "runs", "runs_per_game", "park_factor"
    )


def park_adjusted_ops(log: DataFrame, games: DataFrame, min_ab: int = 300) -> DataFrame:
    """Qualified hitters' OPS divided by the mean park factor of the games they played in."""
    qualified = season_batting_totals(log, games).where((F.col("ab") >= min_ab) & F.col("ops").isNotNull())
    played = (
        counted_lines(log, games)
        .select("player_id", "season", "game_id")
        .join(games.select("game_id", "venue_id").dropDuplicates(["game_id"]), "game_id")
        .join(park_factors(games).select("venue_id", "season", "park_factor"), ["venue_id", "season"])
        .groupBy("player_id", "season")
        .agg(F.avg("park_factor").alias("park_factor"))
    )
    return qualified.join(played, ["player_id", "season"], "left").select(
        "player_id", "season", "ab", "ops", "park_factor", safe_ratio(F.col("ops"), F.col("park_factor")).alias("adjusted_ops")
    )


def position_games(log: DataFrame, games: DataFrame) -> DataFrame:
    """Games per player, season and single position; PH-3B-1B counts for three positions."""
    parts = F.transform(F.split("position", "-"), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return (
        counted_lines(log, games)
        .select("player_id", "season", "game_date", F.explode(F.array_distinct(parts)).alias("position"))
        .where("position <> ''")
        .groupBy("player_id", "season", "position")
        .agg(F.count(F.lit(1)).cast("int").alias("games"), F.max("game_date").alias("last_date"))
    )


PITCHING_NAMES = {
    "games_played": "pitching_games", "hits": "hits_allowed", "runs": "runs_allowed", "bb": "bb_allowed", "k": "strikeouts", "hr": "hr_allowed",
}


def player_season_history(batting: DataFrame, pitching: DataFrame, games: DataFrame) -> DataFrame:
    """One row per player and season: batting totals, pitching totals and the teams played for, in order.

    The three parts are stacked and grouped once, so each player-season is
    shuffled once and needs no outer joins.
    """
    hitting = season_batting_totals(batting, games).withColumnRenamed("games_played", "batting_games")
    staff = season_pitching_totals(pitching, games).withColumnsRenamed(PITCHING_NAMES)
    lines = [counted_lines(log, games).select("player_id", "season", "team_id", "game_date") for log in (batting, pitching)]
    stints = lines[0].unionByName(lines[1]).where("team_id is not null").groupBy("player_id", "season", "team_id")
    teams = (
        stints.agg(F.min("game_date").alias("first"))
        .groupBy("player_id", "season")
        .agg(F.array_sort(F.collect_list(F.struct("first", "team_id"))).getField("team_id").alias("team_ids"))
    )
    stacked = teams.unionByName(hitting, True).unionByName(staff, True)
    counts = ("batting_games", "pitching_games")
    return stacked.groupBy("player_id", "season").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) if c in counts else F.max(c).alias(c) for c in stacked.columns[2:]]
    )


def score_reconciliation(games: DataFrame, log: DataFrame) -> DataFrame:
    sides = games.select(
        "game_id",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("is_home"), F.col("home_score").alias("score")),
                F.struct(F.lit(0).alias("is_home"), F.col("away_score").alias("score")),
            )
        ).alias("s"),
    ).select("game_id", "s.is_home", "s.score")
    runs = log.groupBy("game_id", "is_home").agg(
        F.sum("runs").alias("log_runs"), F.count(F.lit(1)).alias("lines")
    )
    j = sides.join(runs, ["game_id", "is_home"], "left").select(
        "game_id",
        F.col("is_home").cast("int"),
        "score",
        F.coalesce("log_runs", F.lit(0)).cast("bigint").alias("log_runs"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )
    return j.where(F.col("log_runs") != F.col("score"))


def daily_league_summary(log: DataFrame, games: DataFrame) -> DataFrame:
    lines = counted_lines(log, games)
    return lines.groupBy("game_date").agg(
        F.countDistinct("game_id").cast("int").alias("games"),
        F.countDistinct("player_id").cast("int").alias("players"),
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.sum("hr").cast("bigint").alias("hr"),
    )


def roster_size_by_team_season(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    b = batting.select("team_id", season_of("game_date").alias("season"), "player_id", F.lit(1).alias("hit"), F.lit(0).alias("pit"))
    p = pitching.select("team_id", season_of("game_date").alias("season"), "player_id", F.lit(0).alias("hit"), F.lit(1).alias("pit"))
    per_player = b.unionByName(p).groupBy("team_id", "season", "player_id").agg(
        F.max("hit").alias("hit"), F.max("pit").alias("pit")
    )
    return per_player.groupBy("team_id", "season").agg(
        F.sum("hit").cast("int").alias("hitters"),
        F.sum("pit").cast("int").alias("pitchers"),
        F.count(F.lit(1)).cast("int").alias("players"),
    )


# --- the same reports stated as DuckDB SQL over the stored tables ---

_COUNTED_BAT = """lines AS (
  SELECT b.*, CAST(year(b.game_date) AS INTEGER) AS season
  FROM batting_log b WHERE b.game_id IN (SELECT game_id FROM games)
)"""
_COUNTED_PIT = """plines AS (
  SELECT p.*, CAST(year(p.game_date) AS INTEGER) AS season
  FROM pitching_log p WHERE p.game_id IN (SELECT game_id FROM games)
)"""

BATTING_LEADERS_SQL = f"""WITH {_COUNTED_BAT},
t AS (
  SELECT player_id, season, sum(ab) AS ab, sum(hits) AS hits, sum(doubles) AS doubles,
    sum(triples) AS triples, sum(hr) AS hr, sum(bb) AS bb FROM lines GROUP BY player_id, season
),
r AS (
  SELECT season, player_id, CAST(ab AS INTEGER) AS ab,
    CAST(hits AS DOUBLE) / NULLIF(ab + bb, 0) + CAST(hits + doubles + 2 * triples + 3 * hr AS DOUBLE) / NULLIF(ab + bb, 0) AS ops
  FROM t
),
q AS (SELECT * FROM r WHERE ab >= 300 AND ops IS NOT NULL)
SELECT season, CAST(rank AS INTEGER) AS rank, player_id, ab, ops FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY ops DESC, ab DESC, player_id) AS rank FROM q
) WHERE rank <= 10"""

PITCHING_LEADERS_SQL = f"""WITH {_COUNTED_PIT},
t AS (
  SELECT player_id, season, CAST(sum(CAST(ip AS DECIMAL(12,1))) AS DOUBLE) AS ip, sum(earned_runs) AS er
  FROM plines GROUP BY player_id, season
),
q AS (SELECT player_id, season, ip, er * 9.0 / NULLIF(ip, 0) AS era FROM t WHERE ip >= 100)
SELECT season, CAST(rank AS INTEGER) AS rank, player_id, ip, era FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY era, ip DESC, player_id) AS rank
  FROM q WHERE era IS NOT NULL
) WHERE rank <= 10"""

HOME_AWAY_SPLITS_SQL = f"""WITH {_COUNTED_BAT}
SELECT player_id, season, is_home, CAST(count(*) AS INTEGER) AS games,
  CAST(sum(ab) AS INTEGER) AS ab, CAST(sum(hits) AS INTEGER) AS hits, CAST(sum(hr) AS INTEGER) AS hr,
  CAST(sum(bb) AS INTEGER) AS bb, CAST(sum(hits) AS DOUBLE) / NULLIF(sum(ab) + sum(bb), 0) AS avg
FROM lines GROUP BY player_id, season, is_home"""

OPPONENT_SPLITS_SQL = f"""WITH {_COUNTED_BAT}
SELECT player_id, season, opposing_team_id, CAST(count(*) AS INTEGER) AS games,
  CAST(sum(ab) AS INTEGER) AS ab, CAST(sum(hits) AS INTEGER) AS hits, CAST(sum(hr) AS INTEGER) AS hr,
  CAST(sum(k) AS INTEGER) AS k, CAST(sum(hits) AS DOUBLE) / NULLIF(sum(ab), 0) AS avg
FROM lines GROUP BY player_id, season, opposing_team_id"""

HITTING_STREAKS_SQL = f"""WITH {_COUNTED_BAT},
seq AS (
  SELECT player_id, season, game_date, game_id, hits,
    sum(CASE WHEN hits = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY player_id, season ORDER BY game_date, game_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
  FROM lines WHERE hits IS NOT NULL AND NOT (coalesce(ab = 0, false) AND hits = 0)
),
s AS (
  SELECT player_id, season, streak, count(*) AS n, min(game_date) AS start_date, max(game_date) AS end_date
  FROM seq WHERE hits > 0 GROUP BY player_id, season, streak
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, season ORDER BY n DESC, streak) AS rn FROM s
  ) WHERE rn = 1
),
every AS (SELECT DISTINCT player_id, season FROM lines)
SELECT e.player_id, e.season, CAST(coalesce(b.n, 0) AS INTEGER) AS longest, b.start_date, b.end_date
FROM every e LEFT JOIN best b ON e.player_id = b.player_id AND e.season = b.season"""

ROLLING_FORM_SQL = f"""WITH {_COUNTED_BAT},
days AS (SELECT DISTINCT player_id, game_date FROM lines)
SELECT d.player_id, d.game_date, CAST(count(*) AS INTEGER) AS games, CAST(sum(l.ab) AS INTEGER) AS ab,
  CAST(sum(l.hits) AS INTEGER) AS hits, CAST(sum(l.hr) AS INTEGER) AS hr,
  CAST(sum(l.hits) AS DOUBLE) / NULLIF(sum(l.ab), 0) AS avg7
FROM days d JOIN lines l ON l.player_id = d.player_id
  AND l.game_date BETWEEN d.game_date - 6 AND d.game_date
GROUP BY d.player_id, d.game_date"""

PLAYER_TEAM_HISTORY_SQL = """WITH both_logs AS (
  SELECT player_id, team_id, game_id, game_date FROM batting_log
  UNION ALL SELECT player_id, team_id, game_id, game_date FROM pitching_log
)
SELECT player_id, team_id, min(game_date) AS first_date, max(game_date) AS last_date,
  CAST(count(DISTINCT game_id) AS INTEGER) AS games
FROM both_logs GROUP BY player_id, team_id"""

DOUBLEHEADERS_SQL = """
SELECT 'batting' AS log, player_id, game_date, CAST(count(*) AS INTEGER) AS games
FROM batting_log WHERE game_id IN (SELECT game_id FROM games)
GROUP BY player_id, game_date HAVING count(*) >= 2
UNION ALL
SELECT 'pitching', player_id, game_date, CAST(count(*) AS INTEGER)
FROM pitching_log WHERE game_id IN (SELECT game_id FROM games)
GROUP BY player_id, game_date HAVING count(*) >= 2"""

PITCH_EFFICIENCY_SQL = f"""WITH {_COUNTED_PIT},
t AS (
  SELECT player_id, season,
    CAST(sum(3 * floor(CAST(ip AS DECIMAL(12,1))) + 10 * (CAST(ip AS DECIMAL(12,1)) - floor(CAST(ip AS DECIMAL(12,1))))) AS INTEGER) AS outs,
    CAST(sum(pitches) AS INTEGER) AS pitches, CAST(sum(strikes) AS INTEGER) AS strikes
  FROM plines GROUP BY player_id, season
)
SELECT *, CAST(pitches AS DOUBLE) / NULLIF(outs, 0) AS pitches_per_out,
  CAST(strikes AS DOUBLE) / NULLIF(pitches, 0) AS strike_share
FROM t"""

PITCHER_REST_DAYS_SQL = """
SELECT p.player_id, p.game_id, p.game_date,
  CAST(p.game_date - lag(p.game_date) OVER (PARTITION BY p.player_id ORDER BY p.game_date, p.game_id) AS INTEGER) AS rest_days,
  p.pitches,
  CAST(coalesce((SELECT sum(q.pitches) FROM pitching_log q
     WHERE q.player_id = p.player_id AND q.game_date BETWEEN p.game_date - 7 AND p.game_date - 1), 0) AS INTEGER) AS pitches_last_7
FROM pitching_log p"""

TEAM_STANDINGS_SQL = """WITH tg AS (
  SELECT home_team_id AS team_id, CAST(year(game_date) AS INTEGER) AS season, game_type_id,
    home_score AS own, away_score AS opp FROM games
  UNION ALL
  SELECT away_team_id, CAST(year(game_date) AS INTEGER), game_type_id, away_score, home_score FROM games
)
SELECT team_id, season, game_type_id, CAST(count(*) AS INTEGER) AS games,
  CAST(sum(CASE WHEN own > opp THEN 1 ELSE 0 END) AS INTEGER) AS wins,
  CAST(sum(CASE WHEN own < opp THEN 1 ELSE 0 END) AS INTEGER) AS losses,
  CAST(sum(CASE WHEN own = opp THEN 1 ELSE 0 END) AS INTEGER) AS ties,
  CAST(sum(own) AS BIGINT) AS runs_for, CAST(sum(opp) AS BIGINT) AS runs_against,
  sum(CASE WHEN own > opp THEN 1 ELSE 0 END) * 1.0 / NULLIF(sum(CASE WHEN own <> opp THEN 1 ELSE 0 END), 0) AS win_pct
FROM tg GROUP BY team_id, season, game_type_id"""

HEAD_TO_HEAD_SQL = """WITH g AS (
  SELECT CAST(year(game_date) AS INTEGER) AS season,
    least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
    CASE WHEN home_team_id <= away_team_id THEN home_score ELSE away_score END AS a,
    CASE WHEN home_team_id <= away_team_id THEN away_score ELSE home_score END AS b
  FROM games
)
SELECT season, team_a, team_b, CAST(count(*) AS INTEGER) AS games,
  CAST(sum(CASE WHEN a > b THEN 1 ELSE 0 END) AS INTEGER) AS a_wins,
  CAST(sum(CASE WHEN b > a THEN 1 ELSE 0 END) AS INTEGER) AS b_wins,
  CAST(sum(a) AS BIGINT) AS a_runs, CAST(sum(b) AS BIGINT) AS b_runs
FROM g GROUP BY season, team_a, team_b"""

VENUE_RUN_ENVIRONMENT_SQL = """WITH g AS (
  SELECT venue_id, CAST(year(game_date) AS INTEGER) AS season, home_score + away_score AS runs
  FROM games WHERE game_type_id = 1
),
v AS (SELECT venue_id, season, count(*) AS games, sum(runs) AS runs FROM g GROUP BY venue_id, season),
l AS (SELECT season, sum(runs) * 1.0 / count(*) AS rpg FROM g GROUP BY season),
n AS (SELECT venue_id, max(venue_name) AS venue_name FROM venues GROUP BY venue_id)
SELECT v.venue_id, v.season, n.venue_name, CAST(v.games AS INTEGER) AS games, CAST(v.runs AS BIGINT) AS runs,
  v.runs * 1.0 / v.games AS runs_per_game, (v.runs * 1.0 / v.games) / NULLIF(l.rpg, 0) AS park_factor
FROM v JOIN l ON v.season = l.season LEFT JOIN n ON v.venue_id = n.venue_id"""

SCORE_RECONCILIATION_SQL = """WITH sides AS (
  SELECT game_id, 1 AS is_home, home_score AS score FROM games
  UNION ALL SELECT game_id, 0, away_score FROM games
),
r AS (SELECT game_id, is_home, sum(runs) AS log_runs, count(*) AS lines FROM batting_log GROUP BY game_id, is_home)
SELECT s.game_id, s.is_home, s.score, CAST(coalesce(r.log_runs, 0) AS BIGINT) AS log_runs,
  CAST(coalesce(r.lines, 0) AS BIGINT) AS lines
FROM sides s LEFT JOIN r ON s.game_id = r.game_id AND s.is_home = r.is_home
WHERE coalesce(r.log_runs, 0) <> s.score"""

DAILY_LEAGUE_SUMMARY_SQL = f"""WITH {_COUNTED_BAT}
SELECT game_date, CAST(count(DISTINCT game_id) AS INTEGER) AS games,
  CAST(count(DISTINCT player_id) AS INTEGER) AS players,
  CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(hr) AS BIGINT) AS hr
FROM lines GROUP BY game_date"""

ROSTER_SIZE_BY_TEAM_SEASON_SQL = """WITH u AS (
  SELECT team_id, CAST(year(game_date) AS INTEGER) AS season, player_id, 1 AS hit, 0 AS pit FROM batting_log
  UNION ALL
  SELECT team_id, CAST(year(game_date) AS INTEGER), player_id, 0, 1 FROM pitching_log
)
SELECT team_id, season,
  CAST(count(DISTINCT CASE WHEN hit = 1 THEN player_id END) AS INTEGER) AS hitters,
  CAST(count(DISTINCT CASE WHEN pit = 1 THEN player_id END) AS INTEGER) AS pitchers,
  CAST(count(DISTINCT player_id) AS INTEGER) AS players
FROM u GROUP BY team_id, season"""

PARK_ADJUSTED_OPS_SQL = f"""
WITH q AS (SELECT * FROM ({SEASON_BATTING_TOTALS_SQL}) WHERE ab >= 300 AND ops IS NOT NULL),
park AS ({VENUE_RUN_ENVIRONMENT_SQL}),
played AS (
  SELECT l.player_id, year(l.game_date) AS season, avg(p.park_factor) AS park_factor
  FROM batting_log l JOIN (SELECT game_id, min(venue_id) AS venue_id FROM games GROUP BY game_id) g ON l.game_id = g.game_id
  JOIN park p ON p.venue_id = g.venue_id AND p.season = year(l.game_date)
  GROUP BY ALL
)
SELECT q.player_id, q.season, q.ab, q.ops, d.park_factor, q.ops / nullif(d.park_factor, 0)
FROM q LEFT JOIN played d ON q.player_id = d.player_id AND q.season = d.season"""

POSITION_GAMES_SQL = """
SELECT player_id, season, position, CAST(count(*) AS INTEGER) AS games, max(game_date) AS last_date
FROM (
  SELECT player_id, year(game_date) AS season, game_date,
    unnest(list_distinct([regexp_replace(p, '^\\s+|\\s+$', '', 'g') FOR p IN string_split(position, '-')])) AS position
  FROM batting_log WHERE game_id IN (SELECT game_id FROM games)
)
WHERE position <> '' GROUP BY player_id, season, position"""

PLAYER_SEASON_HISTORY_SQL = f"""
WITH b AS ({SEASON_BATTING_TOTALS_SQL}),
p AS ({SEASON_PITCHING_TOTALS_SQL}),
lines AS (
  SELECT player_id, year(game_date) AS season, team_id, game_date FROM batting_log WHERE game_id IN (SELECT game_id FROM games)
  UNION ALL SELECT player_id, year(game_date), team_id, game_date FROM pitching_log WHERE game_id IN (SELECT game_id FROM games)
),
stints AS (SELECT player_id, season, team_id, min(game_date) AS first FROM lines GROUP BY ALL),
t AS (SELECT player_id, season, list(team_id ORDER BY first, team_id) AS team_ids FROM stints GROUP BY ALL)
SELECT t.player_id, t.season, t.team_ids,
  coalesce(b.games_played, 0), b.ab, b.runs, b.hits, b.doubles, b.triples, b.hr, b.rbi, b.sb, b.bb, b.k, b.avg, b.obp, b.slg, b.ops,
  coalesce(p.games_played, 0), p.ip, p.hits, p.runs, p.earned_runs, p.bb, p.k, p.hr, p.pitches, p.strikes,
  p.era, p.whip, p.bb_percent, p.k_percent
FROM t LEFT JOIN b USING (player_id, season) LEFT JOIN p USING (player_id, season)"""
