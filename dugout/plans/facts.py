"""Season-to-date batting and pitching facts and the reports derived from them.

A counted line is a log row whose game exists in the games table (spring and
postseason games count). The season is the calendar year of the line's date.
Facts hold one row per player and date played with totals to that date; two
games on one date fold into one row counting both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dugout.functions.parse import season_of
from dugout.functions.rates import batting_rates, ip_exact, outs_from_ip, pitching_rates, safe_ratio
from dugout.operators.running import running_totals

BATTING_TOTALS = ["ab", "runs", "hits", "doubles", "triples", "hr", "rbi", "sb", "bb", "k"]
PITCHING_TOTALS = ["hits", "runs", "earned_runs", "bb", "k", "hr", "pitches", "strikes"]


def counted_lines(log: DataFrame, games: DataFrame, scope: DataFrame | None = None) -> DataFrame:
    """Log rows whose game is known, with their season.

    The game filter is a semi join on the games key: it keeps only log
    columns, and the optimizer may broadcast the key side when it is small.
    A scope of (player_id, season) pairs narrows the lines before any shuffle.
    """
    lines = log.join(games.select("game_id"), "game_id", "left_semi").withColumn("season", season_of("game_date"))
    if scope is not None:
        lines = lines.join(scope.select("player_id", "season").distinct(), ["player_id", "season"], "left_semi")
    return lines


def _continued(lines: DataFrame, measures: dict[str, Column], since: DataFrame | None, in_ranges: bool) -> DataFrame:
    """Running totals of a player's season, continued from the fact rows `since`, one per key and older than its lines."""
    keys = ["season", "player_id"] if in_ranges else ["player_id", "season"]
    measures = measures | {"games_played": F.col("games_played")}
    lines = lines.withColumn("games_played", F.lit(1))
    if since is None:
        return running_totals(lines, keys, "game_date", measures, in_ranges=in_ranges)
    used = [*keys, "game_date", *measures]
    totals = running_totals(lines.select(used).unionByName(since.select(used)), keys, "game_date", measures, in_ranges=in_ranges)
    return totals.join(since.select(*keys, "game_date"), [*keys, "game_date"], "left_anti")


def _ints(names: list[str]) -> list[Column]:
    return [F.col(n).cast("int").alias(n) for n in names]


def batting_to_date(
    log: DataFrame, games: DataFrame, formula: str = "warehouse", scope: DataFrame | None = None, since: DataFrame | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """The batting fact: running season totals and rates per player and date.

    `since` holds stored fact rows to continue from: the result is then only the
    rows that the lines of `log`, all of later dates, add to them. With `in_ranges`
    each partition of the result is a range of seasons and players, ready to be stored.
    """
    lines = counted_lines(log, games, scope)
    totals = _continued(lines, {m: F.col(m) for m in BATTING_TOTALS}, since, in_ranges)
    typed = totals.select("player_id", "season", "game_date", *_ints(["games_played", *BATTING_TOTALS]))
    return typed.select("*", *batting_rates(formula))


def pitching_to_date(
    log: DataFrame, games: DataFrame, formula: str = "warehouse", scope: DataFrame | None = None, since: DataFrame | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """The pitching fact: running season totals and rates per pitcher and date.

    `warehouse` sums innings as the stored numbers (5.2 + 1.2 = 6.4), exactly,
    in one-decimal arithmetic; `standard` sums outs and divides by three.
    `since` is as in `batting_to_date`, for `warehouse` only, and so is `in_ranges`, for both.
    """
    if since is not None and formula != "warehouse":
        raise ValueError("stored rows can be continued with the warehouse formulas only")
    lines = counted_lines(log, games, scope)
    measures = {m: F.col(m) for m in PITCHING_TOTALS}
    if formula == "warehouse":
        measures["ip"] = ip_exact(F.col("ip"))
    elif formula == "standard":
        measures["outs"] = outs_from_ip(F.col("ip"))
    else:
        raise ValueError(f"unknown formula {formula!r}")
    totals = _continued(lines, measures, since, in_ranges)
    ip = F.col("ip").cast("double") if formula == "warehouse" else F.col("outs") / F.lit(3.0)
    typed = totals.select(
        "player_id",
        "season",
        "game_date",
        F.col("games_played").cast("int").alias("games_played"),
        ip.alias("ip"),
        *_ints(PITCHING_TOTALS),
    )
    return typed.select("*", *pitching_rates())


def season_batting_totals(log: DataFrame, games: DataFrame) -> DataFrame:
    """Final batting line per player and season (the fact's last row)."""
    lines = counted_lines(log, games)
    agg = lines.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("games_played"), *[F.sum(m).alias(m) for m in BATTING_TOTALS]
    )
    typed = agg.select("player_id", "season", *_ints(["games_played", *BATTING_TOTALS]))
    return typed.select("*", *batting_rates("warehouse"))


def season_pitching_totals(log: DataFrame, games: DataFrame) -> DataFrame:
    """Final pitching line per pitcher and season (the fact's last row)."""
    lines = counted_lines(log, games)
    agg = lines.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("games_played"),
        F.sum(ip_exact(F.col("ip"))).cast("double").alias("ip"),
        *[F.sum(m).alias(m) for m in PITCHING_TOTALS],
    )
    typed = agg.select("player_id", "season", F.col("games_played").cast("int").alias("games_played"), "ip", *_ints(PITCHING_TOTALS))
    return typed.select("*", *pitching_rates())


def batting_as_of(log: DataFrame, games: DataFrame, day: dt.date | str) -> DataFrame:
    """Each hitter's season line as it stood on `day` (lines of that year up to `day`).

    This is one aggregation, not a window: the fact row of a player's latest
    date is the sum of all that season's lines up to it. The date filter is
    on the stored date, so it reaches the Parquet scan.
    """
    day = dt.date.fromisoformat(str(day))
    start = dt.date(day.year, 1, 1)
    window = log.where(F.col("game_date").between(F.lit(start), F.lit(day)))
    lines = counted_lines(window, games)
    agg = lines.groupBy("player_id").agg(
        F.max("game_date").alias("game_date"),
        F.count(F.lit(1)).alias("games_played"),
        *[F.sum(m).alias(m) for m in BATTING_TOTALS],
    )
    typed = agg.select(
        "player_id",
        F.lit(day.year).cast("int").alias("season"),
        "game_date",
        *_ints(["games_played", *BATTING_TOTALS]),
    )
    return typed.select("*", *batting_rates("warehouse"))


def pitching_as_of(log: DataFrame, games: DataFrame, day: dt.date | str) -> DataFrame:
    """Each pitcher's season line as it stood on `day`: the pitching fact row of
    the pitcher's latest date on or before `day` in that calendar year."""
    day = dt.date.fromisoformat(str(day))
    window = log.where(F.col("game_date").between(F.lit(dt.date(day.year, 1, 1)), F.lit(day)))
    lines = counted_lines(window, games)
    agg = lines.groupBy("player_id").agg(
        F.max("game_date").alias("game_date"),
        F.count(F.lit(1)).alias("games_played"),
        F.sum(ip_exact(F.col("ip"))).cast("double").alias("ip"),
        *[F.sum(m).alias(m) for m in PITCHING_TOTALS],
    )
    typed = agg.select(
        "player_id",
        F.lit(day.year).cast("int").alias("season"),
        "game_date",
        F.col("games_played").cast("int").alias("games_played"),
        "ip",
        *_ints(PITCHING_TOTALS),
    )
    return typed.select("*", *pitching_rates())


def team_pitching_to_date(log: DataFrame, games: DataFrame) -> DataFrame:
    """Season-to-date staff totals, ERA and WHIP per team on every date it pitched.

    Innings are summed as stored numbers, as in the pitching fact. Lines are
    pre-aggregated per team and date before the window.
    """
    lines = counted_lines(log, games)
    keys = ["team_id", "season"]
    measures = ["hits", "runs", "earned_runs", "bb", "k", "hr"]
    daily = lines.groupBy(*keys, "game_date").agg(
        F.sum(ip_exact(F.col("ip"))).alias("ip"), *[F.sum(m).alias(m) for m in measures]
    )
    first_dates = (
        lines.groupBy(*keys, "game_id")
        .agg(F.min("game_date").alias("game_date"))
        .groupBy(*keys, "game_date")
        .agg(F.count(F.lit(1)).alias("new_games"))
    )
    joined = daily.join(first_dates, [*keys, "game_date"], "left")
    w = Window.partitionBy(*keys).orderBy("game_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = joined.select(
        *keys,
        "game_date",
        F.sum(F.coalesce("new_games", F.lit(0))).over(w).cast("int").alias("games"),
        F.sum("ip").over(w).cast("double").alias("ip"),
        *[F.sum(m).over(w).cast("int").alias(m) for m in measures],
    )
    return run.select(
        "*",
        safe_ratio(F.col("earned_runs") * 9, F.col("ip")).alias("era"),
        safe_ratio(F.col("bb") + F.col("hits"), F.col("ip")).alias("whip"),
    )


def team_batting_to_date(log: DataFrame, games: DataFrame) -> DataFrame:
    """Season-to-date team batting totals on every date the team played.

    Both aggregations run before any window, with map-side partial
    aggregation, so a team holding a large share of all lines is reduced to
    one row per date before it is shuffled.
    """
    lines = counted_lines(log, games)
    keys = ["team_id", "season"]
    measures = ["ab", "runs", "hits", "hr", "bb", "k"]
    daily = lines.groupBy(*keys, "game_date").agg(*[F.sum(m).alias(m) for m in measures])
    first_dates = (
        lines.groupBy(*keys, "game_id")
        .agg(F.min("game_date").alias("game_date"))
        .groupBy(*keys, "game_date")
        .agg(F.count(F.lit(1)).alias("new_games"))
    )
    joined = daily.join(first_dates, [*keys, "game_date"], "left")
    w = Window.partitionBy(*keys).orderBy("game_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = joined.select(
        *keys,
        "game_date",
        F.sum(F.coalesce("new_games", F.lit(0))).over(w).cast("int").alias("games"),
        *[F.sum(m).over(w).cast("int").alias(m) for m in measures],
    )
    return run.select(
        "team_id", "season", "game_date", "games", *measures,
        safe_ratio(F.col("hits"), F.col("ab") + F.col("bb")).alias("avg"),
    )


# --- SQL statements of the same results, for DuckDB over the stored tables ---

_BAT_RUNNING = ",\n    ".join(f"sum({m}) OVER w AS {m}" for m in BATTING_TOTALS)
_BAT_CASTS = ", ".join(f"CAST({m} AS INTEGER) AS {m}" for m in BATTING_TOTALS)


def _batting_sql(formula: str) -> str:
    if formula == "warehouse":
        rates = """CAST(hits AS DOUBLE) / NULLIF(ab + bb, 0) AS avg,
  CAST(hits AS DOUBLE) / NULLIF(ab + bb, 0) AS obp,
  CAST(hits + doubles + 2 * triples + 3 * hr AS DOUBLE) / NULLIF(ab + bb, 0) AS slg,
  CAST(hits AS DOUBLE) / NULLIF(ab + bb, 0)
    + CAST(hits + doubles + 2 * triples + 3 * hr AS DOUBLE) / NULLIF(ab + bb, 0) AS ops"""
    else:
        rates = """CAST(hits AS DOUBLE) / NULLIF(ab, 0) AS avg,
  CAST(hits + bb AS DOUBLE) / NULLIF(ab + bb, 0) AS obp,
  CAST(hits + doubles + 2 * triples + 3 * hr AS DOUBLE) / NULLIF(ab, 0) AS slg,
  CAST(hits + bb AS DOUBLE) / NULLIF(ab + bb, 0)
    + CAST(hits + doubles + 2 * triples + 3 * hr AS DOUBLE) / NULLIF(ab, 0) AS ops"""
    return f"""
WITH lines AS (
  SELECT b.*, CAST(year(b.game_date) AS INTEGER) AS season
  FROM batting_log b WHERE b.game_id IN (SELECT game_id FROM games)
),
running AS (
  SELECT DISTINCT player_id, season, game_date,
    count(game_id) OVER w AS games_played,
    {_BAT_RUNNING}
  FROM lines
  WINDOW w AS (PARTITION BY player_id, season ORDER BY game_date)
)
SELECT player_id, season, game_date, CAST(games_played AS INTEGER) AS games_played, {_BAT_CASTS},
  {rates}
FROM running
"""


BATTING_TO_DATE_SQL = _batting_sql("warehouse")
BATTING_TO_DATE_STANDARD_SQL = _batting_sql("standard")

_PIT_RUNNING = ",\n    ".join(f"sum({m}) OVER w AS {m}" for m in PITCHING_TOTALS)
_PIT_CASTS = ", ".join(f"CAST({m} AS INTEGER) AS {m}" for m in PITCHING_TOTALS)


def _pitching_sql(formula: str) -> str:
    if formula == "warehouse":
        ip_line = "CAST(ip AS DECIMAL(12,1))"
        ip_out = "CAST(ip_sum AS DOUBLE)"
    else:
        ip_line = "CAST(3 * floor(CAST(ip AS DECIMAL(12,1))) + 10 * (CAST(ip AS DECIMAL(12,1)) - floor(CAST(ip AS DECIMAL(12,1)))) AS INTEGER)"
        ip_out = "CAST(ip_sum AS DOUBLE) / 3.0"
    return f"""
WITH lines AS (
  SELECT p.*, CAST(year(p.game_date) AS INTEGER) AS season, {ip_line} AS ip_line
  FROM pitching_log p WHERE p.game_id IN (SELECT game_id FROM games)
),
running AS (
  SELECT DISTINCT player_id, season, game_date,
    count(game_id) OVER w AS games_played,
    sum(ip_line) OVER w AS ip_sum,
    {_PIT_RUNNING}
  FROM lines
  WINDOW w AS (PARTITION BY player_id, season ORDER BY game_date)
),
typed AS (
  SELECT player_id, season, game_date, CAST(games_played AS INTEGER) AS games_played,
    {ip_out} AS ip, {_PIT_CASTS}
  FROM running
)
SELECT *,
  earned_runs * 9.0 / NULLIF(ip, 0) AS era,
  CAST(bb + hits AS DOUBLE) / NULLIF(ip, 0) AS whip,
  CAST(bb AS DOUBLE) / NULLIF(ip, 0) AS bb_percent,
  CAST(k AS DOUBLE) / NULLIF(ip, 0) AS k_percent
FROM typed
"""


PITCHING_TO_DATE_SQL = _pitching_sql("warehouse")
PITCHING_TO_DATE_STANDARD_SQL = _pitching_sql("standard")

SEASON_BATTING_TOTALS_SQL = f"""
WITH lines AS (
  SELECT b.*, CAST(year(b.game_date) AS INTEGER) AS season
  FROM batting_log b WHERE b.game_id IN (SELECT game_id FROM games)
),
t AS (
  SELECT player_id, season, CAST(count(*) AS INTEGER) AS games_played,
    {", ".join(f"CAST(sum({m}) AS INTEGER) AS {m}" for m in BATTING_TOTALS)}
  FROM lines GROUP BY player_id, season
)
SELECT *,
  CAST(hits AS DOUBLE) / NULLIF(ab + bb, 0) AS avg,
  CAST(hits AS DOUBLE) / NULLIF(ab + bb, 0) AS obp,
  CAST(hits + doubles + 2 * triples + 3 * hr AS DOUBLE) / NULLIF(ab + bb, 0) AS slg,
  CAST(hits AS DOUBLE) / NULLIF(ab + bb, 0)
    + CAST(hits + doubles + 2 * triples + 3 * hr AS DOUBLE) / NULLIF(ab + bb, 0) AS ops
FROM t
"""

SEASON_PITCHING_TOTALS_SQL = f"""
WITH lines AS (
  SELECT p.*, CAST(year(p.game_date) AS INTEGER) AS season
  FROM pitching_log p WHERE p.game_id IN (SELECT game_id FROM games)
),
t AS (
  SELECT player_id, season, CAST(count(*) AS INTEGER) AS games_played,
    CAST(sum(CAST(ip AS DECIMAL(12,1))) AS DOUBLE) AS ip,
    {", ".join(f"CAST(sum({m}) AS INTEGER) AS {m}" for m in PITCHING_TOTALS)}
  FROM lines GROUP BY player_id, season
)
SELECT *,
  earned_runs * 9.0 / NULLIF(ip, 0) AS era,
  CAST(bb + hits AS DOUBLE) / NULLIF(ip, 0) AS whip,
  CAST(bb AS DOUBLE) / NULLIF(ip, 0) AS bb_percent,
  CAST(k AS DOUBLE) / NULLIF(ip, 0) AS k_percent
FROM t
"""

# The report date used by the batting_as_of job over a whole table set: the
# latest date in the games table.
BATTING_AS_OF_SQL = f"""
WITH x AS (SELECT max(game_date) AS d FROM games),
lines AS (
  SELECT b.* FROM batting_log b, x
  WHERE b.game_id IN (SELECT game_id FROM games)
    AND b.game_date <= x.d AND year(b.game_date) = year(x.d)
),
t AS (
  SELECT player_id, CAST(year(max(game_date)) AS INTEGER) AS season, max(game_date) AS game_date,
    CAST(count(*) AS INTEGER) AS games_played,
    {", ".join(f"CAST(sum({m}) AS INTEGER) AS {m}" for m in BATTING_TOTALS)}
  FROM lines GROUP BY player_id
)
SELECT *,
  CAST(hits AS DOUBLE) / NULLIF(ab + bb, 0) AS avg,
  CAST(hits AS DOUBLE) / NULLIF(ab + bb, 0) AS obp,
  CAST(hits + doubles + 2 * triples + 3 * hr AS DOUBLE) / NULLIF(ab + bb, 0) AS slg,
  CAST(hits AS DOUBLE) / NULLIF(ab + bb, 0)
    + CAST(hits + doubles + 2 * triples + 3 * hr AS DOUBLE) / NULLIF(ab + bb, 0) AS ops
FROM t
"""

TEAM_BATTING_TO_DATE_SQL = """
WITH lines AS (
  SELECT b.*, CAST(year(b.game_date) AS INTEGER) AS season
  FROM batting_log b WHERE b.game_id IN (SELECT game_id FROM games)
),
team_dates AS (SELECT DISTINCT team_id, season, game_date FROM lines)
SELECT d.team_id, d.season, d.game_date,
  CAST((SELECT count(DISTINCT l.game_id) FROM lines l
        WHERE l.team_id = d.team_id AND l.season = d.season AND l.game_date <= d.game_date) AS INTEGER) AS games,
  CAST(s.ab AS INTEGER) AS ab, CAST(s.runs AS INTEGER) AS runs, CAST(s.hits AS INTEGER) AS hits,
  CAST(s.hr AS INTEGER) AS hr, CAST(s.bb AS INTEGER) AS bb, CAST(s.k AS INTEGER) AS k,
  CAST(s.hits AS DOUBLE) / NULLIF(s.ab + s.bb, 0) AS avg
FROM team_dates d
JOIN LATERAL (
  SELECT sum(ab) AS ab, sum(runs) AS runs, sum(hits) AS hits, sum(hr) AS hr, sum(bb) AS bb, sum(k) AS k
  FROM lines l WHERE l.team_id = d.team_id AND l.season = d.season AND l.game_date <= d.game_date
) s ON true
"""

PITCHING_AS_OF_SQL = f"""
WITH x AS (SELECT max(game_date) AS d FROM games),
lines AS (
  SELECT p.* FROM pitching_log p, x
  WHERE p.game_id IN (SELECT game_id FROM games)
    AND p.game_date <= x.d AND year(p.game_date) = year(x.d)
),
t AS (
  SELECT player_id, CAST(year(max(game_date)) AS INTEGER) AS season, max(game_date) AS game_date,
    CAST(count(*) AS INTEGER) AS games_played,
    CAST(sum(CAST(ip AS DECIMAL(12,1))) AS DOUBLE) AS ip,
    {", ".join(f"CAST(sum({m}) AS INTEGER) AS {m}" for m in PITCHING_TOTALS)}
  FROM lines GROUP BY player_id
)
SELECT *,
  earned_runs * 9.0 / NULLIF(ip, 0) AS era,
  CAST(bb + hits AS DOUBLE) / NULLIF(ip, 0) AS whip,
  CAST(bb AS DOUBLE) / NULLIF(ip, 0) AS bb_percent,
  CAST(k AS DOUBLE) / NULLIF(ip, 0) AS k_percent
FROM t
"""

TEAM_PITCHING_TO_DATE_SQL = """
WITH lines AS (
  SELECT p.*, CAST(year(p.game_date) AS INTEGER) AS season
  FROM pitching_log p WHERE p.game_id IN (SELECT game_id FROM games)
),
team_dates AS (SELECT DISTINCT team_id, season, game_date FROM lines),
s AS (
  SELECT d.team_id, d.season, d.game_date,
    CAST(count(DISTINCT l.game_id) AS INTEGER) AS games,
    CAST(sum(CAST(l.ip AS DECIMAL(12,1))) AS DOUBLE) AS ip,
    CAST(sum(l.hits) AS INTEGER) AS hits, CAST(sum(l.runs) AS INTEGER) AS runs,
    CAST(sum(l.earned_runs) AS INTEGER) AS earned_runs, CAST(sum(l.bb) AS INTEGER) AS bb,
    CAST(sum(l.k) AS INTEGER) AS k, CAST(sum(l.hr) AS INTEGER) AS hr
  FROM team_dates d JOIN lines l
    ON l.team_id = d.team_id AND l.season = d.season AND l.game_date <= d.game_date
  GROUP BY d.team_id, d.season, d.game_date
)
SELECT *, earned_runs * 9.0 / NULLIF(ip, 0) AS era, CAST(bb + hits AS DOUBLE) / NULLIF(ip, 0) AS whip
FROM s
"""
