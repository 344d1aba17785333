"""Data-quality reports: key and rule checks, orphans, repeats, corrections, rejects."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.parse import date_text
from dugout.operators.checks import duplicate_keys, required_violations
from dugout.plans import ingest
from dugout.schemas import KEYS

# Tables whose key must be unique, and the rules of the warehouse tables.
CHECKED_TABLES = ("games", "teams", "venues", "batting_log", "pitching_log")

REQUIRED_RULES = {
    "games": ["game_id", "home_team_id", "away_team_id", "home_score", "away_score", "game_type_id", "game_date", "innings", "venue_id"],
    "teams": ["team_id", "team_name"],
    "venues": ["venue_id"],
    "batting_log": ["player_id", "game_date", "game_id", "team_id", "opposing_team_id", "is_home"],
    "pitching_log": ["player_id", "game_date", "game_id", "team_id", "opposing_team_id", "is_home"],
}
LENGTH_RULES = {"teams": {"team_name": 50}, "venues": {"venue_name": 100}, "batting_log": {"position": 5}}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [duplicate_keys(df, KEYS[name]).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    )


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            required_violations(df, KEYS[name], REQUIRED_RULES[name], LENGTH_RULES.get(name, {})).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name, df in tables.items()
        ]
    )


def orphan_log_lines(batting: DataFrame, pitching: DataFrame, games: DataFrame) -> DataFrame:
    parts = []
    for name, log in (("batting", batting), ("pitching", pitching)):
        orphans = log.select("game_id", "player_id").join(games.select("game_id"), "game_id", "left_anti")
        parts.append(
            orphans.groupBy("game_id").agg(
                F.count(F.lit(1)).alias("lines"), F.countDistinct("player_id").alias("players")
            ).select(F.lit(name).alias("log"), "game_id", "lines", "players")
        )
    return _union(parts)


def games_missing_boxscore(schedule: DataFrame, box: DataFrame) -> DataFrame:
    s = schedule.groupBy("game_id").agg(F.count(F.lit(1)).alias("s_rows"))
    b = box.groupBy("game_id").agg(F.count(F.lit(1)).alias("b_rows"))
    j = s.join(b, "game_id", "full_outer").where(F.col("s_rows").isNull() | F.col("b_rows").isNull())
    return j.select(
        "game_id",
        F.when(F.col("b_rows").isNull(), "schedule_only").otherwise("boxscore_only").alias("side"),
        F.coalesce("s_rows", "b_rows").alias("listings"),
    )


def _repeat_stats(name: str, df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("keys"),
        F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).alias("repeated_keys"),
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return keys.crossJoin(distinct_rows).select(
        F.lit(name).alias("feed"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.col("keys").cast("bigint"),
        F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
        (F.coalesce("records", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("identical_rows"),
    )


def repeat_fetches(schedule: DataFrame, box: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per feed: rows, keys, keys fetched more than once and exact repeat rows.

    Each feed reduces to one summary row, so the final cross join pairs one
    row with one row.
    """
    return _union(
        [
            _repeat_stats("schedule_feed", schedule, "game_id"),
            _repeat_stats("boxscore_feed", box, "game_id"),
            _repeat_stats("profile_feed", profiles, "player_id"),
        ]
    )


def team_name_changes(schedule: DataFrame, teams: DataFrame) -> DataFrame:
    rows = ingest.team_rows(schedule).where(F.col("team_name").isNotNull() & F.col("team_id").isNotNull())
    names = rows.groupBy("team_id", "team_name").agg(
        F.min("_date").alias("first_seen"), F.max("_date").alias("last_seen")
    )
    stored = teams.select("team_id", F.col("team_name").alias("stored_name"))
    j = names.join(stored, "team_id", "left").withColumn(
        "stored", F.coalesce(F.col("team_name") == F.col("stored_name"), F.lit(False))
    )
    per_team = j.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.max(F.when(F.col("stored_name").isNotNull() & ~F.col("stored"), 1).otherwise(0)).alias("differs"),
    )
    flagged = per_team.where((F.col("n_names") >= 2) | (F.col("differs") == 1)).select("team_id")
    return j.join(flagged, "team_id", "left_semi").select("team_id", "team_name", "first_seen", "last_seen", "stored")


def late_corrections(schedule: DataFrame, games: DataFrame) -> DataFrame:
    acc = ingest.accepted_listings(schedule)
    tup = ["game_date", "home_score", "away_score", "innings"]
    per_game = acc.groupBy("game_id").agg(
        F.countDistinct(F.struct(*tup)).cast("int").alias("versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    latest, _ = ingest.load_games(schedule)
    stored = games.select("game_id", *[F.col(c).alias(f"s_{c}") for c in tup])
    cmp = latest.select("game_id", *tup).join(stored, "game_id", "left")
    differs = F.col("s_game_date").isNotNull() & reduce(
        lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"s_{c}")) for c in tup]
    )
    flags = cmp.select("game_id", differs.alias("stored_differs"))
    return (
        per_game.join(flags, "game_id")
        .where((F.col("versions") > 1) | F.col("stored_differs"))
        .select("game_id", "versions", "first_loaded", "last_loaded", "stored_differs")
    )


def route_rejects(
    schedule: DataFrame,
    box: DataFrame,
    profiles: DataFrame,
    teams: DataFrame,
    venues: DataFrame,
    batting: DataFrame,
    pitching: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Every landed record a load of the whole feeds refuses, one row per entity key."""
    _, game_rej = ingest.load_games(schedule)
    context = ingest.line_context(schedule).checkpoint()
    _, _, team_rej = ingest.upsert_teams(teams, schedule, as_of)
    _, _, venue_rej = ingest.upsert_venues(venues, schedule)
    listed = schedule.select("game_id").distinct()
    box_ids = box.select("game_id").distinct()
    no_listing = box_ids.join(listed, "game_id", "left_anti").select(
        *ingest.reject("boxscore", F.col("game_id"), "no schedule listing")
    )
    no_context = ingest.unmatched_boxscores(box.join(listed, "game_id", "left_semi"), context)
    no_box = listed.join(box_ids, "game_id", "left_anti").select(
        *ingest.reject("schedule", F.col("game_id"), "no box score")
    )
    refusals, line_players = [], []
    for kind, stored in (("batting", batting), ("pitching", pitching)):
        # Each step is materialised once and read for both its outcomes.
        typed = ingest.typed_lines(box, context, kind).checkpoint()
        lines, refused = ingest.split_lines(typed, kind)
        decided = ingest.decide_lines(stored, lines).checkpoint()
        dropped = decided.where(~F.col("_accepted"))
        refusals += [refused, dropped.select(*ingest.reject(kind, ingest.key_text("player_id", "game_id"), F.col("reason")))]
        line_players.append(decided.where("_accepted").select("player_id"))
    _, player_rej = ingest.players_from_profiles(profiles, teams)
    no_profile = ingest.players_without_profile(_union(line_players).distinct(), profiles).select(
        *ingest.reject("player", F.col("player_id"), "no profile")
    )
    everything = _union(
        [game_rej, team_rej, venue_rej, no_listing, no_context, no_box, *refusals, player_rej, no_profile]
    )
    return everything.groupBy("entity", "entity_key").agg(F.min("reason").alias("reason"))


# --- the same reports stated as DuckDB SQL over the stored tables ---

CHECK_UNIQUE_SQL = """
SELECT 'games' AS table_name, coalesce(CAST(game_id AS VARCHAR), 'NULL') AS key_value, count(*) AS occurrences
FROM games GROUP BY game_id HAVING count(*) > 1
UNION ALL SELECT 'teams', coalesce(CAST(team_id AS VARCHAR), 'NULL'), count(*) FROM teams GROUP BY team_id HAVING count(*) > 1
UNION ALL SELECT 'venues', coalesce(CAST(venue_id AS VARCHAR), 'NULL'), count(*) FROM venues GROUP BY venue_id HAVING count(*) > 1
UNION ALL SELECT 'batting_log', coalesce(CAST(player_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(game_id AS VARCHAR), 'NULL'), count(*)
FROM batting_log GROUP BY player_id, game_id HAVING count(*) > 1
UNION ALL SELECT 'pitching_log', coalesce(CAST(player_id AS VARCHAR), 'NULL') || ':' || coalesce(CAST(game_id AS VARCHAR), 'NULL'), count(*)
FROM pitching_log GROUP BY player_id, game_id HAVING count(*) > 1"""


def _required_sql() -> str:
    def k(cols):
        return " || ':' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in cols)

    parts = []
    for table, cols in REQUIRED_RULES.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, {k(KEYS[table])} AS row_key, '{c}' AS column_name, "
                f"'required' AS rule FROM {table} WHERE {c} IS NULL"
            )
        for c, n in LENGTH_RULES.get(table, {}).items():
            parts.append(
                f"SELECT '{table}', {k(KEYS[table])}, '{c}', 'length' FROM {table} WHERE length({c}) > {n}"
            )
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n)"


CHECK_REQUIRED_SQL = _required_sql()

ORPHAN_LOG_LINES_SQL = """
SELECT 'batting' AS log, game_id, count(*) AS lines, count(DISTINCT player_id) AS players
FROM batting_log WHERE game_id NOT IN (SELECT game_id FROM games) GROUP BY game_id
UNION ALL
SELECT 'pitching', game_id, count(*), count(DISTINCT player_id)
FROM pitching_log WHERE game_id NOT IN (SELECT game_id FROM games) GROUP BY game_id"""

GAMES_MISSING_BOXSCORE_SQL = """
SELECT game_id, 'schedule_only' AS side, count(*) AS listings FROM schedule_feed
WHERE game_id NOT IN (SELECT game_id FROM boxscore_feed) GROUP BY game_id
UNION ALL
SELECT game_id, 'boxscore_only', count(*) FROM boxscore_feed
WHERE game_id NOT IN (SELECT game_id FROM schedule_feed) GROUP BY game_id"""

REPEAT_FETCHES_SQL = """
SELECT 'schedule_feed' AS feed, (SELECT count(*) FROM schedule_feed) AS records,
  (SELECT count(DISTINCT game_id) FROM schedule_feed) AS keys,
  (SELECT count(*) FROM (SELECT game_id FROM schedule_feed GROUP BY game_id HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM schedule_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_feed)) AS identical_rows
UNION ALL
SELECT 'boxscore_feed', (SELECT count(*) FROM boxscore_feed), (SELECT count(DISTINCT game_id) FROM boxscore_feed),
  (SELECT count(*) FROM (SELECT game_id FROM boxscore_feed GROUP BY game_id HAVING count(*) >= 2)),
  (SELECT count(*) FROM boxscore_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM boxscore_feed))
UNION ALL
SELECT 'profile_feed', (SELECT count(*) FROM profile_feed), (SELECT count(DISTINCT player_id) FROM profile_feed),
  (SELECT count(*) FROM (SELECT player_id FROM profile_feed GROUP BY player_id HAVING count(*) >= 2)),
  (SELECT count(*) FROM profile_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profile_feed))"""

TEAM_NAME_CHANGES_SQL = """
WITH r AS (
  SELECT home_id AS team_id, home_name AS team_name, game_date FROM schedule_feed
  UNION ALL SELECT away_id, away_name, game_date FROM schedule_feed
),
n AS (
  SELECT team_id, team_name,
    min(CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(game_date AS DATE) END) AS first_seen,
    max(CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(game_date AS DATE) END) AS last_seen
  FROM r WHERE team_name IS NOT NULL AND team_id IS NOT NULL GROUP BY team_id, team_name
),
j AS (
  SELECT n.*, t.team_name AS stored_name, coalesce(n.team_name = t.team_name, false) AS stored
  FROM n LEFT JOIN teams t ON n.team_id = t.team_id
),
flag AS (
  SELECT team_id FROM j GROUP BY team_id
  HAVING count(*) >= 2 OR max(CASE WHEN stored_name IS NOT NULL AND NOT stored THEN 1 ELSE 0 END) = 1
)
SELECT team_id, team_name, first_seen, last_seen, stored FROM j WHERE team_id IN (SELECT team_id FROM flag)"""


def _late_sql() -> str:
    from dugout.plans.ingest_sql import TYPED_LISTINGS_CTE

    return f"""WITH {TYPED_LISTINGS_CTE},
per_game AS (
  SELECT game_id, CAST(count(DISTINCT (game_date, home_score, away_score, innings)) AS INTEGER) AS versions,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM accepted GROUP BY game_id
),
cmp AS (
  SELECT l.game_id, g.game_id IS NOT NULL AND (
    l.game_date IS DISTINCT FROM g.game_date OR l.home_score IS DISTINCT FROM g.home_score
    OR l.away_score IS DISTINCT FROM g.away_score OR l.innings IS DISTINCT FROM g.innings) AS stored_differs
  FROM loaded_games l LEFT JOIN games g ON l.game_id = g.game_id
)
SELECT p.game_id, p.versions, p.first_loaded, p.last_loaded, c.stored_differs
FROM per_game p JOIN cmp c ON p.game_id = c.game_id
WHERE p.versions > 1 OR c.stored_differs"""


LATE_CORRECTIONS_SQL = _late_sql()
