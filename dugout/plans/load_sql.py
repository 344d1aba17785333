"""The daily load of the busiest listing date stated as DuckDB SQL.

It computes the load's action rows (entity, entity_key, action, reason) from
the stored tables and feeds, independently of the DataFrame plan, for tests.
A fresh warehouse holds no players, so accepted players are inserts.
"""

from __future__ import annotations

from dugout.plans.ingest_sql import _BATTER_COUNTS, _PITCHER_COUNTS, _count, _date, _dec, _GAME_TYPE, _int


def _line_ctes(kind: str) -> str:
    home, away = ("home_batters", "away_batters") if kind == "batting" else ("home_pitchers", "away_pitchers")
    counts = _BATTER_COUNTS if kind == "batting" else _PITCHER_COUNTS
    p = kind[:3]
    checks = [(f, f"(line.{f} IS NOT NULL AND {_count('line.' + f)} IS NULL)") for _, f in counts]
    if kind == "pitching":
        ip = f"(CASE WHEN regexp_full_match(line.ip, '\\s*') THEN 0.0 ELSE {_dec('line.ip')} END)"
        checks.append(("ip", f"(line.ip IS NOT NULL AND {ip} IS NULL)"))
    reason = "CASE WHEN line.personId IS NULL THEN 'missing personId' " + " ".join(
        f"WHEN {cond} THEN '{label} is unreadable'" for label, cond in checks
    ) + " END"
    return f"""{p}_raw AS (
  SELECT game_id, 1 AS is_home, unnest({home}[2:]) AS line FROM box
  UNION ALL SELECT game_id, 0 AS is_home, unnest({away}[2:]) AS line FROM box
),
{p}_typed AS (
  SELECT r.game_id, r.is_home, line.personId AS player_id, {reason} AS reason,
    coalesce(CAST(line.personId AS VARCHAR), 'NULL') || ':' || CAST(r.game_id AS VARCHAR) AS k
  FROM {p}_raw r JOIN ctx c ON r.game_id = c.game_id
),
{p}_ok AS (SELECT * FROM {p}_typed WHERE reason IS NULL),
{p}_side AS (
  SELECT game_id, is_home,
    bool_or(EXISTS (SELECT 1 FROM {kind}_log s WHERE s.player_id = o.player_id AND s.game_id = o.game_id)) AS stored,
    count(*) <> count(DISTINCT player_id) AS repeats
  FROM {p}_ok o GROUP BY game_id, is_home
),
{p}_home_ok AS (SELECT game_id FROM {p}_side WHERE is_home = 1 AND NOT stored AND NOT repeats),
{p}_away_ok AS (
  SELECT a.game_id FROM {p}_side a
  WHERE a.is_home = 0 AND NOT a.stored AND NOT a.repeats
    AND NOT (a.game_id IN (SELECT game_id FROM {p}_home_ok) AND EXISTS (
      SELECT 1 FROM {p}_ok x JOIN {p}_ok y ON x.player_id = y.player_id AND x.game_id = y.game_id
      WHERE x.game_id = a.game_id AND x.is_home = 0 AND y.is_home = 1))
),
{p}_acc AS (
  SELECT o.* FROM {p}_ok o
  WHERE (o.is_home = 1 AND o.game_id IN (SELECT game_id FROM {p}_home_ok))
     OR (o.is_home = 0 AND o.game_id IN (SELECT game_id FROM {p}_away_ok))
),
{p}_out AS (
  SELECT '{kind}' AS entity, k AS entity_key, 'append' AS action, NULL AS reason, 0 AS r FROM {p}_acc
  UNION ALL SELECT '{kind}', k, 'reject', reason, 1 FROM {p}_typed WHERE reason IS NOT NULL
  UNION ALL
  SELECT '{kind}', o.k, 'reject',
    CASE WHEN s.repeats AND NOT s.stored THEN 'side repeats a key' ELSE 'side has a key already stored' END, 1
  FROM {p}_ok o JOIN {p}_side s ON o.game_id = s.game_id AND o.is_home = s.is_home
  WHERE NOT ((o.is_home = 1 AND o.game_id IN (SELECT game_id FROM {p}_home_ok))
          OR (o.is_home = 0 AND o.game_id IN (SELECT game_id FROM {p}_away_ok)))
)"""


DAILY_LOAD_SQL = f"""
WITH busiest AS (
  SELECT game_date AS day FROM schedule_feed WHERE game_date IS NOT NULL
  GROUP BY game_date ORDER BY count(*) DESC, game_date LIMIT 1
),
batch AS (SELECT * FROM schedule_feed WHERE game_date = (SELECT day FROM busiest)),
boxed AS (SELECT DISTINCT game_id FROM boxscore_feed),
live AS (SELECT * FROM batch WHERE game_id IN (SELECT game_id FROM boxed)),
parsed AS (
  SELECT *, {_date('game_date')} AS d, {_GAME_TYPE} AS t,
    {_int('home_score')} AS hs, {_int('away_score')} AS aws, {_int('current_inning')} AS inn
  FROM live
),
typed AS (
  SELECT *, CASE WHEN game_id IS NULL THEN 'missing game_id'
    WHEN d IS NULL THEN 'game_date is not a yyyy-MM-dd date'
    WHEN t IS NULL THEN 'unknown game type'
    WHEN home_id IS NULL OR away_id IS NULL THEN 'missing team id'
    WHEN hs IS NULL OR aws IS NULL THEN 'score is not an integer'
    WHEN inn IS NULL THEN 'inning is not an integer'
    WHEN venue_id IS NULL THEN 'missing venue id' END AS reason
  FROM parsed
),
game_out AS (
  SELECT 'game' AS entity, CAST(game_id AS VARCHAR) AS entity_key,
    CASE WHEN game_id IN (SELECT game_id FROM games) THEN 'update' ELSE 'insert' END AS action,
    NULL AS reason, 0 AS r
  FROM (SELECT DISTINCT game_id FROM typed WHERE reason IS NULL)
  UNION ALL SELECT 'game', CAST(game_id AS VARCHAR), 'reject', reason, 1 FROM typed WHERE reason IS NOT NULL
  UNION ALL SELECT 'schedule', CAST(game_id AS VARCHAR), 'reject', 'no box score', 1
  FROM batch WHERE game_id NOT IN (SELECT game_id FROM boxed)
),
team_rows AS (
  SELECT home_id AS team_id, home_name AS team_name, {_date('game_date')} AS d, game_id, loaded_at, 0 AS side FROM live
  UNION ALL SELECT away_id, away_name, {_date('game_date')}, game_id, loaded_at, 1 FROM live
),
team_checked AS (
  SELECT *, CASE WHEN team_id IS NULL THEN 'missing team id' WHEN team_name IS NULL THEN 'team name is NULL'
    WHEN length(team_name) > 50 THEN 'team name over 50 characters' END AS reason
  FROM team_rows
),
team_win AS (
  SELECT team_id, team_name FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY d DESC NULLS LAST, game_id DESC NULLS LAST,
      loaded_at DESC NULLS LAST, side DESC) AS rn
    FROM team_checked WHERE reason IS NULL
  ) WHERE rn = 1
),
team_out AS (
  SELECT 'team' AS entity, CAST(team_id AS VARCHAR) AS entity_key,
    CASE WHEN team_id IN (SELECT team_id FROM teams) THEN 'update' ELSE 'insert' END AS action, NULL AS reason, 0 AS r
  FROM team_win
  UNION ALL SELECT 'team', CAST(team_id AS VARCHAR), 'reject', reason, 1 FROM team_checked WHERE reason IS NOT NULL
),
venue_checked AS (
  SELECT venue_id, venue_name, CASE WHEN venue_id IS NULL THEN 'missing venue id'
    WHEN length(venue_name) > 100 THEN 'venue name over 100 characters' END AS reason
  FROM live
),
venue_out AS (
  SELECT 'venue' AS entity, CAST(venue_id AS VARCHAR) AS entity_key,
    CASE WHEN venue_id IN (SELECT venue_id FROM venues) THEN 'update' ELSE 'insert' END AS action, NULL AS reason, 0 AS r
  FROM (SELECT DISTINCT venue_id FROM venue_checked WHERE reason IS NULL)
  UNION ALL SELECT 'venue', CAST(venue_id AS VARCHAR), 'reject', reason, 1 FROM venue_checked WHERE reason IS NOT NULL
),
new_teams AS (
  SELECT team_id, team_name FROM teams WHERE team_id NOT IN (SELECT team_id FROM team_win)
  UNION ALL SELECT team_id, team_name FROM team_win
),
ctx AS (
  SELECT DISTINCT game_id FROM live WHERE home_id IS NOT NULL AND away_id IS NOT NULL
),
box AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) AS rn
    FROM boxscore_feed WHERE game_id IN (SELECT game_id FROM live)
  ) WHERE rn = 1
),
{_line_ctes("batting")},
{_line_ctes("pitching")},
line_players AS (SELECT player_id FROM bat_acc UNION SELECT player_id FROM pit_acc),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY loaded_at DESC NULLS LAST,
      active DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
      current_team DESC NULLS LAST, position DESC NULLS LAST, bat_side DESC NULLS LAST,
      pitch_hand DESC NULLS LAST) AS rn
    FROM profile_feed WHERE player_id IN (SELECT player_id FROM line_players)
  ) WHERE rn = 1
),
mapped AS (
  SELECT player_id,
    CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'name part is NULL'
      WHEN length(replace(first_name, chr(39), '')) > 50 THEN 'first name over 50 characters'
      WHEN length(replace(last_name, chr(39), '')) > 50 THEN 'last name over 50 characters'
      WHEN length(replace(first_name, chr(39), '') || ' ' || replace(last_name, chr(39), '')) > 100 THEN 'full name over 100 characters'
      WHEN length(position) > 5 THEN 'position over 5 characters'
      WHEN bat_side IS NULL OR bat_side NOT IN ('Right', 'Left', 'Switch') THEN 'unknown bat side'
      WHEN pitch_hand IS NULL OR pitch_hand NOT IN ('Right', 'Left', 'Switch') THEN 'unknown pitch hand'
      WHEN active IS NULL THEN 'active flag is NULL' END AS reason
  FROM latest
),
player_out AS (
  SELECT 'player' AS entity, CAST(player_id AS VARCHAR) AS entity_key,
    CASE WHEN reason IS NULL THEN 'insert' ELSE 'reject' END AS action, reason,
    CASE WHEN reason IS NULL THEN 0 ELSE 1 END AS r
  FROM mapped
  UNION ALL SELECT 'player', CAST(player_id AS VARCHAR), 'reject', 'no profile', 1
  FROM line_players l WHERE NOT EXISTS (SELECT 1 FROM profile_feed p WHERE p.player_id = l.player_id)
),
box_out AS (
  SELECT DISTINCT 'boxscore' AS entity, CAST(game_id AS VARCHAR) AS entity_key, 'reject' AS action,
    'no listing with a date and both teams' AS reason, 1 AS r
  FROM live WHERE game_id NOT IN (SELECT game_id FROM ctx)
),
everything AS (
  SELECT * FROM game_out UNION ALL SELECT * FROM team_out UNION ALL SELECT * FROM venue_out
  UNION ALL SELECT * FROM bat_out UNION ALL SELECT * FROM pit_out UNION ALL SELECT * FROM player_out
  UNION ALL SELECT * FROM box_out
)
SELECT entity, entity_key, action, reason FROM (
  SELECT *, row_number() OVER (PARTITION BY entity, entity_key ORDER BY r, reason NULLS FIRST) AS rn FROM everything
) WHERE rn = 1
"""
