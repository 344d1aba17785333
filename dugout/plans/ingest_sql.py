"""The ingest results stated as DuckDB SQL over the stored tables and feeds.

Each constant computes the same rows as the matching job in `dugout.jobs`,
written independently of the DataFrame code, so tests can compare the two.
"""

from __future__ import annotations


def _int(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') "
        f"THEN TRY_CAST(regexp_extract({x}, '[+-]?[0-9]+') AS INTEGER) END)"
    )


def _count(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '\\s*') THEN 0 ELSE {_int(x)} END)"


def _dec(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*') "
        f"THEN TRY_CAST(trim({x}) AS DOUBLE) END)"
    )


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


_GAME_TYPE = (
    "(CASE game_type WHEN 'R' THEN 1 WHEN 'F' THEN 2 WHEN 'D' THEN 2 WHEN 'L' THEN 2 "
    "WHEN 'W' THEN 2 WHEN 'P' THEN 2 WHEN 'S' THEN 4 END)"
)

TYPED_LISTINGS_CTE = f"""
typed AS (
  SELECT *, {_date('game_date')} AS d, {_GAME_TYPE} AS t,
    {_int('home_score')} AS hs, {_int('away_score')} AS aws, {_int('current_inning')} AS inn
  FROM schedule_feed
),
accepted AS (
  SELECT game_id, home_id AS home_team_id, away_id AS away_team_id, hs AS home_score,
    aws AS away_score, t AS game_type_id, d AS game_date, inn AS innings, venue_id, loaded_at
  FROM typed
  WHERE game_id IS NOT NULL AND d IS NOT NULL AND t IS NOT NULL AND home_id IS NOT NULL
    AND away_id IS NOT NULL AND hs IS NOT NULL AND aws IS NOT NULL AND inn IS NOT NULL
    AND venue_id IS NOT NULL
),
loaded_games AS (
  SELECT game_id, home_team_id, away_team_id, home_score, away_score, game_type_id, game_date, innings, venue_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY game_date DESC NULLS LAST,
      loaded_at DESC NULLS LAST, home_score DESC, away_score DESC, innings DESC, game_type_id DESC,
      home_team_id DESC, away_team_id DESC, venue_id DESC) AS rn
    FROM accepted
  ) WHERE rn = 1
)"""

LOAD_GAMES_SQL = f"WITH {TYPED_LISTINGS_CTE}\nSELECT * FROM loaded_games"

UPSERT_GAMES_SQL = f"""WITH {TYPED_LISTINGS_CTE}
SELECT * FROM games WHERE game_id NOT IN (SELECT game_id FROM loaded_games)
UNION ALL SELECT * FROM loaded_games"""

_BUSIEST = """busiest AS (
  SELECT game_date AS day FROM schedule_feed WHERE game_date IS NOT NULL
  GROUP BY game_date ORDER BY count(*) DESC, game_date LIMIT 1
)"""

SCAN_SCHEDULE_SQL = f"""WITH {_BUSIEST}
SELECT s.* FROM schedule_feed s WHERE s.game_date = (SELECT day FROM busiest)"""

SCAN_SCHEDULE_RANGE_SQL = f"""WITH {_BUSIEST}
SELECT s.* FROM schedule_feed s
WHERE {_date('s.game_date')} BETWEEN (SELECT CAST(day AS DATE) - 3 FROM busiest)
                                 AND (SELECT CAST(day AS DATE) + 3 FROM busiest)"""

SCAN_BOXSCORES_SQL = """
SELECT game_id, loaded_at,
  CAST(greatest(coalesce(len(home_batters), 0) - 1, 0) AS INTEGER) AS home_batters,
  CAST(greatest(coalesce(len(away_batters), 0) - 1, 0) AS INTEGER) AS away_batters,
  CAST(greatest(coalesce(len(home_pitchers), 0) - 1, 0) AS INTEGER) AS home_pitchers,
  CAST(greatest(coalesce(len(away_pitchers), 0) - 1, 0) AS INTEGER) AS away_pitchers
FROM boxscore_feed"""

LATEST_PROFILES_SQL = """
SELECT player_id, loaded_at, active, first_name, last_name, current_team, position, bat_side, pitch_hand
FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY loaded_at DESC NULLS LAST,
    active DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
    current_team DESC NULLS LAST, position DESC NULLS LAST, bat_side DESC NULLS LAST,
    pitch_hand DESC NULLS LAST) AS rn
  FROM profile_feed
) WHERE rn = 1"""

PARTICIPANTS_SQL = """
WITH ids AS (
  SELECT game_id, unnest(home_batters[2:]).personId AS player_id FROM boxscore_feed
  UNION ALL SELECT game_id, unnest(away_batters[2:]).personId FROM boxscore_feed
  UNION ALL SELECT game_id, unnest(home_pitchers[2:]).personId FROM boxscore_feed
  UNION ALL SELECT game_id, unnest(away_pitchers[2:]).personId FROM boxscore_feed
)
SELECT player_id, count(*) AS lines, count(DISTINCT game_id) AS games
FROM ids WHERE player_id IS NOT NULL GROUP BY player_id"""

LOOKUP_TEAM_ID_SQL = """
WITH names AS (SELECT DISTINCT current_team FROM profile_feed),
by_name AS (SELECT team_name, min(team_id) AS team_id, count(*) AS matches FROM teams GROUP BY team_name)
SELECT n.current_team, coalesce(b.team_id, 0) AS team_id, coalesce(b.matches, 0) AS matches
FROM names n LEFT JOIN by_name b ON n.current_team = b.team_name"""

_TEAM_ROWS = f"""team_rows AS (
  SELECT home_id AS team_id, home_name AS team_name, {_date('game_date')} AS d, game_id, loaded_at, 0 AS side FROM schedule_feed
  UNION ALL
  SELECT away_id, away_name, {_date('game_date')}, game_id, loaded_at, 1 FROM schedule_feed
),
winners AS (
  SELECT team_id, team_name FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY d DESC NULLS LAST, game_id DESC NULLS LAST,
      loaded_at DESC NULLS LAST, side DESC) AS rn
    FROM team_rows WHERE team_id IS NOT NULL AND team_name IS NOT NULL AND length(team_name) <= 50
  ) WHERE rn = 1
)"""

UPSERT_TEAMS_SQL = f"""WITH {_TEAM_ROWS}
SELECT * FROM teams WHERE team_id NOT IN (SELECT team_id FROM winners)
UNION ALL
SELECT team_id, team_name, (SELECT CAST(max(loaded_at) AS DATE) FROM schedule_feed) AS modified FROM winners"""

UPSERT_VENUES_SQL = f"""WITH winners AS (
  SELECT venue_id, venue_name FROM (
    SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY {_date('game_date')} DESC NULLS LAST,
      game_id DESC NULLS LAST, loaded_at DESC NULLS LAST, venue_name DESC NULLS LAST) AS rn
    FROM schedule_feed WHERE venue_id IS NOT NULL AND (venue_name IS NULL OR length(venue_name) <= 100)
  ) WHERE rn = 1
)
SELECT * FROM venues WHERE venue_id NOT IN (SELECT venue_id FROM winners)
UNION ALL SELECT * FROM winners"""

_BATTER_COUNTS = [
    ("batting_order", "battingOrder"), ("ab", "ab"), ("runs", "r"), ("hits", "h"), ("doubles", "doubles"),
    ("triples", "triples"), ("hr", "hr"), ("rbi", "rbi"), ("sb", "sb"), ("bb", "bb"), ("k", "k"), ("lob", "lob"),
]
_PITCHER_COUNTS = [
    ("hits", "h"), ("runs", "r"), ("earned_runs", "er"), ("bb", "bb"), ("k", "k"), ("hr", "hr"),
    ("pitches", "p"), ("strikes", "s"),
]


def _lines_sql(kind: str) -> str:
    home, away = ("home_batters", "away_batters") if kind == "batting" else ("home_pitchers", "away_pitchers")
    counts = _BATTER_COUNTS if kind == "batting" else _PITCHER_COUNTS
    ok = " AND ".join(f"(line.{f} IS NULL OR {_count('line.' + f)} IS NOT NULL)" for _, f in counts)
    if kind == "batting":
        cols = (
            "line.position AS position, "
            + ", ".join(
                f"{_count('line.' + f)} AS {n}" if n != "lob" else f"{_count('line.lob')} AS lob" for n, f in counts
            )
            + ", "
            + ", ".join(f"{_dec('line.' + r)} AS {r}" for r in ("avg", "obp", "slg", "ops"))
        )
    else:
        ip = f"(CASE WHEN regexp_full_match(line.ip, '\\s*') THEN 0.0 ELSE {_dec('line.ip')} END)"
        ok += f" AND (line.ip IS NULL OR {ip} IS NOT NULL)"
        cnt = {n: f"{_count('line.' + f)} AS {n}" for n, f in counts}
        cols = (
            f"{ip} AS ip, {cnt['hits']}, {cnt['runs']}, {cnt['earned_runs']}, {cnt['bb']}, {cnt['k']}, "
            f"{cnt['hr']}, {_dec('line.era')} AS era, {cnt['pitches']}, {cnt['strikes']}"
        )
    # Batting lines of a game whose listings are all refused take the latest one with a date and both teams.
    games = "loaded_games" if kind == "pitching" else """(
  SELECT game_id, game_date, home_team_id, away_team_id FROM loaded_games
  UNION ALL
  SELECT game_id, d, home_id, away_id FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY d DESC, loaded_at DESC NULLS LAST, hs DESC NULLS LAST,
      aws DESC NULLS LAST, inn DESC NULLS LAST, t DESC NULLS LAST, home_id DESC, away_id DESC, venue_id DESC NULLS LAST) AS rn
    FROM typed
    WHERE d IS NOT NULL AND home_id IS NOT NULL AND away_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM loaded_games)
  ) WHERE rn = 1)"""
    return f"""WITH {TYPED_LISTINGS_CTE},
box AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) AS rn FROM boxscore_feed)
  WHERE rn = 1
),
raw AS (
  SELECT game_id, 1 AS is_home, unnest({home}[2:]) AS line FROM box
  UNION ALL SELECT game_id, 0 AS is_home, unnest({away}[2:]) AS line FROM box
)
SELECT line.personId AS player_id, g.game_date, r.game_id,
  CASE WHEN r.is_home = 1 THEN g.home_team_id ELSE g.away_team_id END AS team_id,
  CASE WHEN r.is_home = 1 THEN g.away_team_id ELSE g.home_team_id END AS opposing_team_id,
  r.is_home, {cols}
FROM raw r JOIN {games} g ON r.game_id = g.game_id
WHERE line.personId IS NOT NULL AND {ok}"""


LOAD_BATTING_LINES_SQL = _lines_sql("batting")
LOAD_PITCHING_LINES_SQL = _lines_sql("pitching")


def _append_sql(kind: str) -> str:
    log = f"{kind}_log"
    lines = _lines_sql(kind)
    # Sides are (game_id, is_home). Within one game only the home and away
    # side of the latest box score compete, home first.
    return f"""WITH src AS ({lines}),
side AS (
  SELECT game_id, is_home,
    bool_or(EXISTS (SELECT 1 FROM {log} s WHERE s.player_id = src.player_id AND s.game_id = src.game_id)) AS stored,
    count(*) <> count(DISTINCT player_id) AS repeats
  FROM src GROUP BY game_id, is_home
),
home_ok AS (SELECT game_id FROM side WHERE is_home = 1 AND NOT stored AND NOT repeats),
away_ok AS (
  SELECT a.game_id FROM side a
  WHERE a.is_home = 0 AND NOT a.stored AND NOT a.repeats
    AND NOT EXISTS (
      SELECT 1 FROM src x JOIN src y ON x.player_id = y.player_id AND x.game_id = y.game_id
      WHERE x.game_id = a.game_id AND x.is_home = 0 AND y.is_home = 1
        AND a.game_id IN (SELECT game_id FROM home_ok))
)
SELECT * FROM src
WHERE (is_home = 1 AND game_id IN (SELECT game_id FROM home_ok))
   OR (is_home = 0 AND game_id IN (SELECT game_id FROM away_ok))"""


APPEND_NEW_BATTING_SQL = _append_sql("batting")
APPEND_NEW_PITCHING_SQL = _append_sql("pitching")

UPSERT_PLAYERS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY loaded_at DESC NULLS LAST,
      active DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
      current_team DESC NULLS LAST, position DESC NULLS LAST, bat_side DESC NULLS LAST,
      pitch_hand DESC NULLS LAST) AS rn
    FROM profile_feed
  ) WHERE rn = 1
),
by_name AS (SELECT team_name, min(team_id) AS team_id FROM teams GROUP BY team_name),
mapped AS (
  SELECT l.player_id,
    replace(first_name, chr(39), '') || ' ' || replace(last_name, chr(39), '') AS player_name,
    replace(first_name, chr(39), '') AS player_name_first,
    replace(last_name, chr(39), '') AS player_name_last,
    coalesce(b.team_id, 0) AS current_team_id,
    position,
    CASE bat_side WHEN 'Right' THEN 'R' WHEN 'Left' THEN 'L' WHEN 'Switch' THEN 'S' END AS bat_hand,
    CASE pitch_hand WHEN 'Right' THEN 'R' WHEN 'Left' THEN 'L' WHEN 'Switch' THEN 'S' END AS throw_hand,
    CAST(active AS INTEGER) AS is_active
  FROM latest l LEFT JOIN by_name b ON l.current_team = b.team_name
)
SELECT * FROM mapped
WHERE player_name_first IS NOT NULL AND player_name_last IS NOT NULL
  AND length(player_name_first) <= 50 AND length(player_name_last) <= 50 AND length(player_name) <= 100
  AND (position IS NULL OR length(position) <= 5)
  AND bat_hand IS NOT NULL AND throw_hand IS NOT NULL AND is_active IS NOT NULL"""

# Players kept current from a stream of profiles: the latest accepted profile
# of each player (a later refused profile leaves the earlier row in place).
STREAM_PROFILES_TO_PLAYERS_SQL = """
WITH by_name AS (SELECT team_name, min(team_id) AS team_id FROM teams GROUP BY team_name),
mapped AS (
  SELECT p.player_id, p.loaded_at,
    replace(first_name, chr(39), '') || ' ' || replace(last_name, chr(39), '') AS player_name,
    replace(first_name, chr(39), '') AS player_name_first,
    replace(last_name, chr(39), '') AS player_name_last,
    coalesce(b.team_id, 0) AS current_team_id,
    position,
    CASE bat_side WHEN 'Right' THEN 'R' WHEN 'Left' THEN 'L' WHEN 'Switch' THEN 'S' END AS bat_hand,
    CASE pitch_hand WHEN 'Right' THEN 'R' WHEN 'Left' THEN 'L' WHEN 'Switch' THEN 'S' END AS throw_hand,
    CAST(active AS INTEGER) AS is_active
  FROM profile_feed p LEFT JOIN by_name b ON p.current_team = b.team_name
),
ok AS (
  SELECT * FROM mapped
  WHERE player_id IS NOT NULL AND player_name_first IS NOT NULL AND player_name_last IS NOT NULL
    AND length(player_name_first) <= 50 AND length(player_name_last) <= 50 AND length(player_name) <= 100
    AND (position IS NULL OR length(position) <= 5)
    AND bat_hand IS NOT NULL AND throw_hand IS NOT NULL AND is_active IS NOT NULL
)
SELECT player_id, player_name, player_name_first, player_name_last, current_team_id, position,
  bat_hand, throw_hand, is_active
FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY loaded_at DESC NULLS LAST,
    player_name DESC NULLS LAST, player_name_first DESC NULLS LAST, player_name_last DESC NULLS LAST,
    current_team_id DESC NULLS LAST, position DESC NULLS LAST, bat_hand DESC NULLS LAST,
    throw_hand DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
  FROM ok
) WHERE rn = 1"""
