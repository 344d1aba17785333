"""Schemas of the landed feeds and the warehouse tables, with their rules.

Warehouse tables keep the column order of their definitions. `KEYS` holds the
primary or unique key of each table, `REQUIRED` the NOT NULL columns and
`MAX_LENGTH` the character limits of bounded text columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    """Build a StructType from 'name type, name type' text (flat types only)."""
    types = {
        "bigint": LongType(),
        "int": IntegerType(),
        "string": StringType(),
        "double": DoubleType(),
        "date": DateType(),
        "timestamp": TimestampType(),
        "boolean": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


SCHEDULE_FEED = _struct(
    "game_id bigint, game_date string, game_type string, status string, home_id bigint, "
    "away_id bigint, home_name string, away_name string, home_score string, away_score string, "
    "current_inning string, venue_id bigint, venue_name string, loaded_at timestamp"
)

BATTER_LINE = _struct(
    "personId bigint, name string, position string, battingOrder string, ab string, r string, "
    "h string, doubles string, triples string, hr string, rbi string, sb string, bb string, "
    "k string, lob string, avg string, obp string, slg string, ops string"
)

PITCHER_LINE = _struct(
    "personId bigint, name string, ip string, h string, r string, er string, bb string, "
    "k string, hr string, era string, p string, s string"
)

BOXSCORE_FEED = StructType(
    [
        StructField("game_id", LongType(), True),
        StructField("loaded_at", TimestampType(), True),
        StructField("home_batters", ArrayType(BATTER_LINE), True),
        StructField("away_batters", ArrayType(BATTER_LINE), True),
        StructField("home_pitchers", ArrayType(PITCHER_LINE), True),
        StructField("away_pitchers", ArrayType(PITCHER_LINE), True),
    ]
)

PROFILE_FEED = _struct(
    "player_id bigint, loaded_at timestamp, active boolean, first_name string, "
    "last_name string, current_team string, position string, bat_side string, pitch_hand string"
)

FEEDS = {
    "schedule_feed": SCHEDULE_FEED,
    "boxscore_feed": BOXSCORE_FEED,
    "profile_feed": PROFILE_FEED,
}

GAMES = _struct(
    "game_id bigint, home_team_id bigint, away_team_id bigint, home_score int, away_score int, "
    "game_type_id int, game_date date, innings int, venue_id bigint"
)
GAME_TYPES = _struct("game_type_id int, game_type string")
TEAMS = _struct("team_id bigint, team_name string, modified date")
VENUES = _struct("venue_id bigint, venue_name string")
PLAYERS = _struct(
    "player_id bigint, player_name string, player_name_first string, player_name_last string, "
    "current_team_id bigint, position string, bat_hand string, throw_hand string, is_active int"
)
BATTING_LOG = _struct(
    "player_id bigint, game_date date, game_id bigint, team_id bigint, opposing_team_id bigint, "
    "is_home int, position string, batting_order int, ab int, runs int, hits int, doubles int, "
    "triples int, hr int, rbi int, sb int, bb int, k int, lob int, avg double, obp double, "
    "slg double, ops double"
)
PITCHING_LOG = _struct(
    "player_id bigint, game_date date, game_id bigint, team_id bigint, opposing_team_id bigint, "
    "is_home int, ip double, hits int, runs int, earned_runs int, bb int, k int, hr int, "
    "era double, pitches int, strikes int"
)
BATTING_FACT = _struct(
    "player_id bigint, season int, game_date date, games_played int, ab int, runs int, hits int, "
    "doubles int, triples int, hr int, rbi int, sb int, bb int, k int, avg double, obp double, "
    "slg double, ops double"
)
PITCHING_FACT = _struct(
    "player_id bigint, season int, game_date date, games_played int, ip double, hits int, "
    "runs int, earned_runs int, bb int, k int, hr int, pitches int, strikes int, era double, "
    "whip double, bb_percent double, k_percent double"
)
REJECTS = _struct("run_date date, entity string, entity_key string, reason string")

TABLES = {
    "games": GAMES,
    "game_types": GAME_TYPES,
    "teams": TEAMS,
    "venues": VENUES,
    "players": PLAYERS,
    "batting_log": BATTING_LOG,
    "pitching_log": PITCHING_LOG,
    "batting_to_date": BATTING_FACT,
    "pitching_to_date": PITCHING_FACT,
}

# Tables stored in one folder per season (the calendar year of game_date).
SEASON_PARTITIONED = ("batting_log", "pitching_log", "batting_to_date", "pitching_to_date")

KEYS = {
    "games": ["game_id"],
    "game_types": ["game_type_id"],
    "teams": ["team_id"],
    "venues": ["venue_id"],
    "players": ["player_id"],
    "batting_log": ["player_id", "game_id"],
    "pitching_log": ["player_id", "game_id"],
    "batting_to_date": ["player_id", "game_date"],
    "pitching_to_date": ["player_id", "game_date"],
}

_LOG_REQUIRED = ["player_id", "game_date", "game_id", "team_id", "opposing_team_id", "is_home"]
REQUIRED = {
    "games": [f.name for f in GAMES.fields],
    "game_types": ["game_type_id", "game_type"],
    "teams": ["team_id", "team_name"],
    "venues": ["venue_id"],
    "players": ["player_id", "player_name", "player_name_first", "player_name_last"],
    "batting_log": _LOG_REQUIRED,
    "pitching_log": _LOG_REQUIRED,
}

MAX_LENGTH = {
    "game_types": {"game_type": 100},
    "teams": {"team_name": 50},
    "venues": {"venue_name": 100},
    "players": {
        "player_name": 100,
        "player_name_first": 50,
        "player_name_last": 50,
        "position": 5,
        "bat_hand": 1,
        "throw_hand": 1,
    },
    "batting_log": {"position": 5},
}
