"""From landed feeds to typed warehouse rows: games, teams, venues, lines, players.

Every step returns accepted rows and refused rows; a refused row carries an
entity, a key and a reason, so nothing is dropped silently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.parse import (
    count_text,
    date_text,
    decimal_text,
    decode_game_type,
    decode_hand,
    integer_text,
    rate_text,
)
from dugout.operators.append import decide_batches, split_decided
from dugout.operators.upsert import latest_per_key, merge_actions, upsert
from dugout.schemas import BATTING_LOG, GAMES, PITCHING_LOG, PLAYERS

TEAM_NAME_MAX = 50
VENUE_NAME_MAX = 100
PLAYER_NAME_PART_MAX = 50
PLAYER_NAME_MAX = 100
POSITION_MAX = 5


def reject(entity: str, key: Column, reason: Column | str) -> list[Column]:
    reason = F.lit(reason) if isinstance(reason, str) else reason
    return [F.lit(entity).alias("entity"), key.cast("string").alias("entity_key"), reason.alias("reason")]


def key_text(*cols: str) -> Column:
    return F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


# ---------------------------------------------------------------- games

def typed_listings(schedule: DataFrame) -> DataFrame:
    """Schedule rows with typed game columns and the reason a row cannot load."""
    typed = schedule.select(
        "*",
        date_text("game_date").alias("_date"),
        decode_game_type("game_type").alias("_type"),
        integer_text("home_score").alias("_home_score"),
        integer_text("away_score").alias("_away_score"),
        integer_text("current_inning").alias("_innings"),
    )
    reason = (
        F.when(F.col("game_id").isNull(), "missing game_id")
        .when(F.col("_date").isNull(), "game_date is not a yyyy-MM-dd date")
        .when(F.col("_type").isNull(), "unknown game type")
        .when(F.col("home_id").isNull() | F.col("away_id").isNull(), "missing team id")
        .when(F.col("_home_score").isNull() | F.col("_away_score").isNull(), "score is not an integer")
        .when(F.col("_innings").isNull(), "inning is not an integer")
        .when(F.col("venue_id").isNull(), "missing venue id")
    )
    return typed.withColumn("_reason", reason)


def _game_columns() -> list[Column]:
    return [
        F.col("game_id"),
        F.col("home_id").alias("home_team_id"),
        F.col("away_id").alias("away_team_id"),
        F.col("_home_score").alias("home_score"),
        F.col("_away_score").alias("away_score"),
        F.col("_type").alias("game_type_id"),
        F.col("_date").alias("game_date"),
        F.col("_innings").alias("innings"),
        F.col("venue_id"),
    ]


def accepted_listings(schedule: DataFrame) -> DataFrame:
    """Every accepted listing as a typed game row, with its loaded_at (no dedup)."""
    t = typed_listings(schedule).where(F.col("_reason").isNull())
    return t.select(*_game_columns(), "loaded_at")


LISTING_ORDER = [
    "game_date", "loaded_at", "home_score", "away_score", "innings", "game_type_id", "home_team_id", "away_team_id", "venue_id",
]
"""The last listing in this order is a game's current one; scores and ids settle ties."""


def load_games(schedule: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed game row per game with an accepted listing, and the refusals.

    Among a game's accepted listings the latest game_date wins, then the
    latest loaded_at; identical repeats collapse.
    """
    t = typed_listings(schedule)
    ok = t.where(F.col("_reason").isNull()).select(*_game_columns(), "loaded_at")
    games = latest_per_key(ok, ["game_id"], LISTING_ORDER).select(GAMES.fieldNames())
    refused = t.where(F.col("_reason").isNotNull()).select(*reject("game", F.col("game_id"), F.col("_reason")))
    return games, refused


def line_context(schedule: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The date and team ids that a game's box-score lines take.

    They come from the listing that `load_games` picks or, if all listings of
    the game are refused, from the latest one with a valid date and both team
    ids. `within` names columns, such as a run date, that split the listings.
    """
    t = typed_listings(schedule).where("game_id is not null and _date is not null and home_id is not null and away_id is not null")
    rows = t.select(*within, *_game_columns(), "loaded_at", F.col("_reason").isNull().alias("_accepted"))
    best = latest_per_key(rows, [*within, "game_id"], ["_accepted", *LISTING_ORDER])
    return best.select(*within, "game_id", "game_date", "home_team_id", "away_team_id")


def upsert_games(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Stored games not in `source`, plus every source row."""
    return upsert(stored, source, ["game_id"])


# ---------------------------------------------------------------- teams and venues

def team_rows(schedule: DataFrame) -> DataFrame:
    """Two (team_id, team_name) rows per listing, home then away, with their order."""
    side = F.explode(
        F.array(
            F.struct(F.col("home_id").alias("team_id"), F.col("home_name").alias("team_name"), F.lit(0).alias("side")),
            F.struct(F.col("away_id").alias("team_id"), F.col("away_name").alias("team_name"), F.lit(1).alias("side")),
        )
    )
    return schedule.select(
        date_text("game_date").alias("_date"), "game_id", "loaded_at", side.alias("t")
    ).select("t.team_id", "t.team_name", "_date", "game_id", "loaded_at", "t.side")


TEAM_ORDER = ["_date", "game_id", "loaded_at", "side"]


def upsert_teams(stored: DataFrame, schedule: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge schedule team names into `stored`; returns (table, actions, refusals).

    Per team the latest valid row wins (game date, game id, fetch time, away
    after home). A NULL or over-long name refuses that row only.
    """
    rows = team_rows(schedule)
    reason = (
        F.when(F.col("team_id").isNull(), "missing team id")
        .when(F.col("team_name").isNull(), "team name is NULL")
        .when(F.length("team_name") > TEAM_NAME_MAX, f"team name over {TEAM_NAME_MAX} characters")
    )
    rows = rows.withColumn("_reason", reason)
    valid = rows.where(F.col("_reason").isNull())
    winners = latest_per_key(valid, ["team_id"], TEAM_ORDER).select(
        "team_id", "team_name", F.lit(as_of).cast("date").alias("modified")
    )
    table = upsert(stored, winners, ["team_id"])
    actions = merge_actions(stored, winners, ["team_id"]).select(
        F.lit("team").alias("entity"), F.col("team_id").cast("string").alias("entity_key"), "action"
    )
    refused = rows.where(F.col("_reason").isNotNull()).select(*reject("team", F.col("team_id"), F.col("_reason")))
    return table, actions, refused


def upsert_venues(stored: DataFrame, schedule: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge schedule venue names into `stored`; returns (table, actions, refusals)."""
    rows = schedule.select(
        "venue_id", "venue_name", date_text("game_date").alias("_date"), "game_id", "loaded_at"
    ).withColumn(
        "_reason",
        F.when(F.col("venue_id").isNull(), "missing venue id").when(
            F.length("venue_name") > VENUE_NAME_MAX, f"venue name over {VENUE_NAME_MAX} characters"
        ),
    )
    valid = rows.where(F.col("_reason").isNull())
    winners = latest_per_key(valid, ["venue_id"], ["_date", "game_id", "loaded_at", "venue_name"]).select(
        "venue_id", "venue_name"
    )
    table = upsert(stored, winners, ["venue_id"])
    actions = merge_actions(stored, winners, ["venue_id"]).select(
        F.lit("venue").alias("entity"), F.col("venue_id").cast("string").alias("entity_key"), "action"
    )
    refused = rows.where(F.col("_reason").isNotNull()).select(*reject("venue", F.col("venue_id"), F.col("_reason")))
    return table, actions, refused


# ---------------------------------------------------------------- box-score lines

BATTER_COUNTS = {
    "batting_order": "battingOrder",
    "ab": "ab",
    "runs": "r",
    "hits": "h",
    "doubles": "doubles",
    "triples": "triples",
    "hr": "hr",
    "rbi": "rbi",
    "sb": "sb",
    "bb": "bb",
    "k": "k",
    "lob": "lob",
}
BATTER_RATES = {"avg": "avg", "obp": "obp", "slg": "slg", "ops": "ops"}
PITCHER_COUNTS = {
    "hits": "h",
    "runs": "r",
    "earned_runs": "er",
    "bb": "bb",
    "k": "k",
    "hr": "hr",
    "pitches": "p",
    "strikes": "s",
}


FETCH = ["loaded_at", "fetch"]


def latest_boxscores(box: DataFrame) -> DataFrame:
    """The latest-loaded box score of each game."""
    return latest_per_key(box, ["game_id"], ["loaded_at", F.xxhash64(*[c for c in box.columns if c != "game_id"])])


def _side_lines(box: DataFrame, home_list: str, away_list: str) -> DataFrame:
    """One row per line after the header, for both sides, with is_home and the fetch it came in."""
    sides = F.explode(
        F.array(
            F.struct(F.lit(1).alias("is_home"), F.col(home_list).alias("lines")),
            F.struct(F.lit(0).alias("is_home"), F.col(away_list).alias("lines")),
        )
    )
    fetch = [c for c in ("loaded_at", "fetch") if c in box.columns]
    return (
        box.select("game_id", *fetch, sides.alias("s"))
        .select("game_id", *fetch, "s.is_home", F.posexplode("s.lines").alias("pos", "line"))
        .where(F.col("pos") > 0)
    )


def _with_context(lines: DataFrame, context: DataFrame) -> DataFrame:
    ctx = context.select("game_id", "game_date", "home_team_id", "away_team_id")
    home = F.col("is_home") == 1
    return lines.join(ctx, "game_id").select(
        "*",
        F.when(home, F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("team_id"),
        F.when(home, F.col("away_team_id")).otherwise(F.col("home_team_id")).alias("opposing_team_id"),
    )


def unmatched_boxscores(box: DataFrame, context: DataFrame, reason: str = "no listing with a date and both teams") -> DataFrame:
    """Box scores whose game has no context row, refused whole."""
    return (
        box.select("game_id")
        .distinct()
        .join(context.select("game_id"), "game_id", "left_anti")
        .select(*reject("boxscore", F.col("game_id"), reason))
    )


def _lines(
    box: DataFrame, context: DataFrame, kind: str, keep_date: bool = False, every_fetch: bool = False,
    split: bool = True,
):
    lists = ["home_batters", "away_batters"] if kind == "batting" else ["home_pitchers", "away_pitchers"]
    box = box.select("game_id", "loaded_at", *lists)
    # Identical repeats of a fetch count once; different ones stay apart even if they share a time.
    latest = box.distinct().withColumn("fetch", F.xxhash64(*box.columns)) if every_fetch else latest_boxscores(box)
    if kind == "batting":
        counts = BATTER_COUNTS
    else:
        counts = PITCHER_COUNTS
    raw = _with_context(_side_lines(latest, *lists), context)
    # Parse each field once; the refusal reason then reads the parsed and raw
    # columns, so no parse expression is evaluated twice per line.
    values: dict[str, Column] = {name: count_text(F.col(f"line.{field}")) for name, field in counts.items()}
    raws: dict[str, Column] = {name: F.col(f"line.{field}") for name, field in counts.items()}
    labels = dict(counts)
    if kind == "batting":
        values["position"] = F.col("line.position")
        values.update({name: rate_text(F.col(f"line.{field}")) for name, field in BATTER_RATES.items()})
    else:
        ip_raw = F.col("line.ip")
        values["ip"] = F.when(ip_raw.rlike(r"^\s*$"), F.lit(0.0)).otherwise(decimal_text(ip_raw))
        raws["ip"] = ip_raw
        labels["ip"] = "ip"
        values["era"] = rate_text(F.col("line.era"))
    parsed = raw.select(
        *(FETCH if every_fetch else []),
        F.col("line.personId").alias("player_id"),
        "game_date",
        "game_id",
        "team_id",
        "opposing_team_id",
        "is_home",
        *[v.alias(k) for k, v in values.items()],
        *[r.alias(f"_raw_{k}") for k, r in raws.items()],
    )
    unreadable = [
        F.when(F.col(f"_raw_{k}").isNotNull() & F.col(k).isNull(), F.lit(f"{labels[k]} is unreadable")) for k in raws
    ]
    reason = F.when(F.col("player_id").isNull(), F.lit("missing personId")).otherwise(F.coalesce(*unreadable))
    typed = parsed.withColumn("_reason", reason)
    if not split:
        return typed
    return split_lines(typed, kind, keep_date, every_fetch)


def typed_lines(
    box: DataFrame, context: DataFrame, kind: str, every_fetch: bool = False
) -> DataFrame:
    """Parsed lines with `_reason` (NULL for a readable line), before splitting."""
    return _lines(box, context, kind, every_fetch=every_fetch, split=False)


def split_lines(typed: DataFrame, kind: str, keep_date: bool = False, every_fetch: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted log rows, refusals) of parsed lines."""
    schema = BATTING_LOG if kind == "batting" else PITCHING_LOG
    accepted = typed.where(F.col("_reason").isNull()).select(
        *(FETCH if every_fetch else []), *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )
    refused = typed.where(F.col("_reason").isNotNull()).select(
        *(["game_date"] if keep_date else []), *reject(kind, key_text("player_id", "game_id"), F.col("_reason"))
    )
    return accepted, refused


def load_batting_lines(box: DataFrame, context: DataFrame, keep_date: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed batting lines of each game's latest box score; refused lines.

    `context` gives each game's date and team ids (game_id, game_date,
    home_team_id, away_team_id); box scores of other games are not read.
    """
    return _lines(box, context, "batting", keep_date)


def load_pitching_lines(box: DataFrame, context: DataFrame, keep_date: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed pitching lines of each game's latest box score; refused lines."""
    return _lines(box, context, "pitching", keep_date)


LINE_BATCH = ["game_id", "is_home"]


def line_order() -> list[Column]:
    """Batch order of game sides: game date, game id, home before away."""
    return [F.col("game_date"), F.col("game_id"), -F.col("is_home")]


def append_new_lines(
    stored: DataFrame, lines: DataFrame, kind: str, order=None, batch=None, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Lines of accepted game sides, and refusals for lines of dropped sides.

    See `decide_lines` for the rule.
    """
    accepted, dropped = split_decided(decide_lines(stored, lines, order, batch))
    refused = dropped.select(*keep, *reject(kind, key_text("player_id", "game_id"), F.col("reason")))
    return accepted, refused


def decide_lines(stored: DataFrame, lines: DataFrame, order=None, batch=None) -> DataFrame:
    """Lines with `_accepted` and `reason`: the first-wins decision per game side.

    A side is dropped whole when one of its (player_id, game_id) keys is
    stored, repeats inside it, or was taken by an earlier accepted side
    (game date, game id, home first).
    """
    return decide_batches(
        stored.select("player_id", "game_id"),
        lines,
        keys=["player_id", "game_id"],
        batch=batch or LINE_BATCH,
        order=order or line_order(),
        group="game_id",
    )


def participants(box: DataFrame) -> DataFrame:
    """Distinct players named after the header of any list, with lines and games."""
    lists = ["home_batters", "away_batters", "home_pitchers", "away_pitchers"]
    ids = box.select(
        "game_id",
        F.explode(
            F.flatten(F.array(*[F.coalesce(F.slice(F.col(c), 2, 1 << 30).getField("personId"), F.array().cast("array<bigint>")) for c in lists]))
        ).alias("player_id"),
    ).where(F.col("player_id").isNotNull())
    return ids.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("game_id").alias("games")
    )


# ---------------------------------------------------------------- players

def team_ids_by_name(teams: DataFrame) -> DataFrame:
    """Per exact team name: the lowest team id and the number of teams named so."""
    return teams.groupBy("team_name").agg(
        F.min("team_id").alias("team_id"), F.count(F.lit(1)).alias("matches")
    )


def lookup_team_id(profiles: DataFrame, teams: DataFrame) -> DataFrame:
    """Each distinct profile team text resolved to the lowest matching team id, else 0."""
    names = profiles.select("current_team").distinct()
    by_name = team_ids_by_name(teams).withColumnRenamed("team_name", "current_team")
    return names.join(by_name, "current_team", "left").select(
        "current_team",
        F.coalesce("team_id", F.lit(0).cast("bigint")).alias("team_id"),
        F.coalesce("matches", F.lit(0).cast("bigint")).alias("matches"),
    )


def map_profile_rows(p: DataFrame, team_id: Column, keep: list[str] | None = None) -> DataFrame:
    """Profile rows mapped to player columns given a resolved team id column.

    Adds `_reason`, the reason a row is refused, or NULL.
    """
    first = F.translate("first_name", "'", "")
    last = F.translate("last_name", "'", "")
    full = F.concat(first, F.lit(" "), last)
    reason = (
        F.when(F.col("player_id").isNull(), "missing player id")
        .when(F.col("first_name").isNull() | F.col("last_name").isNull(), "name part is NULL")
        .when(F.length(first) > PLAYER_NAME_PART_MAX, f"first name over {PLAYER_NAME_PART_MAX} characters")
        .when(F.length(last) > PLAYER_NAME_PART_MAX, f"last name over {PLAYER_NAME_PART_MAX} characters")
        .when(F.length(full) > PLAYER_NAME_MAX, f"full name over {PLAYER_NAME_MAX} characters")
        .when(F.length("position") > POSITION_MAX, f"position over {POSITION_MAX} characters")
        .when(decode_hand("bat_side").isNull(), "unknown bat side")
        .when(decode_hand("pitch_hand").isNull(), "unknown pitch hand")
        .when(F.col("active").isNull(), "active flag is NULL")
    )
    return p.select(
        *(keep or []),
        "player_id",
        "loaded_at",
        full.alias("player_name"),
        first.alias("player_name_first"),
        last.alias("player_name_last"),
        team_id.alias("current_team_id"),
        "position",
        decode_hand("bat_side").alias("bat_hand"),
        decode_hand("pitch_hand").alias("throw_hand"),
        F.col("active").cast("int").alias("is_active"),
        reason.alias("_reason"),
    )


def map_profiles(profiles: DataFrame, teams: DataFrame) -> DataFrame:
    """Profiles mapped to player rows against `teams`, with the refusal reason."""
    by_name = team_ids_by_name(teams).select(F.col("team_name").alias("current_team"), F.col("team_id").alias("_team"))
    p = profiles.join(by_name, "current_team", "left")
    return map_profile_rows(p, F.coalesce("_team", F.lit(0).cast("bigint")))


def players_from_profiles(profiles: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Player rows from each player's latest-loaded profile; refused players."""
    from dugout.sources.feeds import latest_profiles

    mapped = map_profiles(latest_profiles(profiles), teams)
    accepted = mapped.where(F.col("_reason").isNull()).select(PLAYERS.fieldNames())
    refused = mapped.where(F.col("_reason").isNotNull()).select(*reject("player", F.col("player_id"), F.col("_reason")))
    return accepted, refused


def players_without_profile(players: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows of `players` whose player_id has no landed profile."""
    return players.join(profiles.select("player_id"), "player_id", "left_anti")


def upsert_players(stored: DataFrame, profiles: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge players from profiles into `stored`; returns (table, actions, refusals)."""
    rows, refused = players_from_profiles(profiles, teams)
    table = upsert(stored, rows, ["player_id"])
    actions = merge_actions(stored, rows, ["player_id"]).select(
        F.lit("player").alias("entity"), F.col("player_id").cast("string").alias("entity_key"), "action"
    )
    return table, actions, refused
