"""Runnable jobs: each takes a session and the folder of stored tables and feeds.

These are the entry points a scheduler calls. Each reads `<dir>/<table>.parquet`
inputs, runs one of the library's plans and returns its result as a
DataFrame. Jobs that write tables write them into a fresh warehouse folder
under the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.append import split_decided
from dugout.operators.checks import assert_no_duplicates, assert_required
from dugout.operators.facts_io import write_fact
from dugout.plans import approx, corrections, facts, forecast, history, ingest, load, models, quality, ratings, refresh, reports
from dugout.schemas import KEYS, MAX_LENGTH, REQUIRED
from dugout.sources import feeds
from dugout.session import scratch_path
from dugout.sources.tables import TableSet
from dugout.sources.warehouse import Warehouse


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(spark, scratch_path(spark, label))


def report_date(t: TableSet):
    """The report date used by date-parameterised reports: the latest stored game date."""
    return t.games.agg(F.max("game_date")).first()[0]


# ---- facts ----

def batting_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    fact = facts.batting_to_date(t.batting_log, t.games)
    return write_fact(new_warehouse(spark), "batting_to_date", fact)


def pitching_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    fact = facts.pitching_to_date(t.pitching_log, t.games)
    return write_fact(new_warehouse(spark), "pitching_to_date", fact)


def batting_to_date_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return facts.batting_to_date(t.batting_log, t.games, formula="standard")


def pitching_to_date_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return facts.pitching_to_date(t.pitching_log, t.games, formula="standard")


def season_batting_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return facts.season_batting_totals(t.batting_log, t.games)


def season_pitching_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return facts.season_pitching_totals(t.pitching_log, t.games)


def batting_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return facts.batting_as_of(t.batting_log, t.games, report_date(t))


def pitching_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return facts.pitching_as_of(t.pitching_log, t.games, report_date(t))


def team_pitching_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return facts.team_pitching_to_date(t.pitching_log, t.games)


def team_batting_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return facts.team_batting_to_date(t.batting_log, t.games)


# ---- feeds and ingest ----

def busiest_listing_date(t: TableSet) -> str:
    """The schedule date text with the most listings (earliest on ties)."""
    row = (
        t.schedule_feed.where(F.col("game_date").isNotNull())
        .groupBy("game_date")
        .count()
        .orderBy(F.desc("count"), "game_date")
        .first()
    )
    return row["game_date"]


def feed_load_date(t: TableSet):
    """The load date of a run over the whole feeds: the day of the latest listing fetch."""
    return t.schedule_feed.agg(F.to_date(F.max("loaded_at"))).first()[0]


def scan_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return feeds.scan_schedule(t.schedule_feed, busiest_listing_date(t))


def scan_schedule_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    import datetime as dt

    t = TableSet(spark, tables_dir)
    mid = dt.date.fromisoformat(busiest_listing_date(t))
    return feeds.scan_schedule_range(t.schedule_feed, mid - dt.timedelta(days=3), mid + dt.timedelta(days=3))


def scan_boxscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.scan_boxscores(TableSet(spark, tables_dir).boxscore_feed)


def latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.latest_profiles(TableSet(spark, tables_dir).profile_feed)


def participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.participants(TableSet(spark, tables_dir).boxscore_feed)


def lookup_team_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return ingest.lookup_team_id(t.profile_feed, t.teams)


def _report_refusals(wh: Warehouse, refused: DataFrame) -> None:
    """Write a job's refusals (entity, entity_key, reason) to the rejects table."""
    wh.write_other("rejects", refused.select("entity", "entity_key", "reason").distinct())


def load_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    games, refused = ingest.load_games(TableSet(spark, tables_dir).schedule_feed)
    _report_refusals(new_warehouse(spark), refused)
    return games


def _checked_write(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    df = df.checkpoint()
    assert_no_duplicates(df, KEYS[name], name)
    assert_required(df, KEYS[name], REQUIRED.get(name, []), MAX_LENGTH.get(name, {}), name)
    wh.overwrite(name, df)
    return wh.read(name)


def upsert_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    source, _ = ingest.load_games(t.schedule_feed)
    return _checked_write(new_warehouse(spark), "games", ingest.upsert_games(t.games, source))


def upsert_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    table, _, refused = ingest.upsert_teams(t.teams, t.schedule_feed, feed_load_date(t))
    wh = new_warehouse(spark)
    _report_refusals(wh, refused)
    return _checked_write(wh, "teams", table)


def upsert_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    table, _, refused = ingest.upsert_venues(t.venues, t.schedule_feed)
    wh = new_warehouse(spark)
    _report_refusals(wh, refused)
    return _checked_write(wh, "venues", table)


def _line_context(t: TableSet, kind: str) -> DataFrame:
    """Batting lines also load for games whose listings are all refused, pitching lines do not."""
    return ingest.line_context(t.schedule_feed) if kind == "batting" else ingest.load_games(t.schedule_feed)[0]


def _load_lines(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    context = _line_context(t, kind)
    typed = ingest.typed_lines(t.boxscore_feed, context, kind).checkpoint()
    lines, refused = ingest.split_lines(typed, kind)
    _report_refusals(new_warehouse(spark), refused.unionByName(ingest.unmatched_boxscores(t.boxscore_feed, context)))
    return lines


def load_batting_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_lines(spark, tables_dir, "batting")


def load_pitching_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_lines(spark, tables_dir, "pitching")


def _append_job(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    name = f"{kind}_log"
    wh = new_warehouse(spark)
    wh.import_tables(tables_dir, names=(name,))
    typed = ingest.typed_lines(t.boxscore_feed, _line_context(t, kind), kind).checkpoint()
    lines, _ = ingest.split_lines(typed, kind)
    decided = ingest.decide_lines(wh.read(name), lines).checkpoint()
    accepted, dropped = split_decided(decided)
    assert_no_duplicates(accepted, KEYS[name], name)
    _report_refusals(wh, dropped.select(*ingest.reject(kind, ingest.key_text("player_id", "game_id"), F.col("reason"))))
    wh.append(name, accepted)
    return accepted.select(wh.read(name).columns)


def append_new_batting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _append_job(spark, tables_dir, "batting")


def append_new_pitching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _append_job(spark, tables_dir, "pitching")


def upsert_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    wh = new_warehouse(spark)
    table, _, refused = ingest.upsert_players(wh.read("players"), t.profile_feed, t.teams)
    _report_refusals(wh, refused)
    return _checked_write(wh, "players", table)


# ---- reports ----

def batting_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.batting_leaders(t.batting_log, t.games)


def pitching_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.pitching_leaders(t.pitching_log, t.games)


def home_away_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.home_away_splits(t.batting_log, t.games)


def opponent_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.opponent_splits(t.batting_log, t.games)


def hitting_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.hitting_streaks(t.batting_log, t.games)


def rolling_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.rolling_form(t.batting_log, t.games)


def player_team_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.player_team_history(t.batting_log, t.pitching_log)


def doubleheaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.doubleheaders(t.batting_log, t.pitching_log, t.games)


def pitch_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.pitch_efficiency(t.pitching_log, t.games)


def pitcher_rest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pitcher_rest_days(TableSet(spark, tables_dir).pitching_log)


def team_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_standings(TableSet(spark, tables_dir).games)


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.head_to_head(TableSet(spark, tables_dir).games)


def venue_run_environment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.venue_run_environment(t.games, t.venues)


def park_adjusted_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.park_adjusted_ops(t.batting_log, t.games)


def position_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.position_games(t.batting_log, t.games)


def player_season_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.player_season_history(t.batting_log, t.pitching_log, t.games)


def score_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.score_reconciliation(t.games, t.batting_log)


def daily_league_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.daily_league_summary(t.batting_log, t.games)


def roster_size_by_team_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.roster_size_by_team_season(t.batting_log, t.pitching_log)


# ---- quality ----

def _checked_tables(t: TableSet) -> dict:
    return {name: getattr(t, name) for name in quality.CHECKED_TABLES}


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_checked_tables(TableSet(spark, tables_dir)))


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_required(_checked_tables(TableSet(spark, tables_dir)))


def orphan_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return quality.orphan_log_lines(t.batting_log, t.pitching_log, t.games)


def games_missing_boxscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return quality.games_missing_boxscore(t.schedule_feed, t.boxscore_feed)


def repeat_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return quality.repeat_fetches(t.schedule_feed, t.boxscore_feed, t.profile_feed)


def team_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return quality.team_name_changes(t.schedule_feed, t.teams)


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return quality.late_corrections(t.schedule_feed, t.games)


def route_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    rejects = quality.route_rejects(
        t.schedule_feed, t.boxscore_feed, t.profile_feed, t.teams, t.venues, t.batting_log, t.pitching_log,
        feed_load_date(t),
    )
    wh = new_warehouse(spark)
    wh.write_other("rejects", rejects)
    return wh.read("rejects")


# ---- approximate ----

def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return approx.approx_distinct_players(t.batting_log, t.pitching_log)


def approx_pitch_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_pitch_count_quantiles(TableSet(spark, tables_dir).pitching_log)


def approx_ops_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return approx.approx_ops_distribution(t.batting_log, t.games)


# ---- loads ----

def loaded_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse holding the stored tables of `tables_dir`."""
    wh = new_warehouse(spark)
    wh.import_tables(tables_dir)
    return wh


def feed_dates(t: TableSet):
    """First and last listing dates of the landed schedule."""
    from dugout.functions.parse import date_text

    row = t.schedule_feed.select(date_text("game_date").alias("d")).agg(F.min("d"), F.max("d")).first()
    return row[0], row[1]


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    import datetime as dt

    t = TableSet(spark, tables_dir)
    day = dt.date.fromisoformat(busiest_listing_date(t))
    wh = loaded_warehouse(spark, tables_dir)
    return load.daily_load(wh, t.schedule_feed, t.boxscore_feed, t.profile_feed, day, day)


def backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    start, end = feed_dates(t)
    wh = loaded_warehouse(spark, tables_dir)
    return load.backfill(wh, t.schedule_feed, t.boxscore_feed, t.profile_feed, start, end, end)


def incremental_fact_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both facts, run the busiest date's daily load, refresh what it touched."""
    import datetime as dt

    t = TableSet(spark, tables_dir)
    day = dt.date.fromisoformat(busiest_listing_date(t))
    wh = loaded_warehouse(spark, tables_dir)
    for fact in refresh.LOGS:
        refresh.build_fact(wh, fact)
    return load.incremental_fact_refresh(wh, t.schedule_feed, t.boxscore_feed, t.profile_feed, day, day)


# ---- ratings ----

def team_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.team_elo_ratings(TableSet(spark, tables_dir).games)


def team_run_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.team_run_ratings(TableSet(spark, tables_dir).games)


# ---- models ----

def home_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return models.home_win_model(t.games, t.batting_log, t.pitching_log)


def next_game_hit_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return models.next_game_hit_model(t.batting_log, t.pitching_log, t.games)


def strikeout_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return models.strikeout_projection(t.pitching_log, t.games)


# ---- corrections and history ----

def _with_facts(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse holding the stored tables and both facts built from them."""
    wh = loaded_warehouse(spark, tables_dir)
    for fact in refresh.LOGS:
        refresh.build_fact(wh, fact)
    return wh


def restate_game_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the stored logs from the landed box scores; returns every altered row."""
    t = TableSet(spark, tables_dir)
    return corrections.restate_game_logs(_with_facts(spark, tables_dir), t.schedule_feed, t.boxscore_feed, feed_load_date(t))


def player_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.player_profile_history(TableSet(spark, tables_dir).profile_feed)


def batting_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return history.batting_by_side(t.batting_log, t.games, t.profile_feed)


def season_win_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return forecast.season_win_forecast(t.games, t.schedule_feed)


def rebuild_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine tables filled from the landed feeds alone; returns a summary of each."""
    t = TableSet(spark, tables_dir)
    return load.rebuild_warehouse(new_warehouse(spark), t.schedule_feed, t.boxscore_feed, t.profile_feed, feed_load_date(t))


def load_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed date on top of the stored tables and sum up what each date refused."""
    t = TableSet(spark, tables_dir)
    start, end = feed_dates(t)
    wh = loaded_warehouse(spark, tables_dir)
    load.backfill(wh, t.schedule_feed, t.boxscore_feed, t.profile_feed, start, end, end)
    return load.reject_summary(wh.read("rejects"))
