"""Every job with a SQL statement of its result agrees with DuckDB on the stored tables."""

import os

import pytest

from conftest import assert_same_rows, data_root, duck_rows
from dugout import jobs
from dugout.plans import facts, ingest_sql, load_sql, quality, reports

CASES = {
    "batting_to_date": facts.BATTING_TO_DATE_SQL,
    "pitching_to_date": facts.PITCHING_TO_DATE_SQL,
    "batting_to_date_standard": facts.BATTING_TO_DATE_STANDARD_SQL,
    "pitching_to_date_standard": facts.PITCHING_TO_DATE_STANDARD_SQL,
    "season_batting_totals": facts.SEASON_BATTING_TOTALS_SQL,
    "season_pitching_totals": facts.SEASON_PITCHING_TOTALS_SQL,
    "batting_as_of": facts.BATTING_AS_OF_SQL,
    "team_batting_to_date": facts.TEAM_BATTING_TO_DATE_SQL,
    "pitching_as_of": facts.PITCHING_AS_OF_SQL,
    "team_pitching_to_date": facts.TEAM_PITCHING_TO_DATE_SQL,
    "scan_schedule": ingest_sql.SCAN_SCHEDULE_SQL,
    "scan_schedule_range": ingest_sql.SCAN_SCHEDULE_RANGE_SQL,
    "scan_boxscores": ingest_sql.SCAN_BOXSCORES_SQL,
    "latest_profiles": ingest_sql.LATEST_PROFILES_SQL,
    "participants": ingest_sql.PARTICIPANTS_SQL,
    "lookup_team_id": ingest_sql.LOOKUP_TEAM_ID_SQL,
    "load_games": ingest_sql.LOAD_GAMES_SQL,
    "upsert_games": ingest_sql.UPSERT_GAMES_SQL,
    "upsert_teams": ingest_sql.UPSERT_TEAMS_SQL,
    "upsert_venues": ingest_sql.UPSERT_VENUES_SQL,
    "load_batting_lines": ingest_sql.LOAD_BATTING_LINES_SQL,
    "load_pitching_lines": ingest_sql.LOAD_PITCHING_LINES_SQL,
    "append_new_batting": ingest_sql.APPEND_NEW_BATTING_SQL,
    "append_new_pitching": ingest_sql.APPEND_NEW_PITCHING_SQL,
    "upsert_players": ingest_sql.UPSERT_PLAYERS_SQL,
    "batting_leaders": reports.BATTING_LEADERS_SQL,
    "pitching_leaders": reports.PITCHING_LEADERS_SQL,
    "home_away_splits": reports.HOME_AWAY_SPLITS_SQL,
    "opponent_splits": reports.OPPONENT_SPLITS_SQL,
    "hitting_streaks": reports.HITTING_STREAKS_SQL,
    "rolling_form": reports.ROLLING_FORM_SQL,
    "player_team_history": reports.PLAYER_TEAM_HISTORY_SQL,
    "doubleheaders": reports.DOUBLEHEADERS_SQL,
    "pitch_efficiency": reports.PITCH_EFFICIENCY_SQL,
    "pitcher_rest_days": reports.PITCHER_REST_DAYS_SQL,
    "team_standings": reports.TEAM_STANDINGS_SQL,
    "head_to_head": reports.HEAD_TO_HEAD_SQL,
    "venue_run_environment": reports.VENUE_RUN_ENVIRONMENT_SQL,
    "park_adjusted_ops": reports.PARK_ADJUSTED_OPS_SQL,
    "position_games": reports.POSITION_GAMES_SQL,
    "player_season_history": reports.PLAYER_SEASON_HISTORY_SQL,
    "score_reconciliation": reports.SCORE_RECONCILIATION_SQL,
    "daily_league_summary": reports.DAILY_LEAGUE_SUMMARY_SQL,
    "roster_size_by_team_season": reports.ROSTER_SIZE_BY_TEAM_SEASON_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "check_required": quality.CHECK_REQUIRED_SQL,
    "orphan_log_lines": quality.ORPHAN_LOG_LINES_SQL,
    "games_missing_boxscore": quality.GAMES_MISSING_BOXSCORE_SQL,
    "repeat_fetches": quality.REPEAT_FETCHES_SQL,
    "team_name_changes": quality.TEAM_NAME_CHANGES_SQL,
    "late_corrections": quality.LATE_CORRECTIONS_SQL,
    "daily_load": load_sql.DAILY_LOAD_SQL,
}

# The odd table set (nulls, repeats, shared keys) runs the jobs whose rules
# are about dirty input.
ODD = [
    "load_games", "upsert_games", "upsert_teams", "upsert_venues", "load_batting_lines",
    "load_pitching_lines", "append_new_batting", "append_new_pitching", "upsert_players",
    "lookup_team_id", "participants", "check_required", "check_unique", "late_corrections",
    "team_name_changes", "repeat_fetches", "batting_to_date", "pitching_to_date", "daily_load",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, name):
    d = os.path.join(data_root(), "sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, d), duck_rows(d, CASES[name]))


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, name):
    d = os.path.join(data_root(), "odd")
    assert_same_rows(getattr(jobs, name)(spark, d), duck_rows(d, CASES[name]))
