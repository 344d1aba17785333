"""Feed rules: typing, decoding, first-wins appends and the daily load's edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dugout.plans import ingest
from dugout.schemas import TABLES
from dugout.sources import feeds
from dugout.sources.warehouse import Warehouse, reset_tables
from feeds_builder import T0, batter, boxscore, frames, listing, pitcher, profile, stored

D = dt.date(2025, 7, 4)
DAY = "2025-07-04"


def warehouse(spark, tmp_path, **tables):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for name, df in stored(spark, **tables).items():
        wh.overwrite(name, df)
    return wh


def actions(df):
    return {(r.entity, r.entity_key): (r.action, r.reason) for r in df.collect()}


def test_game_type_decoding_and_rejects(spark):
    sched, _, _ = frames(spark, [
        listing(1, DAY, "R"), listing(2, DAY, "F"), listing(3, DAY, "S"), listing(4, DAY, "E"),
        listing(5, DAY, "r"), listing(6, DAY, None), listing(7, DAY, "W", inning=""),
        listing(8, DAY, "R", score=(" 4 ", "x")), listing(9, "2025-7-4", "R"),
    ])
    games, rejected = ingest.load_games(sched)
    assert {r.game_id: r.game_type_id for r in games.collect()} == {1: 1, 2: 2, 3: 4}
    assert {int(r.entity_key) for r in rejected.collect()} == {4, 5, 6, 7, 8, 9}


def test_latest_listing_wins(spark):
    sched, _, _ = frames(spark, [
        listing(1, "2025-07-03", score=("0", "0"), inning="", loaded=T0),
        listing(1, DAY, score=("5", "1"), loaded=T0 + dt.timedelta(days=1)),
        listing(1, DAY, score=("5", "2"), loaded=T0 + dt.timedelta(days=3)),
        listing(1, DAY, score=("5", "2"), loaded=T0 + dt.timedelta(days=3)),
    ])
    games, _ = ingest.load_games(sched)
    [g] = games.collect()
    assert (g.game_date, g.home_score, g.away_score) == (D, 5, 2)


def test_header_only_empty_and_null_lists_give_no_lines(spark):
    sched, box, _ = frames(spark, [listing(1, DAY), listing(2, DAY), listing(3, DAY)], [
        boxscore(1, home_bat=[], away_bat=None),
        boxscore(2, home_bat=None, away_bat=None, header=False),
        boxscore(3, home_bat=[batter(11)], away_bat=[]),
    ])
    games, _ = ingest.load_games(sched)
    lines, _ = ingest.load_batting_lines(box, games)
    assert [(r.player_id, r.game_id) for r in lines.collect()] == [(11, 3)]
    counts = {r.game_id: (r.home_batters, r.away_batters) for r in feeds.scan_boxscores(box).collect()}
    assert counts == {1: (0, 0), 2: (0, 0), 3: (1, 0)}


def test_line_values(spark):
    sched, box, _ = frames(spark, [listing(1, DAY)], [
        boxscore(1, home_bat=[batter(11, avg=".250", lob=""), batter(12, ab="x")],
                 home_pit=[pitcher(21, era="-.--"), pitcher(22, ip="5.x"), pitcher(23, ip="")]),
    ])
    games, _ = ingest.load_games(sched)
    bat, bat_rej = ingest.load_batting_lines(box, games)
    pit, pit_rej = ingest.load_pitching_lines(box, games)
    [b] = bat.collect()
    assert (b.player_id, b.avg, b.lob, b.team_id, b.opposing_team_id, b.is_home) == (11, 0.25, 0, 1, 2, 1)
    assert [r.entity_key for r in bat_rej.collect()] == ["12:1"]
    rows = {r.player_id: r for r in pit.collect()}
    assert rows[21].era is None and rows[21].ip == 5.2 and rows[23].ip == 0.0
    assert [r.entity_key for r in pit_rej.collect()] == ["22:1"]


def test_first_write_wins(spark):
    sched, box, _ = frames(spark, [listing(1, DAY), listing(2, DAY)], [
        # game 1: player 11 on both sides; game 2: home side repeats a key.
        boxscore(1, home_bat=[batter(11), batter(12)], away_bat=[batter(11), batter(13)]),
        boxscore(2, home_bat=[batter(14), batter(14)], away_bat=[batter(15)]),
    ])
    games, _ = ingest.load_games(sched)
    lines, _ = ingest.load_batting_lines(box, games)
    empty = spark.createDataFrame([], TABLES["batting_log"])
    accepted, dropped = ingest.append_new_lines(empty, lines, "batting")
    assert sorted((r.player_id, r.game_id, r.is_home) for r in accepted.collect()) == [
        (11, 1, 1), (12, 1, 1), (15, 2, 0)]
    assert {r.entity_key for r in dropped.collect()} == {"11:1", "13:1", "14:2"}
    # Appending the same source again adds nothing.
    again, _ = ingest.append_new_lines(accepted, lines, "batting")
    assert again.count() == 0


def test_side_with_one_stored_key_is_dropped_whole(spark):
    sched, box, _ = frames(spark, [listing(1, DAY)], [boxscore(1, home_bat=[batter(11), batter(12)])])
    games, _ = ingest.load_games(sched)
    lines, _ = ingest.load_batting_lines(box, games)
    stored_log = lines.where("player_id = 11")
    accepted, dropped = ingest.append_new_lines(stored_log, lines, "batting")
    assert accepted.count() == 0 and dropped.count() == 2


def test_team_rename_apostrophes_and_long_names(spark):
    long_name = "L" * 51
    sched, _, _ = frames(spark, [
        listing(1, DAY, home=(1, "Old Name"), away=(2, "Club Two")),
        listing(2, DAY, home=(3, long_name), away=(1, "New Name"), venue=(100, "O'Malley's Field")),
    ])
    teams = spark.createDataFrame([(3, "Club Three", None)], TABLES["teams"])
    table, acts, rejected = ingest.upsert_teams(teams, sched, D)
    names = {r.team_id: (r.team_name, r.modified) for r in table.collect()}
    assert names == {1: ("New Name", D), 2: ("Club Two", D), 3: ("Club Three", None)}
    assert [r.entity_key for r in rejected.collect()] == ["3"]
    venues, _, _ = ingest.upsert_venues(spark.createDataFrame([], TABLES["venues"]), sched)
    assert venues.first().venue_name == "O'Malley's Field"


def test_player_mapping(spark):
    teams = spark.createDataFrame(
        [(5, "Shared Name", None), (4, "Shared Name", None), (9, "Club Nine", None)], TABLES["teams"])
    _, _, prof = frames(spark, profiles=[
        profile(1, first="D'Arcy", last="O'Neil", team="Club Nine"),
        profile(2, team="Nowhere"),
        profile(3, team="Shared Name"),
        profile(4, bat="Unknown"),
        profile(5, team=None, throw="Switch", active=False),
        profile(6, active=None),
        profile(1, first="Old", loaded=T0 - dt.timedelta(days=3)),
    ])
    players, rejected = ingest.players_from_profiles(prof, teams)
    rows = {r.player_id: r for r in players.collect()}
    assert rows[1].player_name == "DArcy ONeil" and rows[1].current_team_id == 9
    assert rows[2].current_team_id == 0 and rows[3].current_team_id == 4 and rows[5].current_team_id == 0
    assert (rows[5].throw_hand, rows[5].is_active) == ("S", 0)
    assert {r.entity_key for r in rejected.collect()} == {"4", "6"}
    lookup = {r.current_team: (r.team_id, r.matches) for r in ingest.lookup_team_id(prof, teams).collect()}
    assert lookup["Shared Name"] == (4, 2) and lookup["Nowhere"] == (0, 0) and lookup[None] == (0, 0)


def test_reset_tables_is_repeatable(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "fresh"))
    reset_tables(wh)
    reset_tables(wh)
    for name in TABLES:
        expected = 3 if name == "game_types" else 0
        assert wh.read(name).count() == expected, name
    assert sorted(r.game_type_id for r in wh.read("game_types").collect()) == [1, 2, 4]


def test_route_rejects_lists_each_refusal_once(spark):
    from dugout.plans import quality

    sched, box, prof = frames(
        spark,
        [listing(1, DAY), listing(1, DAY), listing(2, DAY, game_type="E"), listing(3, DAY),
         listing(4, DAY, home=(9, None)), listing(6, DAY, away=(None, "Club Two"))],
        [boxscore(1, home_bat=[batter(11), batter(12, ab="x")]), boxscore(2, home_bat=[batter(13)]),
         boxscore(4), boxscore(5), boxscore(6)],
        [profile(11, bat="Unknown"), profile(12)],
    )
    t = stored(spark)
    out = {(r.entity, r.entity_key): r.reason for r in quality.route_rejects(
        sched, box, prof, t["teams"], t["venues"], t["batting_log"], t["pitching_log"], D).collect()}
    assert set(out) == {
        ("game", "2"), ("player", "13"), ("game", "6"), ("boxscore", "6"), ("team", None), ("schedule", "3"), ("boxscore", "5"), ("team", "9"),
        ("batting", "12:1"), ("player", "11"),
    }
    assert out[("boxscore", "5")] == "no schedule listing"


def test_checks_report_repeated_keys_and_broken_rules(spark):
    from dugout.plans import quality

    t = stored(
        spark,
        games=[(1, 1, 2, 3, 2, 1, dt.date(2025, 7, 3), 9, 100), (1, 1, 2, 3, 2, 1, dt.date(2025, 7, 3), 9, 100)],
        teams=[(1, "T" * 51, None), (2, "Club Two", None)],
        venues=[(None, "Nowhere Yard")],
    )
    tables = {name: t[name] for name in quality.CHECKED_TABLES}
    dupes = {(r.table_name, r.key_value): r.occurrences for r in quality.check_unique(tables).collect()}
    assert dupes == {("games", "1"): 2}
    broken = {(r.table_name, r.row_key, r.column_name, r.rule) for r in quality.check_required(tables).collect()}
    assert broken == {("teams", "1", "team_name", "length"), ("venues", "NULL", "venue_id", "required")}
