"""Physical plan checks: native expressions only, one exchange per window, pruning reaches the scan."""

import contextlib
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from dugout import jobs
from dugout.plans import facts, ingest, models, reports
from dugout.sources.tables import TableSet
from dugout.sources.warehouse import Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def small():
    return os.path.join(data_root(), "sf0.001")


def test_no_python_in_fact_and_report_plans(spark):
    t = TableSet(spark, small())
    for df in (
        facts.batting_to_date(t.batting_log, t.games),
        facts.pitching_to_date(t.pitching_log, t.games, formula="standard"),
        reports.hitting_streaks(t.batting_log, t.games),
        reports.rolling_form(t.batting_log, t.games),
        jobs.load_batting_lines(spark, small()),
    ):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_fact_window_is_partitioned_with_one_exchange_for_it(spark):
    t = TableSet(spark, small())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(facts.batting_to_date(t.batting_log, t.games))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Window" in text
    assert text.count("Exchange hashpartitioning(player_id") == 1
    assert "SinglePartition" not in text


def test_a_season_read_lists_its_folders_and_reads_needed_columns(spark, tmp_path):
    t = TableSet(spark, small())
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.overwrite("batting_log", t.batting_log)
    season = wh.read("batting_log", [2024]).select("player_id", "hits")
    assert "ReadSchema: struct<player_id:bigint,hits:int>" in plan_text(season)
    assert season.inputFiles() and all("/year=2024/" in f for f in season.inputFiles())
    assert season.count() == t.batting_log.where(F.year("game_date") == 2024).count()


def test_season_totals_read_only_needed_columns(spark):
    t = TableSet(spark, small())
    text = plan_text(facts.season_batting_totals(t.batting_log, t.games))
    assert "avg:double" not in text and "lob:int" not in text


def test_leaders_limit_rows_before_the_season_shuffle(spark):
    t = TableSet(spark, small())
    text = plan_text(reports.batting_leaders(t.batting_log, t.games, min_ab=10))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("games, pushed", [(4, "In(game_id, ["), (30, "LessThanOrEqual(game_id,")])
def test_append_pushes_the_batch_games_to_the_log_scan(spark, tmp_path, games, pushed):
    log = TableSet(spark, small()).batting_log
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.overwrite("batting_log", log)
    lines = log.join(log.select("game_id").distinct().orderBy("game_id").limit(games), "game_id", "left_semi").checkpoint()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        ingest.decide_lines(wh.read("batting_log"), lines).explain("formatted")
    assert [line for line in buf.getvalue().splitlines() if "PushedFilters" in line and pushed in line]


def test_model_features_are_computed_once(spark):
    t = TableSet(spark, small())
    assert "Window" not in plan_text(models.next_game_hit_model(t.batting_log, t.pitching_log, t.games))


@pytest.mark.parametrize("report", [reports.rolling_form, reports.opponent_splits])
def test_lines_are_dealt_by_player_before_they_are_summed(spark, report):
    t = TableSet(spark, small())
    plan = plan_text(report(t.batting_log, t.games))
    assert plan.count("Exchange hashpartitioning(player_id") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning(player_id")
