"""Laws: backfill = daily loads, scoped refresh = rebuild, streams = batch, sketches within bounds."""

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from dugout.plans import approx, models, ratings, reports
from dugout.sources.tables import TableSet
from dugout.sources.warehouse import Warehouse

def SMALL():
    return os.path.join(data_root(), "sf0.001")


def _wh(spark, path, tables):
    wh = Warehouse(spark, str(path))
    for name, df in tables.items():
        wh.overwrite(name, df)
    return wh


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(df, order_col, path, files=3):
    from pyspark.sql.window import Window

    ranked = df.withColumn("_chunk", F.ntile(files).over(Window.orderBy(order_col))).checkpoint()
    for i in range(1, files + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(path)


def test_sketches_within_bounds(spark):
    t = TableSet(spark, SMALL())
    exact = {(r.team_id, r.season): r.players for r in reports.roster_size_by_team_season(t.batting_log, t.pitching_log).collect()}
    est = {(r.team_id, r.season): r.players for r in approx.approx_distinct_players(t.batting_log, t.pitching_log).collect()}
    assert set(exact) == set(est)
    errors = [abs(est[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15 and np.mean([e <= 0.05 for e in errors]) >= 0.95
    pitches = t.pitching_log.where("pitches IS NOT NULL").select(F.year("game_date").alias("season"), "pitches").toPandas()
    for r in approx.approx_pitch_count_quantiles(t.pitching_log).collect():
        values = np.sort(pitches[pitches.season == r.season].pitches.to_numpy())
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = np.nonzero(values == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - q * n)) <= max(0.01 * n, 1)


def test_ratings_match_brute_force(spark):
    g = duckdb.sql(f"SELECT * FROM '{SMALL()}/games.parquet' ORDER BY game_date, game_id").df()
    got = {(r.team_id, r.season): (r.rating, r.games) for r in ratings.team_elo_ratings(TableSet(spark, SMALL()).games).collect()}
    rating, last, count = {}, {}, {}
    for r in g.itertuples():
        rh, ra = rating.get(r.home_team_id, 1500.0), rating.get(r.away_team_id, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if r.home_score > r.away_score else 0.0 if r.home_score < r.away_score else 0.5
        rating[r.home_team_id], rating[r.away_team_id] = rh + 20 * (s - e), ra - 20 * (s - e)
        for team in (r.home_team_id, r.away_team_id):
            last[(team, r.game_date.year)] = rating[team]
            count[(team, r.game_date.year)] = count.get((team, r.game_date.year), 0) + 1
    assert set(got) == set(last)
    for k, v in last.items():
        assert got[k][0] == pytest.approx(v, abs=1e-9) and got[k][1] == count[k]

    runs = {(r.team_id, r.season): r.rating for r in ratings.team_run_ratings(TableSet(spark, SMALL()).games).collect()}
    g1 = g[g.game_type_id == 1].assign(season=lambda x: pd.to_datetime(x.game_date).dt.year)
    for season, gs in g1.groupby("season"):
        teams = sorted(set(gs.home_team_id) | set(gs.away_team_id))
        ix = {tm: i for i, tm in enumerate(teams)}
        a = np.zeros((len(gs), len(teams)))
        for k, (h, aw) in enumerate(zip(gs.home_team_id, gs.away_team_id)):
            a[k, ix[h]], a[k, ix[aw]] = 1, -1
        sol = np.linalg.lstsq(a, (gs.home_score - gs.away_score).to_numpy(float), rcond=None)[0]
        for tm, i in ix.items():
            assert runs[(tm, season)] == pytest.approx(sol[i], abs=1e-7)


def test_models_score_held_out_season(spark):
    t = TableSet(spark, os.path.join(data_root(), "sf0.01"))
    scored = models.home_win_model(t.games, t.batting_log, t.pitching_log)
    test = scored.where("split = 'test'").toPandas()
    assert len(test) > 0 and test.p_home_win.between(0, 1).all()
    majority = max(test.home_won.mean(), 1 - test.home_won.mean())
    accuracy = ((test.p_home_win > 0.5).astype(int) == test.home_won).mean()
    assert accuracy >= majority - 0.05
    k = models.strikeout_projection(t.pitching_log, t.games).where("split = 'test'").toPandas()
    assert (k.projected_k >= 0).all()
    assert np.mean(np.abs(k.projected_k - k.actual_k)) <= np.mean(np.abs(k.actual_k - k.actual_k.mean())) * 1.1
