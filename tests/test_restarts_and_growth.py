"""Stopped streams, long chains and single seasons, which must not change a result."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dugout.operators.components import connected_components
from dugout.plans.facts import batting_to_date
from dugout.plans.models import _split
from dugout.schemas import TABLES
from dugout.session import scratch_path
from dugout.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, scratch_path(spark, "restarts"))


def test_a_chain_of_hundreds_is_one_component(spark):
    edges = spark.createDataFrame([((i * 78) % 301, ((i + 1) * 78) % 301) for i in range(300)] + [(900, 901)], "src long, dst long")
    found = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_a_single_season_is_not_held_out(spark):
    one = _split(spark.createDataFrame([(2025,), (2025,)], "season int"))
    two = _split(spark.createDataFrame([(2024,), (2025,)], "season int"))
    assert [r.split for r in one.collect()] == ["train", "train"]
    assert {r.season: r.split for r in two.collect()} == {2024: "train", 2025: "test"}


class Stopped(Exception):
    pass


def stop_at(warehouse, monkeypatch, step):
    """Let the warehouse fail at its write number `step`, before anything of it is written."""
    count = 0

    def counted(write):
        def call(*args, **kwargs):
            nonlocal count
            count += 1
            if count == step:
                raise Stopped
            return write(*args, **kwargs)
        return call

    for name in ("overwrite", "append", "write_other", "record_batch", "overwrite_seasons"):
        monkeypatch.setattr(warehouse, name, counted(getattr(warehouse, name)))


def stop_inside(warehouse, monkeypatch, step):
    """Let write number `step` stop after its files are stored and before Spark marks them complete."""
    count = 0

    def stop(name, before):
        nonlocal count
        count += 1
        if count == step:
            newest = max((Path(warehouse.root.removeprefix("file:")) / name).glob("version-*"))
            (newest / "_SUCCESS").unlink()
            raise Stopped

    monkeypatch.setattr(warehouse, "_clean", stop)


def rows(table):
    return sorted(map(str, table.collect()))


@pytest.mark.parametrize("kind", ["overwrite", "overwrite_seasons", "append"])
def test_a_write_stopped_inside_leaves_the_old_rows(spark, warehouse, monkeypatch, kind):
    # Games and hits made up for the test.
    lines = lambda *rows: spark.createDataFrame([(p, dt.date(y, 5, 1), g, 1, 2, 1, h) for p, y, g, h in rows], "player_id long, game_date date, game_id long, team_id long, opposing_team_id long, is_home int, hits int").select(
        *[F.col(f.name) if f.name in ("player_id", "game_date", "game_id", "team_id", "opposing_team_id", "is_home", "hits") else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES["batting_log"].fields]
    )
    hits = lambda: sorted((r.game_id, r.hits) for r in warehouse.read("batting_log").collect())
    warehouse.overwrite("batting_log", lines((1, 2023, 1, 1), (1, 2024, 2, 1), (1, 2025, 3, 1)))
    before = warehouse.read("batting_log")
    write = lambda: getattr(warehouse, kind)("batting_log", lines((1, 2024, 2, 9)), *([[2024, 2025]] if kind == "overwrite_seasons" else []))
    with monkeypatch.context() as patch:
        stop_inside(warehouse, patch, 1)
        with pytest.raises(Stopped):
            write()
    assert hits() == [(1, 1), (2, 1), (3, 1)]
    version = warehouse.snapshot(("batting_log",))["batting_log"]
    write()
    assert hits() == {"overwrite": [(2, 9)], "overwrite_seasons": [(1, 1), (2, 9)], "append": [(1, 1), (2, 1), (2, 9), (3, 1)]}[kind]
    assert before.count() == 3
    warehouse.restore("batting_log", version)
    assert hits() == [(1, 1), (2, 1), (3, 1)]
