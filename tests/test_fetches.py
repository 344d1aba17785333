"""Raw JSON lines and repeated deliveries, on records made up for the tests."""

import datetime as dt

import pytest

from dugout.schemas import BOXSCORE_FEED, PROFILE_FEED, SCHEDULE_FEED
from dugout.session import scratch_path
from dugout.sources.json_feeds import load_json_feeds, parse_json_lines
from dugout.sources.warehouse import Warehouse
from dugout.streaming.fetches import stream_new_fetches
from feeds_builder import T0, batter, boxscore, listing, profile


def test_only_whole_objects_with_the_declared_types_are_records(spark):
    good = ['{"a":1,"t":"2025-07-01T06:00:00.123456Z"}', '{"a":1,"other":[2]}', "{}", ' {"a":null} ']
    bad = ['{"a":1} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}}', '{"a":', '[{"a":1}]', '"x"', "5", "", "null", '{"a":"x"}', '{"a":1,}', "502 Bad Gateway"]
    schema = spark.createDataFrame([], "a long, t timestamp").schema
    rows = parse_json_lines(spark.createDataFrame([(x,) for x in good + bad], "value string"), schema).collect()
    assert [r.raw_text for r in rows] == [None] * len(good) + bad
    assert [r.record and r.record.a for r in rows] == [1, 1, None, None] + [None] * len(bad)
    assert rows[0].record.t.microsecond == 123456 and rows[2].record is not None


def test_landed_json_gives_typed_feeds_and_rejects(spark, tmp_path):
    lines = ['{"player_id":7,"loaded_at":"2025-07-01T06:00:00.000001Z","active":true,"first_name":"Zoé"}', '{"player_id":8,"load']
    (tmp_path / "profiles").mkdir()
    (tmp_path / "profiles" / "a.json").write_text("\n".join(lines) + "\n", "utf-8")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    out = load_json_feeds(wh, {"profile_feed": str(tmp_path / "profiles")}).collect()
    assert sorted((r.malformed, r.record_key, r.raw_text) for r in out) == [(False, 7, None), (True, None, lines[1])]
    stored = wh.read("profile_feed")
    assert stored.schema == PROFILE_FEED and [(r.first_name, r.last_name, r.loaded_at.microsecond) for r in stored.collect()] == [("Zoé", None, 1)]
    assert [(r.entity, r.entity_key) for r in wh.read("rejects").collect()] == [("profile_feed", lines[1])]


@pytest.mark.parametrize("forget_after", [None, "30 days"])
def test_each_record_passes_once_whatever_its_batches(spark, tmp_path, forget_after):
    later = T0 + dt.timedelta(microseconds=1)
    land = lambda rows: spark.createDataFrame(rows, SCHEDULE_FEED).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    run = lambda: stream_new_fetches(spark, str(tmp_path / "in"), "schedule_feed", str(tmp_path / "out"), str(tmp_path / "progress"), forget_after)
    one, blank, swapped = listing(1, "2025-07-04"), listing(1, "2025-07-04", home=(1, None)), listing(1, "2025-07-04", away=(2, None))
    land([one, one, blank])
    land([one, listing(1, "2025-07-04", loaded=later), listing(1, "2025-07-04", home=(1, "club one"))])
    assert run().count() == 4
    land([blank, swapped, one])
    assert run().count() == 5  # also after a restart
    assert sorted(map(str, run().collect())) == sorted(map(str, run().distinct().collect()))


def test_copies_of_nested_lists_are_recognised(spark, tmp_path):
    rows = [boxscore(1, home_bat=[batter(5)]), boxscore(1, home_bat=[batter(5)]), boxscore(1, home_bat=[batter(5, h="2")]), boxscore(1, home_bat=None), boxscore(1, home_bat=[], header=False)]
    spark.createDataFrame(rows, BOXSCORE_FEED).repartition(3).write.parquet(str(tmp_path / "in"))
    assert stream_new_fetches(spark, str(tmp_path / "in"), "boxscore_feed", str(tmp_path / "out"), scratch_path(spark, "ckpt")).count() == 4
