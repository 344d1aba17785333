"""Landed feeds: schedule listings, nested box scores and player profiles.

Feeds are read with their declared schemas (never inferred), from Parquet or
JSON Lines. A path may be one file or a folder of landed files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.parse import date_text
from dugout.schemas import FEEDS


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed feed with its declared schema."""
    schema = FEEDS[feed]
    reader = spark.read.schema(schema)
    df = reader.json(path) if fmt == "json" else reader.parquet(path)
    return df.select([F.col(f.name) for f in schema.fields])


def scan_schedule(schedule: DataFrame, day: dt.date | str) -> DataFrame:
    """Listings whose game_date text is exactly `day` (yyyy-MM-dd), repeats kept."""
    text = day.isoformat() if isinstance(day, dt.date) else str(day)
    return schedule.where(F.col("game_date") == F.lit(text))


def scan_schedule_range(schedule: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Listings whose game_date text reads as a yyyy-MM-dd date in [start, end]."""
    d = date_text("game_date")
    # Dates written so sort as text, so the range also reaches the scan.
    return schedule.where(F.col("game_date").between(str(start), str(end))).where(d.between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))


def _lines_after_header(c: str):
    return F.greatest(F.coalesce(F.size(c), F.lit(0)) - 1, F.lit(0)).cast("int")


def scan_boxscores(box: DataFrame) -> DataFrame:
    """Per box-score fetch: lines carried by each list, header element not counted."""
    return box.select(
        "game_id",
        "loaded_at",
        *[
            _lines_after_header(c).alias(c)
            for c in ("home_batters", "away_batters", "home_pitchers", "away_pitchers")
        ],
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """The latest-loaded fetch of each player's profile, values untouched."""
    from dugout.operators.upsert import latest_per_key

    tie_break = [F.col(c) for c in profiles.columns if c not in ("player_id", "loaded_at")]
    return latest_per_key(profiles, ["player_id"], ["loaded_at", *tie_break])
