"""Passing each fetched record on once, however often it is delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.schemas import FEEDS
from dugout.streaming.loads import read_landing

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def fingerprint(columns: list[str]) -> Column:
    """A digest that only records equal in every column share, nested lists and NULLs included."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false", "timestampFormat": MICROSECONDS}), 256))


def new_fetches(stream: DataFrame, forget_after: str | None = None) -> DataFrame:
    """The records of a stream without copies of earlier ones.

    Spark keeps a digest of 32 bytes per record as state, not the record. That
    state grows with the feed. Where copies arrive within a known time of each other,
    `forget_after` (such as '7 days') limits it: a record is then a copy if it follows within
    that time of loaded_at, and records that come later than that are dropped.
    """
    marked = stream.withColumn("_fingerprint", fingerprint(stream.columns))
    if forget_after is None:
        return marked.dropDuplicates(["_fingerprint"]).drop("_fingerprint")
    return marked.withWatermark("loaded_at", forget_after).dropDuplicatesWithinWatermark(["_fingerprint"]).drop("_fingerprint")


def stream_new_fetches(spark: SparkSession, landing_dir: str, feed: str, out_dir: str, checkpoint_dir: str, forget_after: str | None = None) -> DataFrame:
    """Write each distinct record landed for `feed` once to `out_dir`, all columns kept, and return what is there.

    The checkpoint holds the progress and the digests, so a restart neither loses nor repeats a record.
    """
    new = new_fetches(read_landing(spark, landing_dir, feed), forget_after)
    query = new.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(FEEDS[feed]).parquet(out_dir)
