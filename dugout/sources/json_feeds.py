"""Feeds landed as raw JSON lines, with malformed ones set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dugout.schemas import FEEDS
from dugout.sources.warehouse import Warehouse


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """(record, raw_text) for every line of `value`: the typed record, or else the line as it was.

    A line is a record if it is one whole JSON object whose fields have the
    declared types. Spark's parser stops after the first object of a line; the
    line must therefore also be the only element of an array made of it.
    """
    parsed = F.from_json("value", StructType([*schema.fields]).add("_malformed", "string"), {"columnNameOfCorruptRecord": "_malformed"})
    whole = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    good = F.coalesce(whole & F.col("parsed").isNotNull() & F.col("parsed._malformed").isNull(), F.lit(False))
    record = F.struct(*[F.col(f"parsed.{f.name}").alias(f.name) for f in schema.fields])
    return lines.select("value", parsed.alias("parsed")).select(F.when(good, record).alias("record"), F.when(~good, F.col("value")).alias("raw_text"))


def load_json_feeds(wh: Warehouse, folders: dict[str, str]) -> DataFrame:
    """Read the JSON lines landed in `folders` (by feed name) into the typed feed tables of the warehouse.

    Malformed lines go to the rejects; as they have no key, their text stands in
    its place. Returns one row per line: feed, malformed, record_key, loaded_at, raw_text.
    """
    spark: SparkSession = wh.spark
    out = []
    for feed, folder in folders.items():
        lines = parse_json_lines(spark.read.text(folder), FEEDS[feed]).checkpoint()
        wh.write_other(feed, lines.where("raw_text is null").select("record.*"))
        bad = lines.where("raw_text is not null")
        wh.write_other("rejects", bad.select(F.lit(None).cast("date").alias("run_date"), F.lit(feed).alias("entity"), F.col("raw_text").alias("entity_key"), F.lit("not one whole JSON object").alias("reason")))
        key = "player_id" if feed == "profile_feed" else "game_id"
        out.append(lines.select(
            F.lit(feed).alias("feed"), F.col("raw_text").isNotNull().alias("malformed"), F.col(f"record.{key}").alias("record_key"), F.col("record.loaded_at").alias("loaded_at"), "raw_text"
        ))
    return reduce(DataFrame.unionByName, out)
