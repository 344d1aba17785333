"""Reading exported warehouse tables and landed feeds from one folder.

The folder holds one Parquet file or folder per table, named `<table>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.schemas import FEEDS, TABLES
from dugout.sources.feeds import read_feed


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`, typed and ordered as declared."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if name in FEEDS:
        return read_feed(spark, path, name)
    df = spark.read.parquet(path)
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


class TableSet:
    """Lazy access to the tables of one folder: `TableSet(spark, d).games`."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
