"""Type-1 upsert (MERGE without delete) and latest-row-per-key selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(o):
    return F.col(o) if isinstance(o, str) else o


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Keep the row with the greatest `order` (compared left to right) per key.

    Written as an aggregation (`max_by` over a struct of the row), not a
    ranking window: the partial aggregate runs before the shuffle, so a key
    holding a large share of the rows (a busy team's listings) sends one row
    per task instead of all its rows to one sort. NULL order values rank
    lowest.
    """
    cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[_c(o).alias(f"_o{i}") for i, o in enumerate(order)])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(df.columns)


def upsert(target: DataFrame, source: DataFrame, keys: list[str], order_by: list[str | Column] | None = None) -> DataFrame:
    """Merge `source` into `target` on `keys`.

    A source row replaces the target row of its key in every column, matched
    or not, and target rows are never deleted. When `order_by` is given, the
    source is first reduced to its latest row per key.
    """
    if order_by:
        source = latest_per_key(source, keys, order_by)
    source = source.select(target.columns)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source)


def merge_actions(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """For each source key: 'update' if the target holds it, else 'insert'."""
    known = target.select(*keys).distinct().withColumn("_known", F.lit(True))
    return (
        source.select(*keys)
        .distinct()
        .join(known, keys, "left")
        .select(*keys, F.when(F.col("_known"), "update").otherwise("insert").alias("action"))
    )
