"""As-of join: each row with the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def join_as_of(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str) -> DataFrame:
    """Every `left` row with the other columns of the `right` row that was current at its time.

    That is the row of the same keys with the greatest `right_time` at or before
    `left_time`; without one, the columns are NULL. Both tables are put into one
    sorted stream per key, so no row is compared with more than the latest one.
    """
    new = [c for c in right.columns if c not in (*keys, right_time)]
    rows = left.select(*keys, F.col(left_time).cast("timestamp").alias("_time"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_left"))
    states = right.select(*keys, F.col(right_time).cast("timestamp").alias("_time"), F.lit(0).alias("_side"), F.struct(*new).alias("_right"))
    order = Window.partitionBy(*keys).orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = rows.unionByName(states, allowMissingColumns=True)
    # A row without a time sorts first and finds nothing.
    current = both.withColumn("_right", F.last(F.when(F.col("_time").isNotNull(), F.col("_right")), ignorenulls=True).over(order))
    return current.where("_side = 1").select("_left.*", *[F.col(f"_right.{c}").alias(c) for c in new])
