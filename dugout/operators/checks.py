"""Key and required-column checks that return the offending rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_text(keys: list[str]):
    """A key rendered as text, parts joined by ':' (NULL parts shown as 'NULL')."""
    return F.concat_ws(":", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring in two or more rows, with their row count.

    NULL key parts are compared as values (grouping treats NULLs as equal).
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(key_text(keys).alias("key_value"), "occurrences")
    )


def required_violations(
    df: DataFrame, keys: list[str], required: list[str], max_length: dict[str, int]
) -> DataFrame:
    """One row per row and broken rule: (row_key, column_name, rule)."""
    checks = [
        F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("required").alias("rule")))
        for c in required
    ] + [
        F.when(F.length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule")))
        for c, n in max_length.items()
    ]
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        df.select(key_text(keys).alias("row_key"), F.explode(broken).alias("v"))
        .select("row_key", "v.column_name", "v.rule")
        .distinct()
    )


def assert_no_duplicates(df: DataFrame, keys: list[str], table: str) -> None:
    """Raise before a write when `df` repeats a key value."""
    bad = duplicate_keys(df, keys).limit(5).collect()
    if bad:
        raise ValueError(f"{table}: duplicate keys {[r.key_value for r in bad]}")


def assert_required(df: DataFrame, keys: list[str], required: list[str], max_length: dict[str, int], table: str) -> None:
    """Raise before a write when `df` breaks a required or length rule."""
    bad = required_violations(df, keys, required, max_length).limit(5).collect()
    if bad:
        raise ValueError(f"{table}: rule violations {[tuple(r) for r in bad]}")


def assert_sound(df: DataFrame, keys: list[str], required: list[str], max_length: dict[str, int], table: str) -> None:
    """Raise before a write when `df` repeats a key value or breaks a rule; one pass over sound data."""
    broken = F.lit(False)
    for c in required:
        broken = broken | F.col(c).isNull()
    for c, n in max_length.items():
        broken = broken | F.coalesce(F.length(F.col(c)) > n, F.lit(False))
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(broken).alias("broken"))
    if not per_key.where("n > 1 or broken").isEmpty():
        assert_no_duplicates(df, keys, table)
        assert_required(df, keys, required, max_length, table)
