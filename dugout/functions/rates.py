"""Baseball rate expressions over running or season totals.

Two formula sets exist. `warehouse` is the warehouse's own definition
(every batting rate over AB + BB, innings summed as stored numbers);
`standard` is the usual one (AVG over AB, innings read as whole innings plus
outs). A rate is NULL when its denominator is zero or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATTING_FORMULAS = ("warehouse", "standard")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL for a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def total_bases(hits: Column, doubles: Column, triples: Column, hr: Column) -> Column:
    """Singles + 2*doubles + 3*triples + 4*HR, written as hits plus extra bases."""
    return hits + doubles + 2 * triples + 3 * hr


def batting_rates(formula: str = "warehouse") -> list[Column]:
    """avg, obp, slg and ops from columns ab, hits, doubles, triples, hr, bb."""
    ab, bb, hits = F.col("ab"), F.col("bb"), F.col("hits")
    tb = total_bases(hits, F.col("doubles"), F.col("triples"), F.col("hr"))
    if formula == "warehouse":
        pa = ab + bb
        avg = safe_ratio(hits, pa)
        obp = safe_ratio(hits, pa)
        slg = safe_ratio(tb, pa)
    elif formula == "standard":
        avg = safe_ratio(hits, ab)
        obp = safe_ratio(hits + bb, ab + bb)
        slg = safe_ratio(tb, ab)
    else:
        raise ValueError(f"unknown formula {formula!r}; expected one of {BATTING_FORMULAS}")
    return [
        avg.alias("avg"),
        obp.alias("obp"),
        slg.alias("slg"),
        (obp + slg).alias("ops"),
    ]


def pitching_rates(ip: Column | None = None) -> list[Column]:
    """era, whip, bb_percent and k_percent over innings `ip` (per inning, not percent)."""
    ip = F.col("ip") if ip is None else ip
    return [
        safe_ratio(F.col("earned_runs") * 9, ip).alias("era"),
        safe_ratio(F.col("bb") + F.col("hits"), ip).alias("whip"),
        safe_ratio(F.col("bb"), ip).alias("bb_percent"),
        safe_ratio(F.col("k"), ip).alias("k_percent"),
    ]


def ip_exact(ip: Column) -> Column:
    """Stored innings as an exact one-decimal number, so sums do not drift."""
    return ip.cast("decimal(12,1)")


def outs_from_ip(ip: Column) -> Column:
    """Outs of a line: 3 * whole innings + the tenths digit (5.2 is 17)."""
    d = ip_exact(ip)
    whole = F.floor(d)
    return (whole * 3 + ((d - whole) * 10)).cast("int")
