"""Generic keyed-table operators used by the baseball jobs."""
from dugout.operators.checks import duplicate_keys, required_violations
from dugout.operators.upsert import latest_per_key, upsert

__all__ = [
    "duplicate_keys",
    "latest_per_key",
    "required_violations",
    "upsert",
]
