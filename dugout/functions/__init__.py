"""Column expressions: text parsing, decoding and baseball rates."""

from dugout.functions.parse import (
    decimal_text,
    decode_game_type,
    decode_hand,
    integer_text,
    count_text,
    date_text,
    rate_text,
    season_of,
)
from dugout.functions.rates import (
    BATTING_FORMULAS,
    batting_rates,
    outs_from_ip,
    pitching_rates,
    safe_ratio,
)

__all__ = [
    "BATTING_FORMULAS",
    "batting_rates",
    "count_text",
    "date_text",
    "decimal_text",
    "decode_game_type",
    "decode_hand",
    "integer_text",
    "outs_from_ip",
    "pitching_rates",
    "rate_text",
    "safe_ratio",
    "season_of",
]
