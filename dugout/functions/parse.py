"""Parsing of feed text into typed values, entirely with built-in expressions.

Every parser returns NULL for text it cannot read, so callers can route the
row to the rejects table instead of failing the job (ANSI casts would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_RE = r"^\s*([+-]?[0-9]+)\s*$"
_DECIMAL_RE = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Schedule game type letters and the game_type_id they load as:
# R regular season = 1; F, D, L, W, P postseason rounds = 2; S spring training = 4.
GAME_TYPE_IDS = {"R": 1, "F": 2, "D": 2, "L": 2, "W": 2, "P": 2, "S": 4}

# Profile handedness words and their one-letter codes.
HAND_CODES = {"Right": "R", "Left": "L", "Switch": "S"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: Column | str) -> Column:
    """Integer text with optional surrounding white space, else NULL."""
    c = _col(c)
    # The integer cast ignores surrounding white space and refuses decimals,
    # exponents and out-of-range values, which is exactly integer text.
    return c.try_cast("int")


def count_text(c: Column | str) -> Column:
    """A box-score count: blank text is 0, integer text its value, else NULL.

    A NULL field stays NULL (the stat was not given).
    """
    c = _col(c)
    return F.when(c.rlike(r"^\s*$"), F.lit(0)).otherwise(integer_text(c))


def decimal_text(c: Column | str) -> Column:
    """Decimal text such as '5.2' or '.250' as a double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_RE), c.try_cast("double"))


def rate_text(c: Column | str) -> Column:
    """A feed rate ('.250', '3.50'); placeholders such as '.---' or '-.--' give NULL."""
    return decimal_text(c)


def date_text(c: Column | str) -> Column:
    """Date text written exactly as yyyy-MM-dd, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def decode_game_type(c: Column | str) -> Column:
    """Schedule game type letter to game_type_id; any other value gives NULL."""
    c = _col(c)
    expr = None
    for letter, type_id in GAME_TYPE_IDS.items():
        expr = (F.when if expr is None else expr.when)(c == letter, F.lit(type_id))
    return expr


def decode_hand(c: Column | str) -> Column:
    """Handedness word to its code; any other value gives NULL."""
    c = _col(c)
    expr = None
    for word, code in HAND_CODES.items():
        expr = (F.when if expr is None else expr.when)(c == word, F.lit(code))
    return expr


def season_of(date_col: Column | str) -> Column:
    """The season of a game: the calendar year of its date."""
    return F.year(_col(date_col)).cast("int")
