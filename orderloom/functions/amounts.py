"""Reading amounts and quantities from export text.

Two readings are used by the order jobs:

* ``parse``: commas removed; '' is 0; text like ``-5``, ``1234`` or ``12.0``
  is that integer; anything else (``12.5``, ``-``, ``합계``) is NULL.
* ``copy``: commas removed; a decimal number is kept as ``decimal(18,4)``;
  '' and anything else is NULL.

Both take already-cleaned text (see ``functions.text.clean``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text after commas are dropped: optional sign, digits, optional ".000".
INTEGER_TEXT = r"^[+-]?[0-9]+([.]0+)?$"
# Decimal text after commas are dropped: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

MONEY = "decimal(18,4)"


def _no_commas(c: Column) -> Column:
    return F.regexp_replace(c, ",", "")


def parse_amount(cleaned: Column) -> Column:
    """Integer reading of a cleaned cell as bigint: blank 0, non-integer NULL."""
    t = _no_commas(cleaned)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return (
        F.when(t == F.lit(""), F.lit(0).cast("bigint"))
        .when(t.rlike(INTEGER_TEXT), whole.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def parses(cleaned: Column) -> Column:
    """True when ``parse_amount`` gives a value (blank counts as readable)."""
    t = _no_commas(cleaned)
    return (t == F.lit("")) | (t.rlike(INTEGER_TEXT) & F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint").isNotNull())


def copy_amount(cleaned: Column) -> Column:
    """Decimal reading of a cleaned cell as decimal(18,4): blank and non-numbers NULL."""
    t = _no_commas(cleaned)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(MONEY)).otherwise(F.lit(None).cast(MONEY))


def copies(cleaned: Column) -> Column:
    """True when ``copy_amount`` gives a value."""
    return copy_amount(cleaned).isNotNull()


def money(c: Column) -> Column:
    """Any numeric expression as the stored money type; NULL when it has too many digits."""
    return c.try_cast(MONEY)
