"""Text cleaning as Spark column expressions.

Every export and sheet cell is treated as text: surrounding Unicode
whitespace is removed and the missing forms (NULL, '' and a whole cell
reading 'nan') all become ''.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode whitespace as Python's str.isspace() defines it (29 characters),
# derived by rule so the set matches str.strip() exactly.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# The same set as a Java regex character-class body.
WHITESPACE_CLASS = "".join(f"\\u{ord(ch):04x}" for ch in UNICODE_WHITESPACE)

# Hangul syllables block, U+AC00 to U+D7A3.
HANGUL_SYLLABLES = "\\uac00-\\ud7a3"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def clean(c: Column | str) -> Column:
    """Stripped text, with NULL, '' and the whole cell 'nan' all as ''."""
    s = strip_ws(c)
    return F.when(s.isNull() | (s == F.lit("nan")), F.lit("")).otherwise(s)


def collapse_ws(c: Column | str) -> Column:
    """Replace every run of Unicode whitespace with one space."""
    return F.regexp_replace(_col(c), f"[{WHITESPACE_CLASS}]+", " ")


def clean_name(c: Column | str, keep_hangul: bool = False) -> Column:
    """Normalised form of a product or stock-item name.

    Lower-case, strip, collapse whitespace, then (by default) delete every
    non-ASCII character, delete everything but a-z, 0-9 and whitespace, and
    strip again. Deletions can leave double spaces, which stay. With
    ``keep_hangul`` the non-ASCII deletion is skipped and Hangul syllables
    survive the character filter. NULL gives ''.
    """
    s = collapse_ws(strip_ws(F.lower(_col(c))))
    if keep_hangul:
        s = F.regexp_replace(s, f"[^a-z0-9{HANGUL_SYLLABLES}{WHITESPACE_CLASS}]", "")
    else:
        s = F.regexp_replace(s, "[^\\x00-\\x7f]", "")
        s = F.regexp_replace(s, f"[^a-z0-9{WHITESPACE_CLASS}]", "")
    return F.coalesce(strip_ws(s), F.lit(""))


def sort_code(names: Column | str) -> Column:
    """First character of each listed item name, joined without separator.

    The newline-separated list is split; from each item every character
    that is not a Hangul syllable, ASCII letter, ASCII digit or whitespace is
    removed; items left empty or all-whitespace are skipped; the first
    remaining character (possibly a space) of each item is kept. NULL or an
    empty list gives ''.
    """
    kept = F.transform(
        F.split(F.coalesce(_col(names), F.lit("")), "\n"),
        lambda item: F.regexp_replace(item, f"[^{HANGUL_SYLLABLES}a-zA-Z0-9{WHITESPACE_CLASS}]", ""),
    )
    usable = F.filter(kept, lambda item: strip_ws(item) != F.lit(""))
    return F.array_join(F.transform(usable, lambda item: F.substring(item, 1, 1)), "")


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), so that equal names written differently compare equal."""
    return texts.map(lambda s: unicodedata.normalize("NFC", s), na_action="ignore")
