"""Text expressions: white-space stripping and message truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that count as white space when stripping personal data and
# address parts (the set Python's str.strip removes), in code-point order:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (the full set above)."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def clean(col: Column | str) -> Column:
    """Stripped text, null when nothing is left."""
    return F.nullif(strip_ws(col), F.lit(""))


def truncate(col: Column | str, max_len: int) -> Column:
    """Cap text at ``max_len`` code points; cut text ends in '...'.

    Text of at most ``max_len`` characters and nulls stay as they are; longer
    text keeps its first ``max_len - 3`` characters followed by three dots.
    """
    c = _c(col)
    return F.when(F.length(c) > max_len, F.concat(F.substring(c, 1, max_len - 3), F.lit("..."))).otherwise(c)
