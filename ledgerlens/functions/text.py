"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode white-space characters (those for which Python's str.isspace
# is true): tab through carriage return, the four information separators,
# space, next line, no-break space, ogham space, the en quad to hair space
# range, line and paragraph separators, narrow no-break, medium mathematical
# and ideographic space. Spark's plain trim() removes only the ASCII space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``btrim`` with an explicit character set is a plain scan from both ends,
    much cheaper than a Unicode-aware regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True when the value is null or only white space."""
    s = strip_ws(col)
    return s.isNull() | (s == F.lit(""))
