"""Tokenising text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed.  Vertical tab,
# no-break space and ideographic space belong to tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(line: Column | str) -> Column:
    """Array of the tokens of ``line``, in order; empty for blank lines."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)
