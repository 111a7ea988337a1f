"""Text clean-up expressions.

Spark's ``trim`` removes only the ASCII space, while exported sheets pad cells
with tabs and no-break spaces. These helpers strip every Unicode white-space
character at both ends, staying inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: ASCII controls 9-13, space,
# next line, no-break space, ogham space, the en/em space block 2000-200A,
# line and paragraph separators, narrow no-break, medium mathematical and
# ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085  "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends of a string column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def blank_to_null(col: Column | str) -> Column:
    """Strip white space and turn the empty result into null."""
    s = strip_ws(col)
    return F.when(s != F.lit(""), s)


def normalize_label(col: Column | str) -> Column:
    """Strip and lower-case a categorical label so spelling variants collapse."""
    return F.lower(strip_ws(col))
