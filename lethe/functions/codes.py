"""Column expressions for diagnosis codes and code text lines.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A diagnosis code: one letter, two digits, optionally a dot and one to four letters or digits.
CODE_PATTERN = r"[A-Za-z][0-9]{2}(?:\.[A-Za-z0-9]{1,4})?"
# The same shape in upper case only, as the code table should store it. ("$" would also match
# before a line end.)
STRICT_CODE_PATTERN = r"^[A-Z][0-9]{2}(\.[A-Z0-9]{1,4})?\z"
# A notice code line once stripped: code, at least one space or tab, a description of any characters.
NOTICE_LINE_PATTERN = r"(?s)^(" + CODE_PATTERN + r")[ \t]+(\S.*)\z"
# A stripped line that holds a code and nothing else: looks like a code line but lacks text.
BARE_CODE_PATTERN = r"^" + CODE_PATTERN + r"\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters Java's regex class \s matches: space, tab, line feed, vertical tab, form
# feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns, line feeds)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strip_line_end(c) -> Column:
    """Remove one trailing carriage return, as left by files written on Windows."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def trimmed_upper(c) -> Column:
    """Trimmed and upper-cased; the key used to match code-table rows with each other."""
    return F.upper(strip_ws(c))


def canonical_code(c) -> Column:
    """Canonical diagnosis code: trimmed, upper-cased, a dot after the third character.

    A dot is inserted only when the code has none and is longer than three characters, so a
    canonical code maps to itself. Null, or empty after trimming, gives null.
    """
    t = trimmed_upper(c)
    dotted = F.when(~t.contains(".") & (F.length(t) > 3),
                    F.concat(F.substring(t, 1, 3), F.lit("."), F.substring(t, 4, 1 << 30))
                    ).otherwise(t)
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).otherwise(dotted)


def code_category(canonical: Column) -> Column:
    """Diagnosis category: the first three characters of a canonical code."""
    return F.substring(canonical, 1, 3)
