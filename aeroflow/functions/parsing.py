"""Lenient readers for text columns of landed files.

All helpers return Column expressions built from Spark built-ins, so they stay
inside whole-stage code generation and behave the same with ANSI mode on or
off (every conversion uses a ``try_`` form and never raises).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and surrounding white space: "12", " -3 ", "12.0", ".5".
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# The same with an optional exponent: "1e3", "-2.5E-1".
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The characters that the pattern's \s matches.
ASCII_SPACE = " \t\n\r\f\u000b"
# White space as Python's str.strip sees it: Unicode white space plus the
# ASCII separator controls 0x1c-0x1f.
UNICODE_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """Text that reads as a decimal number, truncated toward zero to INT; else NULL.

    "12.9" gives 12, "-0.5" gives 0, "NA" and "" give NULL, and a value beyond
    the INT range gives NULL.  The integer part is cut from the text itself,
    so no rounding through DOUBLE can change large values.  One regular
    expression guards every value: a ``try_cast`` on text that is not a
    number is far slower than the match.
    """
    c = col_of(c)
    whole = F.trim(F.substring_index(c, ".", 1), F.lit(ASCII_SPACE))
    int_part = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(c.rlike(DECIMAL_TEXT),
                  F.when(F.instr(c, ".") > 0, int_part).otherwise(c.try_cast("int")))


def flag_from_int(c: Column) -> Column:
    """A numeric flag as BOOLEAN: integer value > 0, NULL stays NULL."""
    return c > F.lit(0)


def read_number(c: str | Column) -> Column:
    """Text read as a DOUBLE the way a CSV reader would: "NA", NaN and junk are missing."""
    c = col_of(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def truncate_to_int(d: Column) -> Column:
    """A DOUBLE truncated toward zero to INT, NULL when missing or out of range."""
    return F.when((d > F.lit(-2147483649.0)) & (d < F.lit(2147483648.0)), d.try_cast("int"))


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and Unicode spaces too)."""
    return F.regexp_replace(col_of(c), UNICODE_EDGE_SPACE, "")


def trim_upper(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces and upper-case."""
    return F.upper(F.trim(col_of(c)))


def blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)
