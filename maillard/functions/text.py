"""String expressions used on cell text: Unicode stripping, decimal checks, parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and run on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property: tab..carriage return, space, next line,
# no-break space, ogham space mark, en quad..hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The same white-space set as characters, for trim (no regular expression).
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional point and fraction,
# or a point and fraction, then an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_text(c: Column) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.trim(c, F.lit(WHITE_SPACE_CHARS))


def strip_cell(c: Column) -> Column:
    """Strip a cell as the validation rules read it: null becomes ''."""
    return strip_text(F.coalesce(c, F.lit("")))


def is_nan_text(stripped: Column) -> Column:
    """True for 'nan' in any letter case."""
    return F.lower(stripped) == F.lit("nan")


def is_measure_text(stripped: Column) -> Column:
    """True when a stripped cell is a decimal number or 'nan' (any case)."""
    return stripped.rlike(DECIMAL_PATTERN) | is_nan_text(stripped)


def parse_measure(stripped: Column) -> Column:
    """Parse a validated, stripped measure cell; 'nan' gives null, never NaN.

    ``try_cast`` keeps a bad cell from failing a whole job whatever the ANSI
    setting; callers validate first, so a bad cell never reaches this point.
    """
    value = stripped.try_cast("double")
    return F.when(is_nan_text(stripped), F.lit(None).cast("double")).otherwise(
        F.nanvl(value, F.lit(None).cast("double"))
    )


def contains_ignore_case(text: Column, term: str) -> Column:
    """Literal, case-insensitive substring test; null text counts as ''."""
    return F.contains(F.lower(F.coalesce(text, F.lit(""))), F.lit(term.lower()))


def display_number(c: Column) -> Column:
    """A double as a reader sees it: rounded to 2 decimals, no trailing zeros.

    3.0 -> '3', 0.5 -> '0.5', 40.75 -> '40.75', -0.2 -> '-0.2', null -> ''.
    """
    rounded = F.round(c, 2)
    fixed = F.format_string("%.2f", rounded)
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    trimmed = F.when(trimmed == F.lit("-0"), F.lit("0")).otherwise(trimmed)
    # format_string renders null as the text 'null'; a missing value shows as ''.
    return F.when(c.isNull(), F.lit("")).otherwise(trimmed)
