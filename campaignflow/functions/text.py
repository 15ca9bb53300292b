"""Column expressions for the dirty text the campaign tables carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number written as text: optional sign, digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"

# Characters that cannot travel in the delivery XML or the catalogue tables:
# anything above U+FFFF and the replacement character U+FFFD.
UNSUPPORTED_CHARS = r"[\x{10000}-\x{10FFFF}\x{FFFD}]"

# Bad characters for lead extracts: the above plus control characters other
# than tab, LF and CR.
XML_BAD_CHARS = r"[\x{10000}-\x{10FFFF}\x{FFFD}\x00-\x08\x0B\x0C\x0E-\x1F]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: str | Column, to: str = "bigint") -> Column:
    """Text trimmed and read as a whole number, else NULL ('0012' -> 12, 'n/a' -> NULL)."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(to))


def norm_flag(c: str | Column) -> Column:
    """Trimmed, upper-cased text for case-blind codes such as 'CPY' or 'UN'."""
    return F.upper(F.trim(col_of(c)))


def norm_type(c: str | Column) -> Column:
    """Trimmed, lower-cased text for response types and categories."""
    return F.lower(F.trim(col_of(c)))


def strip_unsupported(c: str | Column) -> Column:
    """Remove characters above U+FFFF and U+FFFD; nothing else changes."""
    return F.regexp_replace(col_of(c), UNSUPPORTED_CHARS, "")


def strip_xml_bad(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), XML_BAD_CHARS, "")


def has_xml_bad(c: str | Column) -> Column:
    return col_of(c).rlike(XML_BAD_CHARS)
