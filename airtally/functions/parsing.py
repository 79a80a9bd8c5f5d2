"""Reading CSV fields as typed values under the strict and lenient rules.

strict:  an integer field is an optional '-' then ASCII digits, within 32-bit
         range; anything else (``NA``, ``NULL``, ``2.5``, `` 5``) is invalid.
lenient: an integer field holding a plain decimal number (optional '-',
         digits, optional fraction) reads as its integer part; anything else
         is null.
Text fields are verbatim in both, with the empty string read as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.schema import HEADER_PREFIX

# Anchored with \A and \z: Java's '$' also matches before a final line break,
# which would let "5\r" pass as an integer.
STRICT_INT_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

STRICT = "strict"
LENIENT = "lenient"
PROFILES = (STRICT, LENIENT)


def check_profile(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")
    return profile


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header(value: Column | str = "value") -> Column:
    """True for the header line every landing file starts with."""
    return _col(value).startswith(HEADER_PREFIX)


def split_fields(value: Column | str = "value", upto: int | None = None) -> Column:
    """Comma-separated fields, trailing empty ones kept.

    With ``upto``, only fields 0..upto are split off (the rest of the line
    stays in one last element), which saves work when a query reads only the
    first fields of a long line.
    """
    return F.split(_col(value), ",", -1 if upto is None else upto + 2)


def field_count(value: Column | str = "value") -> Column:
    """Number of fields after dropping trailing empty ones (Java ``split``).

    Counted as commas + 1 of the value with its trailing commas trimmed, so
    no regular expression or second array is needed; a value that is empty
    after that has no fields.
    """
    stripped = F.rtrim(_col(value), F.lit(","))
    commas = F.length(stripped) - F.length(F.replace(stripped, F.lit(","), F.lit("")))
    return F.when(stripped == "", F.lit(0)).otherwise(commas + 1).cast("int")


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when the line is shorter."""
    return F.get(_col(fields), index)


def strict_int(c: Column | str) -> Column:
    """Optional '-' then digits within 32-bit range, else null."""
    c = _col(c)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def lenient_int(c: Column | str) -> Column:
    """Integer part of a plain decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN),
                  F.substring_index(c, ".", 1).try_cast("int"))


def parse_int(c: Column | str, profile: str) -> Column:
    return strict_int(c) if check_profile(profile) == STRICT else lenient_int(c)


def text(c: Column | str) -> Column:
    """A text field verbatim, with the empty string read as null."""
    return F.nullif(_col(c), F.lit(""))


def non_empty(c: Column | str) -> Column:
    """Neither null nor empty; padding such as ' ' still counts as a value."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def scrub(c: Column | str) -> Column:
    """Drop semicolons and whitespace (space, tab, LF, CR, FF, VT); '' is null.

    Fields come from a comma split, so they hold no commas to remove.
    """
    return F.nullif(F.regexp_replace(_col(c), r"[,;\s\x0B]", ""), F.lit(""))


def cancelled_flag(c: Column | str = "cancelled") -> Column:
    """True when the text flag read as a number equals 1 ('1', '1.00')."""
    return _col(c).try_cast("double") == F.lit(1.0)
