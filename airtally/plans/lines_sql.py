"""DuckDB fragments that read ``flight_lines`` by the same rules as
``airtally.sources.lines``, shared by the reference SQL of line queries."""

from __future__ import annotations

# Non-header lines with their 1-based field list f and field count n_fields.
SPLIT_LINES_SQL = """
split_lines AS (
  SELECT src_file, byte_offset, value, string_split(value, ',') AS f,
         CASE WHEN regexp_replace(value, ',+$', '') = '' THEN 0
              ELSE length(regexp_replace(value, ',+$', ''))
                   - length(replace(regexp_replace(value, ',+$', ''), ',', '')) + 1
         END AS n_fields
  FROM flight_lines
  WHERE NOT starts_with(value, 'Year,Month,')
)"""


def strict_int_sql(i: int) -> str:
    """Field i (0-based) as a strict integer."""
    return (f"(CASE WHEN regexp_full_match(f[{i + 1}], '-?[0-9]+') "
            f"THEN TRY_CAST(f[{i + 1}] AS INTEGER) END)")


def lenient_int_sql(i: int) -> str:
    """Field i (0-based) as the integer part of a plain decimal number."""
    return (f"(CASE WHEN regexp_full_match(f[{i + 1}], '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(split_part(f[{i + 1}], '.', 1) AS INTEGER) END)")


def text_sql(i: int) -> str:
    """Field i (0-based) verbatim, empty as null."""
    return f"NULLIF(f[{i + 1}], '')"
