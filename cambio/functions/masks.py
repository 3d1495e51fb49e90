"""Masking of personal data as Column expressions (no Python UDF).

mask_text keeps the length of a value: up to 4 characters become all stars;
longer values keep their first two and last two characters. mask_email masks
the part before the first '@' and keeps the rest; a value without '@' is masked
as a whole so that it is never shown in clear.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL bodies of the same rules, published as temporary SQL functions.
MASK_TEXT_SQL = (
    "CASE WHEN s IS NULL THEN NULL "
    "WHEN char_length(s) <= 4 THEN repeat('*', char_length(s)) "
    "ELSE concat(substring(s, 1, 2), repeat('*', char_length(s) - 4), "
    "substring(s, char_length(s) - 1, 2)) END"
)
MASK_EMAIL_SQL = (
    "CASE WHEN e IS NULL THEN NULL "
    "WHEN instr(e, '@') = 0 THEN mask_text(e) "
    "ELSE concat(mask_text(substring(e, 1, instr(e, '@') - 1)), "
    "substring(e, instr(e, '@'))) END"
)


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def mask_text(value: Column | str) -> Column:
    """Stars over all but the first two and last two characters; short values all stars."""
    s = _col(value)
    n = F.char_length(s)
    masked = F.concat(
        s.substr(F.lit(1), F.lit(2)),
        F.repeat(F.lit("*"), n - 4),
        s.substr(n - 1, F.lit(2)),
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).when(
        n <= 4, F.repeat(F.lit("*"), n)).otherwise(masked)


def mask_email(value: Column | str) -> Column:
    """Mask the local part of an address; without '@' mask the whole value."""
    e = _col(value)
    at = F.instr(e, "@")
    local = e.substr(F.lit(1), at - 1)
    rest = e.substr(at, F.char_length(e))
    return F.when(e.isNull(), F.lit(None).cast("string")).when(
        at == 0, mask_text(e)).otherwise(F.concat(mask_text(local), rest))
