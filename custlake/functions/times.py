"""Lenient ISO-8601 time parsing and UTC text forms, as built-in expressions.

A time counts only when it has the shape ``yyyy-MM-ddTHH:mm:ss`` with an
optional fraction and an optional zone ``Z``, ``±HH``, ``±HHmm`` or ``±HH:mm``;
text without a zone is UTC.  Anything else, including impossible dates, is
null.  The shape check comes first because Spark's own cast would also accept
bare years and space-separated forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: date, 'T', time, optional fraction, optional zone.
ISO_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)\z"
# Run ids are the run's UTC start as yyyyMMdd'T'HHmmss'Z'.
RUN_ID_PATTERN = "yyyyMMdd'T'HHmmss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c) -> Column:
    """Parse ISO text to a timestamp (an instant, shown in UTC), or null."""
    c = _col(c)
    zoned = F.when(c.rlike(_HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_TIME_SHAPE), zoned.try_cast("timestamp"))


def parse_strict_time(c) -> Column:
    """The narrow pattern ``yyyy-MM-dd'T'HH:mm:ssX``: whole seconds and a zone."""
    return F.try_to_timestamp(_col(c), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def parse_local_time(c) -> Column:
    """Shop time ``yyyy-MM-dd HH:mm:ss`` without a zone, read as UTC."""
    return F.try_to_timestamp(_col(c), F.lit("yyyy-MM-dd HH:mm:ss"))


def run_instant(run_id) -> Column:
    """A run's start instant from its id."""
    return F.try_to_timestamp(_col(run_id), F.lit(RUN_ID_PATTERN))


def utc_iso_text(ts, offset: str = "+00:00") -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` and the offset, with six fraction digits only when non-zero.

    Needs the session time zone to be UTC.
    """
    ts = _col(ts)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(
        ts.isNotNull(),
        F.concat(whole, F.when(frac != "000000", F.concat(F.lit("."), frac))
                 .otherwise(F.lit("")), F.lit(offset)),
    )


def millis_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in the session zone (UTC), or null."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSS")


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def duck_time(expr: str) -> str:
    """The same parse written for DuckDB, returning a UTC ``TIMESTAMP``.

    Used by the DuckDB SQL that tests compare the Spark jobs with.
    """
    zone = (
        f"CASE WHEN regexp_matches({expr}, 'Z$') THEN regexp_replace({expr}, 'Z$', '+00:00') "
        f"WHEN regexp_matches({expr}, '[+-]\\d{{2}}:\\d{{2}}$') THEN {expr} "
        f"WHEN regexp_matches({expr}, '[+-]\\d{{4}}$') "
        f"THEN regexp_replace({expr}, '([+-]\\d{{2}})(\\d{{2}})$', '\\1:\\2') "
        f"WHEN regexp_matches({expr}, '[+-]\\d{{2}}$') THEN {expr} || ':00' "
        f"ELSE {expr} || '+00:00' END"
    )
    shape = ISO_TIME_SHAPE.replace("\\", "\\")
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{shape}') "
        f"THEN timezone('UTC', TRY_CAST({zone} AS TIMESTAMPTZ)) END)"
    )
