"""Timestamp helpers that stay in TIMESTAMP_NTZ.

Spark's ``date_trunc`` returns a session-zone TIMESTAMP and ``window()`` drops
NULL times, so buckets are computed with interval arithmetic instead: the
result never depends on the session time zone and a NULL time stays NULL.
"""

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _seconds(ts: Column) -> Column:
    # Seconds with their fraction, exact to the microsecond.
    return F.extract(F.lit("SECOND"), ts)


def trunc_minute(ts) -> Column:
    """Drop seconds and fractions."""
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _seconds(ts))


def bucket_start(ts, minutes: int = 10) -> Column:
    """Start of the half-open bucket of ``minutes`` that holds ``ts``.

    ``minutes`` must divide 60 (10 gives 21:09:59.999 -> 21:00, 60 gives the
    hour).  NULL stays NULL.
    """
    if minutes <= 0 or 60 % minutes:
        raise ValueError("bucket width must divide 60 minutes")
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts) % F.lit(minutes), _seconds(ts))


# ISO-8601 forms accepted for creation times:
#   YYYY-MM-DDTHH:MM:SS[.f{1,6}][Z|+HH:MM|-HH:MM]   or   YYYY-MM-DD HH:MM:SS (UTC)
ISO_T_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ISO_SPACE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def parse_iso_timestamp(s) -> Column:
    """Parse ISO-8601 text into a UTC ``TIMESTAMP_NTZ``; anything else gives NULL.

    An offset is converted to UTC; impossible dates, hours, minutes or seconds
    give NULL.  Microseconds are kept exactly (the fraction becomes a decimal).
    """
    s = _col(s)
    t_form = s.rlike(ISO_T_PATTERN)
    space_form = s.rlike(ISO_SPACE_PATTERN)

    def part(i):
        return F.when(t_form, F.regexp_extract(s, ISO_T_PATTERN, i)).when(
            space_form, F.regexp_extract(s, ISO_SPACE_PATTERN, i) if i <= 6 else F.lit(""))

    year, month, day, hour, minute, sec = (part(i).cast("int") for i in range(1, 7))
    frac = part(7)
    seconds = F.concat(part(6), F.when(frac == "", F.lit(".0")).otherwise(frac)).cast("decimal(8,6)")
    local = F.when(sec < 60, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds))
    zone = part(8)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(zone, 2, 2).cast("int")
    off_m = F.substring(zone, 5, 2).cast("int")
    valid_zone = (zone == "") | (zone == "Z") | ((off_h <= 23) & (off_m <= 59))
    offset = F.when((zone == "") | (zone == "Z"), F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0))) \
        .otherwise(F.make_dt_interval(F.lit(0), sign * off_h, sign * off_m, F.lit(0)))
    return F.when(valid_zone, local - offset)
