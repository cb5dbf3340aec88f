"""Zone-free time arithmetic on TIMESTAMP_NTZ columns.

Differences count unit boundaries crossed, the convention of warehouse DATETIME_DIFF:
both ends are truncated to the unit and then subtracted, so 10:50 to 11:10 two days
later is 49 hours. Every value is built from calendar fields (date, hour, minute) in
long arithmetic, so it never passes through the session time zone and a
daylight-saving night changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: ColumnOrName) -> Column:
    """The calendar date written in a zone-free timestamp."""
    return F.to_date(_col(ts))


def epoch_day(ts: ColumnOrName) -> Column:
    """Days from 1970-01-01 to the timestamp's calendar date."""
    return F.unix_date(calendar_date(ts)).cast("long")


def epoch_hour(ts: ColumnOrName) -> Column:
    """Index of the whole hour holding the timestamp, counted from 1970-01-01 00:00."""
    c = _col(ts)
    return epoch_day(c) * 24 + F.hour(c).cast("long")


def epoch_minute(ts: ColumnOrName) -> Column:
    """Index of the whole minute holding the timestamp, counted from 1970-01-01 00:00."""
    c = _col(ts)
    return epoch_hour(c) * 60 + F.minute(c).cast("long")


def minute_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries crossed from start to end; negative when end comes first."""
    return epoch_minute(end) - epoch_minute(start)


def hour_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hour boundaries crossed from start to end; negative when end comes first."""
    return epoch_hour(end) - epoch_hour(start)


def add_days(ts: ColumnOrName, days: int) -> Column:
    """Shift a timestamp by whole days of 24 hours, keeping the clock time."""
    return _col(ts) + F.make_dt_interval(F.lit(days))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds from 1970-01-01 00:00, exact, from the timestamp's calendar fields."""
    c = _col(ts)
    second_micros = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return epoch_minute(c) * 60_000_000 + second_micros


def time_bucket(ts: ColumnOrName, bucket_hours: int) -> Column:
    """Index of the bucket of bucket_hours whole hours that holds the timestamp."""
    return F.floor(epoch_hour(ts) / F.lit(bucket_hours)).cast("long")
