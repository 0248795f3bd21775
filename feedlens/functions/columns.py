"""Column-level building blocks.

All of them are plain Spark expressions, so they stay inside whole-stage code
generation and let Catalyst push the time filters down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Labels of the dimension report, as the report table has always stored them.
FEMALE, MALE = "female", "male"
# Age bands: up to 17, 18-30, 31-50, over 50 (null ages fall in the last band).
AGE_BANDS = ("до 18", "18-30", "31-50", "50+")

VIEW, LIKE = "view", "like"


def col(c: str | Column) -> Column:
    """A column by name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> dt.date:
    """A date from a date, a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def today() -> dt.date:
    """The current UTC date, which the jobs' days are counted in."""
    return dt.datetime.now(UTC).date()


def utc_midnight(day: dt.date | str) -> dt.datetime:
    """Start of a calendar day as an aware UTC instant."""
    return dt.datetime.combine(as_date(day), dt.time.min, tzinfo=UTC)


def utc_instant(value: dt.datetime | str) -> dt.datetime:
    """An aware instant; naive values and strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value


def utc_day(ts: str | Column = "time") -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    seconds = F.unix_seconds(col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def bucket_start(ts: str | Column = "time", seconds: int = 1800) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds the timestamp."""
    s = F.unix_seconds(col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def time_between(ts: str | Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end`` on the raw timestamp, which Parquet can push down."""
    c = col(ts)
    return (c >= F.lit(utc_instant(start))) & (c < F.lit(utc_instant(end)))


def on_days(ts: str | Column, first_day, last_day) -> Column:
    """Timestamp falls on a UTC day from ``first_day`` to ``last_day`` inclusive."""
    end = utc_midnight(as_date(last_day) + dt.timedelta(days=1))
    return time_between(ts, utc_midnight(first_day), end)


def during(df, first_day, last_day, ts: str = "time"):
    """Rows of ``df`` whose timestamp falls on a UTC day from ``first_day`` to ``last_day``.

    The range is written on the raw timestamp, which Parquet can push down;
    when ``df`` also carries a ``day`` column (as the day-partitioned tables of
    the validated loads do), the same range on ``day`` prunes whole partitions.
    """
    cond = on_days(ts, first_day, last_day)
    if "day" in df.columns:
        cond = cond & F.col("day").between(F.lit(as_date(first_day)), F.lit(as_date(last_day)))
    return df.where(cond)


def gender_label(gender: str | Column = "gender") -> Column:
    """0 is female; anything else, null included, is male."""
    return F.when(col(gender) == 0, F.lit(FEMALE)).otherwise(F.lit(MALE))


def age_band(age: str | Column = "age") -> Column:
    """First matching band of AGE_BANDS; a null age takes the last band."""
    a = col(age)
    return (F.when(a <= 17, F.lit(AGE_BANDS[0]))
            .when(a <= 30, F.lit(AGE_BANDS[1]))
            .when(a <= 50, F.lit(AGE_BANDS[2]))
            .otherwise(F.lit(AGE_BANDS[3])))


def count_action(name: str, action: str | Column = "action") -> Column:
    """Rows whose action is exactly ``name`` (case and blanks matter)."""
    return F.count_if(col(action) == F.lit(name))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when the denominator is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def finite(c: str | Column) -> Column:
    """True for a non-null, non-NaN value."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x)
