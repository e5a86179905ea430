"""Date and time rules of the feeds.

Results feeds give a local (UK) date ``dd/MM/yyyy`` or ``dd/MM/yy`` and an
optional ``HH:MM`` wall time.  Kickoffs without a usable time are at 15:00.
Local times are converted to UTC instants with the UK daylight-saving rules.
Seasons start on 1 August and are named ``YYYY/YY``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_TIME_ZONE = "Europe/London"
MICROS_PER_DAY = 86_400_000_000

def feed_date(date_text: Column) -> Column:
    """The local calendar date of 'dd/MM/yyyy' or 'dd/MM/yy' text, or NULL when it is not a real date.

    Strict patterns: two-digit day and month, and a four- or two-digit year
    (20yy).  Impossible dates such as 31/02 give NULL.
    """
    t = F.trim(date_text)
    # The length tells the pattern; trying one after the other would cost an exception per short date.
    short = F.try_to_timestamp(t, F.lit("dd/MM/yy"))
    return F.to_date(F.when(F.length(t) == 8, short).otherwise(F.try_to_timestamp(t, F.lit("dd/MM/yyyy"))))


def feed_wall_time(time_text: Column) -> Column:
    """Minutes after midnight of a valid 'HH:MM' time text, else of the default 15:00."""
    t = F.try_to_timestamp(F.trim(time_text), F.lit("HH:mm"))
    return F.coalesce(F.hour(t) * 60 + F.minute(t), F.lit(15 * 60))


def local_kickoff_utc(local_date: Column, wall_minutes: Column) -> Column:
    """UTC instant of a UK local date and wall time (minutes after midnight)."""
    local = F.make_timestamp(
        F.year(local_date), F.month(local_date), F.dayofmonth(local_date),
        (wall_minutes / 60).cast("int"), wall_minutes % 60, F.lit(0),
    )
    return F.to_utc_timestamp(local, FEED_TIME_ZONE)


def season_of_date(d: Column) -> Column:
    """Season 'YYYY/YY' containing a date; seasons start on 1 August."""
    start = F.when(F.month(d) >= 8, F.year(d)).otherwise(F.year(d) - 1)
    return F.format_string("%d/%02d", start, (start + 1) % 100)


def season_from_feed_file(feed_file: Column) -> Column:
    """'2324/K1.csv' -> '2023/24'."""
    code = F.regexp_extract(feed_file, r"^(\d{2})(\d{2})/", 0)
    a = F.regexp_extract(feed_file, r"^(\d{2})(\d{2})/", 1)
    b = F.regexp_extract(feed_file, r"^(\d{2})(\d{2})/", 2)
    return F.when(code != "", F.concat(F.lit("20"), a, F.lit("/"), b))


def season_from_start_year(year_text: Column) -> Column:
    """'2023' -> '2023/24', the naming of xG pages."""
    y = year_text.try_cast("int")
    return F.when(y.isNotNull(), F.format_string("%d/%02d", y, (y + 1) % 100))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole 24-hour periods elapsed, floored (not calendar days)."""
    return F.floor((epoch_micros(later) - epoch_micros(earlier)) / F.lit(MICROS_PER_DAY)).cast("int")
