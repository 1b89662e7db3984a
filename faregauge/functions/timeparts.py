"""Time parts of a trip's start time.

Start times are wall-clock text such as ``01/06/2020 08:15:00 AM`` with no
zone.  The parts are cut from the text once it is proven valid, so no
session time zone or daylight-saving rule can move a trip to another hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregauge.functions.calendar import hour_of_day

# MM/dd/yyyy hh:mm:ss AM|PM with two-digit fields.
START_TIME_LAYOUT = (
    r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} "
    r"(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)$"
)


def start_date(start_time: Column) -> Column:
    """The calendar date of a valid start time, else NULL (impossible dates too)."""
    return F.when(start_time.rlike(START_TIME_LAYOUT),
                  F.try_to_date(F.substring(start_time, 1, 10), "MM/dd/yyyy"))


def valid_start(start_time: Column) -> Column:
    """True when the start time is a real MM/dd/yyyy hh:mm:ss AM/PM time."""
    return F.coalesce(start_date(start_time).isNotNull(), F.lit(False))


def time_parts(start_time: Column) -> dict[str, Column]:
    """year, month_num, service_date, day_of_week and hour ('08AM').

    All parts are NULL together when the start time is not valid.
    """
    date = start_date(start_time)
    ok = date.isNotNull()
    return {
        "year": F.when(ok, F.substring(start_time, 7, 4)),
        "month_num": F.when(ok, F.substring(start_time, 1, 2)),
        "service_date": date,
        "day_of_week": F.dayofweek(date),
        "hour": F.when(ok, F.concat(F.substring(start_time, 12, 2), F.substring(start_time, 21, 2))),
    }


def date_parts(date: Column) -> dict[str, Column]:
    """year, month_num and day_of_week as ``time_parts`` gives them for a start time on ``date``."""
    return {"year": F.date_format(date, "yyyy"), "month_num": F.date_format(date, "MM"), "day_of_week": F.dayofweek(date)}


def with_time_parts(trips, column: str = "start_time"):
    """Adds the time parts of ``column`` to a trip DataFrame."""
    return trips.withColumns(time_parts(F.col(column)))


def start_hour(start_time: Column) -> Column:
    """0 to 23 for a valid start time, else NULL."""
    return hour_of_day(time_parts(start_time)["hour"])


def start_second(start_time: Column) -> Column:
    """Wall-clock seconds since 1970 of a valid start time, else NULL."""
    days = F.datediff(start_date(start_time), F.lit("1970-01-01").cast("date")).cast("long")
    minutes, seconds = (F.substring(start_time, at, 2).try_cast("long") for at in (15, 18))
    return ((days * 24 + start_hour(start_time)) * 60 + minutes) * 60 + seconds


def wall_clock(second: Column) -> Column:
    """The wall-clock time of ``start_second``; seconds after the year 9999 become its end."""
    second = F.least(second, F.lit(253402300799))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.floor(second / 86400).cast("int"), F.lit(0), F.lit(0), F.pmod(second, F.lit(86400)).cast("decimal(18,6)"))
