"""Calendar lookups: month names, day types and 12-hour labels.

The month and day-type dimensions are tiny and fixed, so besides the
DataFrame form (for SQL users) they are applied as inline map lookups, which
stay inside whole-stage code generation and need no join at all.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
# Day of week as Spark numbers it (1 = Sunday ... 7 = Saturday) to day type;
# holidays are not special.
DAY_TYPES = {1: "Weekend", 2: "Weekday", 3: "Weekday", 4: "Weekday", 5: "Weekday", 6: "Weekday", 7: "Weekend"}


def month_name(month_num: Column) -> Column:
    """'01' -> 'January'; NULL or anything else -> NULL."""
    lookup = F.create_map(*chain.from_iterable(
        (F.lit(f"{i:02d}"), F.lit(name)) for i, name in enumerate(MONTH_NAMES, start=1)))
    return F.try_element_at(lookup, month_num)


def month_name_of_number(month: Column) -> Column:
    """1 -> 'January' for an integer month."""
    return month_name(F.lpad(month.cast("string"), 2, "0"))


def month_number(name: Column) -> Column:
    """'January' -> 1 for sorting; other text -> NULL."""
    lookup = F.create_map(*chain.from_iterable(
        (F.lit(name), F.lit(i)) for i, name in enumerate(MONTH_NAMES, start=1)))
    return F.try_element_at(lookup, name)


def day_type(day_of_week: Column) -> Column:
    """Spark day of week (1 = Sunday) -> 'Weekend' or 'Weekday'; NULL stays NULL."""
    return F.when(day_of_week.isin(1, 7), F.lit("Weekend")).when(
        day_of_week.between(2, 6), F.lit("Weekday"))


def hour_label(hour_of_day: Column) -> Column:
    """0..23 -> '12AM', '01AM', ..., '12PM', ..., '11PM'."""
    twelve = F.pmod(hour_of_day + 11, F.lit(12)) + 1
    return F.concat(F.lpad(twelve.cast("string"), 2, "0"),
                    F.when(hour_of_day < 12, F.lit("AM")).otherwise(F.lit("PM")))


def hour_of_day(label: Column) -> Column:
    """'08AM' -> 8, '12AM' -> 0, '12PM' -> 12; other text -> NULL."""
    digits = F.substring(label, 1, 2).try_cast("int")
    suffix = F.substring(label, 3, 2)
    valid = label.rlike("^(0[1-9]|1[0-2])(AM|PM)$")
    return F.when(valid, F.pmod(digits, F.lit(12)) + F.when(suffix == "PM", 12).otherwise(0))


def hours_frame(spark: SparkSession) -> DataFrame:
    """The 24 hours of a day: hour_of_day (int) and its label."""
    return (spark.range(24)
            .select(F.col("id").cast("int").alias("hour_of_day"))
            .withColumn("hour", hour_label(F.col("hour_of_day"))))
