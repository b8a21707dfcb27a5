"""Calendar attributes of a date, as published in the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_COLUMNS = (
    "date_key",
    "year",
    "month",
    "month_name",
    "quarter",
    "day_of_week",
    "day_name",
    "weekend_flag",
)


def calendar_attributes(date_col: Column) -> list[Column]:
    """Columns ``date_key`` .. ``weekend_flag`` for a date column.

    Month and day names are English and blank-padded to nine characters, the
    width of the longest name; the week starts on Sunday (0) and Saturday is 6.
    """
    dow = (F.dayofweek(date_col) - 1).cast("bigint")
    return [
        date_col.alias("date_key"),
        F.year(date_col).cast("bigint").alias("year"),
        F.month(date_col).cast("bigint").alias("month"),
        F.rpad(F.date_format(date_col, "MMMM"), 9, " ").alias("month_name"),
        F.quarter(date_col).cast("bigint").alias("quarter"),
        dow.alias("day_of_week"),
        F.rpad(F.date_format(date_col, "EEEE"), 9, " ").alias("day_name"),
        F.when(dow.isin(0, 6), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("weekend_flag"),
    ]


def month_start(date_col: Column) -> Column:
    """First day of the month of a date (a date, not a timestamp)."""
    return F.trunc(date_col, "month")


def months_apart(later_month: Column, earlier_month: Column) -> Column:
    """Whole calendar months between two month starts."""
    return (
        (F.year(later_month) - F.year(earlier_month)) * 12 + F.month(later_month) - F.month(earlier_month)
    ).cast("int")


CALENDAR_SQL_COLUMNS = """
    d AS date_key,
    CAST(year(d) AS BIGINT) AS year,
    CAST(month(d) AS BIGINT) AS month,
    rpad(monthname(d), 9, ' ') AS month_name,
    CAST(quarter(d) AS BIGINT) AS quarter,
    CAST(dayofweek(d) AS BIGINT) AS day_of_week,
    rpad(dayname(d), 9, ' ') AS day_name,
    CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekend_flag"""
