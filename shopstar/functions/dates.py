"""Calendar functions: date keys and the 25 attributes of the date dimension.

All are built-in Spark expressions.  Pattern letters are avoided where Spark
and the usual SQL spellings disagree (``yyyymmdd`` reads ``mm`` as minutes,
``W`` and ``ISOYEAR`` are not supported), so keys and ISO weeks are computed
arithmetically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def date_key(x: str | Column) -> Column:
    """``yyyymmdd`` integer of the calendar day of a date or timestamp; null stays null."""
    d = F.to_date(_c(x))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(x: str | Column) -> Column:
    """Inverse of :func:`date_key`."""
    k = _c(x)
    return F.make_date(
        (k / 10000).cast("int"), ((k % 10000) / 100).cast("int"), (k % 100).cast("int")
    )


def day_suffix(d: Column) -> Column:
    """Unpadded ordinal day of month: 1st, 2nd, 3rd, 4th, 11th, 21st, 22nd, 23rd."""
    day = F.dayofmonth(d)
    suffix = (
        F.when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
        .otherwise("th")
    )
    return F.concat(day.cast("string"), suffix)


def week_of_month(d: Column) -> Column:
    """Days 1-7 are week 1, 8-14 week 2, whatever the weekday."""
    return (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int")


def iso_year(d: Column) -> Column:
    """ISO-8601 week-numbering year: the year of the Thursday of the date's week."""
    return F.year(F.date_add(d, 3 - F.weekday(d)))


def week_of_year_iso(d: Column) -> Column:
    """``YYYY-Www`` label of the ISO week, e.g. ``2016-W52`` for 2017-01-01."""
    return F.format_string("%d-W%02d", iso_year(d), F.weekofyear(d))


def quarter_name(d: Column) -> Column:
    """First, Second, Third or Fourth."""
    return F.element_at(F.array(*[F.lit(x) for x in ("First", "Second", "Third", "Fourth")]), F.quarter(d))


def calendar_columns(d: Column) -> list[Column]:
    """The 25 date-dimension columns of the day ``d``, in table order."""
    q_start = F.trunc(d, "quarter")
    return [
        date_key(d).alias("date_id"),
        d.alias("date_actual"),
        day_suffix(d).alias("day_suffix"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofyear(d).alias("day_of_year"),
        week_of_month(d).alias("week_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        week_of_year_iso(d).alias("week_of_year_iso"),
        F.month(d).alias("month_actual"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        F.quarter(d).alias("quarter_actual"),
        quarter_name(d).alias("quarter_name"),
        F.year(d).alias("year_actual"),
        F.date_sub(d, F.weekday(d)).alias("first_day_of_week"),
        F.date_add(d, 6 - F.weekday(d)).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        q_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(q_start, 2)).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMddyyyy").alias("mmddyyyy"),
        F.when(F.weekday(d) >= 5, "weekend").otherwise("weekday").alias("weekend_indr"),
    ]


def month_start(x: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_c(x)), "month")
