import datetime as dt

from pyspark.sql import functions as F

from shopstar.functions import conform
from shopstar.functions.dates import date_key, key_to_date
from shopstar.functions.keys import surrogate_key
from shopstar.plans.star import Calendar, dim_date


def test_surrogate_key_recipe(spark):
    row = spark.createDataFrame([("c1",)], "k string").select(surrogate_key("dim_customer", "k").alias("id")).first()
    assert row.id == "95b0595b-4bf5-8d7e-8794-9493df8111c1"


def test_surrogate_key_separates_parts(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string")
    ids = [r.id for r in df.select(surrogate_key("t", "x", "y").alias("id")).collect()]
    assert len(set(ids)) == 2


def test_date_key_drops_time_and_keeps_null(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 3, 4, 10, 56),), (None,)], "ts timestamp_ntz")
    out = [r.k for r in df.select(date_key("ts").alias("k")).collect()]
    assert out == [20170304, None]
    back = spark.createDataFrame([(20170304,)], "k int").select(key_to_date("k").alias("d")).first().d
    assert back == dt.date(2017, 3, 4)


def test_calendar_size_weekends_and_spot_checks(spark):
    cal = dim_date(spark, Calendar())
    assert cal.count() == 29220
    assert cal.where("weekend_indr = 'weekend'").count() == 8348
    assert len(cal.columns) == 25
    expected = {
        19980101: ("1st", "Thursday", 1, "1998-W01", dt.date(1997, 12, 29), dt.date(1998, 3, 31)),
        19990101: ("1st", "Friday", 1, "1998-W53", dt.date(1998, 12, 28), dt.date(1999, 3, 31)),
        20000229: ("29th", "Tuesday", 5, "2000-W09", dt.date(2000, 2, 28), dt.date(2000, 3, 31)),
        20170101: ("1st", "Sunday", 1, "2016-W52", dt.date(2016, 12, 26), dt.date(2017, 3, 31)),
        20181231: ("31st", "Monday", 5, "2019-W01", dt.date(2018, 12, 31), dt.date(2018, 12, 31)),
        20771231: ("31st", "Friday", 5, "2077-W52", dt.date(2077, 12, 27), dt.date(2077, 12, 31)),
    }
    rows = cal.where(F.col("date_id").isin(list(expected))).collect()
    assert len(rows) == len(expected)
    for r in rows:
        got = (r.day_suffix, r.day_name, r.week_of_month, r.week_of_year_iso, r.first_day_of_week, r.last_day_of_quarter)
        assert got == expected[r.date_id]


def _python_day(d: dt.date) -> tuple:
    """All calendar attributes of a day, from the standard library."""
    iso = d.isocalendar()
    quarter = (d.month + 2) // 3
    after = lambda year, month: dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)
    ending = "th" if d.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(d.day % 10, "th")
    monday = d - dt.timedelta(days=d.weekday())
    return (
        *(int(d.strftime("%Y%m%d")), d, f"{d.day}{ending}", d.strftime("%A"), d.timetuple().tm_yday),
        *((d.day + 6) // 7, iso.week, f"{iso.year}-W{iso.week:02d}"),
        *(d.month, d.strftime("%B"), d.strftime("%b")),
        *(quarter, ["First", "Second", "Third", "Fourth"][quarter - 1], d.year),
        *(monday, monday + dt.timedelta(days=6), d.replace(day=1), after(d.year, d.month)),
        *(dt.date(d.year, 3 * quarter - 2, 1), after(d.year, 3 * quarter), dt.date(d.year, 1, 1), dt.date(d.year, 12, 31)),
        *(d.strftime("%m%Y"), d.strftime("%m%d%Y"), "weekend" if d.weekday() >= 5 else "weekday"),
    )


def test_every_calendar_column_matches_python_datetime(spark):
    rows = dim_date(spark, Calendar("2019-12-25", 800)).collect()
    assert len(rows) == 800
    for r in rows:
        assert tuple(r) == _python_day(r.date_actual)


def test_whole_number_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (2.7,), (None,)], "x double")
    assert [r.v for r in df.select(conform.whole_number("x").alias("v")).collect()] == [2, 4, 3, None]


def test_zip_text_and_money(spark):
    df = spark.createDataFrame([(1001, 13664.08)], "z bigint, m double")
    r = df.select(conform.zip_text("z").alias("z"), conform.money("m").alias("m")).first()
    assert r.z == "1001" and str(r.m) == "13664.08"


def test_money_bounds(spark):
    df = spark.createDataFrame([(99999999.99,), (99999999.995,), (100000000.0,), (-100000000.0,), (None,)], "m double")
    out = [r.v for r in df.select(conform.money_out_of_bounds("m").alias("v")).collect()]
    assert out == [False, True, True, True, False]
