"""Versions of rows, and what held on a day."""

from pyspark.sql import functions as F

from shopstar.jobs import full_load
from shopstar.operators.history import add_extract, as_of
from shopstar.plans.history import HISTORIES, lines_at_purchase, record_extracts
from shopstar.session import new_scratch_dir
from shopstar.sources.parquet import read_sources

SCHEMA = "id string, city string, size double"


def _history(spark, *extracts):
    history = None
    for day, rows in extracts:
        history = add_extract(history, spark.createDataFrame(rows, SCHEMA), "id", day)
    return history


def test_only_changes_make_versions(spark):
    first = [("same", "x", 1.0), ("null", None, 1.0), ("moved", "x", 1.0), ("gone", "x", 1.0), ("back", "x", float("nan"))]
    second = [("same", "x", 1.0), ("null", None, 1.0), ("moved", "y", 1.0), ("new", "n", None), ("back", None, float("nan"))]
    third = [("same", "x", 1.0), ("null", "z", 1.0), ("moved", "y", 1.0), ("gone", "x", 1.0), ("back", "x", float("nan"))]
    found = _history(spark, ("2021-01-01", first), ("2022-01-01", second), ("2023-01-01", third))
    versions = {(r.id, r.city, r.valid_from and str(r.valid_from), r.valid_to and str(r.valid_to)) for r in found.collect()}
    assert versions == {
        ("same", "x", None, None),
        ("null", None, None, "2023-01-01"),
        ("null", "z", "2023-01-01", None),
        ("moved", "x", None, "2022-01-01"),
        ("moved", "y", "2022-01-01", None),
        ("gone", "x", None, None),
        ("new", "n", None, None),
        ("back", "x", None, "2022-01-01"),
        ("back", None, "2022-01-01", "2023-01-01"),
        ("back", "x", "2023-01-01", None),
    }
    assert found.count() == len(versions)


def test_rows_find_the_version_of_their_day(spark):
    history = _history(spark, ("2021-01-01", [("a", "old", 1.0)]), ("2022-01-01", [("a", "new", 1.0)]))
    days = ["1999-01-01", "2021-12-31", "2022-01-01", "2050-01-01", None]
    rows = spark.createDataFrame([(d, "a") for d in days] + [("2022-01-01", "nobody"), ("2022-01-01", None)], "day string, ref string")
    found = as_of(rows.withColumn("day", F.to_date("day")), history, ("ref", "id"), "day", ["city"]).collect()
    assert {(str(r.day), r.ref): r.city for r in found} == {
        ("1999-01-01", "a"): "old",
        ("2021-12-31", "a"): "old",
        ("2022-01-01", "a"): "new",
        ("2050-01-01", "a"): "new",
        ("None", "a"): "new",
        ("2022-01-01", "nobody"): None,
        ("2022-01-01", None): None,
    }


def test_lines_of_the_star_are_found_without_reading_it(spark, odd):
    """The rejected lines are few, and tell the same as the whole fact."""
    warehouse = full_load(spark, odd)
    sources = read_sources(spark, odd, list(HISTORIES))
    given = {name: rows.dropDuplicates([HISTORIES[name]]) for name, rows in sources.items()}
    lines = lines_at_purchase(warehouse, record_extracts(spark, {"2021-01-01": given}, new_scratch_dir(spark, "histories")))
    assert not warehouse.table("rejects", "fct_order_items").isEmpty()
    assert lines.count() == warehouse.star("fct_order_items").count()
    assert not [f for f in lines.inputFiles() if "/star/" in f]
