import datetime as dt

from shopstar.plans.elt import STAR_TABLES
from shopstar.tables import SOURCE_SCHEMAS, SOURCE_TABLES, STAGING_ORDER

AUDIT = ("created_at", "updated_at", "run_ts")


def source_df(spark, table, rows):
    """A source table from dicts; missing columns are null."""
    schema = SOURCE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ts(s):
    return dt.datetime.fromisoformat(s)


def warehouse_tables(wh):
    """Every table of a warehouse by layer and name."""
    layers = {"landing": SOURCE_TABLES, "staging": STAGING_ORDER, "star": STAR_TABLES, "quarantine": STAGING_ORDER}
    layers |= {"dropped": ["stg_order_items"], "rejects": [t for t in STAR_TABLES if t.startswith("fct")]}
    return {(layer, t): wh.table(layer, t) for layer, names in layers.items() for t in names}


def same_rows(a, b, without=AUDIT):
    """Whether two tables hold the same rows as often, by default whenever they were written."""
    a, b = (d.drop(*without) for d in (a, b))
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()
