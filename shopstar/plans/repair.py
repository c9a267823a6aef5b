"""Mend a stored warehouse where incremental runs cannot.

An increment only sees orders newer than its mark.  Two kinds of difference
stay behind:

* the source changed under old orders: rows were corrected, came late or were
  deleted.  :func:`sync` compares the whole source with the warehouse;
* rows were refused, or dropped for an unknown product, and their cause has
  been repaired since.  :func:`refused` gives these rows back as they were
  received, and :func:`replay` loads them without another extraction.

Both write a new warehouse and leave the stored one as it is, so a failed run
costs nothing.  Rows that stay keep their surrogates and ``created_at``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import surrogate_key
from ..operators.checks import key_text
from ..operators.merge import ts_literal
from ..tables import SOURCE_SCHEMAS, STAGING_ORDER, STAGING_SPECS
from . import star as S
from .elt import STAR_TABLES, RunOptions, Warehouse, _parallel, run_elt
from .staging import refused_rows

TABLES = [("staging", t) for t in STAGING_ORDER] + [("star", t) for t in STAR_TABLES]


def _stored(spark: SparkSession, root: str, run_ts: str) -> Warehouse:
    """The committed warehouse at ``root``; a run at ``run_ts`` can tell its own rows from those stored there."""
    stored = Warehouse(spark, root)
    meta = stored.meta()
    if meta is None:
        raise ValueError(f"warehouse {root} has no committed run")
    if dt.datetime.fromisoformat(run_ts) <= meta["run_ts"]:
        raise ValueError(f"the run time must be later than {meta['run_ts']}, that of the stored warehouse")
    return stored


def _written(column: str, run_ts: str) -> Column:
    return F.col(column) == ts_literal(run_ts)


def sync(spark: SparkSession, sources: dict[str, DataFrame], root: str, out: str, opts: RunOptions) -> DataFrame:
    """Write the warehouse at ``root`` to ``out`` as a full load of ``sources`` would give it.

    Returns ``layer, table_name, added, changed, removed, rows`` for every
    staging and star table.  A row has changed if any attribute or reference
    differs, null included; only then its ``updated_at`` moves.  A second sync
    with the same sources changes nothing.
    """
    before = _stored(spark, root, opts.run_ts)
    run_elt(spark, sources, out, prev=root, opts=replace(opts, complete=True), full=True)
    after = Warehouse(spark, out)

    def compare(layer: str, name: str) -> tuple:
        table = after.table(layer, name)
        if "created_at" not in table.columns:  # the calendar is carried over
            return (layer, name, 0, 0, 0, table.count())
        new, touched = _written("created_at", opts.run_ts), _written("updated_at", opts.run_ts)
        found = table.agg(F.count_if(new), F.count_if(touched & ~new), F.count(F.lit(1)))
        added, changed, rows = found.first()
        return (layer, name, added, changed, before.table(layer, name).count() - (rows - added), rows)

    report = _parallel([lambda t=t: compare(*t) for t in TABLES])
    return spark.createDataFrame(report, "layer string, table_name string, added bigint, changed bigint, removed bigint, rows bigint")


def refused(warehouse: Warehouse) -> dict[str, DataFrame]:
    """What the last run refused or dropped, by source table and with its columns."""
    rows = {spec.source: refused_rows(spec, warehouse.table("quarantine", name)) for name, spec in STAGING_SPECS.items()}
    lines = rows["order_items"]
    rows["order_items"] = lines.unionByName(warehouse.table("dropped", "stg_order_items").select(lines.columns))
    return rows


def replay(spark: SparkSession, root: str, out: str, repaired: dict[str, DataFrame], opts: RunOptions) -> DataFrame:
    """Load ``repaired`` rows into the warehouse at ``root`` and write the result to ``out``.

    ``repaired`` holds the rows of :func:`refused`, mended, and new master rows
    that others waited for, by source table.  Rows with another fault are in
    the new warehouse's quarantine again; loaded ones are not.  The star follows:
    lines, payments and reviews that waited for a refused order find it now.

    Returns ``layer, table_name, key_value`` for every row that staging and the
    star gained; a star row has the key of its staged row.
    """
    stored = _stored(spark, root, opts.run_ts)
    batch = {t: spark.createDataFrame([], schema) for t, schema in SOURCE_SCHEMAS.items()} | repaired
    # Lines are checked against the landed products, so these must be all there are.
    products = stored.table("landing", "products")
    batch["products"] = products.join(batch["products"], "product_id", "left_anti").select(products.columns).unionByName(batch["products"])
    run_elt(spark, batch, out, prev=root, opts=opts, full=True)
    gained = [_gained(Warehouse(spark, out), layer, name, opts.run_ts) for layer, name in TABLES if name != "dim_date"]
    return reduce(DataFrame.unionByName, gained)


def _gained(warehouse: Warehouse, layer: str, name: str, run_ts: str) -> DataFrame:
    """Keys of the rows that a run added to a table."""
    rows = warehouse.table(layer, name).where(_written("created_at", run_ts))
    if name in S.FACTS:
        staged = "stg_orders" if name == "fct_order" else name.replace("fct", "stg")
        keys, surrogate = STAGING_SPECS[staged].key, S.FACTS[name][0]
        sources = warehouse.staging(staged).select(surrogate_key(name, *keys).alias("_id"), key_text(keys).alias("key_value"))
        rows, key = sources.join(rows.select(F.col(surrogate).alias("_id")), "_id", "left_semi"), F.col("key_value")
    elif name in S.DIMENSIONS:
        key = F.col(S.DIMENSIONS[name][1])
    else:
        key = key_text(STAGING_SPECS[name].key) if layer == "staging" else F.col("status_code")
    return rows.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), key.alias("key_value"))
