"""Full and incremental extraction of the nine source tables.

The high-water mark is the latest purchase time among staged orders.  With
no mark everything is extracted (a full load).  With a mark, master tables
are taken in full and order tables incrementally: orders purchased strictly
after the mark (to the microsecond; a null time never qualifies) plus every
item, payment and review row of those orders, whatever their own dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import ts_literal
from ..sources.csv_extract import read_csv, write_csv
from ..tables import CHILD_TABLES, MASTER_TABLES, SOURCE_TABLES


def high_water_mark(stg_orders: DataFrame) -> DataFrame:
    """One row, ``mark``: the largest purchase time, or null when there is none."""
    return stg_orders.agg(F.max("order_purchase_timestamp").cast("timestamp_ntz").alias("mark"))


def mark_value(stg_orders: DataFrame) -> _dt.datetime | None:
    """The mark as a value on the driver (one aggregate row)."""
    return high_water_mark(stg_orders).first()["mark"]


def mark_text(mark: str | _dt.datetime | None) -> str | None:
    """ISO text of a mark, to the microsecond."""
    if mark is None or isinstance(mark, str):
        return mark
    return mark.isoformat(sep=" ", timespec="microseconds")


def new_orders(shop_orders: DataFrame, mark, until=None) -> DataFrame:
    """Orders purchased strictly after ``mark`` (and strictly before ``until``, if given).

    With neither bound every order is new.  An upper bound bounds the batch of
    a backfill run; a null purchase time never falls inside a bounded window.
    """
    ts = F.col("order_purchase_timestamp")
    if mark is not None:
        shop_orders = shop_orders.where(ts > ts_literal(mark_text(mark)))
    if until is not None:
        shop_orders = shop_orders.where(ts < ts_literal(mark_text(until)))
    return shop_orders


def children_of(child: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of a child table whose order_id belongs to ``orders`` (a semi join)."""
    return child.join(orders.select("order_id").distinct(), "order_id", "left_semi").select(*child.columns)


def extract(sources: dict[str, DataFrame], mark=None) -> dict[str, DataFrame]:
    """The batch for one run: everything, or master tables plus new orders and their children."""
    if mark is None:
        return dict(sources)
    batch = {t: sources[t] for t in MASTER_TABLES}
    orders = new_orders(sources["shop_orders"], mark)
    batch["shop_orders"] = orders
    for t in CHILD_TABLES:
        batch[t] = children_of(sources[t], orders)
    return batch


def extracted_rows_per_order(batch: dict[str, DataFrame]) -> DataFrame:
    """(table_name, order_id, rows) for every order table of an extracted batch."""
    parts = [
        batch[t].groupBy("order_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "order_id", "rows"
        )
        for t in ("shop_orders",) + CHILD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_to_csv(spark: SparkSession, sources: dict[str, DataFrame], folder: str, tables=SOURCE_TABLES) -> DataFrame:
    """Write one headed CSV extract per table under ``folder`` and count its rows.

    The count is taken from the extract as read back with the declared schema,
    so it also proves the file parses.
    """
    counts = []
    for t in tables:
        path = f"{folder.rstrip('/')}/{t}"
        write_csv(sources[t], path)
        counts.append((t, read_csv(spark, path, t).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
