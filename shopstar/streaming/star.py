"""Keep the whole star current while orders, lines, payments and reviews stream in.

The four tables are read by one query, so one checkpoint covers them and
their rows may arrive in any order.  Each micro-batch is a warehouse run: it
is merged into the last committed warehouse and written as the next one.  A
line, payment or review whose order is still to come waits in staging, is
reported in ``rejects`` and enters its fact with the run that brings the order.

A micro-batch counts once its warehouse is committed.  One that is repeated
after a stop finds its warehouse committed and is skipped, or starts again
from the warehouse before it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.elt import RunOptions, Warehouse, remove_own_folder, run_elt
from ..session import new_scratch_dir
from ..sources.parquet import read_sources
from ..tables import CHILD_TABLES, MASTER_TABLES
from .jobs import read_table_stream

STREAMED = ("shop_orders", *CHILD_TABLES)
MONEY = "decimal(20,2)"


class StarStream:
    """The warehouses that a stream writes under ``root``, one per micro-batch.

    ``masters`` are the five tables that are read whole with every
    micro-batch.  A warehouse is removed once two later ones are committed,
    unless an earlier run of the stream wrote it.
    """

    def __init__(self, spark: SparkSession, root: str, masters: dict[str, DataFrame], opts: RunOptions | None = None):
        self.spark, self.root, self.masters = spark, root.rstrip("/"), masters
        self.opts = opts or RunOptions()
        self._written: list[str] = []

    def _folder(self, epoch: int) -> str:
        return f"{self.root}/warehouse-{epoch:09d}"

    def latest(self, before: int | None = None) -> str | None:
        """The newest committed warehouse, or the newest of the micro-batches before ``before``."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/warehouse-*")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        names = sorted((f.getPath().getName() for f in found), reverse=True)
        older = (f"{self.root}/{n}" for n in names if before is None or f"{self.root}/{n}" < self._folder(before))
        return next((f for f in older if Warehouse(self.spark, f).committed()), None)

    def process(self, batch: DataFrame, epoch: int) -> None:
        """Merge one micro-batch of all four tables."""
        out = self._folder(epoch)
        if Warehouse(self.spark, out).committed():
            return
        # The source files are read once; each table then reads its own part.
        arrived = f"{self.root}/arrived-{epoch:09d}"
        batch.write.mode("overwrite").partitionBy("table_name").parquet(arrived)
        parts = self.spark.read.schema(batch.schema).parquet(arrived)
        tables = {t: parts.where(F.col("table_name") == t).select(f"{t}.*") for t in STREAMED}
        opts = RunOptions(**{**vars(self.opts), "run_ts": _dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")})
        run_elt(self.spark, self.masters | tables, out, prev=self.latest(epoch), opts=opts, full=True)
        remove_own_folder(self.spark, arrived)
        self._written.append(out)
        if len(self._written) > 2:
            remove_own_folder(self.spark, self._written.pop(0))

    def run(self, streams: dict[str, DataFrame]) -> Warehouse:
        """Read what has arrived since the last run; returns the current warehouse."""
        parts = [streams[t].select(F.lit(t).alias("table_name"), F.struct("*").alias(t)) for t in STREAMED]
        together = parts[0]
        for part in parts[1:]:
            together = together.unionByName(part, allowMissingColumns=True)
        writer = together.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()
        current = self.latest()
        if current is None:
            raise ValueError("no row has arrived yet")
        return Warehouse(self.spark, current)


def order_totals(star: dict[str, DataFrame]) -> DataFrame:
    """One row per order of the star: its status, and the number and value of its lines, payments and reviews."""

    def per_order(fact: str, count: str, total: str | None = None, value: str | None = None) -> DataFrame:
        sums = [F.sum(value).cast(MONEY).alias(total)] if value else []
        return star[fact].groupBy("order_id").agg(F.count(F.lit(1)).alias(count), *sums)

    found = star["fct_order"].join(F.broadcast(star["dim_order_status"].select("status_id", "status_code")), "status_id")
    found = found.join(per_order("fct_order_items", "items", "revenue", "price"), "order_id", "left")
    found = found.join(per_order("fct_order_payments", "payments", "paid", "payment_value"), "order_id", "left")
    found = found.join(per_order("fct_order_reviews", "reviews"), "order_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("items", "payments", "reviews")}
    sums = {c: F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("revenue", "paid")}
    return found.withColumns(counts | sums).select("order_nk", "status_code", "items", "revenue", "payments", "paid", "reviews")


def star_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Totals per order after streaming all order files in ``folder`` into the star; a known ``root`` is resumed."""
    root = root or new_scratch_dir(spark, "stream-star")
    stream = StarStream(spark, root, read_sources(spark, folder, MASTER_TABLES))
    warehouse = stream.run({t: read_table_stream(spark, folder, t) for t in STREAMED})
    return order_totals(warehouse.star_tables())
