"""Structured Streaming jobs over source files as they arrive.

Sources are file streams with the declared schema (never inferred).  Every
query keeps a checkpoint, so a restart resumes exactly where the last
committed micro-batch ended: input is neither lost nor repeated.

Sinks
-----
* Row streams (deduplicated reviews, delivery alerts) use the Parquet file
  sink, which is exactly-once together with the checkpoint.
* Aggregates and merges use ``foreachBatch`` and write each micro-batch's
  output to ``<sink>/epoch=<id>`` with overwrite, so a micro-batch that is
  retried after a failure replaces its own output instead of adding to it.
  The current table is the latest epoch's row per key.
* Staging merges apply the batch staging rules to each micro-batch and store
  only the rows of keys the micro-batch touched; the merge reads the stored
  rows of just those keys.  Quarantined rows go to their own sink.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..plans.staging import ACCEPTED, CONFLICT, DROPPED, merge_staging, prepare, quarantine_rows
from ..session import new_scratch_dir
from ..sources.parquet import read_source
from ..tables import SOURCE_SCHEMAS, STAGING_SPECS


def read_table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``table`` as ``<table>*.parquet`` arrive in ``folder``, each a file or a folder of files."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def latest_per_key(
    spark: SparkSession, sink: str, keys: list[str], schema, from_epoch: int | None = None, before: int | None = None
) -> DataFrame:
    """The current table of an epoch-partitioned sink: each key's row from its latest epoch.

    ``from_epoch`` skips older epochs (partition pruning), for sinks whose
    epoch ``from_epoch`` holds a full snapshot.  ``before`` leaves out that
    epoch and later ones.
    """
    try:
        df = spark.read.parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if from_epoch is not None:
        df = df.where(F.col("epoch") >= from_epoch)
    if before is not None:
        df = df.where(F.col("epoch") < before)
    rest = [c for c in df.columns if c not in keys and c != "epoch"]
    best = F.max_by(F.struct(*rest), "epoch").alias("_r")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_r.{c}") for c in rest])


def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_instant(col: str):
    """A wall-clock (zone-less) timestamp as the instant of that wall clock in UTC.

    Event-time operators need zoned timestamps; reading the wall clock as UTC
    keeps hour windows aligned to wall-clock hours whatever the session zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col(col)))


def wall_clock(col: str):
    """Inverse of :func:`utc_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.col(col)), _epoch_ntz())


def _write_epoch(df: DataFrame, sink: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")


class StagingStream:
    """Merge each micro-batch of a source table into its staging table.

    Each micro-batch stores only the merged rows of the keys it touched.
    Every ``snapshot_every`` micro-batches it stores the whole current table
    instead and records that epoch, so finding the current table reads the
    latest snapshot plus at most ``snapshot_every`` small deltas, however long
    the stream has run.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        products: DataFrame | None = None,
        snapshot_every: int = 20,
    ):
        self.spark, self.spec, self.root, self.products = spark, STAGING_SPECS[name], root, products
        self.sink, self.quarantine, self.dropped = f"{root}/table", f"{root}/quarantine", f"{root}/dropped"
        self.snapshots, self.snapshot_every = f"{root}/snapshots", snapshot_every

    def _last_snapshot(self, before: int | None = None) -> int | None:
        try:
            taken = self.spark.read.parquet(self.snapshots)
        except AnalysisException:
            return None
        return (taken if before is None else taken.where(F.col("epoch") < before)).agg(F.max("epoch")).first()[0]

    def current(self, before: int | None = None) -> DataFrame:
        """The staging table as of the last micro-batch, or as it was before micro-batch ``before``."""
        keys, snapshot = list(self.spec.key), self._last_snapshot(before)
        return latest_per_key(self.spark, self.sink, keys, self._schema(), snapshot, before)

    def _schema(self):
        probe = merge_staging(self.spec, self._empty_batch(), None, "2000-01-01 00:00:00")
        return probe.schema

    def _empty_batch(self) -> DataFrame:
        return self.spark.createDataFrame([], SOURCE_SCHEMAS[self.spec.source]).select(*self.spec.columns)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spec = self.spec
        run_ts = _dt.datetime.now().replace(microsecond=0)
        work = f"{self.root}/_work/epoch={epoch_id}"
        prepared = prepare(spec, batch, self.products)
        prepared.write.mode("overwrite").partitionBy("_status").parquet(work)
        prepared = self.spark.read.schema(prepared.schema).parquet(work)
        if not prepared.where(F.col("_status") == CONFLICT).isEmpty():
            raise ValueError(f"{spec.source}: a key holds different rows in micro-batch {epoch_id}")
        accepted = prepared.where(F.col("_status") == ACCEPTED)
        keys = list(spec.key)
        snapshot = epoch_id > 0 and epoch_id % self.snapshot_every == 0
        # A retried micro-batch must not read what its first attempt left.
        current = self.current(before=epoch_id)
        stored = current if snapshot else current.join(accepted.select(*keys), keys, "left_semi")
        _write_epoch(merge_staging(spec, accepted, stored, run_ts), self.sink, epoch_id)
        if snapshot:
            marker = self.spark.createDataFrame([(epoch_id,)], "epoch long")
            marker.write.mode("overwrite").parquet(f"{self.snapshots}/at={epoch_id}")
        _write_epoch(quarantine_rows(spec, prepared, run_ts), self.quarantine, epoch_id)
        if spec.name == "stg_order_items":
            _write_epoch(prepared.where(F.col("_status") == DROPPED).select(*spec.columns, "_reason"), self.dropped, epoch_id)

    def run(self, stream: DataFrame) -> DataFrame:
        _run(stream.writeStream.foreachBatch(self.process), f"{self.root}/_checkpoint")
        return self.current()


def stream_to_staging(spark: SparkSession, folder: str, name: str, root: str | None = None) -> DataFrame:
    """Run (or resume) the staging stream of ``name`` over ``folder``; returns the staged table."""
    spec = STAGING_SPECS[name]
    root = root or new_scratch_dir(spark, f"stream-{name}")
    products = read_source(spark, folder, "products") if name == "stg_order_items" else None
    return StagingStream(spark, name, root, products).run(read_table_stream(spark, folder, spec.source))


def orders_to_staging(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Staged orders after streaming every order file in ``folder``; a known ``root`` is resumed."""
    cols = list(STAGING_SPECS["stg_orders"].columns)
    return stream_to_staging(spark, folder, "stg_orders", root).select(*cols)


def order_lines_to_staging(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Staged order lines after streaming every order-line file in ``folder``; a known ``root`` is resumed."""
    cols = list(STAGING_SPECS["stg_order_items"].columns)
    return stream_to_staging(spark, folder, "stg_order_items", root).select(*cols)


def _aggregate_stream(spark, agg: DataFrame, keys: list[str], root: str) -> DataFrame:
    sink = f"{root}/table"
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, eid: _write_epoch(df, sink, eid))
    _run(writer, f"{root}/_checkpoint")
    return latest_per_key(spark, sink, keys, agg.schema)


def _per_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("orders")).select(
        wall_clock("window.start").alias("window_start"),
        wall_clock("window.end").alias("window_end"),
        "orders",
    )


def hourly_order_counts(spark: SparkSession, folder: str, lateness: str = "30 days", root: str | None = None) -> DataFrame:
    """Distinct orders per purchase hour, event time with a lateness allowance.

    Repeated order rows are dropped within the watermark; windows are kept in
    state until the watermark passes them, and each micro-batch emits the
    windows it changed.  Orders dated over a day after the current time come
    from wrong clocks, and one of them would move the watermark past all
    later orders.  These few are counted by a query without a watermark.  The
    current time is the one at which the file was written, so that both
    queries, and a later restart, sort an order alike.
    """
    root = root or new_scratch_dir(spark, "stream-hourly-orders")
    orders = (
        read_table_stream(spark, folder, "shop_orders")
        .select("*", F.col("_metadata.file_modification_time").alias("arrived"))
        .where(F.col("order_purchase_timestamp").isNotNull())
        .withColumn("event_time", utc_instant("order_purchase_timestamp"))
    )
    ahead = F.col("event_time") > F.col("arrived") + F.expr("INTERVAL 1 DAY")
    timely = orders.where(~ahead).withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["order_id"])
    counts = _aggregate_stream(spark, _per_hour(timely), ["window_start"], root)
    wrong = _per_hour(orders.where(ahead).dropDuplicates(["order_id"]))
    both = counts.unionByName(_aggregate_stream(spark, wrong, ["window_start"], f"{root}/ahead"))
    return both.groupBy("window_start", "window_end").agg(F.sum("orders").alias("orders"))


def payment_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running payments and value per payment type, each payment key counted once."""
    root = root or new_scratch_dir(spark, "stream-payment-totals")
    pays = read_table_stream(spark, folder, "order_payments").dropDuplicates(["order_id", "payment_sequential"])
    totals = pays.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast("double").alias("total_value")
    )
    return _aggregate_stream(spark, totals, ["payment_type"], root)


def review_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Review rows with repeats of (review_id, order_id) dropped, written to a Parquet sink."""
    root = root or new_scratch_dir(spark, "stream-review-dedup")
    rows = read_table_stream(spark, folder, "order_reviews").dropDuplicates(["review_id", "order_id"])
    _run(rows.writeStream.format("parquet").option("path", f"{root}/table"), f"{root}/_checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{root}/table")


def late_delivery_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One alert per order delivered after its estimated day, with the days late."""
    root = root or new_scratch_dir(spark, "stream-late-alerts")
    orders = read_table_stream(spark, folder, "shop_orders")
    late_days = F.datediff(F.to_date("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    alerts = (
        orders.where(late_days > 0)
        .select("order_id", late_days.cast("int").alias("days_late"))
        .dropDuplicates(["order_id"])
    )
    _run(alerts.writeStream.format("parquet").option("path", f"{root}/table"), f"{root}/_checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{root}/table")
