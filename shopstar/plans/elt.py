"""The warehouse job: source tables -> landing -> staging -> star, full or incremental.

A warehouse is a folder of Parquet tables::

    landing/<source>        the current batch, exactly as extracted
    staging/<stg_*>         the accumulated staging tables
    star/<dim_*|fct_*>      the star schema
    quarantine/<stg_*>      rows staging refused, with reasons
    dropped/stg_order_items order lines dropped for an unknown product
    rejects/<fct_*>         staged rows a fact left out, with reasons
    _work/...               single-pass intermediates of this run
    _dimensions             run time; written once all dimensions are, so they can be read if a fact fails
    _meta                   mark and run time; written last, it commits the run

:func:`run_elt` reads the previous warehouse ``prev`` (if any) and writes the
next one to a different folder ``out``.  ``prev`` is never modified, and a run
that fails leaves ``out`` without ``_meta``, so it is simply run again (every
table is rewritten whole, nothing from the failed attempt survives).  The
caller adopts ``out`` only once it is committed.

Each stage reads what the previous stage wrote, which also cuts the lineage
between stages: an executor lost late in the run never recomputes the
extraction.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import ts_literal
from ..tables import CHILD_TABLES, MASTER_TABLES, ORDER_STATUSES, SOURCE_TABLES, STAGING_ORDER, STAGING_SPECS, StagingSpec
from . import star as S
from .extract import children_of, high_water_mark, mark_text, new_orders
from .staging import (
    ACCEPTED,
    CONFLICT,
    DROPPED,
    QUARANTINED,
    dropped_rows,
    merge_staging,
    prepare,
    quarantine_rows,
    suspects,
    with_keys,
)
from .validation import validation_summary

STAR_TABLES = (
    "dim_date",
    "dim_order_status",
    "dim_customer",
    "dim_product",
    "dim_seller",
    "fct_order",
    "fct_order_items",
    "fct_order_payments",
    "fct_order_reviews",
)

# Layers whose tables are merged into on the next run.  They are written as
# bucketed tables (hash-partitioned files on their merge key), so the next
# run's merge reads the stored side in place and shuffles only the batch.
VERSIONED_LAYERS = ("staging", "star")

# Ids are random digits, which only an entropy coder makes smaller.
COMPRESSION = "zstd"


def _sql_text(value: str) -> str:
    """A value for a single-quoted SQL string literal."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


def bucket_keys(layer: str, name: str) -> tuple[str, ...] | None:
    """The merge key a stored table is bucketed on, or None for plain Parquet.

    Only order tables are bucketed.  Order lines are joined to sellers and
    products, and a very frequent one can only be split over several tasks
    when both sides of that join are shuffled.
    """
    if layer == "staging" and STAGING_SPECS[name].source in ("shop_orders", *CHILD_TABLES):
        return tuple(STAGING_SPECS[name].key)
    if layer == "star" and name in S.FACTS:
        return (S.FACTS[name][0],)
    return None


def observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """``df`` and, once it has been written, its metrics (by default ``rows``), collected on the way."""
    watch = Observation()
    metrics = metrics or {"rows": F.count(F.lit(1))}
    # Spark leaves metrics out of a plan that it knows to be empty.
    found = lambda: dict.fromkeys(metrics, 0) | {k: v or 0 for k, v in watch.get.items()}
    return df.observe(watch, *(value.alias(name) for name, value in metrics.items())), found


class Warehouse:
    """Read and write access to one warehouse folder.

    Staging and star tables live in ``<layer>/<name>/<attempt>``: every run
    attempt writes its own location and ``_meta`` names the committed one, so
    a restarted run never meets the files of a stopped attempt.  With
    ``buckets > 0`` those tables are bucketed on their merge key and read
    through the session catalog, which lets Spark use the bucketing.  Facts
    have their own number of buckets: a first load leaves them plain, as it
    would have to shuffle them only for that, and the first merge into them
    brings them into buckets on its way.
    """

    def __init__(
        self, spark: SparkSession, root: str, attempt: str | None = None, buckets: int | None = None, fact_buckets: int | None = None
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self._attempt, self._buckets = attempt, buckets
        self._fact_buckets = buckets if fact_buckets is None else fact_buckets

    def layout(self) -> tuple[str, int]:
        if self._attempt is None or self._buckets is None:
            m = self.meta()
            if m is None:
                raise ValueError(f"warehouse {self.root} has no committed run")
            self._attempt, self._buckets = m["attempt"], m["buckets"]
            self._fact_buckets = m["fact_buckets"] if "fact_buckets" in m else m["buckets"]
        return self._attempt, self._buckets

    def buckets(self, layer: str) -> int:
        """Buckets of the order tables of a layer (0: plain Parquet)."""
        staged = self.layout()[1]
        return self._fact_buckets if layer == "star" else staged

    def path(self, layer: str, name: str) -> str:
        if layer in VERSIONED_LAYERS:
            return f"{self.root}/{layer}/{name}/{self.layout()[0]}"
        return f"{self.root}/{layer}/{name}"

    def _catalog_name(self, layer: str, name: str) -> str:
        digest = hashlib.md5(self.path(layer, name).encode()).hexdigest()[:20]
        return f"shopstar_{name}_{digest}"

    def table(self, layer: str, name: str) -> DataFrame:
        keys = bucket_keys(layer, name) if layer in VERSIONED_LAYERS else None
        if keys and self.buckets(layer) > 0:
            return self._bucketed(layer, name, keys)
        return self.spark.read.parquet(self.path(layer, name))

    def _bucketed(self, layer: str, name: str, keys) -> DataFrame:
        ident = self._catalog_name(layer, name)
        if not self.spark.catalog.tableExists(ident):
            location = self.path(layer, name)
            schema = self.spark.read.parquet(location).schema
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            by = ", ".join(f"`{k}`" for k in keys)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {ident} ({cols}) USING parquet "
                f"CLUSTERED BY ({by}) INTO {self.buckets(layer)} BUCKETS LOCATION '{_sql_text(location)}'"
            )
        return self.spark.table(ident)

    def write(self, layer: str, name: str, df: DataFrame, key_partitioned: bool = False) -> int:
        """Write a table of this warehouse; returns its number of rows.

        ``key_partitioned`` says ``df`` already comes partitioned by the
        bucket key into the bucket count (a merge against a stored bucketed
        table, or what :func:`grouped_by_bucket` tells), so each task writes
        its own buckets without another shuffle.
        """
        keys = bucket_keys(layer, name) if layer in VERSIONED_LAYERS else None
        n = self.buckets(layer) if keys else 0
        if n <= 0:
            return _write(df, self.path(layer, name))
        ident = self._catalog_name(layer, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {ident}")
        out, counts = observed(df if key_partitioned else df.repartition(n, *keys))
        writer = out.write.mode("overwrite").option("compression", COMPRESSION).option("path", self.path(layer, name))
        writer.bucketBy(n, *keys).saveAsTable(ident)
        return counts()["rows"]

    def staging(self, name: str) -> DataFrame:
        return self.table("staging", name)

    def star(self, name: str) -> DataFrame:
        return self.table("star", name)

    def dimension(self, name: str) -> DataFrame:
        """A dimension table; readable as soon as all dimensions are written, whatever becomes of the facts."""
        if self._attempt is None and not self.committed():
            written = self._read_meta("_dimensions")
            if written is None:
                raise ValueError(f"warehouse {self.root} has no complete dimensions")
            return Warehouse(self.spark, self.root, written["attempt"], written["buckets"]).star(name)
        return self.star(name)

    def star_tables(self) -> dict[str, DataFrame]:
        return {t: self.star(t) for t in STAR_TABLES}

    def meta(self):
        """The committed run's metadata row, or None if the run never committed."""
        return self._read_meta("_meta")

    def _read_meta(self, name: str):
        try:
            return self.spark.read.parquet(f"{self.root}/{name}").first()
        except AnalysisException:
            return None

    def committed(self) -> bool:
        return self.meta() is not None

    def mark(self):
        m = self.meta()
        if m is None:
            raise ValueError(f"warehouse {self.root} has no committed run")
        return m["mark"]


def new_attempt(spark: SparkSession, out: str, opts: "RunOptions", merges_facts: bool = False) -> Warehouse:
    """A warehouse handle for one fresh write attempt into ``out``, which may merge into stored facts."""
    buckets = opts.buckets if opts.buckets is not None else int(spark.conf.get("spark.sql.shuffle.partitions"))
    return Warehouse(spark, out, f"a{uuid.uuid4().hex[:10]}", buckets, buckets if merges_facts else 0)


def grouped_by_bucket(spark: SparkSession, buckets: int) -> bool:
    """Whether a grouping or full join on a merge key leaves each bucket in one partition."""
    return buckets > 0 and int(spark.conf.get("spark.sql.shuffle.partitions")) % buckets == 0


@dataclass
class RunOptions:
    run_ts: str = "2024-01-01 00:00:00"
    calendar: S.Calendar = S.Calendar()
    dim_mode: str = "scd1"
    statuses: tuple[tuple[str, str], ...] = ORDER_STATUSES
    # Buckets of the order tables in staging and star (0: plain Parquet); by
    # default as many as the session's shuffle partitions.
    buckets: int | None = None
    # Stop before anything is written if the sources violate a key, a
    # reference, a required value or a bound.
    strict: bool = False
    # The batch is the whole source: the warehouse follows it in every value
    # and loses the rows that it lacks.
    complete: bool = False


def _parallel(fns, workers: int = 9) -> list:
    """Run independent table builds as concurrent Spark jobs; results in input order.

    Each build is its own set of Spark jobs; submitting independent builds
    together keeps executors busy while one build waits on a small stage.
    The first failure is re-raised.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(f) for f in fns]
        return [f.result() for f in futures]


def write_all(wh: Warehouse, layer: str, tables: dict[str, DataFrame]) -> dict[tuple[str, str], int]:
    """Write independent tables of a layer as concurrent jobs; rows by layer and table."""
    rows = _parallel([lambda t=t, df=df: wh.write(layer, t, df) for t, df in tables.items()])
    return {(layer, t): n for t, n in zip(tables, rows, strict=True)}


def _write(df: DataFrame, path: str) -> int:
    """Replace the table at ``path``; returns its number of rows."""
    df, counts = observed(df)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return counts()["rows"]


def _write_read(spark: SparkSession, df: DataFrame, path: str, partition_by: str, **metrics: Column) -> tuple[DataFrame, dict[str, int]]:
    """Materialise ``df`` partitioned by a status column and read it back, with metrics collected on the way.

    Reading with the known schema also works when no partition was written.
    """
    df, counts = observed(df, **metrics)
    df.write.mode("overwrite").partitionBy(partition_by).parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path), counts()


def _attempt(spark: SparkSession, out, opts: RunOptions) -> Warehouse:
    return out if isinstance(out, Warehouse) else new_attempt(spark, out, opts)


def land(spark: SparkSession, sources: dict[str, DataFrame], out, mark=None, until=None) -> dict[str, int]:
    """Extract the batch and replace the landing tables with it; returns rows per table.

    Orders are landed first and children are semi-joined to the *landed*
    orders, so a source that changes during the run cannot yield children of
    orders that were not extracted.  ``until`` bounds the batch from above
    (a backfill window).
    """
    wh = out if isinstance(out, Warehouse) else Warehouse(spark, out)
    orders = new_orders(sources["shop_orders"], mark, until)
    first = [(t, sources[t]) for t in MASTER_TABLES] + [("shop_orders", orders)]
    counts = _parallel([lambda t=t, df=df: _write(df, wh.path("landing", t)) for t, df in first])
    landed_orders = wh.table("landing", "shop_orders")
    windowed = mark is not None or until is not None
    children = [(t, children_of(sources[t], landed_orders) if windowed else sources[t]) for t in CHILD_TABLES]
    counts += _parallel([lambda t=t, df=df: _write(df, wh.path("landing", t)) for t, df in children])
    landed = dict(zip([t for t, _ in first + children], counts, strict=True))
    return {t: landed[t] for t in SOURCE_TABLES}


def _merges_in_place(prev: Warehouse | None, opts: RunOptions) -> bool:
    """Whether merged tables keep the partitions of the stored ones.

    A merge with a complete batch may broadcast its stored side, and then
    does not.
    """
    return prev is not None and not opts.complete


def _lacking(wh: Warehouse, name: str, references: list[DataFrame], table: DataFrame, key: str, few: bool = False) -> S.AllBut:
    """What ``references`` (tables of one column) refer to in vain.

    Digests are compared, so that less is shuffled, and only those without a
    match are looked up.  Both are stored, so that Spark knows how small they
    are before it plans a join.  For a ``few`` references, only the part of the
    table that they refer to is compared.
    """
    path = f"{wh.root}/_work/missing/{name}"
    values = reduce(DataFrame.union, references).toDF("missing")
    digests, known = values.select(S.digest("missing")), table.select(S.digest(key))
    if few:
        known = known.join(digests.toDF(key), key, "left_semi")
    unknown = S.missing([digests], known, key)
    _write(unknown, f"{path}/digests")
    unknown = wh.spark.read.schema(unknown.schema).parquet(f"{path}/digests").toDF("_digest")
    lacking = values.join(unknown, S.digest("missing") == F.col("_digest"), "left_semi").distinct()
    _write(lacking, f"{path}/values")
    return S.AllBut(wh.spark.read.schema(lacking.schema).parquet(f"{path}/values"))


def _left_out(wh: Warehouse, spec: StagingSpec, batch: DataFrame, products: S.AllBut | None, any_rows: bool) -> DataFrame:
    """The prepared rows of a batch that are not accepted, from the keys that can have one."""
    if not any_rows:
        return prepare(spec, batch, products).where(F.lit(False))
    if spec.dedup:
        path = f"{wh.root}/_work/suspects/{spec.name}"
        keys = suspects(spec, batch, products)
        _write(keys, path)
        batch = with_keys(batch, wh.spark.read.schema(keys.schema).parquet(path))
    left_out = prepare(spec, batch, products).where(F.col("_status") != ACCEPTED)
    return _write_read(wh.spark, left_out, f"{wh.root}/_work/left_out/{spec.name}", "_status")[0]


def load_staging(
    spark: SparkSession,
    out,
    prev: Warehouse | None,
    opts: RunOptions,
    landed: dict[str, int] | None = None,
) -> list[tuple[str, int, int, int]]:
    """Merge the landed batch into staging, table by table in dependency order.

    Returns (table_name, staged, quarantined, dropped) per staging table.
    ``landed`` (rows per landing table, if already counted) saves a count.
    ``out`` is a folder or the handle of the current write attempt.
    """
    wh = _attempt(spark, out, opts)
    # Without a stored table, the rows are still as the removal of repeats has grouped them.
    in_place = grouped_by_bucket(spark, wh.buckets("staging")) if prev is None else _merges_in_place(prev, opts)

    def build(name: str) -> tuple[str, int, int, int]:
        spec = STAGING_SPECS[name]
        batch = wh.table("landing", spec.source)
        products = None
        if name == "stg_order_items":
            references = [batch.select("product_id")]
            products = _lacking(wh, "products", references, wh.table("landing", "products"), "product_id")
        statuses = {s: F.count_if(F.col("_status") == s) for s in (ACCEPTED, QUARANTINED, DROPPED, CONFLICT)}
        prepared, counts = observed(prepare(spec, batch, products), **statuses)
        accepted = prepared.where(F.col("_status") == ACCEPTED)
        stored = prev.staging(name) if prev is not None else None
        staged = merge_staging(spec, accepted, stored, opts.run_ts, opts.complete)
        staged_rows = wh.write("staging", name, staged, key_partitioned=in_place)
        try:
            by_status = counts()
        except Py4JJavaError:  # Spark leaves out the metrics of a batch that adds no row to the stored ones
            by_status = prepare(spec, batch, products).agg(*(n.alias(s) for s, n in statuses.items())).first().asDict()
        if by_status[CONFLICT]:
            raise ValueError(f"{spec.source}: {by_status[CONFLICT]} keys hold different rows")
        left_out = _left_out(wh, spec, batch, products, by_status[QUARANTINED] + by_status[DROPPED] > 0)
        _write(quarantine_rows(spec, left_out, opts.run_ts), wh.path("quarantine", name))
        if name == "stg_order_items":
            _write(dropped_rows(spec, left_out), wh.path("dropped", name))
        batch_rows = landed[spec.source] if landed else batch.count()
        dropped = batch_rows - sum(by_status.values()) + by_status[DROPPED]
        return (name, staged_rows, by_status[QUARANTINED], dropped)

    # Staging tables do not read each other, so all nine build together.
    return _parallel([lambda n=n: build(n) for n in STAGING_ORDER])


def transform(
    spark: SparkSession, out, prev: Warehouse | None, opts: RunOptions
) -> list[tuple[str, int, int]]:
    """Build the star from staging: dimensions, then orders, then their children.

    After an increment only the facts that it can have changed are resolved
    again (:func:`_affected`); the others are carried over.

    Returns (table_name, rows, unresolved) per star table.  Dimensions are
    committed before any fact, so they can be read even if a fact build fails.
    """
    wh = _attempt(spark, out, opts)
    in_place = _merges_in_place(prev, opts)
    grouped = in_place and (prev.buckets("star") == wh.buckets("star") or grouped_by_bucket(spark, wh.buckets("star")))
    report = []

    def stored(name):
        return prev.star(name) if prev is not None else None

    # Calendar and status list exist once; later runs carry them over.
    if prev is not None:
        fixed = {"dim_date": prev.star("dim_date"), "dim_order_status": prev.star("dim_order_status")}
    else:
        fixed = {"dim_date": S.dim_date(spark, opts.calendar), "dim_order_status": S.dim_order_status(spark, opts.run_ts, opts.statuses)}

    def copy_fixed(name: str, df: DataFrame) -> tuple[str, int, int]:
        return (name, wh.write("star", name, df), 0)

    dim_inputs = {
        "dim_customer": wh.staging("stg_customers"),
        "dim_product": S.product_rows(wh.staging("stg_products"), wh.staging("stg_category_translation")),
        "dim_seller": wh.staging("stg_sellers"),
    }
    def build_dim(name: str, rows: DataFrame) -> tuple[str, int, int]:
        old = stored(name)
        built = S.build_dimension(name, rows, old, opts.run_ts, "scd1" if opts.complete else opts.dim_mode, opts.complete)
        return (name, wh.write("star", name, built, key_partitioned=in_place), 0)

    # The calendar, the status list and the three dimensions are independent.
    report += _parallel(
        [lambda n=n, d=d: copy_fixed(n, d) for n, d in fixed.items()]
        + [lambda n=n, r=r: build_dim(n, r) for n, r in dim_inputs.items()]
    )
    commit_dimensions(spark, wh, opts)

    def build_fact(name: str, resolved: DataFrame) -> tuple[str, int, int]:
        old = stored(name)
        if old is not None:  # a merge reads the resolved rows several times
            work = f"{wh.root}/_work/resolve/{name}"
            resolved, _ = _write_read(spark, resolved.withColumn("_ok", F.col("_reason").isNull()), work, "_ok")
            resolved = resolved.drop("_ok")
        merged = S.merge_fact(name, resolved, old, opts.run_ts, complete=not in_place)
        n_ok, n_bad = _parallel(
            [
                lambda: wh.write("star", name, merged, key_partitioned=grouped),
                lambda: _write(S.rejected(name, resolved), wh.path("rejects", name)),
            ]
        )
        return (name, n_ok, n_bad)

    def referenced(name: str, column: str, *rows: DataFrame) -> S.AllBut:
        """A table that ``column`` of ``rows`` refers to, as the references that it lacks."""
        references, key = [r.select(column) for r in rows], S.REFERENCED[name][0]
        return _lacking(wh, name, references, wh.star(name), key, few=in_place)

    def affected(fact: str) -> DataFrame:
        staged = "stg_orders" if fact == "fct_order" else fact.replace("fct", "stg")
        return _affected(wh, prev, staged, fact) if in_place else wh.staging(staged)

    orders = affected("fct_order")
    customers = referenced("dim_customer", "customer_id", orders)
    report.append(build_fact("fct_order", S.resolve_orders(orders, customers, wh.star("dim_order_status"), opts.calendar)))

    children = ("fct_order_items", "fct_order_payments", "fct_order_reviews")
    items, payments, reviews = _parallel([lambda n=n: affected(n) for n in children])
    fct_order, products, sellers = _parallel(
        [
            lambda: referenced("fct_order", "order_id", items, payments, reviews),
            lambda: referenced("dim_product", "product_id", items),
            lambda: referenced("dim_seller", "seller_id", items),
        ]
    )
    resolved = (
        S.resolve_items(items, fct_order, products, sellers, opts.calendar),
        S.resolve_payments(payments, fct_order),
        S.resolve_reviews(reviews, fct_order, opts.calendar),
    )
    report += _parallel([lambda n=n, r=r: build_fact(n, r) for n, r in zip(children, resolved, strict=True)])
    return report


def _affected(wh: Warehouse, prev: Warehouse, staged: str, fact: str) -> DataFrame:
    """Staged rows whose fact row can differ from the stored one after an increment.

    These are the staged rows that this batch added or changed, the rows the
    last run left out, which may have found their customer, order, product or
    seller by now, and what belongs to orders that are not in the star (any
    more).  Surrogates never change, so nothing else does.  Of orders, all
    that the batch holds count, as their ``updated_at`` moves anyway.
    """
    rows, spec = wh.staging(staged), STAGING_SPECS[staged]
    keys = list(spec.key)
    schema = rows.select(keys).schema
    if fact == "fct_order":
        refused = S.rejected_keys(wh.table("quarantine", staged), schema)
        changed = wh.table("landing", spec.source).select(keys).join(refused, keys, "left_anti")
    else:  # both tables lie in the same buckets, so they are compared in place
        values = F.struct(*(c for c in spec.columns if c not in keys))
        before = prev.staging(staged).select(*keys, values.alias("_before"))
        changed = rows.join(before, keys, "left").where(~values.eqNullSafe(F.col("_before"))).select(keys)
    changed = changed.unionByName(S.rejected_keys(prev.table("rejects", fact), schema))
    if fact != "fct_order":
        orphaned = wh.table("rejects", "fct_order").select(F.col("key_value").alias("order_id"))
        changed = changed.unionByName(rows.join(orphaned, "order_id", "left_semi").select(keys))
    path = f"{wh.root}/_work/affected/{fact}"
    _write(rows.join(changed, keys, "left_semi"), path)
    return wh.spark.read.schema(rows.schema).parquet(path)


def commit_dimensions(spark: SparkSession, wh: Warehouse, opts: RunOptions) -> None:
    """Record that this attempt's dimensions are complete."""
    attempt, buckets = wh.layout()
    row = spark.range(1).select(F.lit(attempt).alias("attempt"), F.lit(buckets).alias("buckets"), ts_literal(opts.run_ts).alias("run_ts"))
    _write(row.coalesce(1), f"{wh.root}/_dimensions")


def commit(spark: SparkSession, wh: Warehouse, opts: RunOptions) -> None:
    """Record the mark and the attempt's layout; this last write commits the warehouse."""
    attempt, buckets = wh.layout()
    meta = high_water_mark(wh.staging("stg_orders")).select(
        "mark",
        F.lit(attempt).alias("attempt"),
        F.lit(buckets).alias("buckets"),
        F.lit(wh.buckets("star")).alias("fact_buckets"),
        ts_literal(opts.run_ts).alias("run_ts"),
        F.lit(opts.calendar.start).alias("calendar_start"),
        F.lit(opts.calendar.days).alias("calendar_days"),
    )
    _write(meta.coalesce(1), f"{wh.root}/_meta")


def run_elt(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    out: str,
    prev: str | None = None,
    opts: RunOptions | None = None,
    mark=None,
    full: bool = False,
    until=None,
    lookback_days: int = 0,
) -> DataFrame:
    """One warehouse run: (layer, table_name, rows) for every table written.

    With ``prev`` the run is incremental from the mark stored there (or from
    an explicit, earlier ``mark`` to re-extract late data; the merges make that
    safe); ``full=True`` re-extracts everything into the stored warehouse.
    ``lookback_days`` moves the stored mark back, so that late orders, status
    changes and late reviews of recent orders are picked up every run.
    Without ``prev``, everything is loaded into empty staging.  ``until``
    extracts only orders purchased before it (and their children).
    """
    opts = opts or RunOptions()
    if prev is not None and prev.rstrip("/") == out.rstrip("/"):
        raise ValueError("out must differ from prev: the run reads prev while writing out")
    if Warehouse(spark, out).committed():
        raise ValueError(f"{out} holds a committed warehouse; a failed run would damage it")
    if opts.complete and (until is not None or (prev is not None and not full)):
        raise ValueError("a complete batch needs a full extraction")
    previous = None
    if prev is not None:
        previous = Warehouse(spark, prev)
        if mark is None and not full:
            mark = previous.mark()
            if mark is not None:
                mark -= _dt.timedelta(days=lookback_days)
    if opts.strict:
        validation_summary(sources, strict=True)
    wh = new_attempt(spark, out, opts, merges_facts=_merges_in_place(previous, opts))
    landed = land(spark, sources, wh, None if (previous is None or full) else mark_text(mark), until)
    staged = load_staging(spark, wh, previous, opts, landed)
    starred = transform(spark, wh, previous, opts)
    commit(spark, wh, opts)
    rows = (
        [("landing", t, n) for t, n in landed.items()]
        + [("staging", t, n) for t, n, _, _ in staged]
        + [("star", t, n) for t, n, _ in starred]
    )
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """(layer, table_name, rows) of every table of a committed warehouse."""
    wh = Warehouse(spark, root)
    rows = [("landing", t, wh.table("landing", t).count()) for t in SOURCE_TABLES]
    rows += [("staging", t, wh.staging(t).count()) for t in STAGING_ORDER]
    rows += [("star", t, wh.star(t).count()) for t in STAR_TABLES]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def purchase_days(shop_orders: DataFrame) -> list[_dt.date]:
    """Distinct purchase days, ascending (at most one value per calendar day)."""
    day = F.to_date("order_purchase_timestamp").alias("day")
    rows = shop_orders.where(F.col("order_purchase_timestamp").isNotNull()).select(day).distinct().orderBy("day")
    return [r["day"] for r in rows.collect()]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def backfill_by_day(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    first_run_ts: str = "2024-01-01 00:00:00",
    opts: RunOptions | None = None,
    keep_intermediate: bool = False,
) -> str:
    """Build a warehouse by one incremental run per purchase day, in day order.

    Run ``k`` (run time ``first_run_ts`` plus ``k`` seconds) extracts the
    orders of day ``k`` -- everything after the mark the previous run stored
    and before the next day -- with their children and the master tables in
    full.  Orders without a purchase time, and children of unknown orders,
    never fall in a window.  Each run writes ``<root>/run-<k>``; a run's
    predecessor, which this backfill itself wrote, is removed once the run
    has committed unless ``keep_intermediate``.  Returns the last folder.
    """
    opts = opts or RunOptions()
    start = _dt.datetime.fromisoformat(first_run_ts)
    prev = None
    for k, day in enumerate(purchase_days(sources["shop_orders"])):
        out = f"{root.rstrip('/')}/run-{k:05d}"
        until = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time())
        run_opts = RunOptions(
            run_ts=(start + _dt.timedelta(seconds=k)).isoformat(sep=" "),
            calendar=opts.calendar,
            dim_mode=opts.dim_mode,
            statuses=opts.statuses,
            buckets=opts.buckets,
            strict=opts.strict,
        )
        run_elt(spark, sources, out, prev=prev, opts=run_opts, until=until)
        if prev is not None and not keep_intermediate:
            remove_own_folder(spark, prev)
        prev = out
    if prev is None:
        raise ValueError("no order has a purchase time")
    return prev
