"""Remove persons, with all their orders, from every layer of a stored warehouse.

A warehouse is never changed in place, so the result is a new one; once it is
adopted, the caller deletes the old folder, which still holds the persons.
Every layer keeps what a load without these persons' source rows would give:

* customers, orders and the orders' lines, payments and reviews go from
  landing, staging, the star, the quarantine, the dropped lines and the rejects;
* a review id that another person's order shares passes to that order, with
  its surrogate and creation time;
* tables without personal rows are carried over.

The source database is the caller's to clean: a later run would load from it
what is still there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import surrogate_key
from ..session import new_scratch_dir
from ..tables import CHILD_TABLES, SOURCE_TABLES, STAGING_ORDER, STAGING_SPECS
from . import star as S
from .elt import STAR_TABLES, RunOptions, Warehouse, commit, commit_dimensions, new_attempt, remove_own_folder, write_all
from .staging import ACCEPTED, merge_staging, prepare, quarantine_rows

REVIEWS = STAGING_SPECS["stg_order_reviews"]


def _in_row(field: str) -> Column:
    """A field of a quarantined row, which is kept as JSON."""
    return F.get_json_object("row", f"$.{field}")


def _ids_to_erase(old: Warehouse, persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The persons' customer ids and order ids, wherever a layer holds them."""

    def everywhere(source: str, staged: str, key: str, owner: str) -> DataFrame:
        parts = [old.table("landing", source), old.staging(staged)]
        refused = old.table("quarantine", staged).select(_in_row(key).alias(key), _in_row(owner).alias(owner))
        found = refused
        for part in parts:
            found = found.unionByName(part.select(key, owner))
        return found

    who = persons.select("customer_unique_id").where("customer_unique_id IS NOT NULL").distinct()
    customers = everywhere("customers", "stg_customers", "customer_id", "customer_unique_id")
    customers = customers.join(who, "customer_unique_id", "left_semi").select("customer_id").distinct()
    orders = everywhere("shop_orders", "stg_orders", "order_id", "customer_id")
    return customers, orders.join(customers, "customer_id", "left_semi").select("order_id").distinct()


class Erasure:
    """One erasure from the warehouse ``old`` into ``new``."""

    def __init__(self, old: Warehouse, new: Warehouse, customers: DataFrame, orders: DataFrame, opts: RunOptions):
        self.old, self.new, self.opts = old, new, opts
        self.customers, self.orders = customers, orders

    def _without(self, df: DataFrame, **keys: Column) -> DataFrame:
        """``df`` without rows whose ``customer`` or ``order`` is to be erased; rows without a key stay."""
        for owner, key in keys.items():
            gone = (self.customers if owner == "customer" else self.orders).toDF("_gone")
            df = df.join(gone, key == F.col("_gone"), "left_anti")
        return df

    def _rows(self, df: DataFrame, source: str, field=F.col) -> DataFrame:
        """What stays of a table with the columns of a source table."""
        if source == "customers":
            return self._without(df, customer=field("customer_id"))
        if source == "shop_orders" or source in CHILD_TABLES:
            return self._without(df, order=field("order_id"))
        return df

    def landing(self, name: str) -> DataFrame:
        return self._rows(self.old.table("landing", name), name)

    def heirs(self) -> DataFrame:
        """Rows of other persons' orders for the review ids that lose their staged or refused row, judged as staging does."""
        refused = self.old.table("quarantine", REVIEWS.name).select(_in_row("review_id").alias("review_id"), _in_row("order_id").alias("order_id"))
        held = self.old.staging(REVIEWS.name).select("review_id", "order_id").unionByName(refused)
        lost = held.join(self.orders, "order_id", "left_semi").select("review_id").distinct()
        return prepare(REVIEWS, self.new.table("landing", REVIEWS.source).join(lost, "review_id", "left_semi"))

    def staging(self, name: str, heirs: DataFrame) -> DataFrame:
        before = self.old.staging(name)
        rows = self._rows(before, STAGING_SPECS[name].source)
        if name != REVIEWS.name:
            return rows
        accepted = heirs.where(F.col("_status") == ACCEPTED)
        known = before.join(accepted.select("review_id"), "review_id", "left_semi")
        return rows.unionByName(merge_staging(REVIEWS, accepted, known, self.opts.run_ts))

    def quarantine(self, name: str, heirs: DataFrame) -> DataFrame:
        rows = self._rows(self.old.table("quarantine", name), STAGING_SPECS[name].source, _in_row)
        return rows.unionByName(quarantine_rows(REVIEWS, heirs, self.opts.run_ts)) if name == REVIEWS.name else rows

    def star(self, name: str, inherited: DataFrame) -> DataFrame:
        before = self.old.star(name)
        if name == "dim_customer":
            return self._without(before, customer=F.col("customer_nk"))
        if name == "fct_order":
            return self._without(before, order=F.col("order_nk"))
        if name not in S.FACTS:
            return before
        gone = self.orders.select(surrogate_key("fct_order", "order_id").alias("order_id"))
        rows = before.join(gone, "order_id", "left_anti").select(before.columns)
        if name != "fct_order_reviews":
            return rows
        return rows.unionByName(S.merge_fact(name, inherited, before, self.opts.run_ts))

    def inherited(self, heirs: DataFrame) -> DataFrame:
        """The heirs as rows of the review fact, resolved against the orders that are left."""
        ids = heirs.where(F.col("_status") == ACCEPTED).select("review_id")
        staged = self.new.staging(REVIEWS.name).join(ids, "review_id", "left_semi")
        return S.resolve_reviews(staged, self.new.star("fct_order"), self.opts.calendar)

    def rejects(self, name: str, inherited: DataFrame) -> DataFrame:
        before = self.old.table("rejects", name)
        if name != "fct_order_reviews":
            # The key of a line or payment is its order's id and its number.
            return self._without(before, order=F.regexp_replace("key_value", r"\|\d+$", ""))
        owners = self.old.staging(REVIEWS.name).join(self.orders, "order_id", "left_semi").select(F.col("review_id").alias("key_value"))
        return before.join(owners, "key_value", "left_anti").select(before.columns).unionByName(S.rejected(name, inherited))


def erase_persons(spark: SparkSession, root: str, out: str, persons: DataFrame, run_ts: str, buckets: int | None = None) -> DataFrame:
    """Write the warehouse at ``root`` to ``out`` without ``persons`` (a column ``customer_unique_id``).

    Returns ``layer, table_name, rows_before, rows_after`` for every landing,
    staging and star table.  Ids match exactly; null is nobody.  Erasing the
    same persons again changes nothing.
    """
    old = Warehouse(spark, root)
    meta = old.meta()
    if meta is None:
        raise ValueError(f"warehouse {root} has no committed run")
    if Warehouse(spark, out).committed():
        raise ValueError(f"{out} holds a committed warehouse")
    opts = RunOptions(run_ts=run_ts, calendar=S.Calendar(str(meta["calendar_start"]), meta["calendar_days"]), buckets=buckets)
    new = new_attempt(spark, out, opts)
    # The ids to erase are written once for all tables, and must not outlive the run either.
    scratch = new_scratch_dir(spark, "erasure")
    lists = Warehouse(spark, scratch)
    try:
        for name, ids in zip(("customers", "orders"), _ids_to_erase(old, persons), strict=True):
            lists.write("ids", name, ids)
        erasure = Erasure(old, new, lists.table("ids", "customers"), lists.table("ids", "orders"), opts)
        after = write_all(new, "landing", {t: erasure.landing(t) for t in SOURCE_TABLES})
        lists.write("ids", "heirs", erasure.heirs())
        heirs = lists.table("ids", "heirs")
        after |= write_all(new, "staging", {t: erasure.staging(t, heirs) for t in STAGING_ORDER})
        write_all(new, "quarantine", {t: erasure.quarantine(t, heirs) for t in STAGING_ORDER})
        dropped = erasure._without(old.table("dropped", "stg_order_items"), order=F.col("order_id"))
        write_all(new, "dropped", {"stg_order_items": dropped})
        first = [t for t in STAR_TABLES if t != "fct_order_reviews"]
        after |= write_all(new, "star", {t: erasure.star(t, heirs) for t in first})
        commit_dimensions(spark, new, opts)
        lists.write("ids", "inherited", erasure.inherited(heirs))
        inherited = lists.table("ids", "inherited")
        after |= write_all(new, "star", {"fct_order_reviews": erasure.star("fct_order_reviews", inherited)})
        write_all(new, "rejects", {t: erasure.rejects(t, inherited) for t in S.FACTS})
    finally:
        remove_own_folder(spark, scratch)
    commit(spark, new, opts)
    rows = [(layer, table, old.table(layer, table).count(), after[layer, table]) for layer, table in after]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, rows_after bigint")
