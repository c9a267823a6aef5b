"""Keyed merges: ``(stored table, batch) -> next stored table``.

A key missing from the batch keeps its stored row, unless the batch is said
to be complete (``keep_missing=False``).
Ids and ``created_at`` of stored rows never change.

Modes
-----
``always``       overwrite every attribute, always move ``updated_at``.
``tracked``      overwrite every attribute (nulls included); move ``updated_at``
                 only when a tracked column changed.  With ``null_safe=False`` a
                 change counts only between two different non-null values (a
                 move to or from null does not); with ``null_safe=True`` any
                 difference counts.
``insert_only``  stored keys keep their row untouched; only unseen keys are
                 added (the first write wins).

Physical strategy
-----------------
One outer join on the key: each side is shuffled at most once, and both the
overwrite and the insert come out of the same join, whatever the batch's size.

The batch must hold each key once; duplicates would multiply stored rows, so
callers deduplicate first.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODES = ("always", "tracked", "insert_only")


def ts_literal(run_ts: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from an ISO string or a naive datetime."""
    if isinstance(run_ts, _dt.datetime):
        run_ts = run_ts.isoformat(sep=" ")
    return F.lit(str(run_ts)).cast("timestamp_ntz")


def changed(old: Sequence[Column], new: Sequence[Column], null_safe: bool = False) -> Column:
    """OR over column pairs of "the value changed".

    Without ``null_safe`` this is SQL ``old <> new``: a move to or from null is
    not a change.  With it, any difference (nulls included) is a change.
    """
    if not old:
        return F.lit(False)
    tests = [
        (~o.eqNullSafe(n)) if null_safe else F.coalesce(o != n, F.lit(False))
        for o, n in zip(old, new)
    ]
    return reduce(lambda a, b: a | b, tests)


def merge(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    run_ts: str | _dt.datetime,
    *,
    mode: str = "tracked",
    tracked: Sequence[str] = (),
    null_safe: bool = False,
    id_col: str | None = "id",
    new_id: Column | None = None,
    keep_missing: bool = True,
) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``.

    ``columns`` lists the business columns (keys included) in output order.
    The result has ``[id_col] + columns + [created_at, updated_at]``; with
    ``id_col=None`` the key itself is the id.  ``new_id`` computes the id of an
    unseen key from the key columns; only those are shuffled for it.  ``target=None`` means no stored table.
    ``keep_missing=False`` drops stored keys that the batch lacks.
    """
    if mode not in MODES:
        raise ValueError(f"unknown merge mode {mode!r}")
    keys, columns = list(keys), list(columns)
    attrs = [c for c in columns if c not in keys]
    if mode == "always":
        tracked = attrs
    ts = ts_literal(run_ts)
    b = batch.select(
        *keys,
        *[F.col(c).alias(f"_b_{c}") for c in attrs],
        F.lit(True).alias("_b_present"),
    )
    if target is None:
        return _finish(b, keys, columns, attrs, ts, mode, tracked, null_safe, id_col, new_id, has_target=False)

    audit = ["created_at", "updated_at"] + ([id_col] if id_col else [])
    t = target.select(
        *keys,
        *[F.col(c).alias(f"_t_{c}") for c in attrs + audit],
        F.lit(True).alias("_t_present"),
    )
    joined = t.join(b, keys, "full" if keep_missing else "right")
    return _finish(joined, keys, columns, attrs, ts, mode, tracked, null_safe, id_col, new_id, has_target=True)


def _finish(j, keys, columns, attrs, ts, mode, tracked, null_safe, id_col, new_id, has_target):
    bp = F.col("_b_present").isNotNull()
    if not has_target:
        out = [F.col(c) if c in keys else F.col(f"_b_{c}").alias(c) for c in columns]
        head = [new_id.alias(id_col)] if id_col else []
        return j.select(*head, *out, ts.alias("created_at"), ts.alias("updated_at"))

    tp = F.col("_t_present").isNotNull()

    def pick(c: str) -> Column:
        if c in keys:
            return F.col(c)
        if mode == "insert_only":
            return F.when(tp, F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c)
        return F.when(bp, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)

    moved = changed(
        [F.col(f"_t_{c}") for c in tracked], [F.col(f"_b_{c}") for c in tracked], null_safe
    )
    if mode == "insert_only":
        updated = F.when(tp, F.col("_t_updated_at")).otherwise(ts)
    elif mode == "always":
        updated = F.when(bp, ts).otherwise(F.col("_t_updated_at"))
    else:
        updated = F.when(tp & bp & moved, ts).when(tp, F.col("_t_updated_at")).otherwise(ts)
    head = [F.when(tp, F.col(f"_t_{id_col}")).otherwise(new_id).alias(id_col)] if id_col else []
    return j.select(
        *head,
        *[pick(c) for c in columns],
        F.when(tp, F.col("_t_created_at")).otherwise(ts).alias("created_at"),
        updated.alias("updated_at"),
    )


def upsert(target, batch, keys, columns, run_ts, *, tracked=None, null_safe=False, **kw) -> DataFrame:
    """Type 1 overwrite; ``tracked=None`` always moves ``updated_at`` on a match."""
    if tracked is None:
        return merge(target, batch, keys, columns, run_ts, mode="always", **kw)
    return merge(target, batch, keys, columns, run_ts, mode="tracked", tracked=tracked, null_safe=null_safe, **kw)


def insert_missing(target, batch, keys, columns, run_ts, **kw) -> DataFrame:
    """Add unseen keys only; stored rows stay exactly as they are."""
    return merge(target, batch, keys, columns, run_ts, mode="insert_only", **kw)
