"""Small helpers of the text operators: stored intermediates, row numbers, Arrow rows."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_scratch_dir

#: The characters between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: A word is a run of anything else.  ``bytes.split()`` cuts UTF-8 at the same places.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet in the shared scratch folder and read back.

    Cuts the lineage: executors lost later cost no recomputation before this
    point, and what was random or order-dependent in ``df`` is fixed.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that Python tasks open the place that Spark means."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return re.sub("^file:/+", "file:///", full)


def numbered(df: DataFrame, order: list[Column], name: str, purpose: str) -> DataFrame:
    """``df`` with ``name``: each row's place (from 0) in ``order``, without a single-task sort.

    Range partitions are sorted on their own; each then adds the number of
    rows in the partitions before it.  Only one count per partition is gathered.
    """
    at = F.monotonically_increasing_id()
    ranged = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, at), purpose)
    part = F.shiftright(name, 33)
    sizes = sorted(ranged.groupBy(part.alias("part")).count().collect())
    starts, total = [], 0
    for row in sizes:
        starts.append((row["part"], total - (row["part"] << 33)))
        total += row["count"]
    if not starts:
        return ranged
    shift = df.sparkSession.createDataFrame(starts, "_part long, _shift long")
    moved = ranged.join(F.broadcast(shift), part == F.col("_part"))
    return moved.withColumn(name, F.col(name) + F.col("_shift")).drop("_part", "_shift")


def shares_ids(docs: DataFrame) -> bool:
    """Whether rows of ``docs`` share a ``doc_id`` or have none."""
    return not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()


def with_own_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` with each row's number, in the order of their ids, as ``doc_id``; the ids move to ``_own_id``."""
    rows = docs.withColumns({"_own_id": F.col("doc_id"), "_at": F.monotonically_increasing_id()}).drop("doc_id")
    return numbered(rows, [F.col("_own_id").asc_nulls_last(), F.col("_at")], "doc_id", "numbered-rows").drop("_at")


def row_by_row(docs: DataFrame, drop: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``drop(docs)`` for a ``drop`` that tells rows apart by ``doc_id``, also where rows share one or have none.

    Only then rows are numbered, in the order of their ids, and judged by number.
    """
    if not shares_ids(docs):
        return drop(docs)
    kept = drop(with_own_numbers(docs))
    return kept.select(*(F.col("_own_id").alias(c) if c == "doc_id" else c for c in docs.columns))


def rows_of(batches: Iterator[pa.RecordBatch], step: int = 256) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a few at a time made into Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield from zip(*(c.to_pylist() for c in part.columns), strict=True)


def utf8(text: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))
