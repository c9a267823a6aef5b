"""The star after streams in any order equals the star of a full load."""

import shutil

import pytest
from pyspark.sql import functions as F

from shopstar import jobs
from shopstar.session import new_scratch_dir
from shopstar.sources.parquet import read_sources
from shopstar.streaming.jobs import read_table_stream
from shopstar.streaming.star import STREAMED, StarStream, order_totals
from shopstar.tables import MASTER_TABLES


def _arrive(folder, source, table):
    """The table's file appears in the folder that is streamed."""
    shutil.copy(f"{source}/{table}.parquet", folder)


@pytest.mark.parametrize(
    "arrivals",
    [
        [["order_reviews", "order_items"], ["order_payments"], ["shop_orders"]],
        [["shop_orders", "order_payments"], ["order_items", "order_reviews"]],
    ],
    ids=["children first", "orders first"],
)
def test_any_order_of_arrival_gives_the_star_of_a_full_load(spark, odd, tmp_path, arrivals):
    expected = {tuple(r) for r in order_totals(jobs.full_load(spark, odd).star_tables()).collect()}
    root, masters = new_scratch_dir(spark, "test-star"), read_sources(spark, odd, MASTER_TABLES)
    found = None
    for tables in arrivals:
        for table in tables:
            _arrive(tmp_path, odd, table)
        # Each time a new process would start from the checkpoint like this.
        stream = StarStream(spark, root, masters)
        found = stream.run({t: read_table_stream(spark, str(tmp_path), t) for t in STREAMED})
    assert {tuple(r) for r in order_totals(found.star_tables()).collect()} == expected
    again = StarStream(spark, root, masters).run({t: read_table_stream(spark, str(tmp_path), t) for t in STREAMED})
    assert again.root == found.root


def test_a_repeated_micro_batch_counts_once(spark, odd):
    """A stop after the warehouse was committed, before the checkpoint knew."""
    root, sources = new_scratch_dir(spark, "test-star"), read_sources(spark, odd)
    stream = StarStream(spark, root, {t: sources[t] for t in MASTER_TABLES})
    batch = sources["shop_orders"].select(F.lit("shop_orders").alias("table_name"), F.struct("*").alias("shop_orders"))
    for t in STREAMED[1:]:
        batch = batch.withColumn(t, F.lit(None).cast(sources[t].select(F.struct("*").alias(t)).schema[t].dataType))
    stream.process(batch, 0)
    first = stream.latest()
    mark = stream.spark.read.parquet(f"{first}/_meta").first()
    stream.process(batch, 0)
    assert stream.latest() == first and stream.spark.read.parquet(f"{first}/_meta").first() == mark
