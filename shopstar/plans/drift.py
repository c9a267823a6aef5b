"""Tell loads whose values are suddenly of another size than in earlier loads.

Prices that arrive in cents instead of units pass every check on single rows.
Each load therefore leaves a profile: per measure the number of values and a
quantile sketch of a few kilobytes.  Sketches merge, so a load is judged by
the profiles of those before it; their rows are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.merge import ts_literal

PROFILES = "load_month date, table_name string, column_name string, n bigint, sketch binary, run_ts timestamp_ntz"
#: Sketches of this size place a median within 0.2% of the number of values.
SKETCH_SIZE = 2048


def profile(rows: DataFrame, table: str, measures: list[str]) -> DataFrame:
    """Profiles of the loads in ``rows``, told apart by ``load_month``.

    Null and NaN values are left out; a measure without any other value in a
    load has no profile.  Sketches are built where the rows are read, and only
    they are shuffled.
    """
    values = []
    for name in measures:
        value = F.col(name).cast("double")
        values.append(F.struct(F.lit(name).alias("column_name"), F.when(~F.isnan(value), value).alias("value")))
    long = rows.select("load_month", F.inline(F.array(*values))).where("value IS NOT NULL")
    sketch = F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    found = long.groupBy("load_month", "column_name").agg(F.count("value").alias("n"), sketch)
    return found.select("load_month", F.lit(table).alias("table_name"), "column_name", "n", "sketch")


def record(profiles: DataFrame, store: str, run_ts: str) -> None:
    """Add profiles to those in ``store``; a load recorded again replaces its earlier profile."""
    profiles.withColumn("run_ts", ts_literal(run_ts)).write.mode("append").parquet(store)


def recorded(spark: SparkSession, store: str) -> DataFrame:
    """The newest profile of each load and measure."""
    newest = F.max_by(F.struct("n", "sketch"), "run_ts").alias("newest")
    found = spark.read.schema(PROFILES).parquet(store).groupBy("load_month", "table_name", "column_name").agg(newest)
    return found.select("load_month", "table_name", "column_name", "newest.*")


def shifted_loads(profiles: DataFrame, factor: float = 5.0) -> DataFrame:
    """Each load's median per measure beside that of all earlier loads, and whether they differ by more than ``factor``.

    The first load of a measure has nothing to compare with and is not
    reported as shifted.
    """
    earlier = Window.partitionBy("table_name", "column_name").orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)
    # A row per load: even decades of daily loads are a small group.
    merged = F.when(F.count("sketch").over(earlier) > 0, F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(earlier))
    median = lambda sketch: F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
    judged = profiles.withColumn("_earlier", merged).select(
        "load_month",
        "table_name",
        "column_name",
        "n",
        median("sketch").alias("typical"),
        median("_earlier").alias("earlier_typical"),
    )
    shifted = (F.col("typical") > factor * F.col("earlier_typical")) | (F.col("typical") < F.col("earlier_typical") / factor)
    return judged.withColumn("shifted", F.coalesce(shifted, F.lit(False)))
