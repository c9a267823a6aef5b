"""Read the nine source tables from Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import SOURCE_SCHEMAS, SOURCE_TABLES


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` with their declared types."""
    schema = SOURCE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One source table from ``<folder>/<table>.parquet``, never inferring types."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return conform_to_schema(df, table)


def read_sources(spark: SparkSession, folder: str, tables=SOURCE_TABLES) -> dict[str, DataFrame]:
    """All requested source tables of a folder, by source name."""
    return {t: read_source(spark, folder, t) for t in tables}


def source_state(spark: SparkSession, folder: str, tables=SOURCE_TABLES) -> tuple:
    """What changes when any file of the source tables does: from paths, sizes and times, without reading contents."""
    paths = [f"{folder.rstrip('/')}/{t}.parquet" for t in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(state)).first())
