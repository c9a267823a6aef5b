"""Headed CSV extracts that survive a round trip exactly.

Options that matter: every field is quoted and quotes are doubled (RFC 4180),
so commas, quotes, CR and LF survive; null is written as ``\\N`` so that an
empty string stays an empty string, and text that starts with a backslash gets
one more, so that the text ``\\N`` is not taken for a null; leading and trailing blanks are kept;
timestamps carry microseconds.  Reading uses the declared schema and
``multiLine`` (quoted line breaks), fails fast on malformed lines, and never
infers types.  Doubles are written in their shortest exact form, so they come
back bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..tables import SOURCE_SCHEMAS

NULL_TOKEN = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV extract, replacing any earlier one at ``path``.

    An empty DataFrame still produces a file with the header line.
    """
    texts = {c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in _texts(df.schema)}
    df.withColumns(texts).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV extract back with an explicit schema (a source table name or a StructType)."""
    if isinstance(schema, str):
        schema = SOURCE_SCHEMAS[schema]
    written = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return written.withColumns(
        {c: F.when(F.col(c).startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c)) for c in _texts(schema)}
    )
