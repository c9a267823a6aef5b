"""The text operators over whole tables of a folder, with production parameters.

Each function takes ``(spark, source_dir)`` and reads ``documents``, ``pages``
or ``conversations`` there.  Tokenizer vocabularies come from the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_scratch_dir
from . import exact_dedup, katz, language, mixing, near_dup, packing, quality, repeats, token_files, warc


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def fold(parts: int) -> Column:
    """A document's fold out of ``parts``, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer's vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return packing.pack(_documents(spark, source_dir), vocabulary())


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    path = new_scratch_dir(spark, "warc")
    warc.write_warc(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    return warc.page_records(warc.read_warc(spark, path, payload="false"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality measures and verdict."""
    return quality.judge(_documents(spark, source_dir))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of all equal texts."""
    return exact_dedup.exact_copies(_documents(spark, source_dir))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the training mix takes of every document."""
    return mixing.mixed_sizes(_documents(spark, source_dir))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of all folds of four but the third."""
    return language.identify(_documents(spark, source_dir), fold(4) != 2)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_dup.near_duplicates(_documents(spark, source_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that repeat."""
    return repeats.remove_repeats(_documents(spark, source_dir))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability by a language model of nine folds of ten."""
    held_out = fold(10) == 0
    scored = katz.score_texts(_documents(spark, source_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place, length and checksum in files of token ids, read back from them."""
    path = new_scratch_dir(spark, "token-ids")
    token_files.write_token_ids(_documents(spark, source_dir), path, vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
