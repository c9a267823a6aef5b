"""Near duplicates: an n-gram Jaccard join by MinHash banding.

Texts become sets of word n-grams.  Equal sets are one class from the start.
MinHash values of a set are cut into bands, and sets that share a band are
candidates; band and row counts follow from the recall wanted at the
threshold.  Candidates are then compared on their full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from .components import connected_components
from .shared import row_by_row, rows_of, shares_ids, stored, utf8, with_own_numbers

#: Texts on each side of one comparison task; larger candidate groups are cut into slices.
SLICE = 1024


def banding(threshold: float, recall: float, rows: int = 5) -> tuple[int, int]:
    """Bands and rows that find a pair at ``threshold`` with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)), rows


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingles(text: bytes, n: int) -> np.ndarray:
    """The different n-grams of a text's words, hashed, ascending.  A shorter text is one n-gram."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < n:
        return np.array([xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    gram = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        gram = _mixed(gram + hashed[k : k + len(gram)])
    return np.unique(gram)


def _signatures(n: int, bands: int, rows: int):
    factors = np.random.default_rng(7).integers(0, 1 << 62, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)

    names, kinds = ["doc_id", "grams", "bands"], [pa.int64(), pa.string(), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, cut = [], [], []
            for doc_id, text in rows_of([batch]):
                grams = shingles(text, n)
                ids.append(doc_id)
                sets.append(xxh3_128_hexdigest(grams.tobytes()) if len(grams) else None)
                least = np.full(bands * rows, np.iinfo(np.uint64).max)
                for at in range(0, len(grams), 2048):
                    np.minimum(least, (factors * grams[None, at : at + 2048]).min(axis=1), out=least)
                band = np.zeros(bands, np.uint64)
                for row in least.reshape(bands, rows).T:
                    band = _mixed(band + row)
                cut.append(band.view(np.int64) if len(grams) else None)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((ids, sets, cut), kinds, strict=True)], names)

    return run


def _compare(n: int, threshold: float):
    """Compare one slice of a candidate group with another, or with itself.

    Gives each text's number of similar documents and, where it has any, the
    smallest text it is connected to within the two slices.
    """

    def run(table: pa.Table) -> pa.Table:
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        side = table.column("side").to_numpy()
        itself = table.column("first")[0].as_py() == table.column("second")[0].as_py()
        sets = [shingles(t.as_py(), n) for t in table.column("text")]
        sizes = np.array([*map(len, sets)])
        # Each n-gram's members on the second side, one after the other.
        second = [k for k in range(len(sets)) if itself or side[k] == 1]
        grams, where = np.unique(np.concatenate([np.zeros(0, np.uint64), *(sets[k] for k in second)]), return_inverse=True)
        member = np.repeat(second, sizes[second])[np.argsort(where, kind="stable")]
        ends = np.cumsum(np.bincount(where, minlength=len(grams))) if len(grams) else np.zeros(0, int)
        links, group = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for i in range(len(nodes)):
            if not itself and side[i] == 1:
                continue
            mine = np.flatnonzero(np.isin(grams, sets[i], assume_unique=True))
            lists = [member[(ends[g - 1] if g else 0) : ends[g]] for g in mine.tolist()]
            shared = np.bincount(np.concatenate(lists), minlength=len(nodes)) if lists else np.zeros(len(nodes), int)
            # The small term keeps pairs exactly at the threshold, whatever the rounding.
            alike = (shared > 0) & (shared >= threshold * (sizes + sizes[i] - shared) - 1e-9)
            alike[i] = False
            near = np.flatnonzero(alike)
            links[i] += copies[near].sum()
            if not itself:
                links[near] += copies[i]
            joined = np.unique(group[[i, *near]])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
        least = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(least, group, nodes)
        return pa.table({"node": nodes, "other": least[group], "links": links})

    return run


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links``.

    Two documents are linked when their sets of word n-grams have a Jaccard
    similarity of at least ``threshold``.  ``n_links`` counts the other
    documents linked to this one, equal ones included.  ``class_id`` is the
    smallest ``doc_id`` reached over links.  Texts without a word, null ones
    among them, are alone in their class.  Repeated rows count as documents
    of their own, also where they share a ``doc_id`` or have none.  Other
    columns are ignored; an empty table gives an empty result.
    """
    if shares_ids(docs):
        rows = with_own_numbers(docs.select("doc_id", "text"))
        found = stored(_linked(rows, n, threshold, recall), "near-numbered")
        own = rows.select(F.col("doc_id").alias("_number"), "_own_id")
        classes = own.select(F.col("_number").alias("_class"), F.col("_own_id").alias("class_id"))
        named = found.withColumnRenamed("class_id", "_class").join(classes, "_class").join(own, F.col("doc_id") == F.col("_number"))
        return named.select(F.col("_own_id").alias("doc_id"), "class_id", "n_links")
    return _linked(docs, n, threshold, recall)


def _linked(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """:func:`near_duplicates` of rows with an id each."""
    bands, rows = banding(threshold, recall)
    texts = docs.select("doc_id", utf8().alias("text"))
    signed = stored(texts.mapInArrow(_signatures(n, bands, rows), "doc_id long, grams string, bands array<long>"), "near-signatures")
    sets = signed.where("grams IS NOT NULL").groupBy("grams")
    sets = stored(sets.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")), "near-sets")

    # Sets that share a band, as a star around the smallest; connected, they are candidate groups.
    banded = sets.select("node", F.posexplode("bands").alias("band", "value"))
    least = banded.groupBy("band", "value").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    stars = banded.join(stored(least.drop("n"), "near-bands"), ["band", "value"]).select(F.col("node").alias("a"), F.col("least").alias("b"))
    groups = stored(connected_components(stars), "near-groups")
    slices = groups.groupBy("component").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    members = groups.join(stored(slices, "near-slices"), "component").join(sets.select("node", "copies"), "node")
    members = members.withColumn("slice", F.pmod(F.xxhash64("node"), "slices").cast("int"))
    members = stored(members, "near-members")

    # Every slice meets every other once, so no task holds more than two.
    meets = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("with")
    tiles = texts.join(members, F.col("doc_id") == F.col("node")).select("component", "node", "copies", "text", "slice", meets)
    tiles = tiles.select(
        *("component", "node", "copies", "text"),
        F.least("slice", "with").alias("first"),
        F.greatest("slice", "with").alias("second"),
        (F.col("slice") > F.col("with")).cast("int").alias("side"),
    )
    compared = tiles.groupBy("component", "first", "second").applyInArrow(_compare(n, threshold), "node long, other long, links long")
    compared = stored(compared, "near-compared")
    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("_links"))
    found = sets.select("grams", "node", "copies").join(links, "node", "left").join(classes, "node", "left")
    found = stored(
        found.select("grams", F.coalesce("component", "node").alias("_class"), (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("_links")),
        "near-classes",
    )
    return signed.join(found, "grams", "left").select(
        "doc_id", F.coalesce("_class", "doc_id").alias("class_id"), F.coalesce("_links", F.lit(0)).cast("long").alias("n_links")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each class of :func:`near_duplicates`: the one that names it.

    Rows that share a ``doc_id`` are judged each.
    """

    def drop(rows: DataFrame) -> DataFrame:
        dropped = _linked(rows, **options).where("doc_id <> class_id").select("doc_id")
        return rows.join(stored(dropped, "near-dropped"), "doc_id", "left_anti").select(rows.columns)

    return row_by_row(docs, drop)
