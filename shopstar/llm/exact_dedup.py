"""Exact deduplication with counting quotient filters.

Every partition puts its texts' 64-bit fingerprints into counting quotient
filters.  The filters of one fingerprint range are merged by their sorted
remainders, which loses nothing.  Only fingerprints counted more than once
go on to verification, which compares a SHA-256 over all bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import BLANKS, row_by_row, stored

#: Fingerprints in one filter at most; a partition with more writes several.
FILTER_ITEMS = 1 << 20


class QuotientFilter:
    """A counting quotient filter over 64-bit fingerprints, built from sorted input.

    A fingerprint's high bits (the quotient) name its home slot, and only its
    low bits (the remainder) are stored.  Remainders of one quotient form a
    run, shifted right where earlier runs are in the way.  Two bits per slot,
    ``occupied`` and ``run_end``, are enough to find every run again.  A slot
    flagged in ``counter`` holds the count of the remainder before it.
    """

    def __init__(self, quotient_bits: int, occupied, run_end, counter, slots):
        self.quotient_bits = quotient_bits
        self.occupied, self.run_end, self.counter, self.slots = occupied, run_end, counter, slots

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """From strictly ascending fingerprints with their counts."""
        needed = len(fingerprints) + int((counts > 1).sum())
        bits = max(1, int(needed * 4 // 3).bit_length())
        shift = np.uint64(64 - bits)
        quotient = (fingerprints >> shift).astype(np.int64)
        width = 1 + (counts > 1)
        before = np.cumsum(width) - width
        # A remainder lies at its home slot or right after the one before it, whichever is later.
        place = before + np.maximum.accumulate(quotient - before) if len(quotient) else before
        size = max(1 << bits, int(place[-1] + width[-1]) if len(place) else 0)
        occupied, run_end, counter = (np.zeros(size, bool) for _ in range(3))
        slots = np.zeros(size, np.uint64)
        slots[place] = fingerprints & ((np.uint64(1) << shift) - np.uint64(1))
        many = counts > 1
        slots[place[many] + 1] = counts[many]
        counter[place[many] + 1] = True
        occupied[quotient] = True
        last = np.append(quotient[1:] != quotient[:-1], True) if len(quotient) else np.zeros(0, bool)
        run_end[(place + width - 1)[last]] = True
        return cls(bits, occupied, run_end, counter, slots)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprints, ascending, and their counts, read back from the slots."""
        homes, ends = np.flatnonzero(self.occupied), np.flatnonzero(self.run_end)
        # The i-th run belongs to the i-th occupied home and starts there or after the run before.
        starts = np.maximum(homes, np.append(-1, ends[:-1]) + 1) if len(homes) else homes
        lengths = ends - starts + 1
        place = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        quotient = np.repeat(homes, lengths)
        holds = ~self.counter[place]
        place, quotient = place[holds], quotient[holds].astype(np.uint64)
        follows = np.minimum(place + 1, len(self.slots) - 1)
        counts = np.where(self.counter[follows] & (follows > place), self.slots[follows], np.uint64(1))
        return (quotient << np.uint64(64 - self.quotient_bits)) | self.slots[place], counts.astype(np.int64)

    @classmethod
    def merge(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        """One filter with the summed counts of all: nothing is lost, whatever their sizes."""
        prints, counts = (np.concatenate(x) for x in zip(*(f.items() for f in filters), strict=True))
        order = np.argsort(prints, kind="stable")  # merges the sorted pieces
        prints, counts = prints[order], counts[order]
        first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else np.zeros(0, int)
        return cls.build(prints[first], np.add.reduceat(counts, first) if len(first) else counts)

    def to_bytes(self) -> bytes:
        flags = (np.packbits(x).tobytes() for x in (self.occupied, self.run_end, self.counter))
        return b"".join((np.array([self.quotient_bits, len(self.slots)], np.int64).tobytes(), *flags, self.slots.tobytes()))

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        bits, size = np.frombuffer(data, np.int64, 2)
        width = (size + 7) // 8
        flags = (np.unpackbits(np.frombuffer(data, np.uint8, width, 16 + i * width), count=size).astype(bool) for i in range(3))
        return cls(int(bits), *flags, np.frombuffer(data, np.uint64, size, 16 + 3 * width))


def _filters(range_bits: int):
    """Fingerprint batches in, one filter per fingerprint range out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            prints, counts = np.unique(np.concatenate(held), return_counts=True)
            shards = (prints >> np.uint64(64 - range_bits)).astype(np.int64)
            cuts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1]))
            parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(prints)], strict=True)]
            blobs = [QuotientFilter.build(prints[p], counts[p]).to_bytes() for p in parts]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(shards[cuts]), pa.array(blobs, pa.binary())], ["shard", "filter"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= FILTER_ITEMS:
                yield flush()
        if held:
            yield flush()

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """Merge the filters of one range and give the fingerprints counted more than once."""
    merged = QuotientFilter.merge([QuotientFilter.from_bytes(b) for b in table.column("filter").to_pylist()])
    prints, counts = merged.items()
    return pa.table({"fingerprint": prints[counts > 1].view(np.int64)})


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """Values of the long column ``fingerprint`` that occur more than once.

    The number of ranges follows the number of rows, so that each merge has
    about as many fingerprints at any scale.
    """
    range_bits = max(3, (prints.count() * 4 // FILTER_ITEMS).bit_length())
    filters = prints.select("fingerprint").mapInArrow(_filters(range_bits), "shard long, filter binary")
    return filters.groupBy("shard").applyInArrow(_repeated, "fingerprint long")


def normalised(text: str = "text") -> Column:
    """The text without any blank; null as empty.  Texts are equal when these are."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), BLANKS, "")


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after all blanks are removed; null counts
    as empty.  Of equal texts the one with the most code points stays, then
    the smallest ``doc_id``.  Of rows that repeat a ``doc_id`` as well, one
    stays.  Other columns are ignored; an empty table gives an empty result.
    """
    text = normalised()
    digests = stored(
        docs.select(
            "doc_id",
            F.xxhash64(text).alias("fingerprint"),
            F.sha2(text, 256).alias("text_sha256"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("_points"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "exact-digests",
    )
    repeated = stored(repeated_fingerprints(digests), "exact-repeated")
    routed = digests.join(repeated, "fingerprint", "left_semi")
    best = F.max(F.struct("_points", -F.col("doc_id"), (-F.col("_row")).alias("back"), "doc_id")).alias("_best")
    groups = routed.groupBy("text_sha256").agg(F.count("*").alias("_size"), best)
    keep, row = F.col("_best.doc_id").alias("_keep"), (-F.col("_best.back")).alias("_keep_row")
    groups = stored(groups.select("text_sha256", "_size", keep, row), "exact-groups")
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("_size").isNull(), F.col("doc_id")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("_row") == F.col("_keep_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows :func:`exact_copies` drops.  Rows that share a ``doc_id`` are judged each."""

    def drop(rows: DataFrame) -> DataFrame:
        dropped = exact_copies(rows).where("NOT kept").select("doc_id")
        return rows.join(stored(dropped, "exact-dropped"), "doc_id", "left_anti").select(rows.columns)

    return row_by_row(docs, drop)
