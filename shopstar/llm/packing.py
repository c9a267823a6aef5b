"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the histogram of lengths, at most one entry per length, is packed on the
driver; documents find their places in a join.  The scheme is linear grouping:

1. Long pieces, by length, fall into groups of equal cardinality, and each
   length is rounded up to the largest of its group.
2. With so few sizes, the best mix of sequence configurations comes from a
   linear program solved by column generation, rounded down.
3. Actual pieces take the places of the rounded ones.
4. What is left, and all short pieces, go to the sequence they fit best.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import stored
from .word_bpe import WordEncoder, word_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
#: Text that a task encodes at a time.
SLICE_BYTES = 4 << 20


def _encoded(texts: pa.Array, encode: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids in one array, and where each text's ids end in it.

    The vocabulary never joins words across a blank, so every different word
    of the batch is encoded once and the texts are put together from those.
    """
    words = pc.ascii_split_whitespace(texts)
    split = words.flatten().dictionary_encode()
    ids, ends = encode(split.dictionary.cast(pa.binary()).to_pylist())
    starts, lengths = np.append(0, ends[:-1]), np.diff(ends, prepend=0)
    which = split.indices.to_numpy()
    own = lengths[which]
    before = np.cumsum(own)
    cuts = words.offsets.to_numpy() - words.offsets[0].as_py()
    found = [np.zeros(0, np.uint32)]
    for at in range(0, len(which), 1 << 20):  # bounds the index arrays
        n, start = own[at : at + (1 << 20)], starts[which[at : at + (1 << 20)]]
        found.append(ids[np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())])
    return np.concatenate(found).astype("<u4"), np.append(0, before)[cuts[1:]]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``SLICE_BYTES`` of text, which bounds a worker's memory."""
    before = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
    starts = np.flatnonzero(np.diff(before // SLICE_BYTES, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, stop - start)


def _cut(tokenizer_path: str, capacity: int, end_id: int):
    """Documents in, their pieces of at most ``capacity`` ids out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_path)
        task = TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        seen: Counter[int] = Counter()
        rows: list[tuple] = []
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        names = [f.split()[0] for f in PIECES.split(", ")]

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in (part for whole in batches for part in _slices(whole)):
            ids, ends = _encoded(batch.column("text"), encode)
            start = 0
            for doc_id, stop in zip(batch.column("doc_id").to_pylist(), ends.tolist(), strict=True):
                own = ids[start:stop].tobytes() + end
                start = stop
                for piece, at in enumerate(range(0, len(own), 4 * capacity)):
                    cut = own[at : at + 4 * capacity]
                    length = len(cut) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(cut), task, seen[length]))
                    seen[length] += 1
                if len(rows) >= 10_000:
                    yield flush()
        if rows:
            yield flush()

    return run


def _configurations(sizes: np.ndarray, needed: np.ndarray, capacity: int, rounds: int = 400) -> list[tuple[np.ndarray, float]]:
    """Mixes of ``sizes`` that fit a sequence and how often to use each, from the linear program."""
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(rounds):
        worth = np.linalg.solve(basis.T, np.ones(n))
        # The most valuable mix for these worths: layer i adds the best i-th piece for every room.
        best, picks = np.zeros(capacity + 1), []
        for _ in range(capacity // int(sizes.min())):
            layer, pick = best.copy(), np.full(capacity + 1, -1)
            for k, size in enumerate(sizes):
                value = best[:-size] + worth[k]
                better = value > layer[size:] + 1e-12
                layer[size:][better], pick[size:][better] = value[better], k
            best = layer
            picks.append(pick)
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        for pick in reversed(picks):
            if pick[room] >= 0:
                column[pick[room]] += 1
                room -= int(sizes[pick[room]])
        use, step = np.linalg.solve(basis, needed), np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, np.maximum(use, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    return list(zip(basis.T, np.linalg.solve(basis, needed), strict=True))


def pack_lengths(counts: dict[int, int], capacity: int, groups: int = 16, short: int = 8) -> list[tuple[int, ...]]:
    """Places for all pieces of a histogram of lengths.

    Each segment ``(length, first, last, sequence, each, offset)`` gives the
    pieces of one length numbered from ``first`` to before ``last`` to
    sequences from ``sequence`` on, ``each`` in one, from ``offset`` on.
    Pieces longer than ``capacity / short`` count as long.
    """
    segments: list[tuple[int, ...]] = []
    taken: Counter[int] = Counter()  # pieces of each length placed so far
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids: ranges of sequences
    free: list[int] = []  # the keys of rooms that have sequences, ascending
    total = 0

    def place(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        segments.append((length, taken[length], taken[length] + count, sequence, each, offset))
        taken[length] += count

    def leave(room: int, sequence: int, n: int) -> None:
        if room > 0 and n > 0:
            if not rooms[room]:
                insort(free, room)
            rooms[room].append((sequence, n))

    # Groups of equal cardinality, longest first: [length, pieces] runs with the longest as the group's size.
    long = [[length, n] for length, n in sorted(counts.items(), reverse=True) if capacity / short < length < capacity]
    size = -(-sum(n for _, n in long) // groups) if long else 0
    grouped: list[list[list[int]]] = []
    left = 0
    for length, n in long:
        while n:
            if not left:
                grouped.append([])
                left = size
            grouped[-1].append([length, min(n, left)])
            left, n = left - min(n, left), n - min(n, left)
    merged: dict[int, list[list[int]]] = {}
    for runs in grouped:
        merged.setdefault(runs[0][0], []).extend(runs)
    if merged:
        sizes = np.array([*merged])
        needed = np.array([sum(n for _, n in runs) for runs in merged.values()], float)
        queues = [runs[::-1] for runs in merged.values()]
        for mix, uses in _configurations(sizes, needed, capacity):
            n = int(uses + 1e-6)
            slots = [k for k, m in enumerate(mix) for _ in range(round(m))]
            if n <= 0 or not slots:
                continue
            # Each slot takes the longest pieces its group still has; where lengths change, the sequences divide.
            drawn = []
            for k in slots:
                want, got = n, []
                while want and queues[k]:
                    length, have = queues[k][-1]
                    used = min(want, have)
                    got.append((length, used))
                    queues[k][-1][1] -= used
                    want -= used
                    if used == have:
                        queues[k].pop()
                drawn.append([*got, (0, want)])
            cuts = sorted({0, n, *(int(c) for got in drawn for c in np.cumsum([x for _, x in got]))})
            for a, b in zip(cuts, cuts[1:], strict=False):
                offset = 0
                for got in drawn:
                    at = 0
                    for length, used in got:
                        if at <= a < at + used:
                            if length:
                                place(length, b - a, total + a, 1, offset)
                                offset += length
                            break
                        at += used
                leave(capacity - offset, total + a, b - a)
            total += n

    for length in sorted(counts, reverse=True):
        count = counts[length] - taken[length]
        while count:
            at = bisect_left(free, length)
            if at == len(free):
                each = capacity // length
                n = -(-count // each)
                leave(capacity, total, n)
                total += n
                continue
            room = free[at]
            sequence, n = rooms[room].pop()
            if not rooms[room]:
                free.pop(at)
            each = min(room // length, count)
            full = min(n, count // each)
            place(length, full * each, sequence, each, capacity - room)
            count -= full * each
            leave(room - each * length, sequence, full)
            leave(room, sequence + full, n - full)
    return segments


def _fewest(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """The better of two groupings: many groups round lengths up less, few lose less when the program's result is rounded."""
    tried = [pack_lengths(counts, capacity, groups) for groups in (12, 16)]
    return min(tried, key=lambda segments: max((sequence - (first - last) // each for _, first, last, sequence, each, _ in segments), default=0))


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Give every piece of every document its place in a sequence of ``capacity`` ids.

    A document is its text's ids, then ``end_id``.  Only documents longer than
    ``capacity`` are cut.  Returns ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Null and empty texts are ``end_id`` alone, and
    repeated rows are packed each.  Other columns are ignored; an empty table
    gives an empty result.
    """
    cut = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_cut(tokenizer_path, capacity, end_id), PIECES)
    pieces = stored(cut, "packing-pieces")
    # A piece's number within its length: those of earlier partitions, then its own place there.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    starts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "packing-starts")
    histogram = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # At most a few segments for each of ``capacity`` lengths.
    segments = docs.sparkSession.createDataFrame(
        _fewest(histogram, capacity), "_length long, first long, last long, sequence long, each long, place long"
    )
    numbered = pieces.join(starts.drop("n"), ["length", "part"]).withColumn("_n", F.col("before") + F.col("nth"))
    fits = (F.col("length") == F.col("_length")) & (F.col("_n") >= F.col("first")) & (F.col("_n") < F.col("last"))
    nth = F.col("_n") - F.col("first")
    return numbered.join(F.broadcast(segments), fits).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"),
    )
