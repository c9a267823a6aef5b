"""Remove byte strings that repeat anywhere in a corpus, with suffix arrays.

A text is cut where a string of ``SPAN`` bytes also starts somewhere else.

1. Anchors.  Every string of ``SPAN`` bytes selects its smallest ``GRAM``-byte
   hash.  Equal strings select equal anchors, so only text around anchors that
   occur twice in the corpus can repeat; the rest is done.
2. Chunks of that text get a suffix array each, by two-stage sorting: suffixes
   smaller than their successors are sorted directly, all others follow from
   them in one scan over the buckets.  Neighbours with a common prefix of
   ``SPAN`` bytes are repeats within the chunk.
3. Chunks exchange fingerprints of their different strings, one for each,
   split by range; every chunk learns which of its own occur elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import rows_of, stored, utf8

SPAN = 200
GRAM = 32
#: Bytes of candidate text with one suffix array; a longer text is a chunk of its own.
CHUNK = 1 << 19
#: Candidate bytes for each range of fingerprints that one task compares.
RANGE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from every place of ``data``, as far as there are as many."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(_LETTERS[data] * _powers(len(data), _BASE)))
    # Dividing by the power of the place leaves a value that depends on the string alone.
    h = (sums[length:] - sums[:-length]) * _powers(len(data) - length + 1, pow(_BASE, -1, 1 << 64))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: len(values) - (width - size)], values[width - size :])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all ``SPAN``-byte strings of ``data``."""
    grams = string_hashes(data, GRAM)
    width = SPAN - GRAM + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), grams[:0]
    least = _sliding(grams, width, np.minimum)
    # A place is an anchor if it holds the smallest hash of some string around it.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    places = np.flatnonzero(_sliding(padded, width, np.maximum) == grams)
    return places, grams[places]


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``data`` in the order of their suffixes' first ``depth`` bytes."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    # A suffix is smaller than its successor if the next different byte is larger.
    changes = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    change = np.repeat(changes, np.diff(changes, prepend=-1))
    small = data[change] < np.append(data[1:], 0)[change]
    small[change == n - 1] = False

    direct = np.flatnonzero(small)
    padded = np.append(data, np.zeros(depth, np.uint8))
    strings = sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(strings.reshape(-1).view(f"S{depth}"), kind="stable")] if len(direct) else direct
    bounds = np.searchsorted(data[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order: list[np.ndarray] = []

    def induce(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Put the larger predecessors of scanned suffixes in their buckets; give those of this bucket."""
        before = scanned[scanned > 0] - 1
        before = before[~small[before]]
        of = data[before]
        here, later = before[of == byte], before[of != byte]
        if len(later):
            by_byte = np.argsort(data[later], kind="stable")
            later = later[by_byte]
            for part in np.split(later, np.flatnonzero(np.diff(data[later])) + 1):
                waiting[data[part[0]]].append(part)
        return here

    waiting[data[-1]].append(np.array([n - 1]))  # the last suffix follows from the empty one
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(wave):
            order.append(wave)
            wave = induce(wave, byte)
        own = direct[bounds[byte] : bounds[byte + 1]]
        order.append(own)
        induce(own, byte)
    return np.concatenate(order)


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the ``SPAN`` bytes from each start also begin at another of ``starts``."""
    valid = np.zeros(len(data), bool)
    valid[starts] = True
    ordered = suffix_array(data, SPAN)
    ordered = ordered[valid[ordered]]
    strings = sliding_window_view(data, SPAN) if len(data) >= SPAN else np.zeros((0, SPAN), np.uint8)
    same = np.zeros(len(ordered) + 1, bool)
    for at in range(0, len(ordered) - 1, 1 << 14):  # common prefixes of neighbours, some at a time
        a, b = ordered[at : at + (1 << 14)], ordered[at + 1 : at + 1 + (1 << 14)]
        same[at + 1 : at + 1 + len(b)] = (strings[a[: len(b)]] == strings[b]).all(axis=1)
    found = np.zeros(len(data), bool)
    found[ordered[same[:-1] | same[1:]]] = True
    return found[starts]


def _runs(flags: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of true flags, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))


def _flags(runs: np.ndarray, n: int) -> np.ndarray:
    step = np.zeros(n + 1, np.int8)
    step[runs[0::2]] += 1
    step[runs[1::2]] -= 1
    return np.cumsum(step[:n], dtype=np.int8).view(bool)


def _covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` bytes lie within ``SPAN`` bytes from a start.  Starts are different and leave room."""
    step = np.zeros(n + 1, np.int32)
    step[starts] += 1
    step[starts + SPAN] -= 1
    return np.cumsum(step[:-1]) > 0


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of every text, with what the result says of a text without repeats."""
    for batch in batches:
        found, digests, sizes = [], [], []
        for _, text in rows_of([batch]):
            found.append(anchors(np.frombuffer(text, np.uint8))[1].view(np.int64))
            digests.append(hashlib.sha256(text).hexdigest())
            sizes.append(len(text))
        columns = [batch.column(0), pa.array(found, pa.list_(pa.int64())), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchors", "n_bytes", "sha256"])


CHUNKS = "chunk long, rows array<long>, ends array<long>, data binary, candidates array<int>, local array<int>"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with repeated anchors in; chunks with candidate starts and those that repeat within the chunk out."""
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    names = [f.split()[0] for f in CHUNKS.split(", ")]
    rows, texts, marks, copied = [], [], [], []

    def flush() -> pa.RecordBatch:
        data = np.frombuffer(b"".join(texts), np.uint8)
        candidate = np.concatenate(marks)
        starts = np.flatnonzero(candidate)
        # Only bytes that candidates cover are sorted; gaps leave no string across them a start.
        covered = _covered(starts, len(data))
        place = np.cumsum(covered) - 1
        local = np.zeros(len(data), bool)
        local[starts] = repeated_starts(data[covered], place[starts])
        ends = np.cumsum([*map(len, texts)])
        # All strings of a text with a copy elsewhere repeat, wherever the copy is.
        local |= candidate & np.repeat(copied, [*map(len, texts)])
        packed = pa.compress(data.tobytes(), codec="zstd", asbytes=True)  # it travels once more, to meet its answers
        values = [[rows[0]], [list(rows)], [ends], [packed], [_runs(candidate)], [_runs(local)]]
        for held in (rows, texts, marks, copied):
            held.clear()
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)

    for row, text, repeated, has_copy in rows_of(batches, 64):
        data = np.frombuffer(text, np.uint8)
        places, hashes = anchors(data)
        places = places[np.isin(hashes.view(np.int64), repeated)]
        step = np.zeros(len(data) + 1, np.int32)
        np.add.at(step, np.maximum(places - (SPAN - GRAM), 0), 1)
        np.add.at(step, places + 1, -1)
        candidate = np.cumsum(step[:-1]) > 0
        candidate[max(0, len(data) - SPAN + 1) :] = False
        if texts and sum(map(len, texts)) + len(text) > CHUNK:
            yield flush()
        rows.append(row)
        texts.append(text)
        marks.append(candidate)
        copied.append(has_copy)
    if rows:
        yield flush()


def _fingerprints(data: bytes, candidates: list[int], local: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a chunk: the starts found once in it, their fingerprints, and one fingerprint of each string found more often."""
    view = np.frombuffer(data, np.uint8)
    hashes = string_hashes(view, SPAN)
    often = _flags(np.array(local, np.int64), len(view))
    once = _flags(np.array(candidates, np.int64), len(view)) & ~often
    starts = np.flatnonzero(once)
    return starts, hashes[starts], np.unique(hashes[np.flatnonzero(often)])


def _parts(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _send(parts: int):
    """Chunks in, their fingerprints out: for each range one row with those found once and those found more often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, size, data, candidates, local in rows_of(batches, 1):
            data = pa.decompress(data, size, "zstd", asbytes=True)
            _, once, often = _fingerprints(data, candidates, local)
            once, often = np.sort(once), np.sort(often)
            cut = [np.searchsorted(_parts(h, parts), np.arange(parts + 1)) for h in (once, often)]
            blobs = [[h[c[p] : c[p + 1]].tobytes() for p in range(parts)] for h, c in zip((once, often), cut, strict=True)]
            columns = {"part": np.arange(parts), "chunk": np.full(parts, chunk), "once": blobs[0], "often": blobs[1]}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _answer(table: pa.Table) -> pa.Table:
    """All chunks' fingerprints of one range in; for each chunk, which of those found once occur in another, as bits."""
    once, often = ([np.frombuffer(b, np.uint64) for b in table.column(c).to_pylist()] for c in ("once", "often"))
    values, counts = np.unique(np.concatenate(once + often), return_counts=True)
    shared = values[counts > 1]
    shared = np.append(shared, np.uint64(0))  # keeps the look-up below within bounds
    bits = [np.packbits(shared[np.searchsorted(shared[:-1], o)] == o).tobytes() for o in once]
    sizes = pa.array([*map(len, once)], pa.int64())
    return pa.table({"chunk": table["chunk"], "part": table["part"], "size": sizes, "bits": pa.array(bits, pa.binary())})


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<long>"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks with their answers in, a row for each of their texts out."""
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
    names = [f.split()[0] for f in RESULT.split(", ")]
    for ids, ends, data, candidates, local, answers in rows_of(batches, 1):
        data = pa.decompress(data, ends[-1], "zstd", asbytes=True)
        starts, hashes, _ = _fingerprints(data, candidates, local)
        answers.sort(key=lambda a: a["part"])  # fingerprints were sent in order
        found = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["size"]) for a in answers]
        elsewhere = np.concatenate(found).astype(bool)
        repeated = _flags(np.array(local, np.int64), len(data))
        repeated[starts[np.argsort(hashes, kind="stable")][elsewhere]] = True
        removed = _covered(np.flatnonzero(repeated), len(data))
        out, begin = [], 0
        for doc_id, end in zip(ids, ends, strict=True):
            own, gone = np.frombuffer(data, np.uint8)[begin:end], removed[begin:end]
            # Runs are taken per text: a run never goes on into the next one.
            spans = _runs(gone)
            digest = hashlib.sha256(own[~gone].tobytes()).hexdigest()
            out.append((doc_id, end - begin, int(gone.sum()), len(spans) // 2, digest, spans))
            begin = end
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text without the bytes that a repeated ``SPAN``-byte string covers.

    One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes), ``kept_sha256`` of the rest, and ``spans``, the
    runs' starts and ends in turn.  Texts are UTF-8; null counts as empty.
    Strings are judged on the input, overlaps count, and none crosses
    documents.  Repeated rows repeat each other.  Other columns are ignored;
    an empty table gives an empty result.
    """
    texts = docs.select("doc_id", utf8().alias("text"))
    summary = stored(texts.mapInArrow(_summary, "doc_id long, anchors array<long>, n_bytes long, sha256 string"), "repeats-anchors")
    found = summary.select("doc_id", F.explode("anchors").alias("anchor"))
    repeated = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeats-repeated")
    hits = found.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("repeated"))

    # Of equal texts only the first goes on, to stand for all of them; the others are removed whole.
    equal = summary.where(F.col("n_bytes") >= SPAN).groupBy("sha256").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    equal = stored(equal.where("n > 1").select("sha256", "first"), "repeats-equal")
    copies = stored(summary.join(equal, "sha256").select("doc_id", "first", "n_bytes"), "repeats-copies")
    others = copies.where("doc_id <> first")
    firsts = copies.where("doc_id = first").select("doc_id", F.lit(True).alias("has_copy")).distinct()
    hits = hits.join(others.select("doc_id"), "doc_id", "left_anti").join(firsts, "doc_id", "left")
    hits = stored(hits.withColumn("has_copy", F.coalesce("has_copy", F.lit(False))), "repeats-hits")

    touched = texts.join(hits, "doc_id").select("doc_id", "text", "repeated", "has_copy")
    chunks = stored(touched.mapInArrow(_chunks, CHUNKS), "repeats-chunks")
    size = chunks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    parts = 1 + size // RANGE_BYTES
    sent = chunks.select("chunk", F.element_at("ends", -1).alias("size"), "data", "candidates", "local").mapInArrow(_send(parts), "part long, chunk long, once binary, often binary")
    answers = sent.groupBy("part").applyInArrow(_answer, "chunk long, part long, size long, bits binary")
    answers = answers.groupBy("chunk").agg(F.collect_list(F.struct("part", "size", "bits")).alias("answers"))
    whole = chunks.join(answers, "chunk").select("rows", "ends", "data", "candidates", "local", "answers")
    gone = others.select(
        "doc_id",
        "n_bytes",
        F.col("n_bytes").alias("n_removed"),
        F.lit(1).cast("long").alias("n_spans"),
        F.lit(hashlib.sha256().hexdigest()).alias("kept_sha256"),
        F.array(F.lit(0).cast("long"), "n_bytes").alias("spans"),
    )
    seen = hits.select("doc_id").unionByName(others.select("doc_id"))
    clean = summary.join(seen, "doc_id", "left_anti").select(
        "doc_id",
        "n_bytes",
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
        F.col("sha256").alias("kept_sha256"),
        F.array().cast("array<long>").alias("spans"),
    )
    return whole.mapInArrow(_cut, RESULT).unionByName(gone).unionByName(clean)
