"""Score texts with a Katz backoff bigram model.

A word's probability after another is its Good-Turing discounted count there;
for words never seen there it is the word's own discounted probability, times
the backoff weight that makes the distribution sum to exactly 1.

Bigrams are counted where their second word's tokens meet, split by range of
the word's hash, so its own count is known there too.  Words with too many
tokens for that are counted first and spread over ranges by the word before
them, and pairs of words with too many tokens are spread by chunk of text.  The
same tokens are scored in that place: what a text's probability needs of a bigram's or word's
count is added up per text, and only sums travel on.  Backoff weights form a
stored table with a row per context word; texts look up those of contexts
followed by something unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .shared import stored

#: Counts up to this one are discounted.
K = 5
#: Blanks are never words, so these hashes are free.
START, END = (np.uint64(xxh3_64_intdigest(b)) for b in (b"\t", b"\n"))
#: Tokens sent together, and tokens for each range.
CHUNK, RANGE = 1 << 21, 1 << 21
#: Tokens of one word, and of one pair of words, that a range takes; what has more is spread over several.
WORD_LOT, PAIR_LOT = RANGE >> 6, RANGE >> 4
#: Texts sent together: their numbers and whether the model learns from them fit 16 bits.
TEXTS = 1 << 15
#: Six of the eight bytes of a context's hash are enough to tell contexts apart.
CONTEXT = np.uint64((1 << 48) - 1)
PACKED = "words binary, counts binary, repeats binary, contexts binary, texts binary"
PACKED += ", part long, chunk long, ids array<long>, lengths array<long>"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens in lower case, each text closed by ``END``, and the texts' lengths."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = words.flatten().dictionary_encode()
    known = np.array([xxh3_64_intdigest(w) for w in flat.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    hashed = known[flat.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)
    solid = np.append(0, np.cumsum(hashed != np.uint64(xxh3_64_intdigest(b""))))  # splitting leaves empty words at the edges
    cuts = solid[words.offsets.to_numpy() - words.offsets[0].as_py()]
    hashed = hashed[np.diff(solid) > 0]
    return np.insert(hashed, cuts[1:], END), np.diff(cuts) + 1


def _places(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where sorted ``keys`` hold each value, -1 for those they don't hold."""
    if not len(keys):
        return np.full(len(values), -1)
    at = np.searchsorted(keys, values)
    np.minimum(at, len(keys) - 1, out=at)
    at[keys[at] != values] = -1
    return at


def _shifted(values: np.ndarray, lengths: np.ndarray, start) -> np.ndarray:
    """For each token the value of the one before it; ``start`` for the first of a text."""
    before = np.empty_like(values)
    before[:1], before[1:] = start, values[:-1]
    before[np.cumsum(lengths)[:-1]] = start
    return before


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few texts at a time, so that their tokens take little memory."""
    for batch in batches:
        yield from (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        word, lengths = tokens(batch.column("text"))
        train = np.repeat(batch.column("train").to_numpy(zero_copy_only=False), lengths)
        for learned in (True, False):
            found, n = np.unique(word[train == learned], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": found.view(np.int64), "n": n * learned, "size": n})


def _count_pairs(often: np.ndarray):
    """Texts in, counts of the pairs of which both words are among the sorted ``often`` out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = _places(often, np.array([START]))[0]
        for batch in _slices(batches):
            word, lengths = tokens(batch.column("text"))
            train = np.repeat(batch.column("train").to_numpy(zero_copy_only=False), lengths)
            place = _places(often, word)
            before = _shifted(place, lengths, start)
            both = (place >= 0) & (before >= 0)
            pair, train = (place * len(often) + before)[both], train[both]
            for learned in (True, False):
                found, n = np.unique(pair[train == learned], return_counts=True)
                words = (often[k].view(np.int64) for k in np.divmod(found, len(often)))
                yield pa.RecordBatch.from_pydict(dict(zip(("word", "before"), words, strict=True)) | {"n": n * learned, "size": n})

    return run


def good_turing(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Factors for counts 0 to ``K``; larger counts are kept.

    Where too few counts are known for the formula to give a factor between
    0 and 1, as in a small corpus, a count loses half a token.
    """
    n = [counts_of_counts.get(r, 0) for r in range(K + 2)]
    r = np.arange(1, K + 1)
    plain = 1 - 0.5 / r
    if min(n[1:]) == 0:
        return np.append(1.0, plain)
    tail = (K + 1) * n[K + 1] / n[1]
    raw = np.array([(i + 1) * n[i + 1] / n[i] / i for i in r])
    found = (raw - tail) / (1 - tail) if tail < 1 else np.zeros(K)
    return np.append(1.0, np.where((found > 0) & (found < 1), found, plain))


def _pair_keys(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One hash for each word and its context."""
    return word ^ ((before & CONTEXT) * np.uint64(0x9E3779B97F4A7C15))


class Frequent:
    """Words or pairs with too many tokens for one range: their counts in training and how many ranges they take."""

    def __init__(self, keys: np.ndarray, counts: list[int], sizes: list[int], lot: int, parts: int):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.counts = np.array(counts, np.int64)[order]
        self._ranges = np.append(np.minimum(parts, 1 + np.array(sizes, np.int64)[order] // lot), 1)

    def ranges(self, keys: np.ndarray) -> np.ndarray:
        """Over how many ranges the tokens of each key are spread."""
        return self._ranges[_places(self.keys, keys)]

    def counted(self, keys: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The known counts of frequent keys, ``own`` for others."""
        at = _places(self.keys, keys)
        return np.where(at >= 0, np.append(self.counts, 0)[at], own)


@dataclass
class Unigrams:
    """What every task must know of single words, and of what is too frequent for one range.

    The number of frequent words and pairs is bounded by that of ranges.
    """

    total: int
    distinct: int
    factors: np.ndarray
    unseen: float
    parts: int
    words: Frequent
    pairs: Frequent

    def probability(self, count: np.ndarray) -> np.ndarray:
        """Discounted probability of words with these counts; unseen words share what the others lost."""
        known = count * self.factors[np.where(count <= K, count, 0)] / (self.total + 1)
        return np.where(count > 0, known, self.unseen)


def unigrams(texts: DataFrame) -> tuple[Unigrams, np.ndarray]:
    """Totals, discounts and what is very frequent in a table ``text, train``.

    Also returns the word, context and training count of each frequent pair.
    """
    counts = [F.sum(c).alias(c) for c in ("n", "size")]
    words = texts.select("text", "train").mapInArrow(_count_words, "word long, n long, size long")
    words = stored(words.groupBy("word").agg(*counts), "katz-words")
    row = words.agg(F.count_if(F.col("n") > 0).alias("distinct"), F.sum("n").alias("total"), F.sum("size").alias("size")).first()
    total, parts = row.total or 0, 1 + (row["size"] or 0) // RANGE
    small = words.where(F.col("n").between(1, K + 1)).groupBy("n").count().collect()
    factors = good_turing({r["n"]: r["count"] for r in small})
    lost = sum(r["n"] * r["count"] * (1 - factors[r["n"]]) for r in small if r["n"] <= K)

    hashes = lambda rows, name: np.array([r[name] for r in rows], np.int64).view(np.uint64)
    hot = words.where(F.col("size") > WORD_LOT).collect()
    often = hashes([r for r in hot if r["size"] > PAIR_LOT], "word")
    if END in often:
        often = np.append(often, START)  # as many texts start as end
    pairs = []
    if len(often):
        found = texts.select("text", "train").mapInArrow(_count_pairs(np.sort(often)), "word long, before long, n long, size long")
        pairs = found.groupBy("word", "before").agg(*counts).where(F.col("size") > PAIR_LOT).collect()
    word, before = hashes(pairs, "word"), hashes(pairs, "before") & CONTEXT
    # One token more than was counted keeps something for unseen words in any corpus.
    known = Unigrams(
        *(total, row.distinct, factors, (lost + 1) / (total + 1), parts),
        Frequent(hashes(hot, "word"), [r["n"] for r in hot], [r["size"] for r in hot], WORD_LOT, parts),
        Frequent(_pair_keys(word, before), [r["n"] for r in pairs], [r["size"] for r in pairs], PAIR_LOT, parts),
    )
    return known, np.array([word, before, hashes(pairs, "n")])


def _ranges(known: Unigrams, word: np.ndarray, before: np.ndarray, turn: int) -> np.ndarray:
    """The range that each token of a chunk goes to."""
    parts = np.empty(len(word), np.int32)
    for at in range(0, len(word), 1 << 16):
        w, b = word[at : at + (1 << 16)], before[at : at + (1 << 16)]
        home = ((w >> np.uint64(32)) * np.uint64(known.parts) >> np.uint64(32)).astype(np.int64)
        home += (b % known.words.ranges(w).astype(np.uint64)).astype(np.int64)
        # Frequent pairs take turns: each quarter of a chunk sends them to the next of their ranges.
        turns = turn + np.arange(at, at + len(w)) // (CHUNK // 4)
        parts[at : at + len(w)] = (home + turns % known.pairs.ranges(_pair_keys(w, b))) % known.parts
    return parts


def _send(known: Unigrams):
    """Texts in; for every range that has words of them one packed row with its tokens, their predecessors and texts out."""
    parts = known.parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        chunk = turn << 32
        for batch in batches:
            at = 0
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
            while at < batch.num_rows:
                # About CHUNK tokens of six bytes; a longer text goes alone.
                stop = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + 6 * CHUNK))
                stop = max(at + 1, min(stop, at + TEXTS))
                some = batch.slice(at, stop - at)
                at, chunk = stop, chunk + 1
                word, n = tokens(some.column("text"))
                train = some.column("train").to_numpy(zero_copy_only=False)
                text = np.repeat((2 * np.arange(len(n)) + train).astype(np.uint16), n)
                before = _shifted(word, n, START) & CONTEXT
                part = _ranges(known, word, before, turn)
                turn += 1 + len(word) // (CHUNK // 4)
                order = np.lexsort((before, word, part))
                word, part = word[order], part[order]
                before, text = before[order], text[order]
                cuts = np.searchsorted(part, np.arange(parts + 1))
                filled = np.flatnonzero(np.diff(cuts))
                packed = [_pack(word[a:b], before[a:b], text[a:b]) for a, b in zip(cuts[filled], cuts[filled + 1], strict=True)]
                columns = [pa.array(c) for c in zip(*packed, strict=True)]
                columns += [pa.array(filled), pa.array(np.full(len(filled), chunk))]
                # One range also carries the texts' ids and lengths.
                lists = [[v, *[None] * (len(filled) - 1)] for v in (some.column("doc_id").to_pylist(), n)]
                columns += [pa.array(v, pa.list_(pa.int64())) for v in lists]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PACKED.split(", ")])

    return run


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _pack(word: np.ndarray, before: np.ndarray, text: np.ndarray) -> tuple[bytes, ...]:
    """Sorted tokens with each word and each bigram written once."""
    words, grams = _starts(word), _starts(word, before)
    repeats = (np.diff(np.append(at, len(word))).astype(np.uint32).tobytes() for at in (words, grams))
    contexts = before[grams].view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
    return (word[words].tobytes(), *repeats, contexts, text.tobytes())


def _unpack(words: bytes, counts: bytes, repeats: bytes, contexts: bytes, texts: bytes) -> tuple[np.ndarray, ...]:
    word = np.repeat(np.frombuffer(words, np.uint64), np.frombuffer(counts, np.uint32))
    before = np.zeros((len(contexts) // 6, 8), np.uint8)
    before[:, :6] = np.frombuffer(contexts, np.uint8).reshape(-1, 6)
    before = np.repeat(before.view(np.uint64).ravel(), np.frombuffer(repeats, np.uint32))
    return word, before, np.frombuffer(texts, np.uint16)


SUMS = ["n_known", "base", "fixed", *(f"seen{r}" for r in range(1, K + 1))]
COUNTED = "kind string, key long, text int, n long, " + ", ".join(f"n{r} long" for r in range(1, K + 2))
COUNTED += ", mass double, ids array<long>, lengths array<long>, texts array<short>, sums array<float>"


_TYPES = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
_TYPES |= {"array<long>": pa.list_(pa.int64()), "array<short>": pa.list_(pa.int16()), "array<float>": pa.list_(pa.float32())}


def _rows(kind: str, **given) -> pa.Table:
    """Rows of the ``COUNTED`` columns; those not given are null."""
    n = len(given["key"])
    columns = {}
    for name, of in (field.split() for field in COUNTED.split(", ")):
        values = [kind] * n if name == "kind" else given.get(name)
        columns[name] = pa.nulls(n, _TYPES[of]) if values is None else pa.array(values, _TYPES[of])
    return pa.table(columns)


def _context_rows(context: np.ndarray, pairs: np.ndarray, single: np.ndarray) -> pa.Table:
    """Per context: its pairs' counts, and the probability their words have on their own."""
    order = np.argsort(context, kind="stable")
    context, pairs, single = context[order], pairs[order], single[order]
    at = _starts(context)
    small = {f"n{r}": np.add.reduceat((pairs == r).astype(np.int64), at) for r in range(1, K + 2)}
    return _rows("context", key=context[at].view(np.int64), n=np.add.reduceat(pairs, at), mass=np.add.reduceat(single, at), **small)


def _score(known: Unigrams):
    """All tokens of one range of words in.  Out come texts' sums, contexts' counts and what texts need of contexts."""
    floor = np.log10(known.total + 0.1 * (known.distinct + 1))

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        parts = [_unpack(*(r.pop(c) for c in ("words", "counts", "repeats", "contexts", "texts"))) for r in rows]
        # Only texts with words in this range take part: their numbers in their chunks, and their tokens' places among them.
        found = [np.unique(text, return_inverse=True) for _, _, text in parts]
        first = np.cumsum([0, *(len(own) for own, _ in found)])
        numbers = np.concatenate([own for own, _ in found])
        learned, numbers = (numbers & 1).astype(np.int8), (numbers >> 1).astype(np.int16)
        word, before = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        text = np.concatenate([(place + at).astype(np.int32) for at, (_, place) in zip(first, found, strict=False)])
        found.clear()
        parts.clear()
        order = np.lexsort((before, word))
        word = word[order]
        before = before[order]
        text = text[order]
        del order

        # Counts of words and of bigrams; each bigram's share of its tokens' sums.
        train = learned[text]
        at, grams = _starts(word), _starts(word, before)
        ones = known.words.counted(word[at], np.add.reduceat(train, at, dtype=np.int64))
        ones = np.repeat(ones, np.diff(np.append(np.searchsorted(grams, at), len(grams))))
        before = before[grams]
        place = _places(known.pairs.keys, _pair_keys(word[grams], before))
        spread = np.flatnonzero(place >= 0)
        twos = np.add.reduceat(train, grams, dtype=np.int64)
        twos[spread] = known.pairs.counts[place[spread]]
        size = np.diff(np.append(grams, len(word)))
        del word, train, place
        single = known.probability(ones)
        fixed = np.where(twos > K, np.log10(np.maximum(twos, 1)), 0.0) + np.where(twos == 0, np.log10(single), 0.0)
        # A token is also the context of the next one; the text's end stands for its start, which is as frequent.
        fixed -= np.log10(ones + 1)
        weights = [ones > 0, np.log10(ones + 0.1) - floor, fixed, *(twos == r for r in range(1, K + 1))]
        sums = np.array([np.bincount(text, np.repeat(w.astype(np.float32), size), first[-1]) for w in weights], np.float32)

        own = {"texts": [numbers[a:b] for a, b in zip(first, first[1:], strict=False)]}
        own["sums"] = [sums[:, a:b].ravel() for a, b in zip(first, first[1:], strict=False)]
        chunks = np.array([r["chunk"] for r in rows])
        out = [_rows("text", key=chunks, ids=[r["ids"] for r in rows], lengths=[r["lengths"] for r in rows], **own)]

        # Of a frequent pair's ranges none has all its tokens: such pairs are added to their contexts later.
        seen = twos > 0
        seen[spread] = False
        if seen.any():
            out.append(_context_rows(before[seen], twos[seen], single[seen]))
        new = np.repeat(twos == 0, size)
        if new.any():
            where = text[new]
            chunk = np.searchsorted(first, where, side="right") - 1
            key = np.repeat(before, size)[new].view(np.int64)
            out.append(_rows("unseen", key=key, text=numbers[where], n=chunks[chunk]))
        return pa.concat_tables(out)

    return run


def _texts(table: pa.Table) -> pa.Table:
    """All ranges' sums of one chunk in, a row per text out."""
    ids, lengths = (next(v for v in table[c].to_pylist() if v is not None) for c in ("ids", "lengths"))
    sums = np.zeros((len(SUMS), len(ids)))
    for texts, own in zip(table["texts"], table["sums"], strict=True):
        sums[:, texts.values.to_numpy()] += own.values.to_numpy().reshape(len(SUMS), -1)
    columns = {"chunk": np.full(len(ids), table["key"][0].as_py()), "text": np.arange(len(ids)), "doc_id": pa.array(ids, pa.int64())}
    return pa.table(columns | {"n_tokens": np.array(lengths)} | dict(zip(SUMS, sums, strict=True)))


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Each document's log10 probability by a model of the rows where ``train`` holds.

    One row per document: ``doc_id, n_tokens, n_known, train_tokens,
    base_score, score``.  ``base_score`` is that of single words with 0.1 added
    to every count, one unknown word included.  Null and empty texts are their
    end alone.  Repeated rows count and score each.  Other columns are
    ignored; an empty table gives an empty result.
    """
    train = F.coalesce(train, F.lit(False))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), train.alias("train"))
    known, pairs = unigrams(texts)
    sent = texts.mapInArrow(_send(known), PACKED)
    counted = sent.groupBy("part").applyInArrow(_score(known), COUNTED)
    word, context, n = pairs[:, pairs[2] > 0]
    if len(word):
        n = n.astype(np.int64)
        single = known.probability(known.words.counted(word, n))
        counted = counted.union(docs.sparkSession.createDataFrame(_context_rows(context, n, single), counted.schema))
    counted = stored(counted, "katz-counted")
    row = counted.agg(*(F.sum(f"n{r}").alias(f"n{r}") for r in range(1, K + 2))).first()
    factors = good_turing({r: row[f"n{r}"] or 0 for r in range(1, K + 2)}).tolist()

    # What discounting leaves of a context, over what its unseen words have on their own.
    counts = [F.sum(c).alias(c) for c in ("n", "mass", *(f"n{r}" for r in range(1, K + 1)))]
    contexts = counted.where("kind = 'context'").groupBy("key").agg(*counts)
    left = sum(((1 - factors[r]) * r * F.col(f"n{r}") for r in range(1, K + 1)), F.lit(1.0))
    contexts = contexts.select("key", (left / (1 - F.col("mass"))).alias("scaled"), (left / (1 - F.col("mass")) / (F.col("n") + 1)).alias("backoff"))
    contexts = stored(contexts, "katz-backoff")

    unseen = counted.where("kind = 'unseen'").select("key", F.col("n").alias("chunk"), "text").join(contexts, "key")
    unseen = unseen.groupBy("chunk", "text").agg(F.sum(F.log10("scaled")).alias("unseen"))
    schema = "chunk long, text long, doc_id long, n_tokens long, " + ", ".join(f"{c} double" for c in SUMS)
    scored = counted.where("kind = 'text'").select("key", "ids", "lengths", "texts", "sums").groupBy("key").applyInArrow(_texts, schema)
    seen = sum((F.col(f"seen{r}") * float(np.log10(factors[r] * r)) for r in range(1, K + 1)), F.col("fixed"))
    return scored.join(unseen, ["chunk", "text"], "left").select(
        "doc_id",
        "n_tokens",
        F.round("n_known").cast("long").alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        (seen + F.coalesce("unseen", F.lit(0.0))).alias("score"),
    )
