"""Language identification for texts in more than one language.

Each language is a distribution over letter trigrams, counted from labelled
texts.  A document is a mixture of languages; expectation-maximisation finds
its proportions.  A language joins a document's set only while it raises the
likelihood by more than a penalty for one more parameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import utf8

#: Trigrams are hashed to this many places, which bounds the model.
PLACES = 1 << 14
#: Documents whose trigrams are held in memory together.
GROUP = 64
UNKNOWN = "und"

#: Byte classes: ASCII letters in lower case and all bytes beyond ASCII are kept, the rest is one gap.
_KEPT = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every text: which trigram places occur and how often, as (text, place, count) arrays."""
    data = _KEPT[np.frombuffer(b"  ".join([b"", *texts, b""]), np.uint8)]
    solid = np.append(True, (data[1:] != 32) | (data[:-1] != 32))  # runs of gaps count as one
    owner = np.repeat(np.arange(len(texts) + 1), [2, *(len(t) + 2 for t in texts)])[: len(data)]
    data, owner = data[solid].astype(np.uint32), owner[solid]
    code = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(18)
    own = owner[2:] == owner[1:-1]  # no trigram reaches into the next text
    text = owner[1:-1][own] - 1
    counts = np.bincount(text * PLACES + code[own], minlength=len(texts) * PLACES)
    found = np.flatnonzero(counts)
    return found // PLACES, found % PLACES, counts[found]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts in, trigram counts per language out, one row per language and batch."""
    for batch in batches:
        frame = batch.to_pandas()
        for lang, texts in frame.groupby("lang")["text"]:
            total = np.zeros(PLACES, np.int64)
            for at in range(0, len(texts), GROUP):
                _, place, n = _trigrams([*texts.iloc[at : at + GROUP]])
                total += np.bincount(place, n, PLACES).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [total]})


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-free probabilities, from every row with text and ``lang``.

    What reaches the driver is ``PLACES`` counts for each language.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", utf8().alias("text"))
    parts = known.mapInArrow(_count, "lang string, counts array<long>")
    placed = parts.select("lang", F.posexplode("counts").alias("place", "n")).groupBy("lang", "place").agg(F.sum("n").alias("n"))
    whole = placed.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "n")))["n"].alias("n"))
    rows = sorted(whole.collect())
    counts = np.array([r["n"] for r in rows], float).reshape(len(rows), PLACES) + 0.5
    return [r["lang"] for r in rows], counts / counts.sum(axis=1, keepdims=True)


def _fit(share: np.ndarray, seen: np.ndarray, n: np.ndarray, starts: np.ndarray, text: np.ndarray, steps: int = 12):
    """Expectation-maximisation of every text's language shares; zero shares stay zero."""
    for _ in range(steps):
        part = share[text] * seen
        part *= (n / part.sum(axis=1))[:, None]
        share = np.add.reduceat(part, starts)
        share /= share.sum(axis=1, keepdims=True)
    fit = np.add.reduceat(n * np.log((share[text] * seen).sum(axis=1)), starts)
    return share, fit


def mixtures(texts: list[bytes], model: np.ndarray) -> np.ndarray:
    """Each text's share of every language; 0 for those outside its chosen set."""
    text, place, n = _trigrams(texts)
    seen = model.T[place]
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(text))))
    size = np.add.reduceat(n, starts)
    full, _ = _fit(np.full((len(texts), len(model)), 1 / len(model)), seen, n, starts, text)
    order = np.argsort(-full, axis=1, kind="stable")
    rows = np.arange(len(texts))
    best = np.zeros_like(full)
    best[rows, order[:, 0]] = 1.0
    fit = _fit(best, seen, n, starts, text, 1)[1]
    growing = np.ones(len(texts), bool)
    for k in range(1, len(model)):
        # One more language for texts whose set still grew; the penalty is half the logarithm of the text's size.
        trial = best.copy()
        trial[rows, order[:, k]] = np.maximum(full[rows, order[:, k]], 1e-3)
        trial /= trial.sum(axis=1, keepdims=True)
        trial, better = _fit(trial, seen, n, starts, text)
        growing &= better - fit > 0.5 * np.log(size)
        best[growing], fit[growing] = trial[growing], better[growing]
        if not growing.any():
            break
    return best


def _predict(languages: list[str], model: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = []
            for at in range(0, len(frame), GROUP):
                shares = mixtures([*frame["text"].iloc[at : at + GROUP]], model)
                found.append(shares)
            share = np.concatenate(found) if found else np.zeros((0, len(languages)))
            yield pd.DataFrame(
                {
                    **{c: frame[c] for c in frame if c != "text"},
                    "lang_pred": [languages[k] for k in share.argmax(axis=1)],
                    "score": share.max(axis=1),
                    "languages": [{languages[k]: float(row[k]) for k in np.flatnonzero(row > 0)} for row in share],
                }
            )

    return run


def identify(docs: DataFrame, learned_from: Column) -> DataFrame:
    """Each document's main language, its share of the text, and the shares of all its languages.

    Learns from the rows where ``learned_from`` holds.  Texts that are null
    or have no letter, and all texts when nothing could be learned, are
    ``und`` with score 0.  Of languages with equal shares the first by code
    point is the main one.  Repeated rows are judged alike; other columns are
    ignored; an empty table gives an empty result.
    """
    languages, model = learn(docs.where(learned_from))
    held = (~F.coalesce(learned_from, F.lit(False))).alias("held_out")
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if languages else F.lit(False)
    unknown = docs.where(~lettered).select(
        "doc_id", held, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("map<string,double>").alias("languages")
    )
    if not languages:
        return unknown
    known = docs.where(lettered).select("doc_id", held, utf8().alias("text"))
    kind = known.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, lang_pred string, score double, languages map<string,double>"
    return known.mapInPandas(_predict(languages, model), schema).unionByName(unknown)
