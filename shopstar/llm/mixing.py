"""Mix sources to target weights by repeating and sampling whole documents.

Every source gets a target number of words.  A document is then emitted
``floor(rate)`` times, where rate is target over source size, plus once more
with a probability equal to the rate's fraction.  That draw hashes the
document's id with a seed, so reruns agree.  A source's seed is the one, out
of a fixed number tried, whose draws come nearest to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import WORD, numbered, stored


def word_count(text: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn and
    divide ``share`` times all words by them.  A target stops at ``most``
    times its source's size; what it leaves goes to the others by weight,
    until none is above.
    """
    ranked = numbered(sources, [F.asc_nulls_last("source")], "_rank", "mixing-sources")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("_weight", turn).withColumn("_most", F.col("source_size") * float(most))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        # ``level`` is words per unit of weight; it only rises, so a source once at its limit stays there.
        full = F.col("_weight") * level >= F.col("_most")
        row = ranked.agg(
            F.sum(F.when(full, F.col("_most"))).alias("fixed"),
            F.sum(F.when(~full, F.col("_weight"))).alias("free"),
            F.count(F.when(full, 1)).alias("capped"),
        ).first()
        if row.free is None or row.capped == capped:
            break
        level, capped = (share * total - (row.fixed or 0.0)) / row.free, row.capped
    target = F.least(F.col("_weight") * level, F.col("_most")) if level else F.col("_most")
    return ranked.select("source", "source_size", target.alias("target"))


def _drawn(seed: Column) -> Column:
    """The document's draw in [0, 1) under a seed."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / float(1 << 53)


def mixing_plan(
    sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seeds: int = 64
) -> DataFrame:
    """Per source of ``sized`` (``doc_id``, ``source``, ``size``): size, target, whole copies, fraction, seed."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = target_sizes(sources, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("copies", F.floor(rate)).withColumn("fraction", rate - F.floor(rate))
    plan = stored(plan, "mixing-targets")

    draws = [F.sum(F.when(_drawn(F.lit(s)) < F.col("fraction"), F.col("size")).otherwise(0)) for s in range(seeds)]
    tried = with_plan(sized, plan).groupBy("source").agg(F.array(*draws).alias("_got"), F.sum(F.col("fraction") * F.col("size")).alias("_due"))
    off = F.transform("_got", lambda got, seed: F.struct(F.abs(got - F.col("_due")).alias("off"), seed.alias("seed")))
    best = tried.select(F.col("source").alias("_source"), F.array_min(off)["seed"].alias("seed"))
    return stored(plan.join(best, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mixing-plan")


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents joined to their source's plan (null is a source of its own)."""
    renamed = plan.withColumnRenamed("source", "_source")
    return docs.join(renamed, docs["source"].eqNullSafe(renamed["_source"])).drop("_source")


def times_taken() -> Column:
    """How often the mix takes a document joined to its source's plan."""
    return F.col("copies") + (_drawn(F.col("seed")) < F.col("fraction")).cast("long")


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and word count of every document, stored so that texts are read once."""
    return stored(docs.select("doc_id", "source", word_count().alias("size")), "mixing-sizes")


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it.

    Null and empty texts have size 0.  Repeated rows are drawn alike.  An
    empty table gives an empty result.  Other columns are ignored.
    """
    sized = sizes(docs)
    mixed = with_plan(sized, mixing_plan(sized, **options))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``.

    Only the small plan, a row per source, is joined to the texts.  Null and
    empty texts take part by their source's rate, though they add no words;
    documents without a source are a source of their own.  Repeated rows are
    taken equally often.  An empty table gives an empty result.
    """
    plan = mixing_plan(sizes(docs), **options)
    picked = plan.select("source", *(F.col(c).alias(f"_mix_{c}") for c in ("copies", "seed", "fraction")))
    taken = F.col("_mix_copies") + (_drawn(F.col("_mix_seed")) < F.col("_mix_fraction")).cast("long")
    copies = F.explode(F.array_repeat(F.lit(1), taken.cast("int"))).alias("_copy")
    return with_plan(docs, picked).select(*(docs.columns), copies).drop("_copy")
