"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in column expression, so a document is judged in a
single pass without user functions or a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import BLANKS, WORD

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Frequent function words of languages written with the letters of Latin-1.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he this are or his from at which but have an had they"
    " der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an er"
    " le la les et des en un une du que est pour qui dans par sur au plus pas"
    " el los de y las con para una su al lo como más pero sus del se no"
    " o e do da em um uma não os na por mais dos mas foi ao ele das tem seu sua ou ser"
    " di che il è per non sono ma anche della nel gli ha più questo alla"
    " het een van dat op te met niet zijn er maar om ook aan voor"
    " och att det som på av för inte den har jag ett om men ved til og ikke med"
    " dan yang ini itu dengan untuk tidak dari akan pada ke"
    " ja on ei että hän oli mutta kuin se joka"
).split()
STOP_WORDS = [*dict.fromkeys(STOP_WORDS)]
#: Letters beyond Latin-1.  Where they make up ``FOREIGN`` of all characters, the list does not cover the language.
OTHER_LETTERS = r"[\p{L}\p{M}&&[^\x00-\xFF]]"
FOREIGN = 0.02


@dataclass(frozen=True)
class Rule:
    """A document passes when ``least <= measure <= most``, or when the measure is null: it doesn't apply there."""

    measure: str
    least: float
    most: float


#: Ratios over the whole text.  Lists, tables of symbols and shouting fall outside, prose of any length inside.
RULES = (
    Rule("mean_word_length", 2.0, 14.0),
    Rule("symbols_per_word", 0.0, 0.1),
    Rule("stop_word_ratio", 0.06, 1.0),
    Rule("exclaimed_word_ratio", 0.0, 0.2),
    Rule("duplicate_line_ratio", 0.0, 0.5),
    Rule("echoed_word_ratio", 0.0, 0.2),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _echoes(words: Column) -> Column:
    """Words equal to the word before."""
    return _let(words, lambda all_: F.size(F.filter(all_, lambda w, i: (i > 0) & F.get(all_, i - 1).eqNullSafe(w))))


def _repeated_words(words: Column) -> Column:
    """Words within runs of ``WINDOW`` words that occur at least twice in the text."""

    def covered(found: Column) -> Column:
        # Windows by hash, then place: neighbours with equal hashes are repeats.
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = _let(ordered, lambda o: F.transform(F.filter(o, lambda w, k: _twin(o, w, k)), lambda w: w["i"]))
        return _let(F.array_sort(twins), _union)

    def _twin(ordered: Column, window: Column, k: Column) -> Column:
        before = F.get(ordered, k - 1)["h"].eqNullSafe(window["h"])
        return before | F.get(ordered, k + 1)["h"].eqNullSafe(window["h"])

    def _union(starts: Column) -> Column:
        to_next = F.transform(starts, lambda at, k: F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW)))
        gaps = F.transform(to_next, lambda gap: F.least(F.lit(WINDOW), gap))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(h) - (WINDOW - 1))
        return F.transform(starts, lambda at: F.xxhash64(F.slice(h, at, WINDOW)))

    repeats = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
    counted = _let(_let(hashes, windows), repeats)
    return F.when(F.size(words) > WINDOW, counted).otherwise(0).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and ratios of :data:`RULES`; null texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = F.translate(text, BLANKS, "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    stop = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    first = docs.withColumns(
        {
            "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            "word_chars": F.char_length(solid).cast("long"),
            "n_symbols": (F.char_length(solid) - F.char_length(F.translate(solid, SYMBOLS, ""))).cast("long"),
            "_lines": F.transform(lines, lambda line: F.xxhash64(line)),
            "_exclaimed": F.regexp_count(text, F.lit(r"!!")),
            "_other": F.regexp_count(text, F.lit(OTHER_LETTERS)),
        }
    )
    counted = first.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("_words")),
            "_echoed": _echoes(F.col("_words")),
            "_stop": F.size(F.filter("_words", lambda w: w.isin(stop))),
        }
    )
    n = F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "mean_word_length": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "stop_word_ratio": F.when(F.col("_other") < FOREIGN * F.greatest(F.col("word_chars"), F.lit(1)), F.col("_stop") / n),
        "exclaimed_word_ratio": F.col("_exclaimed") / n,
        "echoed_word_ratio": F.col("_echoed") / n,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)),
    }
    return counted.withColumns(ratios).drop("_words", "_lines", "_stop", "_exclaimed", "_other", "_echoed")


def base_failed() -> Column:
    """Fewer than 20 words, or over 30% of them in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rule table as one condition."""
    kept = F.lit(True)
    for rule in rules:
        kept = kept & F.coalesce(F.col(rule.measure).between(rule.least, rule.most), F.lit(True))
    return kept


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the ratios.

    Null, empty and blank texts have no words and fail.  Repeated rows are
    judged alike; other columns are ignored; an empty table gives an empty
    result.
    """
    judged = measured(docs.select("doc_id", "text")).withColumn("base_failed", base_failed())
    return judged.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
        (~F.col("base_failed") & passes(rules)).alias("kept"),
        *(r.measure for r in rules),
    )


def drop_failed(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` without the documents that :func:`judge` rejects, in the same single pass."""
    whole = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    return measured(whole).where(~base_failed() & passes(rules)).select("_row.*")
