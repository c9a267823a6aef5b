"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn, then pairs of a user's and an
assistant's turn, or nothing at all.  Turns may be kept (``K``), given another
role (``R``), deleted (``D``), and empty ones inserted (``I``); blank turns and
copies of earlier ones must go.  What an edit may do next depends only on the
role before it, so a stretch of turns is a small matrix: the cheapest edits,
and their letters, from each role before it to each role after it.  Stretches
join by a min-plus product.

Most conversations are made of the same few stretches.  Each turn becomes a
symbol for its role and fault, frequent pairs of symbols become rules of a
grammar (Re-Pair), and every rule's matrix is worked out once, from those of
its two parts, for all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import BLANKS, numbered, rows_of, stored

SYSTEM, USER, ASSISTANT, OTHER = range(4)
ROLES = ("system", "user", "assistant")
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
#: One symbol for each role and fault, faults fastest.
SYMBOLS = "abcdefghijklmnop"
#: Rules have the characters from here on.
FIRST_RULE = 0x100

#: Where a repaired conversation can stand: at its start, or after a turn of a role.
START = OTHER
STATES = (SYSTEM, USER, ASSISTANT, START)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SOUND = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
RELABEL, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1

#: Turns of one conversation whose symbols form one sequence.  Longer ones are several, joined at the end.
STRETCH = 4096

Letters = str | tuple  # text, or two of these: edits are joined without copying them
Ways = dict[tuple[int, int], tuple[int, Letters]]


class Stretch(NamedTuple):
    """What consecutive turns amount to."""

    faults: tuple[int, ...]  # turns by fault
    illegal: int  # neighbours whose roles can't follow each other
    first: int
    last: int
    ways: Ways  # cheapest cost and edits by the states before and after


def _text(letters: Letters) -> str:
    parts, waiting = [], [letters]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            waiting += (part[1], part[0])
    return "".join(parts)


def _reads_first(a: Letters, b: Letters) -> bool:
    """Whether ``a`` comes before ``b`` in ASCII order; a beginning they share is passed over."""
    ends = []
    while a is not b and isinstance(a, tuple) and isinstance(b, tuple):
        ends.append((a[1], b[1]))
        a, b = a[0], b[0]
    if a is not b:
        ends.append((a, b))
    # Of two ways with equal costs over the same turns none begins with the whole other: more letters are inserts, which cost.
    return "".join(_text(x) for x, _ in reversed(ends)) < "".join(_text(y) for _, y in reversed(ends))


def _joined(before: Ways, after: Ways) -> Ways:
    """The min-plus product: cheapest edits first, equal costs by their letters."""
    best: Ways = {}
    for (start, middle), (cost, letters) in before.items():
        for (entry, stop), (more, following) in after.items():
            if entry == middle:
                found = (cost + more, (letters, following) if letters and following else letters or following)
                known = best.get((start, stop))
                if known is None or found[0] < known[0] or (found[0] == known[0] and _reads_first(found[1], known[1])):
                    best[start, stop] = found
    return best


def _inserts() -> Ways:
    """No edit, or inserted turns."""
    ways: Ways = {(s, s): (0, "") for s in STATES}
    for start in STATES:
        at, cost, letters = NEXT[start], INSERT, "I"
        while (start, at) not in ways:
            ways[start, at] = cost, letters
            at, cost, letters = NEXT[at], cost + INSERT, letters + "I"
    return ways


INSERTS = _inserts()


def _turn(role: int, fault: int) -> Stretch:
    """One turn, with inserts before it."""
    ways: Ways = {(s, s): (DELETE, "D") for s in STATES}
    if fault in (FINE, TRUNCATED):
        extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
        for state in STATES:
            ways[state, NEXT[state]] = RELABEL + extra, "R"
            if role == NEXT[state] or (state == START and role == SYSTEM):
                ways[state, role] = extra, "K"
    return Stretch(tuple(int(fault == f) for f in range(4)), 0, role, role, _joined(INSERTS, ways))


def join(a: Stretch, b: Stretch) -> Stretch:
    """Two neighbouring stretches as one."""
    return Stretch(
        tuple(x + y for x, y in zip(a.faults, b.faults, strict=True)),
        a.illegal + b.illegal + ((a.last, b.first) not in SOUND),
        a.first,
        b.last,
        _joined(a.ways, b.ways),
    )


@lru_cache(maxsize=4)
def _rule_table(rules: tuple[str, ...]) -> dict[str, Stretch]:
    """What every symbol and every rule amounts to; a rule's parts come before it."""
    known = {symbol: _turn(*divmod(i, 4)) for i, symbol in enumerate(SYMBOLS)}
    for i, (left, right) in enumerate(rules):
        known[chr(FIRST_RULE + i)] = join(known[left], known[right])
    return known


def measure(symbols: str, rules: tuple[str, ...]) -> Stretch:
    """A whole sequence of symbols, written with the rules and joined from their matrices."""
    known = _rule_table(rules)
    for i, pair in enumerate(rules):
        symbols = symbols.replace(pair, chr(FIRST_RULE + i))
    return reduce(join, map(known.__getitem__, symbols))


def learn_rules(sequences: DataFrame, rounds: int = 4, per_round: int = 64) -> tuple[str, ...]:
    """Frequent pairs of neighbouring symbols in ``symbols``, as grammar rules; later ones may hold earlier ones.

    Each round counts the pairs of all sequences and makes rules of the
    ``per_round`` most frequent.  The rules save work and don't change results.
    """
    rules: list[str] = []
    for _ in range(rounds):
        pair = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("symbols") - 1), lambda i: F.col("symbols").substr(i, F.lit(2))))
        counts = sequences.where(F.char_length("symbols") > 1).select(pair.alias("pair")).groupBy("pair").count().where("count > 1")
        found = [r["pair"] for r in counts.orderBy(F.desc("count"), "pair").limit(per_round).collect()]
        if not found:
            break
        written = F.col("symbols")
        for pair_text in found:
            written = F.replace(written, F.lit(pair_text), F.lit(chr(FIRST_RULE + len(rules))))
            rules.append(pair_text)
        sequences = stored(sequences.select(written.alias("symbols")), "dialogue-rules")
    return tuple(rules)


def _fault(text: Column, copied: Column) -> Column:
    """A turn's first fault: blank, an earlier turn again, or without an end to its sentence."""
    written = F.rtrim(text, F.lit(BLANKS))
    ended = F.right(written, F.lit(1)).isin(".", "!", "?")
    return F.when(written == "", BLANK).when(copied, DUPLICATE).when(~ended, TRUNCATED).otherwise(FINE)


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns numbered (``at``) by conversation, turn, role and text, however many one conversation has."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # The beginning of a text and a checksum order texts alike for all tasks without sending whole ones around.
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role").asc(), F.left("text", F.lit(100)).asc()]
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    return numbered(rows, [*order, F.xxhash64("text").asc(), F.col("_row").asc()], "at", "dialogue-turns").drop("_row")


def _sequences(rows: DataFrame) -> DataFrame:
    """The symbols of each conversation, in stretches: ``conv_id, at, symbols``."""
    same = F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    firsts = rows.groupBy("conv_id", same.alias("same")).agg(F.min("at").alias("_first")).select("_first")
    role = F.coalesce(*(F.when(F.left("role", F.lit(1)) == name[0], i) for i, name in enumerate(ROLES)), F.lit(OTHER))
    # Places are unique, so no frequent text can overload a task of this join.
    joined = rows.select("conv_id", "at", role.alias("role"), _fault(F.col("text"), F.lit(False)).alias("fault")).join(
        firsts, F.col("at") == F.col("_first"), "left"
    )
    fault = F.when(F.col("_first").isNull() & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    symbol = F.substring(F.lit(SYMBOLS), F.col("role") * 4 + fault + 1, F.lit(1))
    ordered = F.array_sort(F.collect_list(F.struct("at", symbol.alias("symbol"))))
    stretch = F.floor(F.col("at") / STRETCH).alias("at")
    return joined.groupBy("conv_id", stretch).agg(F.array_join(ordered["symbol"], "").alias("symbols"))


_MEASURED = "faults array<long>, illegal long, first int, last int, froms array<int>, tos array<int>, costs array<long>, edits array<string>"
_SORTED = pa.schema(
    [
        *(("faults", pa.list_(pa.int64())), ("illegal", pa.int64()), ("first", pa.int32()), ("last", pa.int32())),
        *(("froms", pa.list_(pa.int32())), ("tos", pa.list_(pa.int32())), ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string()))),
    ]
)


def _measure_all(rules: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Measure batches of sequences; equal ones once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("symbols").dictionary_encode()
            rows = []
            for symbols in column.dictionary.to_pylist():
                found = measure(symbols, rules)
                ends, ways = zip(*found.ways.items(), strict=True)
                costs, edits = zip(*ways, strict=True)
                rows.append((found.faults, found.illegal, found.first, found.last, *zip(*ends, strict=True), costs, [_text(e) for e in edits]))
            measured = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), _SORTED, strict=True)] if rows else []
            if measured:
                others = [batch.column("conv_id"), batch.column("at")]
                yield pa.RecordBatch.from_arrays([*others, *(m.take(column.indices) for m in measured)], ["conv_id", "at", *_SORTED.names])

    return run


class Repair(NamedTuple):
    """A conversation's faults and its cheapest edits."""

    faults: tuple[int, ...]
    illegal: int
    cost: int
    edits: str


def _plan(stretches: Iterator[tuple]) -> Repair:
    """Join a conversation's stretches from its start on."""
    whole = None
    for faults, illegal, first, last, froms, tos, costs, edits in stretches:
        ways = dict(zip(zip(froms, tos, strict=True), zip(costs, edits, strict=True), strict=True))
        if whole is None:
            ways = {ends: way for ends, way in ways.items() if ends[0] == START}
        own = Stretch(tuple(faults), illegal, first, last, ways)
        whole = own if whole is None else join(whole, own)
    ends = _joined(whole.ways, INSERTS)
    sound = [ends[START, stop] for stop in (START, ASSISTANT) if (START, stop) in ends]
    cost, letters = min((cost, _text(letters)) for cost, letters in sound)
    return Repair(whole.faults, whole.illegal, cost, letters)


def _repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The role and text of every turn after the edits."""
    state = START
    for letter in edits:
        role, text = (None, "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        state = "sua".index(role[0]) if letter == "K" else NEXT[state]
        yield role if letter == "K" else ROLES[state], text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Repair, Iterator[tuple]]]:
    """Each conversation's id, repair and turns (``turn, role, text``), read as they come.

    A conversation's stretches come first, then its turns.
    """
    for conv_id, rows in groupby(rows_of(batches), key=lambda row: row[0]):
        turns: list[tuple] = []

        def stretches(rows=rows, turns=turns) -> Iterator[tuple]:
            for row in rows:
                if row[1]:
                    turns.append(row)
                    return
                yield row[6:]

        repair = _plan(stretches())
        yield conv_id, repair, (row[3:6] for row in chain(turns, rows))


def _turn_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, repair, turns in _conversations(batches):
        for place, (role, text) in enumerate(_repaired(repair.edits, (turn[1:] for turn in turns))):
            yield conv_id, place, role, text


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, repair, turns in _conversations(batches):
        numbers: list[int] = []  # first and last turn number, and how many different ones

        def counted(turns=turns, numbers=numbers) -> Iterator[tuple[str, str]]:
            for number, role, text in turns:
                if number is not None:
                    if not numbers:
                        numbers += (number, number, 1)
                    elif number != numbers[1]:
                        numbers[1:] = number, numbers[2] + 1
                yield role, text

        digest, given = hashlib.sha256(), counted()
        for place, (role, text) in enumerate(_repaired(repair.edits, given)):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        _, truncated, duplicate, blank = repair.faults
        yield conv_id, gaps, blank, duplicate, truncated, repair.illegal, repair.cost, repair.edits, digest.hexdigest()


def _batches(rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], names: list[str], limit: int = 4 << 20):
    """Rows as Arrow batches of a bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, id_type = [], 0, pa.int64()

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field("conv_id").type
                yield batch

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, id_type if i == 0 else None) for i, c in enumerate(zip(*waiting, strict=True))]
            waiting.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for row in rows(typed()):
            waiting.append(row)
            size += 100 + len(row[-1]) + len(row[-2])
            if size > limit:
                yield flush()
                size = 0
        if waiting:
            yield flush()

    return run


def _planned(turns: DataFrame) -> DataFrame:
    """Turns and measured stretches, each conversation in one partition and in order."""
    rows = _in_order(turns)
    sequences = stored(_sequences(rows), "dialogue-sequences")
    rules = learn_rules(sequences.select("symbols").distinct())
    id_type = turns.schema["conv_id"].dataType.simpleString()
    measured = sequences.mapInArrow(_measure_all(rules), f"conv_id {id_type}, at long, {_MEASURED}")
    both = measured.withColumn("is_turn", F.lit(False)).unionByName(rows.withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    both = both.select("conv_id", "is_turn", "at", "turn", "role", "text", *_SORTED.names)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "at")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest repair: ``conv_id, place, role, text``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns without a number come first; equal numbers are ordered by role and
    text.  Null roles and texts are empty, and a null ``conv_id`` is one more
    conversation.  Of repairs that cost the same, the one whose letters read
    first is taken.  A conversation may be of any length; only its edits, a
    letter per turn, are held in memory.  One that can only be deleted has no
    rows here, and neither has an empty table.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return _planned(turns).mapInArrow(_batches(_turn_rows, ["conv_id", "place", "role", "text"]), f"conv_id {id_type}, place long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, its cheapest edits and a digest of :func:`repaired_turns`.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` turns by their first fault;
    ``illegal`` neighbours whose roles can't follow each other.  ``audit`` has
    a letter for each edit.  ``repaired_sha256`` is over ``role:text`` of the
    repaired turns, joined by line feeds.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    return _planned(turns).mapInArrow(_batches(_report_rows, ["conv_id", *counts, "audit", "repaired_sha256"]), schema)
