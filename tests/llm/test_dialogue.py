"""Repaired conversations against all possible edits.  All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from shopstar.llm import dialogue

SOUND = re.compile(r"(s?(ua)+)?")
NEEDED = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def _faults(turns):
    seen, found = set(), []
    for role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def _cheapest(turns, faults):
    """By trying everything: cost, edits and repaired turns."""
    ways = []

    def go(at, done, cost, edits, inserts):
        if cost > 3 * len(turns) + 1:
            return
        if at == len(turns) and SOUND.fullmatch("".join(role[:1] or "?" for role, _ in done)):
            ways.append((cost, edits, done))
        last = done[-1][0][:1] if done else ""
        if inserts < 2:
            go(at, [*done, (NEEDED.get(last, "user"), "")], cost + 2, edits + "I", inserts + 1)
        if at < len(turns):
            (role, text), extra = turns[at], faults[at] == "truncated"
            go(at + 1, done, cost + 3, edits + "D", 0)
            if faults[at] in ("", "truncated"):
                go(at + 1, [*done, (role, text)], cost + extra, edits + "K", 0)
                for new in ("user", "assistant"):
                    go(at + 1, [*done, (new, text)], cost + 2 + extra, edits + "R", 0)

    go(0, [], 0, "", 0)
    return min(ways, key=lambda way: way[:2])


def _report(numbered):
    turns = [turn[1:] for turn in numbered]
    faults = _faults(turns)
    cost, edits, done = _cheapest(turns, faults)
    own = {n for n, *_ in numbered if n is not None}
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:], strict=False)]
    return (
        max(own) - min(own) + 1 - len(own) if own else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        edits,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest(),
    ), done


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(11)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Well.", "And so", " \n", "Yes!", "Why?", ""]
    made = {None: [(None, "user", "No id.")]}
    for conv_id in range(150):
        made[conv_id] = [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))]
    return {c: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])) for c, turns in made.items()}


def test_repairs_are_the_cheapest_of_all(spark, conversations, monkeypatch):
    monkeypatch.setattr(dialogue, "STRETCH", 3)  # so that most conversations are joined from several stretches
    rows = [(c, n, role or None, text or None, 0) for c, turns in conversations.items() for n, role, text in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at int").repartition(5)
    expected = {c: _report(turns) for c, turns in conversations.items()}
    found = {r.conv_id: tuple(r)[1:] for r in dialogue.repair_report(table).collect()}
    assert found == {c: report for c, (report, _) in expected.items()}
    turns = sorted(dialogue.repaired_turns(table).collect(), key=lambda r: (r.conv_id is not None, r.conv_id or 0, r.place))
    repaired = {c: [(r.role, r.text) for r in own] for c, own in groupby(turns, key=lambda r: r.conv_id)}
    assert repaired == {c: done for c, (_, done) in expected.items() if done}


def test_rules_change_no_result():
    rng = random.Random(2)
    rules = ("ei", "ie", chr(dialogue.FIRST_RULE) * 2, "e" + chr(dialogue.FIRST_RULE + 1))
    for n in (1, 2, 30, 500):
        symbols = "".join(rng.choices(dialogue.SYMBOLS + "eieieiei", k=n))
        plain, short = dialogue.measure(symbols, ()), dialogue.measure(symbols, rules)
        assert plain[:4] == short[:4]
        assert {k: (c, dialogue._text(e)) for k, (c, e) in plain.ways.items()} == {k: (c, dialogue._text(e)) for k, (c, e) in short.ways.items()}


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogue.repair_report(none).count() == dialogue.repaired_turns(none).count() == 0
