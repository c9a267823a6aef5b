"""Text operators against plain versions of the same rules.  All texts and chat turns are made up for the tests."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import ceil, floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.llm import language, mixing, preferences

ALPHABETS = {"l1": "abcdef", "l2": "defxyz", "l3": "pqrsté"}


def _text(rng, alphabet, n):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n))


def _share_fit(text_counts, model, chosen):
    """Shares of the chosen languages and the text's log likelihood, by many plain steps."""
    shares = dict.fromkeys(chosen, 1 / len(chosen))
    for _ in range(300):
        gained = dict.fromkeys(chosen, 0.0)
        for place, n in text_counts.items():
            whole = sum(shares[k] * model[k][place] for k in chosen)
            for k in chosen:
                gained[k] += n * shares[k] * model[k][place] / whole
        shares = {k: v / sum(gained.values()) for k, v in gained.items()}
    return shares, sum(n * log(sum(shares[k] * model[k][place] for k in chosen)) for place, n in text_counts.items())


def test_language_sets_match_a_search_over_all_sets(spark):
    rng = random.Random(3)
    known = [(i, _text(rng, letters, 300), lang) for i, (lang, letters) in enumerate([*ALPHABETS.items()] * 3)]
    languages, model = language.learn(spark.createDataFrame(known, "doc_id long, text string, lang string").repartition(2))
    assert languages == sorted(ALPHABETS)
    texts = [_text(rng, ALPHABETS[a], n) + " " + _text(rng, ALPHABETS[b], m) for a, b, n, m in (("l1", "l1", 40, 9), ("l1", "l3", 60, 30), ("l3", "l2", 90, 90))]
    found = language.mixtures([t.encode() for t in texts], model)
    for text, shares in zip(texts, found, strict=True):
        _, places, counts = language._trigrams([text.encode()])
        assert counts.sum() == len(text.encode())  # one around every letter and every gap between words
        seen = dict(zip(places.tolist(), counts.tolist(), strict=True))
        sets = [c for k in (1, 2, 3) for c in combinations(range(3), k)]
        fits = {c: _share_fit(seen, model, c) for c in sets}
        best = max(sets, key=lambda c: fits[c][1] - 0.5 * log(sum(seen.values())) * len(c))
        assert tuple(np.flatnonzero(shares)) == best
        assert [shares[k] for k in best] == pytest.approx([fits[best][0][k] for k in best], abs=0.02)


def test_a_text_is_judged_alike_beside_any_other(spark):
    rng = random.Random(4)
    model = np.random.default_rng(1).dirichlet(np.ones(language.PLACES), 3)
    text, *others = (_text(rng, letters, 5).encode() for letters in ALPHABETS.values())
    alone = language.mixtures([text], model)[0]
    for other in others:
        assert (language.mixtures([text, other, text], model)[[0, 2]] == alone).all()


def _targets(sizes, weights=(5, 2, 1)):
    """Exact targets: sources above twice their size are set to it, one after another."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, free, target = Fraction(3, 2) * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if weight[s] * level > 2 * sizes[s]]
        if not over:
            return target | {s: weight[s] * level for s in free}
        target[over[0]] = Fraction(2 * sizes[over[0]])
        left -= target[over[0]]
        free.remove(over[0])
    return target


@pytest.mark.parametrize("scale", [{"a": 1, "b": 40, "c": 9, None: 2}, {"a": 30, "b": 3, "é": 3, "z": 1, None: 20}, {"a": 5}])
def test_mix_follows_exact_targets(spark, scale):
    rng = random.Random(6)
    rows = [(s, "w " * rng.randint(1, 9)) for s, n in scale.items() for _ in range(20 * n)] + [("a", None), (None, "")]
    rows = [(i, s, t, "kept") for i, (s, t) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string").repartition(3)
    sizes = Counter()
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    expected = _targets(sizes)
    found = {r.doc_id: r for r in mixing.mixed_sizes(docs).collect()}
    copies = Counter(tuple(r) for r in mixing.mix(docs).collect())
    assert set(copies) <= set(rows) and len(found) == len(rows)
    for row in rows:
        doc_id, source, text, _ = row
        r, rate = found[doc_id], expected[source] / sizes[source] if sizes[source] else 0
        assert r.target == pytest.approx(float(expected[source]))
        assert floor(rate) <= copies[row] <= ceil(rate)
        assert r.taken == copies[row] * r.size == copies[row] * len((text or "").split())


def test_preferences_match_a_direct_version(spark):
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["yes", "", None, "é\n😀"]))
    pairs = []
    for i in range(120):
        shared = [turn() for _ in range(rng.randint(0, 3))]
        pairs.append((i, *(shared + [turn() for _ in range(rng.randint(0, 3))] for _ in range(2))))
    kind = "array<struct<role:string,text:string>>"
    table = spark.createDataFrame(pairs, f"id long, chosen {kind}, rejected {kind}")
    found = {r.id: r for r in preferences.format_preferences(table).collect()}

    def written(turns):
        text, learned = "", []
        for role, words in turns:
            text += f"<|{role or ''}|>\n"
            if role == "assistant":
                learned.append((len(text), len(words or "") + 1))
            text += (words or "") + "\n"
        return text, learned

    for i, *sides in pairs:
        n = next((k for k, (a, b) in enumerate(zip(*sides)) if a != b), min(map(len, sides)))
        assert (found[i].n_prompt_turns, found[i].prompt) == (n, written(sides[0][:n])[0])
        for side, turns in zip(("chosen", "rejected"), sides, strict=True):
            assert (found[i][f"{side}_text"], [tuple(s) for s in found[i][f"{side}_learned"]]) == written(turns[n:])
    assert preferences.format_preferences(table.where(F.lit(False))).isEmpty()
