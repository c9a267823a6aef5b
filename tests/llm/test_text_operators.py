"""Text operators against brute force on small rows, odd ones included.  All texts are made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstar.llm import exact_dedup, katz, language, mixing, near_dup, packing, preferences, quality, repeats, warc
from shopstar.session import new_scratch_dir

# The clashing names also occur inside the operators.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, component long"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ban", "tor", "ély", "mis", "Q") for b in ("a", "e", "ic", "und", "o,")] + ["the", "of", "and"]
    plain = [" ".join(rng.choices(words, k=n)) for n in (3, 4, 60, 90, 200, 400, 900)]
    near = plain[4].split()
    near[100] = "changed"
    odd = [None, "", " \n\t ", "α", "the " * 50, "a\x00b the of", plain[2] + "\n", " ".join(near)]
    return [*plain, *odd, plain[3], plain[3], plain[5][40:900] + " tail", "x" * 900, "line one of it\n" * 40]


@pytest.fixture(scope="module")
def rows():
    sources = ["b", "a", None, "c"]
    return [(i, t, ["en", "de", None][i % 3], sources[i % 4], None, i, 1) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_packing_has_exact_ids_and_gapless_sequences(docs, rows):
    exact = Tokenizer.from_file(VOCABULARY)
    exact.encode_special_tokens = True
    capacity = 256
    found = packing.pack(docs, VOCABULARY, capacity).collect()
    expected = {}
    for doc_id, text, *_ in rows:
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), capacity):
            own = ids[at : at + capacity]
            expected[doc_id, at // capacity] = (at, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


@pytest.mark.parametrize("seed", range(3))
def test_packing_is_near_the_lower_bound(seed):
    lengths = np.clip(np.random.default_rng(seed).lognormal(6.5, 1, 20_000).astype(int), 1, 4096)
    segments = packing.pack_lengths(Counter(lengths.tolist()), 4096)
    assert sum(last - first for _, first, last, *_ in segments) == len(lengths)
    used = max(sequence - -(-(last - first) // each // 1) for _, first, last, sequence, each, _ in segments)
    assert used <= 1.02 * lengths.sum() / 4096 + 2


def test_exact_copies_match_brute_force(docs, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    expected = {}
    for text, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            expected[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(text.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_copies(docs).collect()} == expected
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_copies, near_dup.drop_near_duplicates])
def test_rows_that_share_an_id_are_dropped_one_by_one(spark, drop):
    first, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(1, first, "x"), (1, first, "x"), (2, other, "y"), (2, first, "y"), (2, other, "y"), (None, other, "z"), (None, first + " c", "z"), (3, "c d e f g h", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = drop(docs)
    assert kept.columns == docs.columns
    found = Counter((r.text or "").split()[0] for r in kept.collect())
    # The text with one more word is no exact copy.
    assert found == {"a0": 2 if drop is exact_dedup.drop_exact_copies else 1, "b0": 1, "c": 1}


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(2)
    parts = [rng.choice(rng.integers(0, 1 << 63, 400, np.uint64) * np.uint64(2), n) for n in (0, 1, 500, 3000)]
    filters = [exact_dedup.QuotientFilter.build(*np.unique(p, return_counts=True)) for p in parts]
    filters = [exact_dedup.QuotientFilter.from_bytes(f.to_bytes()) for f in filters]
    found = exact_dedup.QuotientFilter.merge(filters).items()
    assert all((a == b).all() for a, b in zip(found, np.unique(np.concatenate(parts), return_counts=True), strict=True))


def test_quality_counts_match_brute_force(docs, rows):
    for r in quality.judge(docs).collect():
        text = rows[r.doc_id][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 8)) if often[w] > 1 else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality.drop_failed(docs).columns == docs.columns


def test_near_duplicates_match_brute_force(docs, rows):
    def grams(text):
        words = (text or "").encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {doc_id: grams(text) for doc_id, text, *_ in rows}
    links = {i: {j for j in sets if j != i and sets[i] & sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    expected = {}
    for i in sets:
        group, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        expected[i] = (min(group), len(links[i]))
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_dup.near_duplicates(docs).collect()} == expected


def test_repeated_strings_match_brute_force(docs, rows):
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    span = repeats.SPAN
    seen = Counter(t[s : s + span] for t in texts.values() for s in range(len(t) - span + 1))
    for r in repeats.remove_repeats(docs).collect():
        text, gone = texts[r.doc_id], bytearray(len(texts[r.doc_id]))
        for s in range(len(text) - span + 1):
            if seen[text[s : s + span]] > 1:
                gone[s : s + span] = b"\1" * span
        rest = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), sum(gone), len(re.findall(b"\1+", gone)))
        assert r.kept_sha256 == hashlib.sha256(rest).hexdigest()


@pytest.mark.parametrize("letters", [1, 2, 30])
def test_suffix_array_is_sorted(letters):
    data = np.random.default_rng(letters).integers(97, 97 + letters, 700).astype(np.uint8)
    order, text = repeats.suffix_array(data, 20).tolist(), data.tobytes()
    assert sorted(order) == list(range(len(text)))
    assert [text[i : i + 20] for i in order] == sorted(text[i : i + 20] for i in range(len(text)))


def test_language_model_counts_and_beats_single_words(docs, rows):
    found = {r.doc_id: r for r in katz.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t, *_ in rows}
    known = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total = sum(known.values())
    for i, ws in tokens.items():
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (len(known) + 1))) for w in ws)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(w in known for w in ws), total)
        assert found[i].base_score == pytest.approx(base, rel=1e-5) and -math.inf < found[i].score < 0
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())


@pytest.mark.parametrize("lot", [None, 8])
def test_backoff_model_matches_a_direct_one_that_sums_to_one(docs, rows, monkeypatch, lot):
    if lot:  # many words and pairs are then spread over ranges
        for name, value in {"RANGE": 16 * lot, "CHUNK": 16 * lot, "WORD_LOT": lot, "PAIR_LOT": lot}.items():
            monkeypatch.setattr(katz, name, value)
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t, *_ in rows}
    single, after = Counter(), {}
    for i, words in tokens.items():
        if i % 5:
            single.update(words)
            for v, w in zip([b"\t", *words], words, strict=False):
                after.setdefault(v, Counter())[w] += 1
    ones = katz.good_turing(Counter(single.values()))
    twos = katz.good_turing(Counter(n for c in after.values() for n in c.values()))
    kept = lambda n, factors: n * (factors[n] if n <= katz.K else 1)

    def alone(w):
        lost = 1 + sum(n - kept(n, ones) for n in single.values())
        return (kept(single[w], ones) if w in single else lost) / (sum(single.values()) + 1)

    chance = {w: alone(w) for w in [*single, None]}
    model = {}
    for v, seen in after.items():
        total = sum(seen.values()) + 1
        backoff = (1 - sum(kept(n, twos) for n in seen.values()) / total) / (1 - sum(chance[w] for w in seen))
        model[v] = {w: kept(seen[w], twos) / total if w in seen else backoff * p for w, p in chance.items()}
        assert sum(model[v].values()) == pytest.approx(1)
    for r in katz.score_texts(docs, F.col("doc_id") % 5 != 0).collect():
        pairs = zip([b"\t", *tokens[r.doc_id]], tokens[r.doc_id], strict=False)
        direct = sum(math.log10(model.get(v, chance)[w if w in single else None]) for v, w in pairs)
        assert r.score == pytest.approx(direct, rel=1e-5)


@pytest.mark.parametrize("learned", [True, False])
def test_a_pair_that_fills_a_third_of_the_corpus_is_spread_over_ranges(spark, monkeypatch, learned):
    for name, value in {"RANGE": 4096, "CHUNK": 1024, "WORD_LOT": 64, "PAIR_LOT": 256}.items():
        monkeypatch.setattr(katz, name, value)
    texts = [("same " * 100 + " ".join(f"w{i}x{k}" for k in range(200)), learned) for i in range(200)]
    texts = spark.createDataFrame(texts, "text string, train boolean").withColumn("doc_id", F.monotonically_increasing_id())
    known, _ = katz.unigrams(texts)
    sent = texts.mapInArrow(katz._send(known), katz.PACKED).groupBy("part").agg((F.sum(F.length("texts")) / 2).alias("n"))
    sizes = [r.n for r in sent.collect()]
    assert len(sizes) == known.parts == 15 and sum(sizes) == 200 * 301
    assert max(sizes) < 1.5 * katz.RANGE


def test_texts_travel_only_to_ranges_that_have_words_of_them(spark, monkeypatch):
    for name, value in {"RANGE": 64, "CHUNK": 32}.items():
        monkeypatch.setattr(katz, name, value)
    texts = spark.createDataFrame([(i, f"w{i} w{i + 1}", True) for i in range(500)], "doc_id long, text string, train boolean")
    known, _ = katz.unigrams(texts)
    sent = texts.mapInArrow(katz._send(known), katz.PACKED).collect()
    assert known.parts > 20 and all(r.texts for r in sent)
    assert len(sent) <= sum(len(r.texts) // 2 for r in sent) == 1500


def test_short_texts_in_a_large_batch_keep_their_own_scores(spark):
    kinds = ["", "a", "a b", "b b c"]
    rows = spark.range(0, 140_000, 1, 1).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, kinds)), (F.col("id") % 4 + 1).cast("int")).alias("text"))
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200000")
    try:
        found = katz.score_texts(rows, F.col("doc_id") >= 0).groupBy((F.col("doc_id") % 4).alias("kind"))
        found = found.agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high"), F.max("n_tokens").alias("tokens")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert {(r.kind, r.n, r.tokens) for r in found} == {(k, 35_000, len(t.split()) + 1) for k, t in enumerate(kinds)}
    chances = [1 / 4, 1 / 4, 1 / 12, 1 / 36]  # how often each word follows the one before
    for r in found:
        assert (r.low, r.high) == pytest.approx([math.log10(chances[r.kind])] * 2, abs=1e-3)


def test_languages_are_learned_and_held_out(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.identify(docs, F.col("doc_id") % 4 != 2).join(docs.select("doc_id", "lang", "text"), "doc_id")
    held = found.where("held_out AND lang_pred <> 'und'")
    assert held.where("lang = lang_pred").count() > 0.97 * held.count() > 100
    assert found.where("score NOT BETWEEN 0 AND 1").count() == 0
    unknown = spark.createDataFrame([(1, None, "en"), (2, "12 !", "en"), (3, "", None)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identify(unknown, F.lit(True)).collect()} == {"und"}


def test_mix_comes_near_its_targets(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    mixed = mixing.mixed_sizes(docs)
    totals = mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    size = sum(r.source_size for r in totals)
    assert sum(r.target for r in totals) == pytest.approx(1.5 * size)
    assert all(r.target <= 2 * r.source_size and abs(r.taken - r.target) < 0.05 * r.target for r in totals)
    assert mixed.where("taken > 2 * size").count() == 0
    assert sorted(mixed.collect()) == sorted(mixing.mixed_sizes(docs).collect())


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, None), (3, "u", "<p>é</p>"), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n" * 3), (6, "u", "x" * 300_000)]
    path = new_scratch_dir(spark, "test-warc")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    records = warc.read_warc(spark, path)
    found = {r.page_id: tuple(r)[1:5] for r in warc.page_records(records).collect()}
    for page_id, _, html in pages:
        data, first = (html or "").encode(), min(p for p, _, h in pages if (h or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = first != page_id
        assert found[page_id] == (len(data), digest, "revisit" if again else "response", first if again else None)
    texts = {r.record_id: bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()}
    assert texts == {f"urn:page:{p}": h or "" for p, _, h in pages if p not in (3, 4)}


def test_archive_filters_reach_the_reader(spark, capfd):
    pages = spark.createDataFrame([(1, "http://a", "one"), (2, "http://b", "one"), (3, "http://c", "two")], "page_id long, url string, html string")
    path = new_scratch_dir(spark, "warc-filters")
    warc.write_warc(pages, path)
    found = warc.read_warc(spark, path).where("record_type = 'revisit' AND payload_bytes >= 0")
    found.explain("formatted")
    plan = capfd.readouterr().out
    assert "EqualTo(record_type,revisit)" in plan
    assert [r.target_uri for r in found.collect()] == ["http://b"]
    assert warc.read_warc(spark, path).where("record_type = 'revisit' AND target_uri = 'http://c'").count() == 0


def test_archives_keep_every_payload_of_pages_that_share_an_id_or_have_none(spark):
    pages = [(1, "u", "first"), (2, "u", "first"), (2, "u", "second"), (None, "u", "third"), (None, "u", "third")]
    path = new_scratch_dir(spark, "test-warc")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    records = warc.read_warc(spark, path)
    assert Counter(bytes(r.payload or b"").decode() for r in records.collect()) == {"first": 1, "": 1, "second": 1, "third": 2}
    found = Counter((r.page_id, r.record_type, r.refers_to) for r in warc.page_records(records).collect())
    assert found == {(1, "response", None): 1, (2, "revisit", 1): 1, (2, "response", None): 1, (None, "response", None): 2}


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    turn = "array<struct<role:string,text:string>>"
    same = [("user", "hi"), ("assistant", None)]
    pairs = [(1, [*same, ("assistant", "yes")], [*same, ("assistant", "no")]), (2, same, same), (3, None, same), (4, same[:1], same)]
    found = {r.id: r for r in preferences.format_preferences(spark.createDataFrame(pairs, f"id long, chosen {turn}, rejected {turn}")).collect()}
    assert [found[i].n_prompt_turns for i in (1, 2, 3, 4)] == [2, 2, 0, 1]
    assert found[1].prompt == "<|user|>\nhi\n<|assistant|>\n\n"
    for text, spans, word in ((found[1].chosen_text, found[1].chosen_learned, "yes\n"), (found[1].rejected_text, found[1].rejected_learned, "no\n")):
        assert [text[s.start : s.start + s.length] for s in spans] == [word]
    assert found[2].chosen_text == found[2].rejected_text == found[4].chosen_text == ""


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    results = [
        packing.pack(docs, VOCABULARY),
        exact_dedup.exact_copies(docs),
        quality.judge(docs),
        near_dup.near_duplicates(docs),
        repeats.remove_repeats(docs),
        katz.score_texts(docs, F.lit(True)),
        language.identify(docs, F.lit(True)),
        mixing.mixed_sizes(docs),
        mixing.mix(docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)


PROSE = {
    "ru": "Вечером мы долго сидели у окна и смотрели, как по улице медленно едут пустые трамваи, а дождь стучит по крышам старых домов и садов.",
    "pl": "Wieczorem długo siedzieliśmy przy oknie i patrzyliśmy, jak ulicą powoli jadą puste tramwaje, a deszcz stuka o dachy starych domów i ogrodów.",
    "pt": "À noite ficamos muito tempo sentados à janela e vimos os bondes vazios que passavam devagar pela rua, e a chuva batia no telhado das casas.",
    "nl": "In de avond zaten we lang bij het raam en keken naar de lege trams die langzaam door de straat reden, en de regen tikte op het dak van het huis.",
}


def test_ordinary_prose_is_kept_in_languages_of_any_script(spark):
    junk = " ".join(f"{chr(97 + i % 26)}{i}xq" for i in range(60))
    docs = spark.createDataFrame([*PROSE.items(), ("symbols", "## ** $$ || " * 20), ("junk", junk)], "doc_id string, text string")
    assert {r.doc_id for r in quality.judge(docs).collect() if r.kept} == set(PROSE)


def test_repeated_rows_are_linked_once_each(spark):
    words = [f"w{i}" for i in range(60)]
    first, near = " ".join(words), " ".join([*words, "more"])
    rows = [(1, first), (1, first), (2, near), (None, "something else entirely, in six words")]
    found = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == {(1, 1, 2): 2, (2, 1, 2): 1, (None, None, 0): 1}


def test_whole_pipeline_on_small_rows(spark, tmp_path):
    """Junk and copies go, sources are mixed, and every piece of what is left has one place."""
    import corpus_pipeline

    rng = random.Random(9)
    words = ["the", "of", "and", *(f"wo{a}{b}" for a in "rltn" for b in ("d", "se", "ld"))]
    clean = [" ".join(rng.choices(words, k=rng.randint(40, 90))) for _ in range(40)]
    texts = [*clean, clean[3], clean[3] + " \n", clean[5] + " end", "## " * 90, None, ""]
    rows = [(i, t, "en", ["a", "b", None][i % 3], 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = Counter(r.doc_id for r in found)
    # Of each group of copies one stays: the longest of equal ones, the smallest id of near ones.
    copies = {3, 40, 41}, {5, 42}
    assert all(len(group & set(ids)) <= 1 for group in copies)
    assert set(ids) <= set(range(43)) and max(ids.values()) <= 2
    size = lambda i: len(texts[i].split())
    source_sizes, kept_ids = Counter(), [i for i in range(40) if i != 3] + [41]
    for i in kept_ids:
        source_sizes[rows[i][3]] += size(i)
    assert abs(sum(size(i) * n for i, n in ids.items()) / sum(source_sizes.values()) - 1.5) < 0.1
    places = {}
    for r in found:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
