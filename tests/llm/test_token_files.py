"""Files of token ids: exact round trips.  All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstar.llm import token_files
from shopstar.llm.simple8b import pack, unpack
from shopstar.session import new_scratch_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("top", [1, 2, 9, 300, 50_257, 2**32, 2**61, 2**64 - 1])
@pytest.mark.parametrize("n", [0, 1, 2, 119, 121, 5_000])
def test_numbers_survive_packing(top, n):
    rng = np.random.default_rng(n)
    values = rng.integers(0, top, n, np.uint64, endpoint=True)
    values[rng.random(n) < 0.3] = 0
    assert (unpack(pack(values), n) == values).all()


def test_small_numbers_take_little_room():
    assert len(pack(np.ones(6_000, np.uint64))) == 100
    assert len(pack(np.zeros(6_000, np.uint64))) == 50


def _written(spark, docs, name):
    path = new_scratch_dir(spark, name)
    token_files.write_token_ids(docs, path, VOCABULARY)
    return path, token_files.read_token_ids(spark, path)


def test_ids_match_the_tokenizer_in_document_order(spark):
    rng = random.Random(3)
    letters = ["a", "bé", "the ", " ", "\n", "'s", "7", "<|endoftext|>", "日本", "\t\t", "\x00", "."]
    texts = [None, "", " ", "x" * 300_000, " " * 1_500_000 + "a", *("".join(rng.choices(letters, k=k)) for k in range(200))]
    rows = [(i * 7 % 1009, text, i) for i, text in enumerate(texts)] + [(None, "no id", 0), (14, "a repeated id", 0), (14, "a repeated id", 0)]
    # The extra column has the name of one in the files.
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    exact = Tokenizer.from_file(VOCABULARY)
    exact.encode_special_tokens = True
    _, found = _written(spark, docs, "ids-test")
    found = sorted(found.collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    expected = sorted(((-1 if d is None else d), np.array([*exact.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for d, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in found) == expected
    at = 0
    for r in found:
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens


def test_empty_table_and_finished_folder(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path, found = _written(spark, docs, "ids-empty")
    assert found.count() == 0
    with pytest.raises(Exception, match="already holds token ids"):
        token_files.write_token_ids(docs, path, VOCABULARY)


def test_checksums_are_those_of_spark(spark):
    _, found = _written(spark, spark.createDataFrame([(1, "one text")], "doc_id long, text string"), "ids-one")
    row = found.selectExpr("ids", "crc32(ids) AS crc").first()
    assert row.crc == zlib.crc32(bytes(row.ids))
