"""Merkle manifests against trees built by hand.  All texts are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shopstar.llm.merkle import digest_of, folded_root, leaf_digest, manifest

COLUMNS = ("doc_id", "lang", "text")


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(leaves, fanout):
    """The root of ``leaves`` and, for each, its siblings level by level."""
    proofs = [[] for _ in leaves]
    under = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(at, min(at + fanout, len(leaves))) for at in range(0, len(leaves), fanout)]
        for run in runs:
            for node in run:
                for i in under[node]:
                    proofs[i] += [leaves[other] for other in run if other != node]
        leaves, under = [_hash(*(leaves[i] for i in run)) for run in runs], [[i for node in run for i in under[node]] for run in runs]
    return leaves[0], proofs


def _expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for lang in order:
        own = sorted((-1 if r[0] is None else r[0], _leaf(r)) for r in groups[lang])
        trees[lang] = own, *_tree([leaf for _, leaf in own], fanout)
    root, above = _tree([trees[lang][1] for lang in order], fanout)
    return sorted(
        (doc_id, leaf, trees[lang][1], root, _hash(*proof, *top))
        for lang, top in zip(order, above, strict=True)
        for (doc_id, leaf), proof in zip(trees[lang][0], trees[lang][2], strict=True)
    )


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_trees_built_by_hand(spark, fanout):
    langs = ["en"] * 13 + ["de"] * 5 + ["é", "z", None, None, None, ""]
    rows = [(i * 5 % 97, lang, None if i % 6 == 0 else f"text {i} é" * (i % 4)) for i, lang in enumerate(langs)]
    rows += [(7, "en", "a repeated row"), (7, "en", "a repeated row"), (None, "en", "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, lang string, text string, at int").repartition(4)
    changed = F.col("doc_id") == 7
    received = leaf_digest("doc_id", "lang", F.when(changed, "changed").otherwise(F.col("text")))
    found = manifest(docs, COLUMNS, fanout=fanout, received=received)
    found = found.withColumns({"proof": digest_of(F.col("siblings")), "true": folded_root("leaf"), "folded": folded_root("received")})
    found = found.collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found) == _expected(rows, fanout)
    assert all(r.true == r.root for r in found)
    assert all((r.folded != r.root) == (r.doc_id == 7) for r in found)


def test_one_row_and_no_row(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id int, lang string, text string")
    row = manifest(one, COLUMNS).first()
    assert row.leaf == row.subroot == row.root == _leaf((1, None, None)) and not row.siblings
    assert manifest(one.where("false"), COLUMNS).count() == 0
