"""Merkle tree over a table: one digest for all rows and, for each row, the proof that it belongs.

Rows are leaves of one tree per value of a column, and the roots of those
trees are the leaves of a last one.  A tree grows level by level.  Every
node's siblings have known places (in pairs, the place with its last bit
turned), so one equijoin per level brings them together whatever the size of a
tree, and the first node of each run then becomes the parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import numbered, stored

BYTES = 32  # of a SHA-256 digest
NOTHING = b""
#: Proofs are stored at every so many levels of a tree.
STORED_HEIGHTS = 5


def leaf_digest(*columns: str | Column) -> Column:
    """Lower-case hex SHA-256 of a row: each value's size in UTF-8 bytes, ``:`` and the value, or ``-`` for null."""
    fields = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def digest_of(digests: Column) -> Column:
    """Hex SHA-256 of the hex text of digests that stand one after another in a binary column."""
    return F.sha2(F.lower(F.hex(digests)), 256)


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add ``siblings``, the other digests of each node's run from left to right, and ``sides``.

    ``sides`` is a digit for the siblings on the left and one for those on the
    right; it is empty for a root.
    """
    slot = F.col("at") % fanout
    out = nodes
    for shift in range(1, fanout):
        place = F.col("at").bitwiseXOR(1) if fanout == 2 else F.col("at") - slot + (slot + shift) % fanout
        other = nodes.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("digest").alias(f"_digest{shift}"))
        out = out.join(other, (F.col("tree") == F.col("_tree")) & (place == F.col("_at")), "left").drop("_tree", "_at")
    found = [
        F.coalesce(*(F.when((slot + shift) % fanout == at, F.col(f"_digest{shift}")) for shift in range(1, fanout)), F.lit(NOTHING))
        for at in range(fanout)
    ]
    right = F.least(F.lit(fanout), F.col("size") - F.col("at") + slot) - slot - 1
    sides = F.when(F.col("size") > 1, F.concat(slot.cast("string"), right.cast("string"))).otherwise("")
    return out.select(*nodes.columns, F.concat(*found).alias("siblings"), sides.alias("sides"))


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level: each run's first node with its siblings, all on its right, makes the parent."""
    return nodes.where((F.col("size") > 1) & (F.col("at") % fanout == 0)).select(
        "tree",
        F.ceil(F.col("size") / fanout).alias("size"),
        F.floor(F.col("at") / fanout).alias("at"),
        F.unhex(digest_of(F.concat("digest", "siblings"))).alias("digest"),
    )


def _grow(leaves: DataFrame, largest: int, fanout: int) -> tuple[DataFrame, DataFrame]:
    """All trees over ``leaves`` (``tree, size, at, digest`` and more): the leaves with their proofs, and the roots.

    ``largest`` is the size of the largest tree.  Proofs are put together from
    the roots down, so each level's joins are as large as the level.
    """
    levels = []
    nodes = leaves
    while True:
        levels.append(stored(_with_siblings(nodes, fanout), "merkle-level"))
        if largest <= 1:
            break
        nodes, largest = _parents(levels[-1], fanout), -(-largest // fanout)
    roots = levels[0].where("size = 1").select("tree", "digest")
    for level in levels[1:]:
        roots = roots.unionByName(level.where("size = 1").select("tree", "digest"))
    proofs = levels[-1]
    for height, level in reversed([*enumerate(levels[:-1])]):
        above = proofs.select(
            F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("siblings").alias("_siblings"), F.col("sides").alias("_sides")
        )
        parent = (F.col("tree") == F.col("_tree")) & (F.floor(F.col("at") / fanout) == F.col("_at")) & (F.col("size") > 1)
        proofs = level.join(above, parent, "left").select(
            *(c for c in level.columns if c not in ("siblings", "sides")),
            F.concat("siblings", F.coalesce("_siblings", F.lit(NOTHING))).alias("siblings"),
            F.concat("sides", F.coalesce("_sides", F.lit(""))).alias("sides"),
        )
        if height and height % STORED_HEIGHTS == 0:  # short plans, and little to repeat for a lost executor
            proofs = stored(proofs, "merkle-proofs")
    return proofs, roots


def manifest(
    rows: DataFrame,
    columns: Sequence[str],
    order_by: str = "doc_id",
    tree_by: str = "lang",
    fanout: int = 2,
    received: Column | None = None,
) -> DataFrame:
    """Each row's ``leaf`` digest over ``columns``, its tree's ``subroot``, the ``root`` of all, and its proof.

    Leaves of a tree ascend by ``order_by``, then by digest, so repeated rows
    have a place each; trees ascend by ``tree_by``, null first.  ``fanout``
    nodes (2 to 10) make a parent.  ``siblings`` and ``sides`` are the proof
    that :func:`folded_root` takes.  ``received`` may be the digest of the same
    row as it arrived elsewhere, and is passed on.  Returns ``order_by, leaf,
    received, subroot, root, siblings, sides``; no rows for an empty table.
    """
    if not 2 <= fanout <= 10:
        raise ValueError("fanout must be from 2 to 10")
    digest = leaf_digest(*columns)
    leaves = rows.select(
        F.col(order_by).alias("_id"),
        F.col(tree_by).alias("_group"),
        F.unhex(digest).alias("digest"),
        F.unhex(digest if received is None else received).alias("_received"),
    )
    leaves = numbered(leaves, [F.col("_group").asc(), F.col("_id").asc(), F.col("digest").asc()], "_place", "merkle-leaves")
    # A tree is known by the place of its first leaf, which keeps the order of the trees.
    trees = leaves.groupBy(F.col("_group").alias("_own")).agg(F.min("_place").alias("tree"), F.count("*").alias("size"))
    trees = stored(trees, "merkle-trees")
    n_trees, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    placed = leaves.join(trees, F.col("_group").eqNullSafe(F.col("_own")))
    placed = placed.select("_id", "_received", "tree", "size", (F.col("_place") - F.col("tree")).alias("at"), "digest")
    proofs, subroots = _grow(placed, largest, fanout)

    tops = numbered(subroots.withColumnRenamed("tree", "_first"), [F.col("_first").asc()], "at", "merkle-subroots")
    tops = tops.select("_first", F.lit(0).cast("long").alias("tree"), F.lit(n_trees).alias("size"), "at", "digest")
    above, root = _grow(tops, n_trees, fanout)
    above = above.join(root.select("tree", F.col("digest").alias("_root")), "tree")  # one row: the last tree's root
    above = stored(
        above.select("_first", F.col("digest").alias("_subroot"), "_root", F.col("siblings").alias("_siblings"), F.col("sides").alias("_sides")),
        "merkle-top",
    )
    text = lambda c: F.lower(F.hex(c))
    return proofs.join(above, F.col("tree") == F.col("_first")).select(
        F.col("_id").alias(order_by),
        text("digest").alias("leaf"),
        text("_received").alias("received"),
        text("_subroot").alias("subroot"),
        text("_root").alias("root"),
        F.concat("siblings", "_siblings").alias("siblings"),
        F.concat("sides", "_sides").alias("sides"),
    )


def folded_root(leaf: Column | str, siblings: Column | str = "siblings", sides: Column | str = "sides") -> Column:
    """The root that follows from a leaf's hex digest and a row's proof; the true root only for a true leaf."""
    siblings = F.col(siblings) if isinstance(siblings, str) else siblings
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf

    def climb(state: Column, level: Column) -> Column:
        left, right = level.substr(1, 1).cast("int") * BYTES, level.substr(2, 1).cast("int") * BYTES
        run = F.concat(
            F.substring(siblings, state["at"], left), F.unhex(state["digest"]), F.substring(siblings, state["at"] + left, right)
        )
        return F.struct(digest_of(run).alias("digest"), (state["at"] + left + right).alias("at"))

    start = F.struct(leaf.alias("digest"), F.lit(1).alias("at"))
    return F.aggregate(F.regexp_extract_all(sides, F.lit("(..)")), start, climb, lambda state: state["digest"])
