"""A hash tree over a table: one digest for all rows, and for each row a proof that it is among them.

Each group of rows, such as a source, has a tree of its own, and the tops of these trees are
the leaves of one more. On every level the first node of each run computes the positions of
its siblings and is joined with them; these rows emit the parents. Going back down, each
node gets the siblings on its way to the top.

Levels are small beside the table: the first has one row for each run of leaves. A group may
hold most of the table; its nodes are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avlkit.llm.positions import numbered
from avlkit.llm.tables import stored

ARITY = 16
DIGEST = 64  # hex digits of a SHA-256
PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row's values, each with its length before it, so that no two rows read alike.

    A null is told apart from an empty text.
    """
    texts = [column.cast("string") for column in columns]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The digest at the top that a leaf leads to with the siblings of its proof; it is the root only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _parents(nodes: DataFrame, arity: int) -> DataFrame:
    """Joins siblings (tree, position, size, digest) into their parents, which also hold the digests of their run."""
    first = nodes.where(F.col("position") % arity == 0).select("tree", "size", F.col("position").alias("start"))
    last = F.least(F.col("start") + arity, "size") - 1
    siblings = first.withColumn("position", F.explode(F.sequence("start", last)))
    joined = siblings.join(nodes.select("tree", "position", "digest"), ["tree", "position"])
    run = F.array_sort(F.collect_list(F.struct("position", "digest")))["digest"]
    runs = joined.groupBy("tree", "start", "size").agg(F.array_join(run, "").alias("run"))
    above = [F.floor(F.col("start") / arity).alias("position"), F.ceil(F.col("size") / arity).alias("size")]
    return runs.select("tree", *above, F.sha2("run", 256).alias("digest"), "run")


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The nodes of each level above the leaves, until every tree has one."""
    levels, below = [], leaves
    size = leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        below = stored(_parents(below.where("size > 1"), arity), "tree-level")
        levels.append(below)
        size = -(-size // arity)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree: (tree, digest)."""
    found = levels[0].where("size = 1").select("tree", "digest")
    for level in levels[1:]:
        found = found.unionByName(level.where("size = 1").select("tree", "digest"))
    return found


def _with_proofs(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The nodes of the lowest level with their columns, subroot and proof; tops are (tree, subroot, proof)."""
    above = None
    for nodes in reversed(levels):
        found = nodes.where("size = 1").join(tops, "tree")
        if above is not None:
            run = above.select("tree", F.col("position").alias("_above"), F.col("run").alias("_run"), "subroot", F.col("proof").alias("_proof"))
            start = (F.col("position") % arity * DIGEST).cast("int")
            beside = F.struct(
                F.substring("_run", F.lit(1), start).alias("left"), F.substring("_run", start + DIGEST + 1, F.lit(arity * DIGEST)).alias("right")
            )
            inner = nodes.where("size > 1").withColumn("_above", F.floor(F.col("position") / arity)).join(run, ["tree", "_above"])
            inner = inner.withColumn("proof", F.concat(F.array(beside), "_proof"))
            found = inner.select(found.columns).unionByName(found)
        above = found
    return above


def prove(rows: DataFrame, leaf: str, group: str, order: str, arity: int = ARITY) -> DataFrame:
    """Adds subroot, root and proof to each row, in place of columns of these names.

    Leaves of a group ascend by order, nulls first, then by the leaf itself. While a tree has
    several nodes, each run of arity neighbours, the last maybe shorter, becomes the digest of
    all its digests. Groups follow bytewise, the null group first. The proof lists, from the
    leaf up, the siblings to its left and right, each side as one text. Repeated rows are
    leaves of their own, and an empty table has no root and no rows.
    """
    whole = rows.drop("subroot", "root", "proof")
    name = F.col(group).cast("string")
    tree = F.coalesce(F.concat(F.lit("+"), name), F.lit(""))
    packed = whole.select(tree.alias("tree"), F.col(order).alias("_order"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    # Sorting by ranges reads its input twice, so the digests of long texts are worked out before.
    leaves = stored(numbered(stored(packed, "digests"), "tree", "_order", "digest"), "leaves")
    nodes = leaves.select("tree", "position", "size", "digest")
    levels = _levels(nodes, arity)
    groups = numbered(_tops([nodes, *levels]).select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest"), "all", "name")
    groups = stored(groups.select(F.col("all").alias("tree"), "position", "size", "digest", "name"), "groups")
    upper = _levels(groups.drop("name"), arity)
    top = _tops([groups, *upper]).first()
    start = whole.sparkSession.createDataFrame([("", "", [])], f"tree string, subroot string, proof {PROOF}")
    tops = _with_proofs([groups, *upper], start, arity).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "proof")
    proofs = _with_proofs([leaves, *levels], stored(tops, "tree-tops"), arity)
    return proofs.select("row.*", "subroot", F.lit(top and top["digest"]).cast("string").alias("root"), "proof")
