"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row has a digest, its leaf.  Per source, leaves stand in the order of
their ids, and 16 neighbours at a time are replaced by the digest of their
digests until one is left, the source's subroot.  The subroots are folded to
the root in the same way.  A row's proof is the other digests of its groups on
the way up; with them, a copy of the row is checked against the root without
any other row.

* A row's place in its source is counted from ordered partitions, so that no
  task sees a source as a whole.
* The trees above blocks of 256 leaves are built by plain grouping, 16 digests
  to a group.  The outer groups that a block needs are then cogrouped with its
  leaves: one task finishes the block's own levels, joins the proofs and folds
  every copy up to the root.

Rows without a source are a source of their own, before all others; rows
without an id come first in their source, and rows of equal ids are ordered by
their digests.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARITY = 16
#: Leaves that are folded together: two levels of a tree.
BLOCK = ARITY ** 2


def row_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 over the values, each as its UTF-8 length, ``:`` and its text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``tree``, the number of their source, ``n``, its size, and their ``place`` in it; all count from 0."""
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "leaf")]
    # Stored, since a partitioning by ranges may come out otherwise when it is done again.
    rows = (leaves.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("*", F.spark_partition_id().alias("part"), (F.monotonically_increasing_id() % (1 << 33)).alias("at"))
            .checkpoint())
    # One row per source and partition that has some of it.
    pieces = rows.groupBy("part", "source").agg(F.count("*").alias("size"), F.min("at").alias("first"))
    source, earlier = Window.partitionBy("source"), (Window.unboundedPreceding, -1)
    pieces = pieces.select("*", F.sum("size").over(source).alias("n"), F.coalesce(
        F.sum("size").over(source.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    begins = (F.col("before") == 0).cast("long")
    pieces = pieces.withColumn("begun", F.sum(begins).over(Window.partitionBy("part").orderBy("first")))
    # One row per partition: the sources that begin in earlier ones.
    parts = pieces.groupBy("part").agg(F.max("begun").alias("begun")).select("part", F.coalesce(
        F.sum("begun").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("trees"))
    pieces = pieces.join(parts, "part").select(
        F.col("part").alias("_part"), F.col("source").alias("_source"), (F.col("trees") + F.col("begun") - 1).alias("tree"),
        "n", (F.col("before") - F.col("first")).alias("shift"))
    return rows.join(pieces, (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "leaf", "copy", "tree", "n", (F.col("at") + F.col("shift")).alias("place"))


def _blocks(leaves: DataFrame) -> DataFrame:
    """The digest of every block of leaves: ``tree``, ``n`` blocks in the tree, ``place`` and ``digest``."""
    blocks = leaves.groupBy("tree", "n", F.floor(F.col("place") / BLOCK).alias("place")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "leaf"))), lambda x: x["leaf"]).alias("leaves"))
    groups = F.transform(F.sequence(F.lit(0), F.floor((F.size("leaves") - 1) / ARITY)),
                         lambda k: _digest(F.slice("leaves", k * ARITY + 1, ARITY)))
    digest = F.when(F.col("n") == 1, F.col("leaves")[0]).when(F.col("n") <= ARITY, groups[0]).otherwise(_digest(groups))
    return blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), "place", digest.alias("digest"))


def _fold(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold trees of nodes (``tree``, ``n`` nodes in the tree, ``place``, ``digest``) to their roots.

    Returns the roots (``tree``, ``digest``), and for every node its ``path``:
    the groups of digests from its own up to the root, with its place in each.
    """
    levels = [nodes.checkpoint()]
    widest = levels[0].agg(F.max("n")).first()[0] or 0
    while widest > 1:
        members = F.array_sort(F.collect_list(F.struct("place", "digest")))
        groups = levels[-1].filter("n > 1").groupBy(
            "tree", F.ceil(F.col("n") / ARITY).alias("n"), F.floor(F.col("place") / ARITY).alias("place")).agg(
            F.transform(members, lambda x: x["digest"]).alias("members"))
        levels.append(groups.withColumn("digest", _digest(F.col("members"))).checkpoint())
        widest = -(-widest // ARITY)

    def roots(level: DataFrame) -> DataFrame:
        return level.filter("n = 1").select("tree", "place", F.array().cast(
            "array<struct<at: int, members: array<string>>>").alias("path"))

    found = [level.filter("n = 1").select("tree", "digest") for level in levels]
    paths = roots(levels[-1])
    for level, below in zip(levels[:0:-1], levels[-2::-1]):
        members = level.join(paths, ["tree", "place"]).select(
            "tree", "place", "members", "path", F.explode(F.sequence(F.lit(0), F.size("members") - 1)).alias("at"))
        paths = members.select("tree", (F.col("place") * ARITY + F.col("at")).alias("place"), F.concat(
            F.array(F.struct("at", "members")), "path").alias("path")).union(roots(below))
    return reduce(DataFrame.union, found), paths


def _h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _finish_block(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of the leaves of one block, and the roots that their copies lead to."""
    leaves = leaves.sort_values("place")
    nodes, n, inner = leaves["leaf"].tolist(), int(leaves["n"].iloc[0]), []
    while n > 1 and len(inner) < 2:
        groups = [nodes[k:k + ARITY] for k in range(0, len(nodes), ARITY)]
        inner.append([("".join(g[:k]), "".join(g[k + 1:])) for g in groups for k in range(len(g))])
        nodes, n = [_h("".join(g)) for g in groups], -(-n // ARITY)

    def around(path) -> list[tuple[str, str]]:
        return [("".join(p["members"][:p["at"]]), "".join(p["members"][p["at"] + 1:])) for p in path]

    def climb(digest: str, sides: list[tuple[str, str]]) -> str:
        for left, right in sides:
            digest = _h(left + digest + right)
        return digest

    to_subroot, to_root = around(outer["path"].iloc[0]), around(outer["above"].iloc[0])
    subroot = climb(nodes[0], to_subroot)
    root, beyond = climb(subroot, to_root), to_subroot + to_root
    proofs, folded = [], []
    for i, copy in enumerate(leaves["copy"].tolist()):
        sides = [level[i // ARITY ** k] for k, level in enumerate(inner)] + beyond
        proofs.append(_h("".join(left + right for left, right in sides)))
        folded.append(climb(copy, sides))
    return pd.DataFrame({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": subroot, "root": root,
                         "proof_sha256": proofs, "folded_root": folded})


def prove(leaves: DataFrame) -> DataFrame:
    """The manifest of rows with ``doc_id``, ``source``, their digest ``leaf`` and that of a ``copy`` to be checked.

    Returns for every row its ``leaf``, the ``subroot`` of its source, the
    ``root``, the digest of its proof, the root to which the copy leads by this
    proof, and whether that is the root (``verified``).
    """
    placed = _placed(leaves.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "leaf", "copy")).checkpoint()
    subroots, paths = _fold(_blocks(placed))
    # One row per source; all of them form the tree above.
    _, above = _fold(subroots.select(F.lit(0).alias("tree"), F.lit(subroots.count()).alias("n"), F.col("tree").alias("place"), "digest"))
    outer = paths.join(above.select(F.col("place").alias("of"), F.col("path").alias("above")), F.col("tree") == F.col("of"))
    outer = outer.select("of", F.col("place").alias("block"), "path", "above").groupBy("of", "block")
    blocks = placed.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
    proofs = blocks.cogroup(outer).applyInPandas(
        _finish_block, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
