"""The Merkle manifest against one built by definition in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from aeroflow.llm import merkle_manifest as M


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(nodes):
    """The root, and for every node its siblings on each level as (left, right)."""
    sides, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
        for i, k in enumerate(at):
            group = groups[k // 16]
            sides[i].append(("".join(group[:k % 16]), "".join(group[k % 16 + 1:])))
            at[i] = k // 16
        nodes = [h("".join(g)) for g in groups]
    return nodes[0], sides


def manifest_by_definition(rows):
    """``rows`` of (source, doc_id, leaf, copy)."""
    rows = sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), (r[1] is not None, r[1] or 0), r[2]))
    sources = list(dict.fromkeys(r[0] for r in rows))
    trees = {s: fold([r[2] for r in rows if r[0] == s]) for s in sources}
    root, above = fold([trees[s][0] for s in sources])
    out = []
    for s, outer in zip(sources, above):
        for (_, doc_id, leaf, copy), sides in zip([r for r in rows if r[0] == s], trees[s][1]):
            folded = copy
            for left, right in sides + outer:
                folded = h(left + folded + right)
            out.append((doc_id, leaf, trees[s][0], root, h("".join(a + b for a, b in sides + outer)), folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [
    {"one": 1}, {None: 3, "b": 1}, {"a": 16, "b": 17, "é": 256, "zz": 257}, {"hot": 4500, **{f"s{k}": 2 for k in range(20)}}],
    ids=["single row", "without source", "edges of blocks", "hot source and many small ones"])
def test_equals_definition(spark, sizes):
    rows = [(s, i * 3, h(f"{s}{i}"), h(f"{s}{i}") if i % 5 else h("changed")) for s, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, copy string").repartition(5)
    got = [tuple(r) for r in M.prove(leaves).collect()]
    assert sorted(got) == sorted(manifest_by_definition(rows))


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [("a", None, h("1"), h("1")), ("a", None, h("0"), h("0")), ("a", 7, h("2"), h("2")), ("a", 7, h("2"), h("2"))]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, copy string")
    key = lambda r: (r[0] is None, str(r))
    assert sorted((tuple(r) for r in M.prove(leaves).collect()), key=key) == sorted(manifest_by_definition(rows), key=key)
    assert M.prove(leaves.limit(0)).count() == 0


def test_row_digest(spark):
    df = spark.createDataFrame([(5, "é", None)], "a long, b string, c string")
    assert df.select(M.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == h("1:52:é-")
