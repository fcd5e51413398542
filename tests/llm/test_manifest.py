"""Merkle manifests against a recursive version, and tampered rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from starforge.llm.manifest import build_manifest, proof_digest

COLUMNS = ("doc_id", "source", "text")


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str], arity: int) -> tuple[str, list[str]]:
    """The root, and for each leaf its siblings up to there."""
    proofs, where, level = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i:i + arity] for i in range(0, len(level), arity)]
        for i, at in enumerate(where):
            proofs[i] += "".join(d for j, d in enumerate(runs[at // arity]) if j != at % arity)
            where[i] = at // arity
        level = [h(*run) for run in runs]
    return level[0], proofs


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_equals_the_recursive_tree(spark, arity):
    # Made up: a group with most rows, lone rows, null groups, texts and ids, repeated rows.
    rows = [(i, "hot", f"text {i} é") for i in range(40)] + [(100, None, "a"), (101, None, None), (102, "é", "")]
    rows += [(200 + i, f"s{i}", "x") for i in range(7)] + [(3, "hot", "text 3 é"), (None, "hot", "no id")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, tree int")
    manifest = build_manifest(table, "doc_id", "source", COLUMNS, arity)
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups[row[1]].append(leaf(row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [tree(groups[n], arity) for n in names]
    root, above = tree([r for r, _ in subroots], arity)
    want = sorted((d, r, h(p + up)) for n, (r, proofs), up in zip(names, subroots, above)
                  for d, p in zip(groups[n], proofs))
    got = manifest.verify(table).withColumn("proof", proof_digest("path")).collect()
    assert manifest.root == root and {(r.folded_root, r.verified) for r in got} == {(root, True)}
    assert sorted((r.leaf, r.subroot, r.proof) for r in got) == want


def test_changed_and_missing_rows_are_found(spark):
    rows = [(i, "a", "text") for i in range(10)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    manifest = build_manifest(table, "doc_id", "source", COLUMNS)
    changed = spark.createDataFrame([(i, "a", "Text" if i == 4 else "text") for i in range(9)], table.schema)
    got = {r.doc_id: (r.verified, r.folded_root is None) for r in manifest.verify(changed).collect()}
    assert got == {i: (i not in (4, 9), i == 9) for i in range(10)}


def test_small_tables(spark):
    table = spark.createDataFrame([(1, "a", "text")], "doc_id long, source string, text string")
    alone = build_manifest(table, "doc_id", "source", COLUMNS)
    row = alone.verify(table).first()
    assert alone.root == row.leaf == row.subroot == row.folded_root and row.path == []
    empty = build_manifest(table.limit(0), "doc_id", "source", COLUMNS)
    assert empty.root is None and empty.verify(table).count() == 0
