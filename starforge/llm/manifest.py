"""Merkle manifest of a table: one digest stands for all rows, and each row can prove that it is in.

The rows of a group (such as a source) are the leaves of a tree, and the roots
of all groups are the leaves of a last one. A level is built by joining its
nodes with themselves at the computed places of their siblings; the first node
of each run then gives the parent. No task sees more than a run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.keys import global_rank
from starforge.operators.stage import materialize

ARITY = 3
PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[str]) -> Column:
    """Lower-case hex sha256 of ``columns``: ``-`` for null, else the value after its UTF-8 length."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add what a parent's digest has ``before`` and ``after`` that of the node."""
    slot = F.col("at") % arity
    found = []
    for shift in range(1, arity):
        place = F.col("at").bitwiseXOR(F.lit(1)) if arity == 2 else \
            F.col("at") - slot + (slot + shift) % arity
        other = nodes.select("tree", F.col("at").alias(f"at_{shift}"), F.col("digest").alias(f"sibling_{shift}"))
        nodes = nodes.withColumn(f"at_{shift}", place).join(other, ["tree", f"at_{shift}"], "left")
        found.append(F.struct(F.col(f"at_{shift}").alias("at"), F.col(f"sibling_{shift}").alias("digest")))
    siblings = F.array_sort(F.filter(F.array(*found), lambda s: s["digest"].isNotNull()))

    def joined(side) -> Column:
        return F.array_join(F.transform(F.filter(siblings, side), lambda s: s["digest"]), "")
    return nodes.select("tree", "at", "nodes", "digest",
                        joined(lambda s: s["at"] < F.col("at")).alias("before"),
                        joined(lambda s: s["at"] > F.col("at")).alias("after"))


def _build(leaves: DataFrame, arity: int, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Stored levels of all trees, leaves first, and the root of each tree.

    ``leaves`` are (tree, at, nodes, digest): ``at`` counts from 0 in its tree of
    ``nodes`` leaves, ``most`` in the largest.
    """
    levels, roots, nodes = [], leaves.where("nodes = 1"), leaves
    while most > 1:
        level = materialize(_with_siblings(nodes.where("nodes > 1"), arity), "manifest-level")
        levels.append(level)
        nodes = level.where(F.col("at") % arity == 0).select(
            "tree", (F.col("at") / arity).cast("long").alias("at"),
            F.ceil(F.col("nodes") / arity).alias("nodes"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        roots = roots.unionByName(nodes.where("nodes = 1"))
        most = -(-most // arity)
    return levels, roots.select("tree", "digest")


def _steps(path: str) -> Column:
    """``path``, or no steps where it is null."""
    return F.coalesce(F.col(path), F.array().cast(PATH))


def _paths(levels: list[DataFrame], arity: int) -> DataFrame | None:
    """What lies beside each leaf on its way to the root: tree, at, path; none for lone leaves."""
    paths = None
    for level in reversed(levels):
        step = F.array(F.struct("before", "after"))
        if paths is None:
            paths = level.select("tree", "at", step.alias("path"))
            continue
        above = paths.select("tree", F.col("at").alias("parent"), F.col("path").alias("rest"))
        own = level.select("tree", "at", (F.col("at") / arity).cast("long").alias("parent"),
                           step.alias("step"))
        paths = own.join(above, ["tree", "parent"], "left").select(
            "tree", "at", F.concat("step", _steps("rest")).alias("path"))
    return paths


@dataclass
class Manifest:
    """Stored digests of a table; ``root`` changes with any change of its rows."""

    root: str | None
    leaves: DataFrame  # the id column, copy, tree, at, leaf
    groups: DataFrame  # tree, subroot, rest: the path from there to the root
    levels: list[DataFrame]
    row_id: str
    columns: tuple[str, ...]
    arity: int

    def prove(self, leaves: DataFrame) -> DataFrame:
        """Add ``subroot``, ``root`` and ``path`` to some of ``self.leaves``."""
        paths = _paths(self.levels, self.arity)
        own = (leaves.withColumn("path", F.lit(None).cast(PATH)) if paths is None
               else leaves.join(paths, ["tree", "at"], "left"))
        return own.join(self.groups, "tree").withColumns({
            "path": F.concat(_steps("path"), _steps("rest")), "root": F.lit(self.root),
        }).drop("tree", "at", "rest")

    def verify(self, rows: DataFrame) -> DataFrame:
        """Compare ``rows``, as received, with the manifest: one row per leaf of the manifest.

        ``folded_root`` is the root that the received row leads to, ``verified``
        whether it is the manifest's; both are null and false for a row that is
        missing. Rows are matched by id, those that share one in the order of
        their digests.
        """
        received = _numbered(rows.select(self.row_id, row_digest(self.columns).alias("leaf")), self.row_id)
        received = received.select(F.col(self.row_id).alias("_id"), F.col("copy").alias("_copy"),
                                   F.col("leaf").alias("received"))
        same = F.col(self.row_id).eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))
        matched = self.leaves.join(received, same, "left").drop("_id", "_copy")
        return self.prove(matched).withColumn("folded_root", fold("received", "path")).withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def fold(leaf: str, path: str) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, F.col(leaf), lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: str) -> Column:
    """sha256 of all siblings on ``path``, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _numbered(leaves: DataFrame, row_id: str) -> DataFrame:
    same_id = Window.partitionBy(row_id).orderBy("leaf")
    return leaves.withColumn("copy", F.row_number().over(same_id))


def build_manifest(rows: DataFrame, row_id: str, group: str, columns: Sequence[str],
                   arity: int = ARITY) -> Manifest:
    """Digest ``columns`` of all ``rows`` into one tree per value of ``group``, and those into a root.

    Leaves ascend by ``row_id`` (null first), rows that share one by their
    digest; trees ascend by ``group``, null first. An empty table has no root.
    """
    leaves = rows.select(row_id, F.col(group).alias("_group"), row_digest(columns).alias("leaf"))
    ranked = materialize(global_rank(leaves, "_rank", ["_group", row_id, "leaf"]), "manifest-leaves")
    groups = ranked.groupBy("_group").agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("nodes"))
    groups = materialize(global_rank(groups, "_tree", ["_first"]), "manifest-groups")
    sizes = groups.agg(F.count(F.lit(1)), F.max("nodes")).first()
    named = groups.select(F.col("_group").alias("_name"), "_first", "nodes", (F.col("_tree") - 1).alias("tree"))
    placed = ranked.join(named, F.col("_group").eqNullSafe(F.col("_name"))).select(
        row_id, "tree", (F.col("_rank") - F.col("_first")).alias("at"), "nodes", "leaf")
    placed = materialize(_numbered(placed, row_id), "manifest-leaves")
    levels, subroots = _build(placed.select("tree", "at", "nodes", F.col("leaf").alias("digest")), arity,
                              sizes[1] or 0)
    subroots = materialize(subroots, "manifest-subroots")
    tops, roots = _build(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                                         F.lit(sizes[0]).cast("long").alias("nodes"), "digest"),
                         arity, sizes[0])
    root = roots.first()
    above = _paths(tops, arity)
    groups = subroots.withColumnRenamed("digest", "subroot")
    if above is None:
        groups = groups.withColumn("rest", F.lit(None).cast(PATH))
    else:
        groups = groups.join(above.select(F.col("at").alias("tree"), F.col("path").alias("rest")),
                             "tree", "left")
    return Manifest(root["digest"] if root else None, placed.drop("nodes"),
                    materialize(groups, "manifest-groups"), levels, row_id, tuple(columns), arity)
