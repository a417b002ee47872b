"""Tamper-evident manifests: every row of a data set is a leaf of a hash tree and can be proved by a short path.

Rows form one tree per group, and the groups' roots form a tree of their own. A level is built by
spreading each parent's children over columns, one per slot: all columns together hash the parent,
and without a child's own column they are what its proof needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import stored
from churnwise.operators.ranks import running_totals

_STEPS = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of values that can't be confused: each with its length in bytes, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path of siblings."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """Hex SHA-256 of all siblings on a path, from the leaf's level upwards, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def hash_trees(leaves: DataFrame, order: Sequence[str], fanout: int = 3) -> tuple[DataFrame, DataFrame]:
    """Hash trees over ``leaves`` (tree, digest, item and the ``order`` columns), one for each value of ``tree``.

    Every ``fanout`` neighbours in order become one node, level by level, until one is left. Returns the
    leaves (tree, item, digest, path) and the roots (tree, root). ``tree`` must not be null. Positions in
    order are counted in ranges, so a tree that holds most leaves is spread over all tasks.
    """
    ranked = running_totals(leaves.withColumn("one", F.lit(1).cast("long")), ["tree"], list(order), ["one"])
    levels = [stored(ranked.select(
        "tree", (F.col("cum_one") - 1).alias("i"), F.col("total_one").alias("n"), "digest", "item"), "tree-leaves")]
    largest = levels[0].agg(F.max("n")).first()[0] or 1
    slots = [f"slot{s}" for s in range(fanout)]
    while largest > 1:
        child = F.struct("digest", *[c for c in levels[-1].columns if c == "item"])
        parents = levels[-1].where("n > 1").groupBy("tree", F.floor(F.col("i") / fanout).alias("parent")).agg(
            F.first("n").alias("n"),
            *[F.first(F.when(F.col("i") % fanout == s, child), ignorenulls=True).alias(c) for s, c in enumerate(slots)])
        levels.append(stored(parents.select(
            "tree", F.col("parent").alias("i"), F.ceil(F.col("n") / fanout).alias("n"), *slots,
            F.sha2(F.concat_ws("", *[f"{c}.digest" for c in slots]), 256).alias("digest")), "tree-level"))
        largest = -(-largest // fanout)

    roots = levels[0].where("n = 1").select("tree", F.col("digest").alias("root"))
    nodes = levels[0].where("n = 1").select("tree", "item", "digest", F.array().cast(_STEPS).alias("path"))
    above = None
    for height, level in reversed(list(enumerate(levels[1:], 1))):
        roots = roots.union(level.where("n = 1").select("tree", "digest"))
        path = F.array().cast(_STEPS)
        if above is not None:
            level, path = level.join(above, ["tree", "i"], "left"), F.coalesce("path", path)
        children = F.array(*[
            F.struct(
                (F.col("i") * fanout + s).alias("i"), F.col(own).alias("node"),
                F.concat(F.array(F.struct(
                    F.concat_ws("", *[f"{c}.digest" for c in slots[:s]]).alias("left"),
                    F.concat_ws("", *[f"{c}.digest" for c in slots[s + 1:]]).alias("right"))), path).alias("path"))
            for s, own in enumerate(slots)])
        below = level.select("tree", F.inline(children)).where("node IS NOT NULL")
        if height == 1:
            nodes = nodes.union(below.select("tree", "node.item", "node.digest", "path"))
        above = below.select("tree", "i", "path")
    return nodes, roots


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
             group: str = "source", order: str = "doc_id", keep: Sequence[str] = (), fanout: int = 3) -> DataFrame:
    """Prove each row of ``docs``: its ``keep`` columns, ``leaf``, ``subroot`` (of its group), ``root`` and ``path``.

    A leaf is the digest of ``columns``. Rows of a group stand in ascending ``order``, nulls first, and rows
    with equal values by their digest. Groups are ordered by their bytes, the null group first. Repeated
    rows are leaves of their own. An empty table gives no rows.
    """
    leaves = stored(docs.select(
        # Not null, and in the order of the groups.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("order"), row_digest(*[F.col(c) for c in columns]).alias("digest"),
        F.struct(F.lit(0).alias("_"), *keep).alias("item")), "manifest-leaves")
    rows, subroots = hash_trees(leaves, ["order", "digest"], fanout)
    groups, roots = hash_trees(subroots.select(
        F.lit("").alias("tree"), F.col("root").alias("digest"), F.col("tree").alias("order"), F.struct("tree").alias("item"),
    ), ["order"], fanout)
    groups = groups.join(roots, "tree").select(
        F.col("item.tree").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("rest"))
    return rows.join(groups, "tree").select(
        *[F.col("item")[c].alias(c) for c in keep], F.col("digest").alias("leaf"), "subroot", "root",
        F.concat("path", "rest").alias("path"))


def verify_received(docs: DataFrame) -> DataFrame:
    """Check texts as they were ``received`` against the manifest of ``docs`` (doc_id, source, lang, n_chars, text).

    One row per document: the root is computed anew from the received text and the manifest's path,
    and ``verified`` says whether it is the manifest's root.
    """
    received = row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "received")])
    proved = manifest(docs.withColumn("received", received), keep=("doc_id", "received"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        fold(F.col("received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
