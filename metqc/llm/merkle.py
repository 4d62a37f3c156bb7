"""A Merkle manifest of a dataset that stores only every eighth level of its trees.

Rows form one binary hash tree per group, and the roots of the groups form another. A node is
the SHA-256 of its children's hexadecimal digests; a node without a sibling is hashed alone.
The manifest holds the leaves and every ``LEVELS``-th level above them. To extract proofs, each
aligned subtree regenerates its missing levels from its stored lowest nodes, hands every one of
them its siblings and forgets the rest. A subtree has 256 stored nodes at most, so no task
holds a whole tree, however many rows a group has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metqc.llm.storage import materialise

LEVELS = 8

# Digests of one subtree, level by level from its stored nodes up.
_REGENERATED = f"""
aggregate(slice(sequence(1, {LEVELS}), 1, height), array(transform(members, m -> m.node)), (levels, level) -> array_append(levels,
    transform(sequence(0, (size(element_at(levels, -1)) - 1) div 2), i ->
        sha2(concat(element_at(levels, -1)[2 * i], coalesce(get(element_at(levels, -1), 2 * i + 1), '')), 256))))
"""

# The one-element array binds the regenerated levels to a name, so they are computed once.
_PROVEN = f"""
transform(array({_REGENERATED}), levels -> transform(members, (m, at) -> named_struct('place', m.place, 'node', m.node, 'row', m.row, 'proof', concat(
    transform(slice(sequence(0, {LEVELS - 1}), 1, height), level -> named_struct(
        'before', if(shiftright(at, level) & 1 = 1, get(levels[level], shiftright(at, level) - 1), ''),
        'after', if(shiftright(at, level) & 1 = 0, coalesce(get(levels[level], shiftright(at, level) + 1), ''), ''))),
    proof))))[0]
"""


@dataclass
class Manifest:
    """Stored levels of the groups' trees and of the tree over their roots, leaves first.

    Each level has ``tree, size, place, node, row``: the group's key, the level's number of
    nodes in that tree, the position among them, the digest, and for leaves the input row.
    """

    groups: list[DataFrame]
    top: list[DataFrame]


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values, each as ``-`` if null, else its UTF-8 length, ``:`` and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof in their order."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Leaves ``tree, node, row`` with their position in their tree and its size.

    Rows are sorted in ranges, and positions follow from the row counts of the ranges. So a
    tree with most of the rows is still spread over many tasks.
    """
    keys = ["tree", *(F.col(f"row.{c}") for c in order), "node"]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id())
    stored = materialise(ordered.withColumn("range", F.shiftright("id", 33)), "merkle-leaves")
    ranges = stored.groupBy("tree", "range").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    ranges = ranges.select("tree", "range", "first", before.alias("before"), F.sum("n").over(tree).alias("size"))
    placed = stored.join(ranges, ["tree", "range"])
    return placed.select("tree", "size", (F.col("id") - F.col("first") + F.col("before")).alias("place"), "node", "row")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row for each aligned subtree: ``members`` in order, and the ``height`` up to the next stored level."""
    height = F.when(F.col("size") > 1, F.least(F.length(F.bin(F.col("size") - 1)), F.lit(LEVELS))).otherwise(0)
    found = nodes.groupBy("tree", "size", F.shiftright("place", LEVELS).alias("block"))
    found = found.agg(F.sort_array(F.collect_list(F.struct("place", "node", "row"))).alias("members"))
    return found.withColumn("height", height)


def _levels(rows: DataFrame, order: list[str]) -> list[DataFrame]:
    levels = [materialise(_placed(rows, order), "merkle-level")]
    largest = levels[0].agg(F.max("size")).first()[0] or 1
    while largest > 1:
        top = F.expr(f"element_at({_REGENERATED}, -1)[0]")
        size = F.ceil(F.col("size") / 2**LEVELS).cast("long")
        above = _subtrees(levels[-1]).select("tree", size.alias("size"), F.col("block").alias("place"), top.alias("node"), F.lit(None).cast("int").alias("row"))
        levels.append(materialise(above, "merkle-level"))
        largest = -(-largest // 2**LEVELS)
    return levels


def write_manifest(rows: DataFrame, group: str, order: list[str]) -> Manifest:
    """Store the trees over ``rows``, whose digests are in the column ``leaf``.

    Rows of one ``group`` value form a tree, null being a group of its own; leaves follow
    ``order``, nulls first, and ties the digest. Groups are ordered as UTF-8 bytes, null first.
    All columns but maps are kept beside the leaves. Without rows there are no trees.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    groups = _levels(rows.select(tree.alias("tree"), F.col("leaf").alias("node"), F.struct(*rows.columns).alias("row")), order)
    roots = groups[-1].select(F.lit("").alias("tree"), "node", F.struct(F.col("tree").alias("member")).alias("row"))
    return Manifest(groups, _levels(roots, ["member"]))


def _proofs(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """Extend the proofs ``tree, proof, subroot, root`` of whole trees down to their leaves."""
    above = levels[-1].join(top, "tree").drop("size")
    for nodes in reversed(levels[:-1]):
        carried = above.select("tree", F.col("place").alias("block"), "proof", "subroot", "root")
        proven = _subtrees(nodes).join(carried, ["tree", "block"])
        above = proven.select("tree", "subroot", "root", F.inline(F.expr(_PROVEN)))
    return above


def extract_proofs(manifest: Manifest) -> DataFrame:
    """The rows of the manifest with ``proof``, ``subroot`` (of their group) and ``root``.

    A proof has one entry ``before, after`` for each level up to the root: the sibling's digest
    on its side, and empty strings elsewhere. Input columns with these three names are replaced.
    """
    none = F.array().cast("array<struct<before: string, after: string>>")
    whole = manifest.top[-1].select("tree", none.alias("proof"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    groups = _proofs(manifest.top, whole).select(F.col("row.member").alias("tree"), "proof", F.col("node").alias("subroot"), "root")
    proofs = _proofs(manifest.groups, groups)
    kept = [c for c in proofs.schema["row"].dataType.names if c not in ("proof", "subroot", "root")]
    return proofs.select(*(F.col("row")[c].alias(c) for c in kept), "proof", "subroot", "root")
