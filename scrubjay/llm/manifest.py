"""A Merkle manifest of a table: one digest for all rows, and for each row the proof that the digest covers it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Digests are kept as bytes, which take half the room, and hashed as text.
STEPS = "array<struct<before: binary, after: binary>>"


def digest_of(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def as_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def row_digest(*columns: Column) -> Column:
    """A digest of all columns: each is written as its length in bytes, a colon and its value, or as - if it is null."""
    texts = [c.cast("string") for c in columns]
    return digest_of(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """rows with their place in their tree, from 0 in the given order, and the tree's number of rows, n.

    Ranges of all rows are put in order by themselves and the rows of earlier ranges added, so that a tree with
    most of the rows is shared by many tasks.
    """
    ranged = cut_lineage(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
    whole = Window.partitionBy("tree")
    sizes = ranged.groupBy("tree", "range").agg(F.count("*").alias("size"))
    sizes = sizes.select("tree", "range", F.sum("size").over(whole).alias("n"), (F.sum("size").over(whole.orderBy("range")) - F.col("size")).alias("ahead"))
    placed = ranged.withColumn("place", F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1)
    return placed.join(sizes, ["tree", "range"]).withColumn("place", F.col("place") + F.col("ahead")).drop("range", "ahead")


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """nodes with the joined digests of the siblings before and after each.

    A node's siblings are found by an equijoin on their computed places: the lowest bit flipped in a binary tree,
    else the node's slot moved on by each offset.
    """
    place, slot = F.col("place"), F.col("place") % arity
    others = F.array(place.bitwiseXOR(F.lit(1).cast("long"))) if arity == 2 else F.transform(F.sequence(F.lit(1), F.lit(arity - 1)), lambda k: place - slot + (slot + k) % arity)
    wanted = nodes.select("tree", "place", F.explode(others).alias("other"))
    met = wanted.join(nodes.select("tree", F.col("place").alias("other"), "digest").hint("merge"), ["tree", "other"])

    def joined(side: Column) -> Column:
        found = F.sort_array(F.collect_list(F.when(side, F.struct("other", "digest"))))
        return F.aggregate(found, F.lit(b""), lambda digests, sibling: F.concat(digests, sibling["digest"]))

    sides = met.groupBy("tree", "place").agg(joined(F.col("other") < place).alias("before"), joined(F.col("other") > place).alias("after"))
    met = nodes.join(sides.hint("merge"), ["tree", "place"], "left")
    return met.select(*nodes.columns, *(F.coalesce(side, F.lit(b"")).alias(side) for side in ("before", "after")))


def grow(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Every level of all trees with siblings, from the leaves up, and for each level the roots of the trees that end there."""
    levels, roots, nodes = [], [], cut_lineage(leaves)
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        level = cut_lineage(with_siblings(nodes.where("n > 1"), arity))
        roots.append(nodes.where("n = 1"))
        levels.append(level)
        parent = F.unhex(digest_of(as_text(F.concat("before", "digest", "after")))).alias("digest")
        nodes = level.where(F.col("place") % arity == 0).select("tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("n") / arity).alias("n"), parent)
        most = -(-most // arity)
    return levels, [*roots, nodes]


def descend(levels: list[DataFrame], roots: list[DataFrame], handed: list[str], arity: int) -> DataFrame:
    """The leaves with what the roots hand down, and with the steps to the top: those of the parent after their own."""
    below = roots[-1]
    for level, ended in zip(reversed(levels), reversed(roots[:-1]), strict=True):
        own = [c for c in level.columns if c not in ("n", "digest", "before", "after")]
        above = below.select("tree", F.col("place").alias("run"), "steps", *handed)
        met = level.withColumn("run", F.floor(F.col("place") / arity)).join(above.hint("merge"), ["tree", "run"])
        steps = F.concat(F.array(F.struct("before", "after")), "steps").alias("steps")
        below = met.select(*own, steps, *handed).union(ended.select(*own, "steps", *handed))
    return below


def merkle_proofs(rows: DataFrame, digest: str, group: str, order: str, arity: int = 16) -> DataFrame:
    """rows with the root of their group's tree (subroot), the root over all groups, and the steps that lead there.

    digest names a column of lowercase hexadecimal digests. In each group they stand in the given order; while there are several, every `arity` successive ones are
    replaced by the digest of their joined text. The groups' roots, in order of the group with null first, are joined in
    the same way. A step holds the digests of a run's other members, joined, before and after the row's own
    ancestor; `fold` follows them. Rows that tie in the order stand in the order of their digests, equal rows count each,
    and null comes first. An empty table gives an empty table. New columns replace any of the same name.
    """
    own = [c for c in rows.columns if c.lower() not in ("subroot", "root", "steps")]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = cut_lineage(rows.select(name.alias("tree"), F.col(order).alias("key"), F.unhex(digest).alias("digest"), F.struct(*own).alias("row")))
    levels, roots = grow(numbered(leaves, ["key", "digest"]).drop("key"), arity)
    subroots = reduce(DataFrame.union, (r.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", as_text(F.col("digest")).alias("subroot")) for r in roots))
    upper, top = grow(numbered(subroots, ["name"]), arity)
    top = [t.withColumn("root", as_text(F.col("digest"))).withColumn("steps", F.array().cast(STEPS)) for t in top]
    paths = cut_lineage(descend(upper, top, ["root"], arity).select(F.col("name").alias("tree"), "subroot", "root", "steps"))
    proven = descend(levels, [r.join(paths.hint("merge"), "tree") for r in roots], ["subroot", "root"], arity)
    return proven.select("row.*", "subroot", "root", "steps")


def fold(digest: Column, steps: Column) -> Column:
    """The root that a row with this digest leads to by the steps of its proof."""
    return F.aggregate(steps, digest, lambda below, step: digest_of(F.concat(as_text(step["before"]), below, as_text(step["after"]))))


def proof_digest(steps: Column) -> Column:
    """A digest of all siblings in the proof, from the lowest level up."""
    return digest_of(F.array_join(F.transform(steps, lambda step: as_text(F.concat(step["before"], step["after"]))), ""))
