"""Manifests against the same trees built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from scrubjay.llm.manifest import fold, merkle_proofs, proof_digest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests, arity):
    """The root, and each leaf's siblings from the lowest level up."""
    proofs, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, place in enumerate(at):
            run = place - place % arity
            proofs[leaf] += [d for i, d in enumerate(digests[run : run + arity], run) if i != place]
            at[leaf] = place // arity
        digests = [sha("".join(digests[i : i + arity])) for i in range(0, len(digests), arity)]
    return digests[0], proofs


def expected(rows, arity):
    groups = {}
    for key, group, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, leaf in groups[g]], arity) for g in names]
    root, upper = tree([subroot for subroot, _ in trees], arity)
    out = []
    for group, (subroot, proofs), above in zip(names, trees, upper, strict=True):
        out += [(key, group, leaf, subroot, root, sha("".join(proof + above))) for (key, leaf), proof in zip(groups[group], proofs, strict=True)]
    return out


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_proofs_equal_trees_built_row_by_row(spark, arity):
    sizes = {"a": 300, None: 17, "B": 16, "é": 1, "": 2}
    rows = [(i * 7 % 1009, g, sha(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows += [(None, "a", sha("x")), (7, "a", sha("tie")), (7, "a", sha("tie"))]
    table = spark.createDataFrame([(*r, "kept") for r in rows], "key long, group string, leaf string, root string").repartition(5)
    found = merkle_proofs(table, "leaf", "group", "key", arity).withColumn("folded", fold(F.col("leaf"), F.col("steps")))
    got = found.select("key", "group", "leaf", "subroot", "root", proof_digest(F.col("steps")), "folded").collect()
    assert all(r["folded"] == r["root"] for r in got)
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(map(repr, expected(rows, arity)))


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "0d")], "key long, group string, leaf string")
    row = merkle_proofs(one, "leaf", "group", "key").first()
    assert (row["subroot"], row["root"], row["steps"]) == ("0d", "0d", [])
    assert merkle_proofs(one.where("key = 2"), "leaf", "group", "key").count() == 0


def test_changed_rows_do_not_fold_to_the_root(spark):
    rows = spark.createDataFrame([(i, "s", f"Text {i}", None) for i in range(40)], "id long, source string, text string, lang string")
    leaves = rows.select("id", "source", "text", row_digest(F.col("id"), F.col("lang"), F.col("text")).alias("leaf"))
    proven = merkle_proofs(leaves, "leaf", "source", "id")
    changed = row_digest(F.col("id"), F.lit(None), F.when(F.col("id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = proven.select("id", (fold(changed, F.col("steps")) == F.col("root")).alias("same")).collect()
    assert {r["id"]: r["same"] for r in got} == {i: i % 3 != 0 for i in range(40)}


def test_row_digest_tells_fields_apart(spark):
    row = spark.createDataFrame([("é", None, 12)], "a string, b string, c long").select(row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == sha("2:é-2:12")
