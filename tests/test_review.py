"""Spelling fixes, published versions, group fills and association strengths on small tables built here."""

import random

import pytest

from scrubjay.operators.association import contingency_strengths, variance_shares
from scrubjay.operators.impute import apply_group_fills, fit_group_fills
from scrubjay.operators.spelling import spelling_fixes
from scrubjay.sources.published import changed_rows, publish, read_published, versions
from scrubjay.spec import CleaningSpec, ColumnRule


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("share", [2, 4])
def test_spelling_fixes_equal_a_comparison_of_all_values(spark, share):
    draw = random.Random(share)
    values = {"", "a", "ab", "é"}
    for _ in range(25):
        word = "".join(draw.choice("abé") for _ in range(draw.randint(1, 24)))
        for _ in range(8):
            values.add(word)
            at = draw.randint(0, len(word))
            word = word[:at] + draw.choice(["", "a", "c", "é"]) + word[at + draw.randint(0, 2) :]
    counts = [(c, v, draw.choice([1, 2, 9, 10, 50, 400])) for c in ("one", "two") for v in sorted(values)]
    want = {}
    for column, value, cells in counts:
        near = [(edits(value, w), -n, w) for c, w, n in counts if c == column and w != value and n >= 10 * cells]
        near = [x for x in near if share * x[0] <= len(value) and x[2]]
        if near:
            distance, rank, fix = min(near)
            want[column, value] = (cells, fix, -rank, distance)
    table = spark.createDataFrame(counts, "column_name string, value string, cells long")
    got = {(r[0], r[1]): tuple(r)[2:] for r in spelling_fixes(table, share=share).collect()}
    assert got == want
    assert len(want) > 20


def test_versions_stay_readable_and_equal_content_is_published_once(spark, tmp_path):
    place = str(tmp_path / "table")
    old = spark.createDataFrame([(1, "a", None), (2, "b", 2.0), (3, "c", 3.0)], "id long, x string, y double")
    new = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, "d", 3.0)], "id long, x string, y double")
    assert versions(spark, place).count() == 0
    with pytest.raises(ValueError, match="no version"):
        read_published(spark, place)
    assert [publish(old, place), publish(old.repartition(3), place), publish(new, place), publish(new.orderBy("x"), place)] == [1, 1, 2, 2]
    assert publish(new.select("id", "x"), place) == 3
    assert sorted(read_published(spark, place, 1).collect()) == sorted(old.collect())
    assert read_published(spark, place).columns == ["id", "x"]
    assert [(r["version"], r["rows"]) for r in versions(spark, place).orderBy("version").collect()] == [(1, 3), (2, 3), (3, 3)]
    changes = changed_rows(read_published(spark, place, 1), read_published(spark, place, 2), "id")
    assert sorted(map(tuple, changes.collect())) == [(2, "changed", "x,y"), (3, "removed", None), (4, "added", None)]


SPEC = CleaningSpec((ColumnRule("g", "text", position=1), ColumnRule("n", "numeric", 0.0, 9.0, position=2), ColumnRule("b", "binary", position=3)))


def test_gaps_take_the_value_of_their_group_or_the_general_one(spark):
    rows = [("x", 1.0, 1), ("x", 3.0, 0), ("x", None, None), ("y", None, 1), ("y", None, None), (None, None, None), (None, 9.0, 1)]
    df = spark.createDataFrame(rows, "g string, n double, b long")
    filled = apply_group_fills(df, SPEC, fit_group_fills(df, SPEC, ["g"], ["n", "b"]), ["g"], {"n": 5.0, "b": 7})
    want = [("x", 1.0, 1), ("x", 3.0, 0), ("x", 2.0, 0), ("y", 5.0, 1), ("y", 5.0, 1), (None, 5.0, 7), (None, 9.0, 1)]
    assert sorted(map(tuple, filled.collect()), key=str) == sorted(want, key=str)


def test_strengths_reach_both_ends_and_are_null_without_variation(spark):
    rows = [(f"l{i % 2}", float(i % 2), i % 2, "same") for i in range(8)]
    df = spark.createDataFrame(rows, "label string, n double, b long, g string")
    assert [tuple(r) for r in variance_shares(df, ["n"], "label").collect()] == [("n", 1.0)]
    strengths = {r[0]: r[1] for r in contingency_strengths(df, SPEC, ["b", "g"], "label").collect()}
    assert strengths["b"] == pytest.approx(1) and strengths["g"] is None
    even = spark.createDataFrame([(a, b, float(b)) for a in "xy" for b in (0, 1)] * 2, "label string, b long, n double")
    assert contingency_strengths(even, SPEC, ["b"], "label").first()[1] == pytest.approx(0, abs=1e-7)
    assert variance_shares(even, ["n"], "label").first()[1] == 0
