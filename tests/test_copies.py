"""Copies with digests of key ranges: every difference is found, and folders with equal digests aren't read."""

import datetime as dt

import pytest

from scrubjay.sources import copies
from scrubjay.sources.copies import changed_records, store_copy

SCHEMA = "id long, a string, b string, at timestamp"


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(copies, "RANGE", 5)
    monkeypatch.setattr(copies, "FOLDER", 20)


def found(spark, tmp_path, old, new):
    """The changes from old to new, and from new to old."""
    for name, rows in (("old", old), ("new", new)):
        store_copy(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / name), "id")
    ways = ("old", "new"), ("new", "old")
    return [{r["id"]: (r["change"], r["changed_columns"]) for r in changed_records(spark, *[str(tmp_path / n) for n in way], "id").collect()} for way in ways]


def test_all_differences_are_found_from_both_sides(spark, tmp_path, small_ranges):
    at = dt.datetime(2025, 1, 1)
    old = {i: (i, "x", None, at) for i in range(-30, 100)}
    new = dict(reversed(old.items()))
    new[-7] = (-7, None, "x", at)  # text moved to the next cell
    new[3] = (3, "x", "", at)  # empty text isn't null
    new[50] = (50, "x ", None, at)
    new[51] = (51, "x", None, at + dt.timedelta(microseconds=1))
    del new[99], old[20]
    new[500] = (500, "x", None, None)
    there, back = found(spark, tmp_path, list(old.values()), list(new.values()))
    changed = {-7: "a,b", 3: "b", 50: "a", 51: "at"}
    assert there == {i: ("changed", names) for i, names in changed.items()} | {99: ("removed", None), 20: ("added", None), 500: ("added", None)}
    assert back == {i: ({"added": "removed", "removed": "added"}.get(c, c), names) for i, (c, names) in there.items()}


def test_equal_and_empty_copies(spark, tmp_path):
    rows = [(i, "x", None, None) for i in range(10)]
    assert found(spark, tmp_path / "equal", rows, rows[::-1]) == [{}, {}]
    assert found(spark, tmp_path / "empty", [], rows[:1]) == [{0: ("added", None)}, {0: ("removed", None)}]


def test_equal_folders_are_skipped_by_the_scan(spark, tmp_path, small_ranges):
    rows = [(i, "x", None, None) for i in range(200)]
    found(spark, tmp_path, rows, [*rows[:-1], (199, "y", None, None)])
    plan = changed_records(spark, str(tmp_path / "old"), str(tmp_path / "new"), "id")._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan


def test_rows_without_a_key_and_other_columns_fail(spark, tmp_path):
    with pytest.raises(Exception, match="a row without id"):
        store_copy(spark.createDataFrame([(None, "x", None, None)], SCHEMA), str(tmp_path / "null"), "id")
    for name, columns in (("a", ["id", "a"]), ("b", ["id", "b"])):
        store_copy(spark.createDataFrame([(1, "x", "y", None)], SCHEMA).select(columns), str(tmp_path / name), "id")
    with pytest.raises(ValueError, match="different columns"):
        changed_records(spark, str(tmp_path / "a"), str(tmp_path / "b"), "id")
