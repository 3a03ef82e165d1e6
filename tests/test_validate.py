"""Publication checks catch each kind of broken clean table."""

from scrubjay.operators.validate import validation_counts
from scrubjay.spec import CleaningSpec, ColumnRule

SPEC = CleaningSpec(rules=(
    ColumnRule("Age", "numeric", 5.0, 120.0, "median", 1),
    ColumnRule("SMOKE", "binary", fill="mode", position=2),
    ColumnRule("Gender", "text", fill="mode", position=3),
    ColumnRule("notes", "drop", position=4),
))


def test_each_check_counts_the_rows_breaking_it(spark):
    # Made-up clean rows, each broken in one way: a null, out of range, a bad code,
    # padded text, upper-case text, and one exact repeat.
    rows = [
        (30.0, 0, "male", "x"),
        (None, 1, "female", "x"),
        (130.0, 0, "male", "x"),
        (40.0, 7, "male", "x"),
        (41.0, 1, " male", "x"),
        (42.0, 1, "Male", "x"),
        (30.0, 0, "male", "x"),
    ]
    df = spark.createDataFrame(rows, "Age double, SMOKE bigint, Gender string, notes string")
    got = validation_counts(df, SPEC)
    assert got == {
        "no_nulls": 1,
        "in_range": 1,
        "binary_codes": 1,
        "no_duplicates": 1,
        "text_normalised": 2,
        "dropped_absent": 1,
        "columns_present": 0,
    }
    got = validation_counts(df.drop("notes", "Gender"), SPEC)
    assert got["dropped_absent"] == 0 and got["columns_present"] == 1
