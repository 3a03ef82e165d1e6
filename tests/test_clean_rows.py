from scrubjay.plans import pipeline
from scrubjay.sources.tables import load_survey


def test_clean_rows_can_leave_out_their_other_line_columns(spark, sf0001):
    inp = load_survey(spark, sf0001)
    cleaned = pipeline.clean(inp, lines=False)
    assert set(cleaned.rows.columns) == {inp.spec.key_column, *inp.spec.order_columns, *inp.spec.kept}
