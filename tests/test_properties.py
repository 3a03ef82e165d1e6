"""Properties: results do not depend on partitioning; cell parsing agrees with Python."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scrubjay.functions import cells
from scrubjay.functions.serial import fingerprint_aggs
from scrubjay.plans import pipeline
from scrubjay.sources.tables import load_survey
from scrubjay.spec import SURVEY_PRESET

PLAIN = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def python_number(s):
    """What a cell should parse to: Python's strip, the plain-decimal rule, a finite float."""
    if s is None or s in SURVEY_PRESET.scan_tokens:
        return None
    t = s.strip()
    if not PLAIN.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


cell_text = st.one_of(
    st.text(alphabet=list("0123456789.eE+-x, ") + ["\t", "\u00a0", "\u3000"], max_size=12),
    st.sampled_from(["NaN", "inf", "NA", " NA ", "1e999", "", "-0", "+.5", "5.", "1e", "\u0663"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(cell_text, min_size=1, max_size=40))
def test_number_parsing_agrees_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    expr = cells.parse_number(cells.strip_edges(cells.scan_null("raw", SURVEY_PRESET)))
    got = [r["v"] for r in df.select("i", expr.alias("v")).orderBy("i").collect()]
    assert got == [python_number(v) for v in values]


def test_results_do_not_depend_on_partitioning(spark, odd):
    inp = load_survey(spark, odd)
    spread = type(inp)(inp.raw.repartition(7, "line_no"), inp.spec)
    a = pipeline.clean(inp).clean
    b = pipeline.clean(spread).clean
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    cols = inp.spec.survey
    f1 = inp.raw.agg(*fingerprint_aggs(cols)).first()
    f2 = inp.raw.repartition(5).orderBy(F.rand(3)).agg(*fingerprint_aggs(cols)).first()
    assert f1 == f2
