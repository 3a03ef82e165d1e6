"""The report on shared lines against plain Python, over whole tables."""

import hashlib
import os
from collections import defaultdict

import pytest

from scrubjay.llm.line_dedup import LOWER, STRIPPED, UPPER, line_dedup_report


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_equals_plain_python(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    small = str.maketrans(UPPER, LOWER)
    holders, docs = defaultdict(set), []
    for doc_id, text in rows:
        lines = [(line, line.strip(STRIPPED).translate(small)) for line in (text or "").split("\n")]
        docs.append((doc_id, lines))
        for _, key in lines:
            holders[key].add(doc_id)
    lost = {key: max(ids) for key, ids in holders.items() if len(key) >= 40 and len(ids) >= 5}
    want = []
    for doc_id, lines in docs:
        kept = [line for line, key in lines if lost.get(key, doc_id) == doc_id]
        want.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert sum(row[2] for row in want) > 0
    assert sorted(map(tuple, line_dedup_report(spark, folder).collect())) == sorted(want)
