"""Large groups of similar texts."""

import random

from scrubjay.llm import overlap_join
from scrubjay.llm.overlap_join import overlap_classes


def test_a_crowd_is_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up copies of one text: most are similar enough to each other, and some only to a part of the others.
    rng = random.Random(4)
    text = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(400):
        first, edits = rng.randrange(240), rng.randrange(6, 30)
        rows.append((i, " ".join([*text[:first], *(f"e{i}x{j}" for j in range(edits)), *text[first + edits :]])))
    compared = []
    confirmed = overlap_join.confirmed

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(overlap_join, "confirmed", counted)
    classes = overlap_classes(spark.createDataFrame(rows, "doc_id long, text string"), words=1)
    assert {r.component_id for r in classes.collect()} == {0}
    assert sum(compared) < 40 * len(rows)
