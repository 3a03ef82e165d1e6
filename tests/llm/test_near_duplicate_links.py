"""Links between texts of one large group, of which most are alike but not similar enough."""

import random

from scrubjay.llm.near_duplicates import near_duplicates


def classes_by_brute_force(texts, similarity):
    """The smallest id that each text reaches, from all pairs of sets of word pairs."""
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    least = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) and least[a] != least[b]:
                low, high = sorted((least[a], least[b]))
                least = [low if c == high else c for c in least]
    return least


def test_every_link_of_a_large_group_is_found(spark):
    # Made-up words: all texts share a passage, and some share part of their own words too.
    rng = random.Random(5)
    shared = [f"s{i}" for i in range(60)]
    texts = []
    for i in range(120):
        own = [f"o{i}x{j}" for j in range(18)]
        if i % 6 == 5:
            kept = texts[rng.randrange(i)].split()[60:]
            own = kept[:12] + own[12:]
        texts.append(" ".join(shared + own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, words=2).collect()}
    expected = classes_by_brute_force(texts, 0.8)
    assert len(set(expected)) not in (1, len(texts))
    assert [found[i] for i in range(len(texts))] == expected
