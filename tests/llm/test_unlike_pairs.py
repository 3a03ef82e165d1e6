"""Unlike sets are told apart before whole sets are compared."""

from scrubjay.llm import near_duplicates
from scrubjay.llm.links import linked
from scrubjay.llm.overlap_join import buckets


def test_buckets_without_a_possible_pair_are_left_out(spark):
    # Made-up shingles: of 100, the 21 rarest are given, and 12 of them lead.
    def rare(first, **places):
        return [next((k for name, k in (("a", -1), ("b", -2), ("c", -3)) if places.get(name) == i), first + i) for i in range(21)]

    rows = [(1, 100, rare(1000, a=15, b=3)), (2, 100, rare(2000, a=15)), (3, 110, rare(3000, b=18, c=2)), (4, 60, rare(4000, c=2))]
    met = buckets(spark.createDataFrame(rows, "number long, n long, rare array<long>"), 80)
    assert sorted((r.key, r.number) for r in met.collect()) == [(-2, 1), (-2, 3)]


def test_parts_of_sets_rule_out_unlike_pairs_only(spark):
    # Made-up sets of 100 shingles, of which 25 are given: 2 is like 1, and 3 has none of them.
    rows = [(1, 100, [*range(25)]), (2, 100, [*range(1, 26)]), (3, 100, [*range(100, 125)])]
    sets = spark.createDataFrame(rows, "number long, n long, longs array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    assert [tuple(r) for r in linked(pairs, sets, 80).collect()] == [(1, 2)]


def test_pairs_that_are_known_to_be_unlike_are_not_compared_again(spark, monkeypatch):
    # Made-up words: each text shares two thirds of its words with one other, too few to be linked.
    texts = [" ".join([f"s{i // 2}x{j}" for j in range(100)] + [f"o{i}x{j}" for j in range(25)]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    searched = []
    search = near_duplicates.all_links
    monkeypatch.setattr(near_duplicates, "all_links", lambda sets, *others: searched.append(sets.count()) or search(sets, *others))
    found = near_duplicates.near_duplicates(docs, words=2).collect()
    assert searched == [0]
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 40
