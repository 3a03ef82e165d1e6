"""The exact join of similar texts against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from scrubjay.llm import overlap_join
from scrubjay.llm.count_tree import CountTree
from scrubjay.llm.overlap_join import overlap_classes


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def classes_of(rows, size, percent):
    """The smallest id reachable, by comparing all pairs."""
    sets = [shingles(text, size) for _, text in rows]
    label = list(range(len(rows)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[top(i)] = min(key, least.get(top(i), key))
    return sorted((key, len(sets[i]), least[top(i)]) for i, (key, _) in enumerate(rows))


def made_up_texts(draw):
    """Random words in groups of edited copies: some chains, and some groups whose members are alike only to their origin."""
    texts = []
    for _ in range(25):
        words = [f"w{draw.randint(0, 3000)}" for _ in range(draw.choice([1, 4, 5, 6, 40, 120, 300]))]
        texts.append(words)
        for _ in range(draw.choice([0, 1, 6, 30])):
            words = list(words) if draw.random() < 0.3 else list(texts[-1])
            for _ in range(draw.randint(0, max(1, len(words) // 40))):
                words[draw.randrange(len(words))] = f"w{draw.randint(0, 3000)}"
            texts.append(words)
    passage = [f"p{i}" for i in range(60)]
    texts += [passage + [f"x{draw.random()}" for _ in range(draw.randint(0, 80))] for _ in range(60)]
    return [" ".join(w) for w in texts]


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 60)])
def test_classes_equal_a_comparison_of_all_pairs(spark, size, percent):
    draw = random.Random(size)
    texts = [*made_up_texts(draw), "", " ", "One", "one", "ONE two", "é É"]
    ids = draw.sample(range(10**12), len(texts))
    rows = [*zip(ids, texts, strict=True), (ids[0], texts[0]), (ids[1], "quite another text")]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_shingles int").repartition(4)
    got = sorted(map(tuple, overlap_classes(table, words=size, percent=percent).collect()))
    want = classes_of(rows, size, percent)
    assert got == want
    assert len({c for _, _, c in want}) < len(want) - 50


def test_nulls_and_no_rows(spark):
    rows = [(1, None), (2, None), (None, "a b c d e f"), (4, "a b c d e f"), (5, "A b c d e f")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, overlap_classes(table).collect()), key=repr)
    assert got == sorted([(1, 0, 1), (2, 0, 2), (None, 2, None), (4, 2, 4), (5, 2, 4)], key=repr)
    assert overlap_classes(table.where("doc_id = 9")).count() == 0


def test_tree_finds_every_pair_within_the_bound():
    draw = np.random.default_rng(3)
    base = draw.poisson(3, (30, 16))
    counts = (np.repeat(base, 20, axis=0) + draw.poisson(0.2, (600, 16))).astype(np.int32)
    classes = draw.integers(0, 5, 600)
    given, near = CountTree(counts, classes, 80).search(counts[:100], classes[:100])
    shared = np.minimum(counts[:100, None], counts).sum(axis=2)
    sizes = counts.sum(axis=1)
    want = (180 * shared >= 80 * (sizes[:100, None] + sizes)) & (classes[:100, None] != classes)
    assert set(zip(given.tolist(), near.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(want)), strict=True))


def test_packed_counts_come_back_and_compress_well():
    counts = np.random.default_rng(5).integers(0, 200, (50, overlap_join.GROUPS)).astype(np.int32)
    counts[0, :3] = 255, 256, 2**31 - 1
    column = pa.array([overlap_join.packed(c) for c in counts])
    assert (overlap_join.unpacked(column) == counts).all()
    sizes = [sum(len(pa.compress(b, "lz4", asbytes=True)) for b in rows) for rows in (column.to_pylist(), [c.tobytes() for c in counts])]
    assert sizes[0] < sizes[1] / 2
