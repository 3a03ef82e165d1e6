"""Repetitions against a search of every period, on small made-up texts."""

import random

import pytest

from scrubjay.llm.periodic_runs import collapse_runs
from scrubjay.llm.suffix_tree import runs


def every_run(words, shortest, times):
    """All maximal stretches with a smallest period, by trying each period at each place."""
    found, n = [], len(words)
    for period in range(1, n // times + 1):
        place = 0
        while place + period < n:
            end = place
            while end + period < n and words[end] == words[end + period]:
                end += 1
            stretch = words[place : end + period]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, period))
            if len(stretch) >= max(shortest, times * period) and not smaller:
                found.append((place, len(stretch), period))
            place = end + 1
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_of_short_sequences(letters):
    draw = random.Random(letters)
    for _ in range(300):
        sequence = [draw.randint(1, letters) for _ in range(draw.randint(0, 30))]
        assert sorted(map(tuple, runs(sequence).tolist())) == every_run(sequence, 2, 2)


def looping_text(draw):
    """Made-up words, of which some stretches repeat, with odd white space between them."""
    words = []
    while len(words) < 150:
        part = [draw.choice("abcdefgh") * draw.randint(1, 2) for _ in range(draw.randint(1, 14))]
        words += part * draw.choice([1, 1, 2, 3, 5, 25]) + part[: draw.randint(0, len(part))]
    return "".join(w + draw.choice([" ", "\n", "  ", "\t\r\n"]) for w in words)


def test_texts_equal_a_search_of_every_period(spark):
    draw = random.Random(5)
    texts = [looping_text(draw) for _ in range(150)]
    texts += [None, "", " \n", "word", "é " * 24, "é " * 23, "a b " * 12 + "a", "x y " * 30, " ".join(map(str, range(400)))]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, runs string").repartition(3)
    got = {r["id"]: r for r in collapse_runs(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if w]
        want = every_run(words, 24, 3)
        dropped = {w for start, length, period in want for w in range(start + period, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == want
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
        assert got[i]["text"] == text
    assert sum(len(r["runs"]) for r in got.values()) > 100


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).collect() == []
