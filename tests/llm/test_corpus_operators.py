"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scrubjay.llm import repeated_passages
from scrubjay.llm.bpe import encode_texts
from scrubjay.llm.decontamination import find_passages
from scrubjay.llm.fingerprints import combine, fingerprint_texts, fingerprints
from scrubjay.llm.html_text import extract_main_text, main_text
from scrubjay.llm.language import UNKNOWN, identify_languages, language_of_documents, learn_languages
from scrubjay.llm.line_dedup import drop_shared_lines
from scrubjay.llm.near_duplicates import near_duplicates
from scrubjay.llm.repeated_passages import remove_repeated_passages
from scrubjay.llm.token_counts import count_document_tokens
from scrubjay.llm.toxicity import learn_toxicity, score_toxicity, train, outputs

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: The new columns' names are taken on purpose.
SCHEMA = "doc_id long, text string, items string, kept int, score int, n_words int, removed int"


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, edited copies, shared lines, and odd ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    line = " ".join(rng.choices(words, k=14))
    made = []
    for i in range(60):
        body = rng.choices(words, k=rng.randint(1, 160))
        if i % 4 == 1:
            body = made[-1].split(" ")
            body[len(body) // 2] = "CHANGED"
        made.append(" ".join(body) + (f"\n  {line.upper() if i % 2 else line}\t" if i % 5 == 0 else ""))
    return [*made, made[0], made[0], made[7], None, "", " ", "\n\n", "x", "é" * 300, "ab " * 4000, "日本 語", line]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "mine", 1, 2, 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>No</title></head><body><header>Site</header><div class="cookie-notice">We use cookies, yes.</div>
    <div id=main><h1>Title &amp; more</h1><p>The first, long paragraph of the article,\n with   commas.<p>Second<br>one.<script>x="</p>"</script>
    <div class="ad">Buy, buy, buy and buy again today.</div></div><section id="comments"><p>A reader, who has much to say, says it.</p></section><footer>End"""
    assert main_text(page) == "Title & more\nThe first, long paragraph of the article, with commas.\nSecond one."
    odd = spark.createDataFrame([(None,), ("",), ("a < b",), ("<p",), ("<script>never closed",)], "html string")
    assert [r["text"] for r in extract_main_text(odd).collect()] == ["", "", "a < b", "", ""]


def test_main_text_keeps_linked_text_of_articles():
    text = "The first, long paragraph of the article, with commas."
    reference = "A. Writer, On the habits of jays, 2004"
    listed = f'<ul><li><a href="/1">{reference}</a><li><a href="/2">{reference}</a></ul>'
    menu = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/m">More</a></ul>'
    sentence = '<div><a href="/3">Read all of it here.</a></div>'
    assert main_text(f"<article><p>{text}</p>{listed}{menu}{sentence}</article>") == f"{text}\n{reference}\n{reference}\nRead all of it here."


def test_main_text_of_deeply_nested_pages_takes_time_in_proportion():
    # 50,000 open elements and as many end tags without a start took minutes when each looked through all open elements.
    assert main_text("<div>" * 50000 + "x" + "</p>" * 50000) == "x"


def test_main_text_keeps_articles_in_elements_named_like_furniture():
    text = "The first, long paragraph of the article, with commas."
    body = f"<p>{text}</p><p>{text}</p>"
    for start in ('class="content has-sidebar"', 'class="post overflow-hidden"', 'title="A hidden valley"', 'data-note="class=ad"', 'id="notice"', "class=sidebar"):
        assert main_text(f'<a href="/">Home</a><div {start}>{body}</div><div class="ad">Buy it.</div>') == f"{text}\n{text}"
    assert main_text(f'<div class="widget"><article>{body}</article></div>') == f"{text}\n{text}"
    assert main_text(f'<article>{body}<section id="social-history"><p>{text}</p></section></article>').count(text) == 3
    for start in ('id="comments"', 'class="site-footer"', 'class="x is-hidden"', "hidden", 'style="display: none"'):
        assert main_text(f"<div>{body}</div><div {start}><p>Left out, as it should be.</p></div>") == f"{text}\n{text}"
    assert main_text(f'<div class="ad">{text}</div><article>Short.</article><div id="comments">{body}</div>') == "Short."


def test_passages_equal_brute_force(spark, docs, texts, none):
    items = [(1, texts[3]), (2, "x"), (3, None), (4, "!!"), (None, texts[9]), (10, " ".join((texts[8] or "").split()[:20]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(t))
    windows = {}
    for name, text in items:
        w = split(text)
        for i in range(max(len(w) - 12, min(1, len(w)))):
            windows.setdefault(tuple(w[i : i + 13]), set()).update([] if name is None else [str(name)])
    for pass_words in (30, 10**6):
        for row in find_passages(docs, benchmark, pass_words=pass_words).collect():
            w = split(texts[row["doc_id"]])
            hit, found = [0] * len(w), set()
            for window, names in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i : i + len(window)]) == window:
                        hit[i : i + len(window)] = [1] * len(window)
                        found |= names
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), sum(hit), sorted(found))
            raw = (texts[row["doc_id"]] or "").encode()
            assert sum(len(split(raw[s["start"] : s["end"]].decode())) for s in row["removal_spans"]) == sum(hit)
    assert find_passages(none, benchmark).count() == 0
    assert find_passages(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_line_dedup_equals_brute_force(docs, texts, none):
    key = lambda line: small(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(i)
    last = {k: max(v) for k, v in holders.items() if len(v) >= 3}
    assert last
    for row in drop_shared_lines(docs, min_chars=20, min_docs=3).collect():
        lines = (texts[row["doc_id"]] or "").split("\n")
        kept = [x for x in lines if last.get(key(x), row["doc_id"]) == row["doc_id"]]
        assert ((row["text"] or ""), row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_shared_lines(none).count() == 0


def test_line_dedup_judges_texts_that_share_an_id_apart(spark):
    shared, own = "a line that three documents hold", "a line that nobody else holds"
    rows = [(1, f"{shared}\n{own}"), (1, f"{own}\n{shared}"), (1, f"{own} at all\nshort"), (2, shared), (3, shared)]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=20, min_docs=3)
    assert sorted((r["doc_id"], r["text"], r["n_dropped"]) for r in found.collect()) == [(1, own, 1), (1, own, 1), (1, f"{own} at all\nshort", 0), (2, "", 1), (3, shared, 0)]


def test_languages_held_out(spark, sf001, docs, none):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language_of_documents(spark, sf001).where("held_out and lang_pred != 'und'").join(known, "doc_id")
    assert found.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.95
    odd = {r["doc_id"]: r for r in identify_languages(docs, ["a"], np.ones((1, 1024), np.float32) / 32).collect()}
    assert {odd[i]["lang_pred"] for i in (63, 64, 65, 66)} == {UNKNOWN} and odd[67]["lang_pred"] == "a"
    names, prototypes = learn_languages(none.withColumn("lang", F.lit("a")))
    assert names == [] and identify_languages(none, names, prototypes).count() == 0


def test_token_counts_across_blocks(spark):
    rng = random.Random(1)
    rows, want = [("c", 0, None)], []
    for name in "ab":
        tokens, size = [rng.choice([9, 1, 2, 3]) for _ in range(200)], 0
        for token in tokens:
            if token == 9:
                want.append((name, size, True))
            size = 0 if token == 9 else size + 1
        want += [(name, size, False)] if size else []
        rows += [(name, i // 3, bytearray(np.array(tokens[i : i + 3], "<u2").tobytes())) for i in range(0, 200, 3)]
    found = count_document_tokens(spark.createDataFrame(rows, "file string, block int, tokens binary"), 9).orderBy("file", "document")
    assert [(r["file"], r["n_tokens"], r["closed"]) for r in found.collect()] == want


def test_encoding_equals_the_tokenizer(spark, texts, none):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    odd = ["x  y   <|endoftext|> z'sa 'll don't \n\n hi", "  ", "a'<|endoftext|>'s !'s \t.", "日本語 text١٢ ½ ²", "é \x00\x1c\x85 "]
    rows = list(enumerate([*texts, *odd]))
    for row in encode_texts(spark.createDataFrame(rows, "id int, text string"), TOKENIZER).collect():
        ids = tokenizer.encode(rows[row["id"]][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_texts(none, TOKENIZER).count() == 0


def test_fingerprints_add_up(docs, texts):
    a = fingerprints(pa.array(["a b c d\nx y z", "x y z\na b c d", "a b c d", "x y z", None, "", "a b c x"]))
    assert a[0] == a[1] == combine(a[2], a[3]) and combine(a[0], a[3], remove=True) == a[2] and a[4] == a[5] and a[2] != a[6]
    found = {r["doc_id"]: r for r in fingerprint_texts(docs, {"text": "print"}, {"alike": ("text", "text")}).collect()}
    assert all(r["alike"] == 1 for r in found.values())
    assert len({r["print"] for r in found.values()}) == len({t or "" for t in texts})


def check_repeated_passages(docs, texts):
    first = {}
    raw = [(t or "").encode() for t in texts]
    for i, data in enumerate(raw):
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], i)
    for row in remove_repeated_passages(docs).collect():
        data, gone = raw[row["doc_id"]], bytearray(len(raw[row["doc_id"]]))
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < row["doc_id"]:
                gone[at : at + 50] = b"\1" * 50
        assert bytes(row["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        assert [(s["start"], s["end"]) for s in row["removed"]] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]


def test_repeated_passages_equal_brute_force(docs, texts, none):
    check_repeated_passages(docs, texts)
    assert remove_repeated_passages(none).count() == 0


def test_passage_in_many_documents_is_dealt_to_many_tasks(spark, monkeypatch):
    """Made-up texts around one passage: the runs at its edges differ, so none of them can stand for the others."""
    rng = random.Random(6)
    noise = lambda: "".join(rng.choices("abcdefgh ", k=rng.choice([40, 41, 90])))
    passage = "".join(rng.choices("ijklmnop ", k=120))
    texts = [noise() + passage + noise() for _ in range(150)]
    texts += [texts[3][20:], texts[90][:150], passage[5:60]]
    compare = repeated_passages.resolve

    def compare_few(runs, content):
        different = {(h, c) for h, c in zip(runs["hash"].tolist(), content.to_pylist(), strict=True)}
        assert max(Counter(h for h, _ in different).values()) <= 20
        return compare(runs, content)

    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 4000)
    monkeypatch.setattr(repeated_passages, "MOST_RUNS", 20, raising=False)
    monkeypatch.setattr(repeated_passages, "resolve", compare_few)
    check_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(docs, texts, none, size):
    sets = []
    for text in texts:
        w = re.findall("[^\x20\x09-\x0d]+", small(text))
        sets.append({tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, min(1, len(w))))})
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert len(set(root)) < len(root) - 5
    for row in near_duplicates(docs, words=size).collect():
        i = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), root[i], root[i] == i)
    assert near_duplicates(none).count() == 0


def test_toxicity_held_out(spark, docs, none):
    """Learns made-up insults from made-up texts."""
    rng = random.Random(2)
    make = lambda bad: " ".join([*rng.choices("ab ac ad bc bd cd abc bcd".split(), k=60), *(["vilest" + rng.choice("xyz")] if bad else [])][:: rng.choice([1, -1])])
    rows = [(i, make(i % 3 == 0), int(i % 3 == 0), "en") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model = learn_toxicity(table.where("doc_id < 300"), table.where("doc_id < 300").select("doc_id", "toxic"))
    found = score_toxicity(table.where("doc_id >= 300"), model).collect()
    assert sum(r["predicted"] == r["toxic"] for r in found) >= 97
    assert all(0 <= r["score"] <= 1 for r in score_toxicity(docs, model).collect())
    assert score_toxicity(none, model).count() == 0
    assert outputs(train(["a", "b"], np.array([0, 0]), ["en", None]), pa.array(["a"]))[0] < 0


def test_pipeline_keeps_one_row_of_similar_texts_when_ids_repeat(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (3, c), (4, ""), (4, ""), (None, c)]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (4, ""), (None, c)], key=str)


def test_pipeline_stages_keep_the_columns(spark, odd):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    out = corpus_pipeline.run(spark, odd)
    assert out.columns == [*docs.columns, "n_tokens", "token_ids"] and 0 < out.count() < docs.count()
    digest = hashlib.sha256(bytes(out.orderBy("doc_id").first()["token_ids"])).hexdigest()
    assert len(digest) == 64


def test_pipeline_stages_keep_columns_named_like_their_figures(spark, odd):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    names = ["score", "predicted", "n_lines", "n_dropped", "n_words", "n_hit", "items", "removal_spans", "decoded"]
    docs = spark.createDataFrame([(i, f"text number {i} of few words", 0, *(f"{c}{i}" for c in names)) for i in range(8)], ["doc_id", "text", "n_chars", *names])
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, odd)
        assert out.columns[: len(docs.columns)] == docs.columns
        for row in out.collect():
            assert [row[c] for c in names] == [f"{c}{row['doc_id']}" for c in names]


def test_encoding_does_not_depend_on_how_batches_are_cut(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.createDataFrame([(i, f"word{i % 7} " * (i % 90), "x" * 5000) for i in range(400)], "doc_id long, text string, wide string")
    docs = docs.coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "60000")
    try:
        path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        got = {r["doc_id"]: r for r in encode_texts(docs, path).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", before)
    assert all(got[i]["decoded"] == f"word{i % 7} " * (i % 90) and got[i]["wide"] == "x" * 5000 for i in range(400))
