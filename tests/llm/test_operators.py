"""Operators over whole tables against brute force, with small invented rows."""

import random
import re
import time

import numpy as np
import pytest

from viewhouse.llm import packing, similar_sets
from viewhouse.llm.language_profiles import identify, learn_profiles
from viewhouse.llm.packing import pack, packing_patterns, token_pieces
from viewhouse.llm.page_templates import deduce_template, extract_main_text, main_text, read_page
from viewhouse.llm.similar_sets import similar_groups
from viewhouse.llm.source_balance import mixture
from viewhouse.llm.tokens import tokenizer_path
from viewhouse.llm.vector_links import vector_groups
from viewhouse.llm.weak_quality import classify
from viewhouse.session import materialize


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_equal_comparing_all_pairs(spark, words, percent):
    rnd = random.Random(5)
    texts = [None, "", " ", "a", "A", "a b"]
    for _ in range(25):
        base = [rnd.choice("abcdefgh") + str(rnd.randint(0, 40)) for _ in range(rnd.choice([3, 8, 15, 40, 90, 200]))]
        for _ in range(rnd.randint(1, 15)):
            copy = list(base)
            for _ in range(rnd.randint(0, 1 + len(base) // 30)):
                copy[rnd.randrange(len(copy))] = str(rnd.random())
            texts.append(" ".join(copy))
    ids = rnd.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, size int")
    sets = {}
    for i, text in zip(ids, texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[j:j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    groups = smallest_reachable(ids, links)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, words=words, percent=percent).collect()}
    assert found == {i: (len(sets[i]), groups[i]) for i in ids}


def test_similar_groups_of_long_texts_with_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "SHARERS_TOGETHER", 8)  # so that signatures are dealt over several blocks
    rnd = random.Random(8)
    passage = [f"p{i}" for i in range(700)]
    texts = []
    for _ in range(60):  # seven tenths of each text are the same passage
        texts.append(passage + [f"w{rnd.randrange(10**6)}" for _ in range(300)])
    for base in (texts[0], texts[1][:900], texts[2]):
        for share in [0.01] * 20 + [0.02, 0.03, 0.04, 0.05] * 5:
            texts.append([f"x{rnd.random()}" if rnd.random() < share else word for word in base])
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(words[j : j + 4]) for j in range(len(words) - 3)} for words in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    groups = smallest_reachable(range(len(sets)), links)
    found = {r.doc_id: r.component_id for r in similar_groups(docs, words=4, percent=85).collect()}
    assert found == groups and len(set(groups.values())) > 60


def test_vector_groups_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [c + rng.normal(size=16) * s for c in centres for s in (0, 0, 0.05, 0.1, 0.15, 0.2, 0.3)]
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    table = spark.createDataFrame(vectors + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    close = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))
    found = {r.vec_id: r for r in vector_groups(table).collect()}
    groups = smallest_reachable(range(len(rows)), close.tolist())
    links = sum(found[i].n_links for i in range(len(rows))) / 2
    assert 0.98 * len(close) <= links <= len(close)
    assert np.mean([found[i].component_id == groups[i] for i in groups]) > 0.98
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_packing_places_every_piece_once(spark):
    rnd = random.Random(2)
    lengths = [rnd.choice([1, 7, 30, 64, rnd.randint(1, 64)]) for _ in range(900)]
    packed = pack(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "place long, length long").repartition(7), 64).collect()
    assert sorted(r.place for r in packed) == list(range(900))
    sequences = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 64
    assert 64 * len(sequences) <= 1.03 * sum(lengths) + 64
    assert packing_patterns({}, 64) == []


def test_texts_are_cut_and_numbered_in_one_python_step(spark, monkeypatch):
    rnd = random.Random(4)
    docs = spark.createDataFrame([(i, "some words " * rnd.choice([0, 1, 1, 3, 40])) for i in range(300)], "doc_id long, text string")
    written = []
    monkeypatch.setattr(packing, "materialize", lambda df, label: written.append(df) or materialize(df, label))
    pieces = token_pieces(docs.repartition(5), ["doc_id"], tokenizer_path("byte_bpe_50k.json"), 1, 64)
    packed = pack(pieces, 64, at="at")
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan
    rows, ends = sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset)), {}
    for row in rows:
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64 and len({r.doc_id for r in rows}) == 300 and "at" not in packed.columns
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())


def test_mix_meets_targets_and_repeats_itself(spark):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.choice([0, 1, 5, 40, 200]), rnd.choice(["a", "b", "c", "c", "c", None])) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (5000, None, "d")], "doc_id long, text string, source string")
    first, again = mixture(docs).collect(), mixture(docs.repartition(3)).collect()
    assert {r.doc_id: r.copies for r in first} == {r.doc_id: r.copies for r in again}
    assert len(first) == 1501 and {r.copies for r in first} <= {0, 1, 2}
    source = {i: s for i, _, s in rows} | {5000: "d"}
    total = sum(r.size for r in first)
    targets = {source[r.doc_id]: (r.target, r.source_size) for r in first}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1
    for name, (target, size) in targets.items():
        assert target <= 2 * size
        assert abs(sum(r.size * r.copies for r in first if source[r.doc_id] == name) - target) <= 200


def test_classifier_separates_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    judged = classify(docs, ["doc_id"]).join(labels, "doc_id").collect()
    assert np.mean([r.kept == bool(r.quality) for r in judged]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n")], "doc_id long, text string")
    assert [r.kept for r in classify(odd, ["doc_id"]).collect()] == [False] * 3


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    profiles = learn_profiles(docs.where("doc_id % 3 > 0"))
    found = identify(docs.where("doc_id % 3 = 0"), profiles, ["doc_id", "lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert [(r.lang_pred, r.score) for r in identify(odd, profiles, ["doc_id"]).collect()] == [("und", 0.0)] * 3


def test_languages_of_rare_scripts_are_told_apart(spark):
    # Words made up for the test: seven languages of 20 letters each; the last two have the fewest texts
    rnd = random.Random(4)
    starts = {"a": 0x561, "b": 0x10D0, "c": 0x905, "d": 0xE01, "e": 0x1200, "f": 0x5D0, "g": 0x4E00}
    rows = []
    for lang, start in starts.items():
        words = ["".join(chr(start + rnd.randrange(20)) for _ in range(5)) for _ in range(30)]
        rows += [(lang, " ".join(rnd.choices(words, k=40))) for _ in range(4 if lang in "fg" else 20)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    found = identify(docs, learn_profiles(docs), ["doc_id", "lang"]).collect()
    assert all(r.lang == r.lang_pred for r in found)


def test_main_text_leaves_the_template_out(spark):
    # Pages made up for the test: one site marks its article, the other does not
    pages = [(i, f"https://a.example/{i}", f"<html><nav>Home</nav><div class='cookie notice'>We bake</div><article><h1>T{i}</h1>"
              f"<p>Some <b>bo</b>ld&amp;text {i}<br>next<p>All rights reserved<div class=comments>me too</div></article>"
              "<aside>more</aside><footer>bye") for i in range(6)]
    pages += [(10 + i, f"http://b.example/{i}", f"<body><div>Welcome</div><div id=x><h2>Title {i}</h2><p>Body {i} words</p></div>"
               "<form>mail</form><script>x='<p>'</script></body>") for i in range(6)]
    pages += [(20, "http://b.example/z", None), (21, None, ""), (22, "no host", "plain &lt;text")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"T{i} Some bold&text {i} next All rights reserved" for i in range(6))
    assert all(found[10 + i] == f"Title {i} Body {i} words" for i in range(6))
    assert (found[20], found[21], found[22]) == ("", "", "plain <text")


@pytest.mark.parametrize(("html", "text"), [  # pages made up for the test
    ("<body class='no-sidebar'><article><h1>T</h1><p>Body</article></body>", "T Body"),
    ("<body class='home nav'><h1>T</h1><p>Body</body>", "T Body"),
    ("<div class='content with-sidebar'><article>Body</article><div class=sidebar>more</div></div><div>(c)</div>", "Body"),
    ("<div class='content with-sidebar'><h1>T</h1><p>Body</div>", "T Body"),
    ("<section class=social><main><p>Body</main></section>", "Body"),
    ("<form id=page><div class='layout-nav'><article>Body<form>mail</form></article></div></form>", "Body"),
    ("<article><div class='entry-header'><h1>T</h1></div><p>Body<div class='share'>send</div></article>", "T Body"),
    ("<article>Body</article><div id=comments><article>I was here first, and long before you</article></div>", "Body"),
    ("<article><h1>T</h1><section class=related-work><p>Others</section><p class=share-price>4.20</p>"
     "<div class=share-buttons>Send</div></article>", "T Others 4.20"),
    ("<div><p>A longer text without marks</div><div class=sidebar><article>teaser</article></div>", "A longer text without marks"),
])
def test_names_hide_no_article(html, text):
    page = read_page(html)
    assert main_text(page, deduce_template([page])) == text


@pytest.mark.parametrize("page", [  # pages made up for the test
    "<body><div>Welcome</div><div class=content><h1>T{i}</h1><div class=body><p>{long} {i}</div></div></body>",
    "<body><div>Welcome</div><p>T{i}</p><div class=body><p>{long} {i}</div></body>",
    "<body class=post-{i}><h1>T{i}</h1><div class=main-text><p>{long} {i}</div></body>",
    "<h1>T{i}</h1><div class=main-text><p>{long} {i}</div>",
])
def test_unmarked_pages_keep_title_and_lead(page):
    long = "many words " * 50 + "end"
    pages = [read_page(page.format(i=i, long=long)) for i in range(5)]
    template = deduce_template(pages)
    assert [main_text(p, template) for p in pages] == [f"T{i} {long} {i}" for i in range(5)]


@pytest.mark.parametrize("n", [3, 6, 64, 65])
def test_sites_of_all_sizes_are_read_alike(spark, n):
    # Pages made up for the test: numbered articles between teasers, and a site without marks whose pages share a sentence
    pages = [(i, f"http://a.example/{i}", f"<body><div>Next: story {i}</div><article id='post-{i}'><h1>T{i}</h1><p>Body {i} words"
              f"<p class='reader-notice'>Ask us</p></article><div>Latest: item {i}</div></body>") for i in range(n)]
    pages += [(1000 + i, f"http://b.example/{i}", f"<body><div>Welcome</div><div><h1>U{i}</h1><p>He said no.<p>Then {i} left.</div>"
               "<div>Call us</div></body>") for i in range(n)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"T{i} Body {i} words" for i in range(n)} | {1000 + i: f"U{i} He said no. Then {i} left." for i in range(n)}


def test_a_line_that_few_pages_of_a_large_site_vary_is_no_template(spark):
    # Pages made up for the test: two of 300 have other weather
    pages = [(i, f"http://a.example/{i}", f"<body><div>{'Storm' if i in (10, 11) else 'Fair'}</div><p>Body {i}</body>") for i in range(300)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{'Storm' if i in (10, 11) else 'Fair'} Body {i}" for i in range(300)}


def test_deeply_nested_pages_take_little_time():
    begun = time.process_time()
    page = read_page("<div>a" * 20_000 + "</section></span>" * 20_000)
    assert main_text(page, frozenset()) == " ".join("a" * 20_000)
    assert time.process_time() - begun < 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert similar_groups(docs).count() == mixture(docs).count() == classify(docs, ["doc_id"]).count() == 0
    assert identify(docs, learn_profiles(docs), ["doc_id"]).count() == 0
    assert pack(spark.createDataFrame([], "length long"), 8).count() == 0
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
