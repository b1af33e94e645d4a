"""Near duplicates against brute force, held-out accuracy of the models, and page extraction. Texts are made up."""

import os
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from velograph.llm import languages, near_duplicates, page_text, quality_votes
from velograph.sources.tables import read_table


def brute_force(texts, size, percent):
    """component_id of each document by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        k = min(size, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_brute_force(docs_of):
    draw = random.Random(7)
    texts = {0: "", 1: None, 2: "one", 3: "ONE", 4: "two words"}
    for family in range(6):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([8, 60, 200]))]
        for _ in range(25):
            # Copies drift away step by step, so that ends of a chain differ while neighbours are alike.
            texts[len(texts)] = " ".join(base)
            for _ in range(draw.choice([0, 1, 3])):
                base[draw.randrange(len(base))] = f"w{draw.randrange(5000)}"
    found = near_duplicates.near_duplicates(docs_of(list(texts.items())), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_force(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_groups_of_nothing_and_of_repeated_rows(docs_of):
    assert near_duplicates.near_duplicates(docs_of([])).count() == 0
    found = near_duplicates.near_duplicates(docs_of([(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, None)])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True)]


def test_one_of_each_with_null_and_repeated_ids(spark, docs_of):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("d")), (8, text("d") + " end"), (3, text("a")), (9, None)]
    found = corpus_pipeline.keep_one_of_each(spark, docs_of(rows), "").collect()
    expected = {(3, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (9, None)}
    assert len(found) == 5 and {(r["doc_id"], r["text"]) for r in found} == expected


def test_links_between_components_with_repeated_rows(spark):
    # 100 three-word shingles each, 92 shared: 85.2 % of all. The own shingles of "a" are the rarest.
    shared = [f"s{i}" for i in range(94)]
    texts = {1: " ".join(shared + [f"a{i}" for i in range(8)]), 2: " ".join(shared + [f"b{i}" for i in range(8)])}
    groups = brute_force(texts, 3, 85)
    rows = [(1, texts[1]), (1, texts[1]), (1, texts[1]), (2, texts[2])]
    sets = near_duplicates._full_sets(spark.createDataFrame(rows, "set_id long, text string"), 3)
    nodes = spark.createDataFrame([(1, 1), (2, 2)], "set_id long, component long")
    found = near_duplicates._links_between(nodes, sets, 85).collect()
    assert groups[2] == 1 and [(r["a"], r["b"]) for r in found] == [(1, 2)]


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = read_table(spark, folder, "documents").select("doc_id", "lang")
    found = languages.document_languages(spark, folder).where("held_out").join(known, "doc_id").where("lang is not null and lang_pred <> 'und'")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_texts_without_letters_or_samples(docs_of):
    docs = docs_of([(1, None), (2, ""), (3, "123 !!"), (4, "word")]).withColumn("lang", F.lit(None).cast("string"))
    found = languages.identify(docs, *languages.learn_languages(docs)).collect()
    assert {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)}


def test_language_stage_keeps_texts_of_like_or_unlabelled_languages(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abdeghiklmnorstuv", k=6)) for _ in range(60)]
    rows = [(i, " ".join(draw.choices(words, k=80)), ("da", "nb", "nn")[i % 3]) for i in range(30)] + [(30, "123 !!", None), (31, "qzx wpj " * 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda d: sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, d, "").collect())
    assert kept(docs) == list(range(30))
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == [*range(30), 31]


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    found = quality_votes.document_quality(spark, folder).where("held_out").join(labels, "doc_id").where("quality is not null")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_quality_without_labels(spark, docs_of):
    docs = docs_of([(1, "word"), (2, None)])
    model = quality_votes.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in quality_votes.score_quality(docs, model).collect()] == [0.5, 0.5]


def test_quality_is_not_learnt_in_the_driver(spark):
    """400 texts have a table of terms of 13 MB, which must not be built where the program runs."""
    docs = spark.range(400).selectExpr("id as doc_id", "concat('made-up text ', id, ' about ', id % 7) as text")
    labels = spark.range(400).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    tracemalloc.start()
    try:
        model = quality_votes.learn_quality(docs, labels)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model["vectors"].shape[0] == 400
    assert most < 10e6


def test_quality_of_odd_texts(spark, docs_of):
    """Empty texts among the labelled ones, labels that contradict each other, one very long text, equal texts, no documents."""
    good, bad = "A calm river runs past the old mill. ", "BUY!! NOW!! "
    texts = [good * 3, bad * 9, None, "", good * 40_000, good * 3, bad * 9]
    docs = docs_of(list(enumerate(texts)))
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 1), (2, 0), (3, 0), (None, 1), (5, None)], "doc_id long, quality int")
    model = quality_votes.learn_quality(docs, labels)
    score = {r["doc_id"]: r["score"] for r in quality_votes.score_quality(docs, model).collect()}
    assert all(0 <= s <= 1 for s in score.values()) and score[0] == score[5] and score[1] == score[6]
    assert score[4] > 0.5 > score[1] and score[2] == score[3] < 0.5
    assert quality_votes.score_quality(docs.limit(0), model).count() == 0


def test_wrapper_resolves_mismatches():
    first = page_text.Element("html", page_text.fold(page_text.parse("<ul><li>a<li>b</ul><p>c</p>")[0].children))
    second = page_text.Element("html", page_text.fold(page_text.parse("<ul><li>a</ul><table><tr><td>x</table><p>c</p>")[0].children))
    merged = page_text.align(first.children, second.children)
    assert [(e.key, e.optional) for e in merged] == [("ul", False), ("table", True), ("p", False)]
    assert merged[0].children[0].repeated


def test_page_without_article_tag(spark):
    menu = '<nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies</p></div>'
    page = lambda n: f'<body>{menu}<div class="x7"><h1>T{n}</h1>' + "".join(f"<p>P{n}&amp;{i}\n q</p>" for i in range(n)) + (
        '</div><div id="comments"><p>First!</p></div><footer>(c)</footer>'
    )
    rows = [(i, f"https://made-up.example/{i}", page(i)) for i in (2, 3, 4)] + [(5, None, None), (6, "https://made-up.example/6", "")]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "T3\nP3&0 q\nP3&1 q\nP3&2 q" and found[5] == found[6] == ""


def test_pages_of_a_host_are_told_apart_by_comparison(spark):
    """No tag or name tells the article here, and the menu has more blocks than any article."""
    menu = '<div class="q1">' + "".join(f"<p>Menu {i}</p>" for i in range(9)) + "</div>"
    page = lambda n: f'<body>{menu}<div class="q2"><h1>Title {n}</h1><p>First {n}</p><p>Second {n}</p><p>All rights reserved</p></div></body>'
    rows = [(i, f"https://made-up.example/{i}", page(i)) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()}
    assert found == {i: f"Title {i}\nFirst {i}\nSecond {i}" for i in range(6)}
    alone = page_text.article_place(page_text.Element("html", page_text.fold(page_text.parse(page(1))[0].children)))
    assert page_text.read_page(page(1), *alone) != found[1]


def test_an_articles_own_header_and_notices_stay():
    page = '<header><h2>Site</h2></header><article><header><h1>Title</h1><a>Log in</a></header><p class="press-notice">For the press.</p><p class="notice">Old browser!</p><div class="comment-list">Me too</div></article>'
    assert page_text.read_page(page, {"article"}) == "Title\nFor the press."


def test_numbers_are_no_language_and_a_hundred_languages_fit(spark, docs_of):
    """Every made-up language has words of its own, and all share one."""
    words = lambda i: " ".join(f"{a}{chr(97 + i % 26)}{chr(97 + i // 26)}{b}" for a in "bcdfg" for b in "klmnp")
    samples = spark.createDataFrame([(f"l{i:03d}", f"{words(i)} common") for i in range(100)], "lang string, text string")
    found = languages.identify(docs_of([(i, words(i)) for i in range(100)] + [(100, "½ ²"), (101, "١٢ _"), (102, None)]), *languages.learn_languages(samples))
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {i: f"l{i:03d}" for i in range(100)} | {100: "und", 101: "und", 102: "und"}
    known, table = languages.learn_languages(samples)
    common = np.bitwise_and.reduce(table[languages.slots(languages.gram_ids("common"))])
    assert all((common[:, i // 63] >> i % 63 & 1).all() for i in range(len(known)))


def test_parity_bitmaps_never_differ_more_than_their_sets():
    draw = np.random.default_rng(5)
    for size in (1, 40, 3000):
        a = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[size // 10 :], draw.integers(0, 1 << 63, 7, dtype=np.uint64)]))
        bits = sum(int(x).bit_count() for x in (near_duplicates.parities(a) ^ near_duplicates.parities(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))
