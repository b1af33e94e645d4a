"""Small documents made up for these tests, compared with plain Python versions or worked by hand."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from velograph.llm import bpe, decontamination, licenses, quality_rules, shards, token_counts
from velograph.llm.frames import documents

WORDS = "amber birch cedar dune ember fjord grove heath inlet jetty knoll ledge mesa north oxbow pond quay ridge shoal tarn".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rows(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def test_license_names_and_notices(docs_of):
    notice = licenses.LICENSE_NOTICES[0][1]
    found = rows(licenses.license_labels(docs_of([
        (1, "Under the MIT License. Again: mit-license"), (2, "general public school license"), (3, None), (4, ""),
        (5, notice.replace("free of charge", "free of any charge")), (6, "The GNU General Public License"), (None, "apache license"),
    ])), "doc_id")
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["labels"]) == (2, 2, 5, "mit")
    assert (found[2]["n_base"], found[2]["base_labels"], found[2]["first_word"]) == (0, "", None)
    assert found[3]["n_words"] == found[4]["n_words"] == 0 and found[3]["score"] == 0
    assert found[5]["n_base"] == 0 and found[5]["labels"] == "mit" and 0.5 < found[5]["score"] < 1
    assert found[6]["base_labels"] == "gpl" and found[None]["base_labels"] == "apache"


def test_license_sentences_gain_no_other_labels(docs_of):
    sentences = {
        "Licensed under the Apache License, Version 2.0.": "apache",
        "This work is licensed under the MIT License": "mit",
        "This work is licensed under the GNU General Public License version 3": "gpl",
        "Licensed under CC BY-NC 4.0": "cc",
        "Licensed under a CC BY-SA 4.0 license": "cc",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc",
        "Licensed under the Creative Commons Attribution License": "cc",
        "Licensed under the terms below. Licensed under the terms above. Licensed under no terms.": "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use and study it": "",
    }
    found = rows(licenses.license_labels(docs_of(list(enumerate(sentences)))), "doc_id")
    assert {text: found[i]["labels"] for i, text in enumerate(sentences)} == sentences
    assert found[0]["n_notices"] == found[1]["n_notices"] == 0 and found[3]["n_notices"] == 1


def test_license_spans_and_no_documents(docs_of):
    spans = licenses.license_spans(docs_of([(1, "x mit license y")])).collect()
    assert [(s["label"], s["start"], s["end"]) for s in spans if s["is_name"]] == [("mit", 1, 3)]
    assert licenses.license_labels(docs_of([])).count() == 0


def test_benchmark_windows(spark, docs_of):
    item = prose(1, 14)
    items = spark.createDataFrame([("a", item), ("b", "Short item"), ("c", None), ("d", "solo")], "item_id string, text string")
    docs = docs_of([
        (1, f"{prose(2, 5)} {item.upper()} {prose(3, 5)}"), (2, " ".join(item.split()[:9])), (3, "a short, item"), (4, None),
        (5, "solo solo"), (5, "solo solo"), (None, item),
    ]).withColumn("n_hit", F.lit("clash"))
    found = decontamination.contamination(docs, items).collect()
    by_id = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found}
    assert len(found) == 7
    assert by_id == {1: (24, 14, ["a"]), 2: (9, 0, []), 3: (3, 2, ["b"]), 4: (0, 0, []), 5: (2, 2, ["d"]), None: (14, 14, ["a"])}


def test_benchmark_windows_in_greek_capitals(spark, docs_of):
    item = "Α.Σ. ΟΔΟΣ'Α ΤΗΣ ΠΟΛΗΣ"
    found = decontamination.contamination(docs_of([(1, f"x {item} y"), (2, "ΟΔΟΣ")]), spark.createDataFrame([("a", item)], "item_id string, text string"))
    assert {r["doc_id"]: r["n_hit"] for r in found.collect()} == {1: 6, 2: 0}


def test_benchmark_windows_in_documents_with_text_ids(spark):
    item = prose(7, 12)
    docs = spark.createDataFrame([("doc-a", f"so {item}"), ("doc-b", "none"), (None, item)], "doc_id string, text string")
    found = decontamination.contamination(docs, spark.createDataFrame([("i", item)], "item_id string, text string"))
    assert {r["doc_id"]: r["n_hit"] for r in found.collect()} == {"doc-a": 12, "doc-b": 0, None: 12}


def test_no_benchmark_items(spark, docs_of):
    found = decontamination.contamination(docs_of([(1, "some words")]), spark.createDataFrame([], "item_id string, text string"))
    assert [(r["n_words"], r["contaminated"]) for r in found.collect()] == [(2, False)]


def test_text_measures(docs_of):
    found = rows(quality_rules.text_measures(docs_of([(1, "a b c d a b c\nx\nx\n\n \n"), (2, None), (3, "#*|é")])), "doc_id")
    assert [found[1][c] for c in ("n_words", "n_repeat_words", "n_dup_lines", "word_chars")] == [9, 6, 1, 9]
    assert found[2]["n_words"] == 0 and found[2]["base_failed"]
    assert (found[3]["n_symbols"], found[3]["word_chars"]) == (3, 4)


def plain_measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, counted one by one."""
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)]


def test_text_measures_equal_counting_one_by_one(docs_of):
    """Few words and many breaks, so that lines and windows repeat; repeated rows, and one very long text."""
    draw = random.Random(3)
    texts = ["".join(draw.choices(["a", "b", "é", "#", "\U0001f6b2", " ", " ", " ", "\n", "\t", "\u00a0", "\r\n"], k=draw.randrange(80))) for _ in range(60)]
    texts += [None, "", " ", texts[0], " ".join(f"w{i}" for i in range(3000)) + " w1 w2 w3"]
    found = rows(quality_rules.text_measures(docs_of(list(enumerate(texts)))), "doc_id")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {i: [found[i][c] for c in names] for i in found} == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_copies_of_a_good_document_are_one_piece_of_evidence(spark, docs_of):
    measures = quality_rules.text_measures(docs_of([(i, prose(1, 80)) for i in range(3000)]))
    labels = spark.createDataFrame([(i, 1) for i in range(3000)], "doc_id long, quality int")
    assert set(quality_rules.choose_cutoffs(measures, labels).values()) == {1.0}
    assert quality_rules.choose_cutoffs(measures.limit(0), labels) == {}


def test_exact_binomial_bound():
    # Without any rejection, n good documents show a rate below r with error (1 - r)^n.
    assert quality_rules.allowed_rejections(100, 0.01, 0.05) == -1
    assert quality_rules.allowed_rejections(299, 0.01, 0.05) == 0
    assert quality_rules.allowed_rejections(0, 0.01, 0.05) == -1


def test_rules_keep_good_documents_and_need_labels(spark, docs_of):
    good = [(i, prose(i, 80)) for i in range(3000)]
    bad = [(10_000 + i, " ".join(w + "###" for w in prose(i, 80).split())) for i in range(50)]
    measures = quality_rules.text_measures(docs_of(good + bad)).cache()
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad], "doc_id long, quality int")
    kept = rows(quality_rules.apply_rules(measures, quality_rules.choose_cutoffs(measures, labels)), "doc_id")
    assert sum(not kept[i]["kept"] for i, _ in good) <= 0.02 * len(good)
    assert not any(kept[i]["kept"] for i, _ in bad)
    few = quality_rules.choose_cutoffs(measures, labels.where("doc_id < 20"))
    assert set(few.values()) == {1.0}


def test_slots_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(7)]
    table = rows(shards.slot_table(spark, names, 1009), "slot")
    counts = [sum(r["shard"] == n for r in table.values()) for n in names]
    assert len(table) == 1009 and max(counts) - min(counts) <= 1
    fewer = rows(shards.slot_table(spark, names[:-1], 1009), "slot")
    moved = sum(table[s]["shard"] != fewer[s]["shard"] for s in table if table[s]["shard"] != "s6")
    assert moved < 0.25 * 1009
    with pytest.raises(ValueError):
        shards.slot_table(spark, names, 1000)


def test_equal_keys_share_a_shard(docs_of):
    placed = shards.assign_shards(docs_of([(1, "a"), (1, "b"), (None, "c")]), F.col("doc_id"), ["x", "y"], 101).collect()
    assert len(placed) == 3 and len({r["shard"] for r in placed if r["doc_id"] == 1}) == 1
    assert all(r["shard"] in ("x", "y") for r in placed)


def test_joined_pieces_equal_the_whole():
    from tokenizers import Tokenizer

    path = bpe.tokenizer_path(bpe.TOKENIZER_FILE)
    library, draw = Tokenizer.from_file(path), random.Random(3)
    parts = ["a", "ab", "the", "'s", "'", "!", " ", "  ", "\n", "é", "漢", "1", "23", "<|endoftext|>", "<|", "😀"]
    for _ in range(400):
        text = "".join(draw.choices(draw.sample(parts, draw.choice([2, 5, len(parts)])), k=300))
        cuts = [0, *sorted(draw.sample(range(1, len(text)), 4)), len(text)]
        pieces = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        joined = bpe.join_tree([(p.encode(), ids) for p, ids in zip(pieces, bpe.encode_texts(pieces, path))], path)
        assert joined.tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip_with_long_texts(docs_of):
    path = bpe.tokenizer_path(bpe.TOKENIZER_FILE)
    texts = {1: "ab" * 40_000, 2: prose(1, 15_000), 3: "", 4: None, 5: "naïve 😀"}
    encoded = bpe.encode(docs_of(list(texts.items())), path)
    found = rows(encoded.withColumn("back", bpe.decode(F.col("ids"), path)), "doc_id")
    assert {i: r["back"] for i, r in found.items()} == {i: t or "" for i, t in texts.items()}
    assert np.array_equal(found[2]["ids"], bpe.encode_texts([texts[2]], path)[0])


def test_counts_come_from_the_cache(spark, docs_of, tmp_path):
    path, cache = bpe.tokenizer_path(token_counts.TOKENIZER_FILE), str(tmp_path / "counts")
    docs = docs_of([(1, "one two"), (2, "one two"), (3, None), (4, "")])
    first = rows(token_counts.count_tokens(docs, path, cache), "doc_id")
    assert spark.read.parquet(cache).count() == 2
    assert first[1]["n_tokens"] == first[2]["n_tokens"] > 0 and first[3]["n_tokens"] == first[4]["n_tokens"] == 0
    token_counts.count_tokens(docs.union(docs_of([(5, "three")])), path, cache).count()
    assert spark.read.parquet(cache).count() == 3


def test_documents_with_odd_rows(spark, odd_dir):
    docs = documents(spark, odd_dir)
    assert licenses.document_licenses(spark, odd_dir).count() == docs.count()
    assert decontamination.document_contamination(spark, odd_dir).count() == docs.count()
    assert shards.document_shards(spark, odd_dir).count() == docs.count()
