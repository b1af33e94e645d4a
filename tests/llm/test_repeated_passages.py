"""Repeated passages against a plain version that remembers every window. Texts are made up for the tests."""

import random
import re

import pytest

from velograph.llm.repeated_passages import without_repeats

WORDS = [f"w{i}" for i in range(40)]


def prose(draw, n):
    return draw.choices(WORDS, k=n)


def kept_words(rows, window):
    """(doc_id, text) rows in order of doc_id -> doc_id: words left."""
    seen, kept = set(), {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        kept[doc_id] = [w for w, g in zip(words, gone) if not g]
    return kept


@pytest.mark.parametrize("window", [6, 20])
def test_equals_plain_version(docs_of, window):
    draw = random.Random(window)
    passages = [prose(draw, draw.randint(window - 2, 70)) for _ in range(8)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(draw.randint(0, 5)):
            passage = list(draw.choice(passages))
            if draw.random() < 0.4:
                passage[draw.randrange(len(passage))] = "changed"
            words += prose(draw, draw.randint(0, 9)) + passage[draw.randint(0, 5) :]
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(words)))
    rows += [(200, "a " * 300), (201, "a b " * 200), (202, None), (203, ""), (204, " \n"), (205, rows[3][1]), (206, "x\xa0y " * 30)]
    shuffled = draw.sample(rows, len(rows))
    found = without_repeats(docs_of(shuffled).repartition(5), window).collect()
    assert {r["doc_id"]: r["kept_text"].split(" ") if r["kept_text"] else [] for r in found} == kept_words(rows, window)
    assert all(r["n_words"] - r["n_removed"] == len([w for w in r["kept_text"].split(" ") if w]) for r in found)


def test_a_very_long_text(docs_of):
    draw = random.Random(3)
    passage = " ".join(prose(draw, 50))
    text = " ".join(f"u{i}" for i in range(700_000))
    found = without_repeats(docs_of([(1, f"{passage} {text}"), (2, f"{text} {passage}")])).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in found} == {1: (700_050, 0), 2: (700_050, 700_050)}


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    passage, other = " ".join(WORDS[:25]), " ".join(WORDS[10:40])
    rows = [("b", passage, "x"), ("b", passage, "x"), (None, f"{passage} end", "y"), (None, other, "y"), ("a", "short", "z")]
    found = without_repeats(spark.createDataFrame(rows, "doc_id string, text string, n_words string"))
    assert found.columns == ["doc_id", "text", "n_words", "n_removed", "kept_text"]
    removed = sorted((r["doc_id"] or "", r["text"][:6], r["n_removed"]) for r in found.collect())
    assert removed == [("", passage[:6], 25), ("", other[:6], 0), ("a", "short", 0), ("b", passage[:6], 0), ("b", passage[:6], 0)]


def test_no_documents(docs_of):
    assert without_repeats(docs_of([])).count() == 0
