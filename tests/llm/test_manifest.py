"""Manifests against a plain version that builds each tree whole. Rows are made up for the tests."""

from hashlib import sha256

import pytest

from velograph.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's siblings from the lowest level up."""
    nodes, held, paths = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for a, b in ((i, i + 1), (i + 1, i)):
                for leaf in held[a]:
                    paths[leaf].append(nodes[b])
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        held = [sum(held[i : i + 2], []) for i in range(0, len(held), 2)]
    return nodes[0], paths


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("block", [4, 1024])
def test_equals_whole_trees(spark, block):
    """Blocks of four make trees of several levels from few rows."""
    rows = [(i, "web", lang, i * 3 if i % 5 else None, f"text é {i}") for lang, ids in {None: [9], "de": range(20, 57), "en": range(100, 117), "fr": range(3)}.items() for i in ids]
    docs = spark.createDataFrame([(*r, (r[3] or 0) + 1 if r[0] % 7 == 0 else r[3]) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, now long")
    order = ("doc_id", "source", "lang", "n_chars", "text")
    groups = {lang: [r for r in rows if r[2] == lang] for lang in (None, "de", "en", "fr")}
    trees = {lang: tree([leaf(r) for r in held]) for lang, held in groups.items()}
    root, above = tree([t[0] for t in trees.values()])
    want = {}
    for (lang, held), rest in zip(groups.items(), above):
        for row, path in zip(held, trees[lang][1]):
            want[row[0]] = (leaf(row), trees[lang][0], root, digest(*path, *rest), row[0] % 7 != 0)
    found = manifest.verify(docs.repartition(3), {"n_chars": "now"}, order, block=block).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found} == want
    assert all((r["folded_root"] == root) == r["verified"] for r in found)


def test_copied_path_shares_all_other_nodes():
    leaves = [digest(str(i)) for i in range(11)]
    levels = manifest.build(leaves)
    for i in range(11):
        path = manifest.siblings(levels, i)
        changed = leaves[:i] + ["new"] + leaves[i + 1 :]
        assert manifest.copied_path("new", path) == tree(changed)[0]
        assert manifest.copied_path(leaves[i], path) == levels[-1][0]


def test_one_row_repeated_rows_missing_ids_and_no_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, leaf string"
    check = lambda rows: manifest.verify(spark.createDataFrame(rows, schema), {}).collect()
    [only] = check([(1, None, None, None, None, "clash")])
    assert only["leaf"] == only["subroot"] == only["root"] == leaf((1, None, None, None, None)) and only["proof_sha256"] == digest()
    same = [(None, "web", "en", 1, "x" * 100_000, "")] * 3 + [(5, "web", "en", 1, "", "")]
    found = check(same)
    assert len(found) == 4 and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1
    assert found[0]["root"] == tree([leaf(r[:5]) for r in same])[0]
    assert check([]) == []
