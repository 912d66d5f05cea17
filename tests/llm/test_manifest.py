"""The manifest against a tree built by hand."""

import hashlib

import pytest

from skymart.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, i):
    for nodes in levels[:-1]:
        start = i // 8 * 8
        yield "".join(nodes[start:i]), "".join(nodes[i + 1 : start + 8])
        i //= 8


def expected(rows):
    """(key, leaf, subroot, root, proof, folded root, verified) of (doc_id, text, lang, source, n_chars, found) rows."""
    trees = {}
    for doc, text, lang, source, size, found in rows:
        leaf, other = (row_digest(doc, source, lang, size, t) for t in (text, found))
        trees.setdefault(lang, []).append(((doc is not None, doc or 0, leaf), doc, leaf, other))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: levels_of([leaf for _, _, leaf, _ in sorted(trees[lang], key=lambda t: t[0])]) for lang in langs}
    top = levels_of([built[lang][-1][0] for lang in langs])
    for at, lang in enumerate(langs):
        for i, (_, doc, leaf, node) in enumerate(sorted(trees[lang], key=lambda t: t[0])):
            path = [*siblings(built[lang], i), *siblings(top, at)]
            proof = digest(*(before + after for before, after in path))
            for before, after in path:
                node = digest(before, node, after)
            yield doc, leaf, built[lang][-1][0], top[-1][0], proof, node, node == top[-1][0]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, tree string, position long, path string"


def docs_of(spark, rows):
    """The documents with further columns that are named like some of the operator's own."""
    return spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA)


@pytest.mark.parametrize("sizes", [(1,), (8,), (9,), (1, 64, 65), (3, 1, 8, 17, 2, 1, 1, 1, 1, 5)])
def test_trees_of_every_size(spark, sizes):
    """Made-up texts, of which some are changed; the languages include null and the empty one."""
    names = [None, "", "é", "z", "Z", "a", "ab", "b", "c", "d"]
    rows = [(100 * t + i, f"Text {i}", names[t], "s", i, f"Text {i}" if i % 3 else f"text {i}") for t, n in enumerate(sizes) for i in range(n)]
    found = [tuple(r) for r in manifest.verify(docs_of(spark, rows), "found").collect()]
    assert sorted(found) == sorted(expected(rows))


def test_nulls_and_repeated_rows(spark):
    """Made-up rows: null values, an empty text, equal rows, and equal keys with other texts."""
    rows = [(None, None, None, None, None, None), (None, "b", "en", None, 1, "b"), (5, "", "en", "s", 0, None), (5, "c", "en", "s", 1, "C"),
            *[(7, "same", "en", "s", 4, "same")] * 20]
    found = [tuple(r) for r in manifest.verify(docs_of(spark, rows), "found").collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)


def test_empty_table(spark):
    assert manifest.verify(docs_of(spark, []), "found").collect() == []
