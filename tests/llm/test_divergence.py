"""Quality rules against counts taken word by word, and against labelled documents."""

import re
from collections import Counter

import pytest

from skymart.llm import divergence, jobs


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def found_counts(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words


def test_counts_of_a_whole_table_and_its_labels(spark, sf_mid):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    found = {r.doc_id: r for r in jobs.judge_quality(spark, sf_mid).collect()}
    assert {doc: found_counts(row) for doc, row in found.items()} == {doc: counts(text) for doc, text in texts.items()}
    assert all(row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words) for row in found.values())
    labels = [(r.quality, found[r.doc_id]) for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()]
    good = [row.kept for quality, row in labels if quality == 1 and not row.base_failed]
    bad = [row.kept for quality, row in labels if quality == 0]
    assert sum(good) >= 0.99 * len(good) > 100
    assert sum(bad) <= 0.05 * len(bad)


def test_odd_rows(spark):
    """Made-up texts: null, empty, blank, repeated, in no language and in a rare one, and a very long word."""
    prose = "the cat sat on the mat and the dog ran to the end of a road with some of the people who live there " * 2
    texts = [None, "", " \n\t", "é" * 50_000, prose, prose, "\n".join(["same line", "same line ", "same line", "", ""]), "a\x0bb\x1cc\x85d"]
    rows = [(i if i % 3 else None, text, lang, 1.0, "a") for i, text in enumerate(texts) for lang in ("en", "xx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, classes double, id string")
    found = divergence.judge(docs).collect()
    assert sorted(map(found_counts, found)) == sorted(counts(row[1]) for row in rows)
    assert divergence.judge(docs.limit(0)).collect() == []


def test_distance():
    a, b = divergence.np.array([1, 3]), divergence.np.array([2, 6])
    assert divergence.distance(a, b) == pytest.approx(0, abs=1e-7)
    assert divergence.distance(divergence.np.array([5, 0]), divergence.np.array([0, 1])) == pytest.approx(1)
