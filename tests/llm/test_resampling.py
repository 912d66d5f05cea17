"""Resampling against a computation feature by feature."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from skymart.llm import jobs, resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(f.encode()) % 10000 for f in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]


def expected(docs, targets):
    """(doc_id, n_features, weight, score, rank) of (doc_id, text) rows."""
    found = [(doc, features(text)) for doc, text in docs]
    source, target = Counter(b for _, own in found for b in own), Counter(b for text in targets for b in features(text))
    gain = [math.floor(1000 * math.log((target[b] + 1) * (source.total() + 10000) / ((source[b] + 1) * (target.total() + 10000)))) for b in range(10000)]
    scored = []
    for doc, own in found:
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        scored.append((doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((row for row in scored if row[1] >= 39), key=lambda row: (-row[3], row[0] is not None, row[0] or 0))
    drawn = len(long) * 25 // 100
    ranked = [(*row, i + 1 if i < drawn else None) for i, row in enumerate(long)]
    return sorted(ranked + [(*row, None) for row in scored if row[1] < 39], key=str)


@pytest.mark.parametrize("head", [0, 3, 20_000])
def test_whole_table(spark, sf_small, monkeypatch, head):
    """The result does not hang on how much of the vocabulary is known beforehand."""
    monkeypatch.setattr(resampling, "HEAD_WORDS", head)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    targets = [r.text for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    found = [tuple(r) for r in jobs.resample_towards_benchmark(spark, sf_small).collect()]
    assert sorted(found, key=str) == expected(docs, targets)


def test_odd_rows(spark):
    """Made-up texts: null, empty, without a word, repeated rows, null keys, a very long word, and nothing to aim at."""
    long = " ".join(f"word{i % 7} Ärger{i}" for i in range(15))
    rows = [(None, None), (1, None), (2, ""), (3, "?! --"), (4, "x" * 100_000), (None, long), *[(5, long)] * 6, (6, long.upper())]
    docs = spark.createDataFrame([(*row, 0, "a") for row in rows], "doc_id long, text string, weight long, buckets string")
    target = spark.createDataFrame([(None,), ("",)], "text string")
    assert sorted((tuple(r) for r in resampling.resample(docs, target).collect()), key=str) == expected(rows, [])
    assert resampling.resample(docs.limit(0), target).collect() == []
