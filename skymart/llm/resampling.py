"""Importance resampling: draw the documents whose words and word pairs are most like those of target texts.

A feature falls into the bucket of its CRC-32. Frequent words come with their CRC states and frequent pairs with their
buckets, ready for every task; the CRC of any other feature is computed where it is met. So the vocabulary only saves
time: bucket totals are exact whatever it holds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.ranking import numbered
from skymart.llm.words import map_rows, small_batches
from skymart.session import stored

#: Most words and most pairs in the vocabulary, and the most bytes of one of them: at most 20 MB for every task.
HEAD_WORDS = 20_000
HEAD_PAIRS = 200_000
HEAD_BYTES = 80

#: Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Vocabulary:
    """Finds the buckets of a text's features, with what is known of frequent ones."""

    def __init__(self, words: list[bytes], pairs: list[bytes], buckets: int):
        self.buckets = buckets
        self.ids = {word: i for i, word in enumerate(words)}
        self.states = np.array([*map(crc32, words), 0], np.int64)
        self.spaced = np.array([*(crc32(b" ", crc32(word)) for word in words), 0], np.int64)
        known = {}
        for pair in pairs:
            first, second = pair.split()
            if first in self.ids and second in self.ids:
                known[self.ids[first] * len(words) + self.ids[second]] = crc32(pair) % buckets
        self.pairs = np.array([*sorted(known), np.iinfo(np.int64).max], np.int64)
        self.pair_buckets = np.array([*(known[pair] for pair in sorted(known)), 0], np.int64)

    def buckets_of(self, words: list[bytes]) -> np.ndarray:
        """The bucket of every word and of every two consecutive words."""
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        states, spaced = self.states[ids], self.spaced[ids]
        tail = np.flatnonzero(ids < 0)
        direct = [crc32(words[i]) for i in tail.tolist()]
        states[tail], spaced[tail] = direct, [crc32(b" ", state) for state in direct]
        both = np.where((ids[:-1] < 0) | (ids[1:] < 0), -1, ids[:-1] * len(self.ids) + ids[1:])
        place = np.searchsorted(self.pairs, both)
        paired = self.pair_buckets[place]
        rest = np.flatnonzero(self.pairs[place] != both)
        paired[rest] = [crc32(words[i + 1], state) % self.buckets for i, state in zip(rest.tolist(), spaced[rest].tolist(), strict=True)]
        return np.concatenate((states % self.buckets, paired))


def _frequent(counts: Counter, most: int) -> Counter:
    return Counter(dict(counts.most_common(most)))


def _most_frequent(counted: DataFrame, most: int) -> list[bytes]:
    """The features above the lowest frequency, in steps of a fifth, that no more than ``most`` of them reach."""
    step = F.floor(4 * F.log2("n"))
    held, least = 0, math.inf
    for at, n in sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += n
        if held > most:
            break
        least = at
    return [bytes(r.feature) for r in counted.filter(step >= least).select("feature").collect()]


def vocabulary(docs: DataFrame, text: str, buckets: int) -> Vocabulary:
    """The words and pairs that are frequent over all texts.

    A task forgets its rarest words and pairs whenever it holds too many, so its memory is bounded.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = Counter(), Counter()
        for batch in small_batches(batches):
            for value in batch.column(0):
                own = words_of(value.as_py())
                words.update(own)
                pairs.update(zip(own, own[1:]))
                if len(words) > 8 * HEAD_WORDS:
                    words = _frequent(words, HEAD_WORDS)
                if len(pairs) > 4 * HEAD_PAIRS:
                    pairs = _frequent(pairs, HEAD_PAIRS)
        for length, found in ((1, _frequent(words, HEAD_WORDS)), (2, Counter({b" ".join(p): n for p, n in _frequent(pairs, HEAD_PAIRS).items()}))):
            short = {feature: n for feature, n in found.items() if len(feature) <= HEAD_BYTES and n > 1}
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(short), pa.int32()), pa.array(short, pa.binary()), pa.array(short.values(), pa.int64())],
                                             ["length", "feature", "n"])

    found = stored(docs.select(text).mapInArrow(count, "length int, feature binary, n long").groupBy("length", "feature").agg(F.sum("n").alias("n")))
    words, pairs = (_most_frequent(found.filter(F.col("length") == length), most) for length, most in ((1, HEAD_WORDS), (2, HEAD_PAIRS)))
    return Vocabulary(words, pairs, buckets)


def features(docs: DataFrame, key: str | None, text: str, known: Vocabulary) -> DataFrame:
    """(id, buckets): the buckets of each text's features, as unsigned 16-bit numbers."""
    held = docs.sparkSession.sparkContext.broadcast(known)

    def find() -> Callable[..., tuple]:
        known = held.value

        def apply(k: int | None, t: str | None) -> tuple:
            words = words_of(t)
            return k, known.buckets_of(words).astype(np.uint16).tobytes() if words else b""
        return apply

    return map_rows(docs.select((F.col(key) if key else F.lit(None)).cast("long"), text), find, "id long, buckets binary")


def bucket_totals(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in small_batches(batches):
            totals += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint16), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for bucket, n in found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, how much more often the target's features fall into it: whole thousandths of a natural logarithm."""
    size, source_all, target_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (source_all + size) / ((s + 1) * (target_all + size))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 25,
             least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """One row per document: ``key``, n_features, weight, score and rank, all whole numbers.

    ``target`` has its texts in the column ``text`` too. A document's weight is the mean gain of its features, rounded
    down; 0 without features. The score adds noise that hangs on ``seed`` and the key only, so the ``percent`` highest
    scores among documents of ``least_words`` words are a weighted draw without replacement. They are ranked from 1,
    equal scores by key, nulls first; rank is null for the others. A null text has no words, and a null key draws
    like an empty one. Repeated rows are drawn each on its own. There can be 65,536 ``buckets`` at most.
    """
    known = vocabulary(docs, text, buckets)
    found = stored(features(docs, key, text, known))
    gain = gains(bucket_totals(found, buckets), bucket_totals(features(target, None, text, known), buckets))

    def weigh() -> Callable[..., tuple]:
        def apply(k: int | None, held: bytes) -> tuple:
            own = gain[np.frombuffer(held, np.uint16)]
            return k, len(own), int(own.sum()) // max(len(own), 1)
        return apply

    weighed = map_rows(found, weigh, "id long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise).withColumn("long", F.col("n_features") >= 2 * least_words - 1))
    ranked = numbered(scored, "long", [F.desc("score"), F.asc_nulls_first("id")])
    is_drawn = F.col("long") & (F.col("position") < F.floor(F.col("n") * percent / 100))
    return ranked.select(F.col("id").alias(key), "n_features", "weight", "score", F.when(is_drawn, F.col("position") + 1).alias("rank"))
