"""Removal of long passages that an earlier document already has, found by recompression.

Every text is rewritten in rounds: runs of one word, then pairs of neighbouring symbols, get names that depend only
on what they stand for. Equal passages therefore end up with equal symbols inside, whatever surrounds them, and
symbols that several documents share show where long repeats can be. Only there are passages compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.words import map_rows, mix, run_codes, word_codes, words_of
from skymart.session import stored

#: Rounds of pair naming; a pair named in round r covers at most 2 ** r words.
ROUNDS = 2
#: So many words at either end of a passage may belong to symbols that reach beyond it: 3 to a run of one word that
#: goes on outside, and 1 and 3 to the pairs of the two rounds.
EDGE = 7


def symbols(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the symbols that a text's word codes are rewritten to, and the place of each one's first word."""
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    ends = np.append(starts[1:], len(codes))
    names = np.where(ends - starts > 1, mix(codes[starts]), codes[starts])
    for r in range(1, ROUNDS + 1):
        left = mix(names + np.uint64(r)) >> np.uint64(63) == 0
        joined = np.flatnonzero(left[:-1] & ~left[1:] & (ends[1:] - starts[:-1] <= 1 << r))
        names[joined] = mix(names[joined] * np.uint64(3) + mix(names[joined + 1]) + np.uint64(r))
        stay = np.ones(len(names), bool)
        stay[joined + 1] = False
        names, starts = names[stay], starts[stay]
        ends = np.append(starts[1:], len(codes))
    return names, starts


def anchors(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places that two texts with a common passage of ``window`` words both choose in it: names, and the first and
    last start that a window around each can have.

    Chosen are the symbols with the smallest name in any stretch of about half a window. The middle of a passage is
    such a stretch, so one of them starts there, and the words next to it that are surely in the passage too give it
    a name that is hardly ever shared by chance. A longer run of one word is named by that word.
    """
    names, starts = symbols(codes)
    ends = np.append(starts[1:], len(codes))
    stretch, longest = window // 2 - 1, 1 << ROUNDS
    side = (window - stretch) // 2
    over_words = np.lib.stride_tricks.sliding_window_view(np.repeat(names, ends - starts), stretch).min(1)
    chosen = np.isin(names, over_words)
    names, starts, ends = names[chosen], starts[chosen], ends[chosen]
    before, latest = side - longest + 1, side + stretch - 1
    around = run_codes(codes, before + window - latest)
    run = ends - starts > longest
    inside = (starts >= before) & (starts - before < len(around))
    named = np.where(run, names, around[np.clip(starts - before, 0, len(around) - 1)])
    first = np.where(run, starts - window + 1, starts - latest)
    last = np.where(run, ends - 1, starts - before)
    keep = run | inside
    return named[keep], np.maximum(first[keep], 0), np.minimum(last[keep], len(codes) - window)


def _suspect_starts(codes: np.ndarray, shared: list[int], window: int) -> np.ndarray:
    """Starts of the windows that hold a shared anchor."""
    names, first, last = anchors(codes, window)
    hit = np.isin(names, np.array(shared, np.int64).view(np.uint64)) & (first <= last)
    change = np.zeros(len(codes) + 1, np.int32)
    np.add.at(change, first[hit], 1)
    np.add.at(change, last[hit] + 1, -1)
    return np.flatnonzero(np.cumsum(change[: len(codes) - window + 1]) > 0)


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _cut(words: list[bytes], starts: list[int], window: int) -> list[bytes]:
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.array(starts) + window, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def _first_holders(found: DataFrame, what: str) -> DataFrame:
    """(what, first): the smallest id with each value that several ids have."""
    seen = found.groupBy(what).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return seen.filter("first < last").select(what, "first")


def repeated_passages(docs: DataFrame, key: str, text: str, window: int) -> tuple[DataFrame, DataFrame]:
    """Every document with n_words, sha256 and whether all of it repeats an earlier one; and, for those with
    repeated passages only, (id, text, starts) with the first word of each repeated window.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def rewrite() -> Callable[..., tuple]:
        def apply(k: int, t: str | None) -> tuple:
            words = words_of(t)
            names = anchors(word_codes(words), window)[0] if len(words) >= window else np.empty(0, np.uint64)
            whole = xxhash.xxh3_128_digest(b" ".join(words)) if len(words) >= window else None
            return k, len(words), _digest(words), whole, np.unique(names).view(np.int64).tolist()
        return apply

    rewritten = stored(map_rows(texts, rewrite, "id long, n_words long, sha256 string, whole binary, names array<long>"))
    copies = rewritten.filter("whole is not null").select("id", "whole").join(
        _first_holders(rewritten.filter("whole is not null"), "whole"), "whole").filter("id > first").select("id", F.lit(True).alias("copy"))
    summary = stored(rewritten.select("id", "n_words", "sha256").join(copies, "id", "left"))

    named = (rewritten.join(copies, "id", "left_anti").select("id", F.explode("names").alias("name")))
    shared = named.join(_first_holders(named, "name"), "name").groupBy("id").agg(F.collect_list("name").alias("names"))
    suspects = stored(texts.join(shared, "id"))

    def windows() -> Callable[..., tuple | None]:
        def apply(k: int, t: str, names: list[int]) -> tuple | None:
            codes = word_codes(words_of(t))
            starts = _suspect_starts(codes, names, window)
            return k, starts.tolist(), run_codes(codes, window)[starts].view(np.int64).tolist()
        return apply

    placed = stored(map_rows(suspects, windows, "id long, start array<int>, code array<long>"))
    placed = placed.select("id", F.explode(F.arrays_zip("start", "code")).alias("at")).select("id", "at.*")
    repeated = (placed.join(_first_holders(placed, "code"), "code").filter("id > first")
                .groupBy("id").agg(F.collect_list("start").alias("starts")))
    return summary, suspects.select("id", "text").join(repeated, "id")


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """One row per document: ``key``, n_words, n_removed, kept_sha256 and kept.

    A word goes if it lies in ``window`` consecutive words that also start somewhere in a document with a smaller
    key; passages are judged on the texts as given. Words are case sensitive. kept_sha256 is of the words left,
    joined by one space; ``kept`` is that text if anything was removed, else null. Null texts and texts without
    words have no words. Keys must be unique whole numbers.
    """
    if window < 4 * EDGE:
        raise ValueError(f"window must be {4 * EDGE} words or more")
    summary, cut = repeated_passages(docs, key, text, window)

    def remove() -> Callable[..., tuple]:
        def apply(k: int, t: str, starts: list[int]) -> tuple:
            left = _cut(words_of(t), starts, window)
            return k, len(left), _digest(left), b" ".join(left).decode("utf-8", "replace")
        return apply

    rest = map_rows(cut, remove, "id long, n_left long, left_sha256 string, kept string")
    empty = hashlib.sha256(b"").hexdigest()
    return summary.join(rest, "id", "left").select(
        F.col("id").alias(key), "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce(F.col("n_words") - F.col("n_left"), F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), empty).otherwise(F.coalesce("left_sha256", "sha256")).alias("kept_sha256"),
        F.when(F.col("copy"), "").otherwise(F.col("kept")).alias("kept"))
