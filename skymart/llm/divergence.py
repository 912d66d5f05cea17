"""Quality rules: repetition counts, and how far a text's characters and words stray from those of its language.

A language's reference holds the shares of its common words over all its documents, and of character classes in the median
document. Texts are compared with it by Jensen-Shannon distance, which is 0 for equal shares and 1 for disjoint ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.words import map_rows, run_codes, word_codes, words_of
from skymart.session import stored

#: Words of a language that are counted each on its own; all others count as one.
COMMON_WORDS = 100
#: Words that a language needs in all its documents for a reference of its own, and the most languages that have one.
LEAST_LANGUAGE_WORDS = 2_000
MOST_LANGUAGES = 1_000
#: Characters outside words, and the symbols that are counted.
BLANKS, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"

#: Class of each UTF-8 byte; later bytes of a character have none.
CLASSES = ["blank", "vowel", "consonant", "capital", "digit", "stop", "symbol", "other letter", "none"]


def _class_of(byte: int) -> str:
    char = chr(byte)
    if byte > 127:
        return "none" if byte < 192 else "other letter"
    for name, chars in (("blank", "\t\n\v\f\r "), ("vowel", "aeiou"), ("stop", ".,;:!?'\"()-")):
        if char in chars:
            return name
    return "digit" if char.isdigit() else "capital" if char.isupper() else "consonant" if char.islower() else "symbol"


_CLASS_OF_BYTE = np.array([CLASSES.index(_class_of(byte)) for byte in range(256)])


class Measures(NamedTuple):
    """What one text gives: counts, characters by class, and the distance from the words of its language."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    classes: list[int]
    word_distance: float | None


class CommonWords(NamedTuple):
    """A language's common words, each with its number, and how often they and all other words occur."""

    bins: dict[bytes, int]
    counts: np.ndarray


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, by logarithms to the base 2."""
    a, b = a / a.sum(), b / b.sum()
    middle = (a + b) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        return float(np.sqrt(max(0.0, (np.nansum(a * np.log2(a / middle)) + np.nansum(b * np.log2(b / middle))) / 2)))


def class_counts(raw: bytes) -> np.ndarray:
    """Characters of each class but the last."""
    return np.bincount(_CLASS_OF_BYTE, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), len(CLASSES))[:-1]


def word_counts(words: list[bytes], bins: dict[bytes, int]) -> np.ndarray:
    """Occurrences of each common word, then of all others."""
    return np.bincount([bins.get(word, len(bins)) for word in words], minlength=len(bins) + 1)


def repetition(text: str, words: list[bytes]) -> tuple[int, int, int, int]:
    """Characters in words, symbols, lines with a word that repeat an earlier line, and words in repeated runs of eight."""
    raw = text.encode("utf-8", "surrogatepass")
    blanks = len(raw) - len(raw.translate(None, BLANKS))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = Counter(line for line in raw.split(b"\n") if line.strip(BLANKS))
    runs = run_codes(word_codes(words), 8)
    _, first, times = np.unique(runs, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.flatnonzero(times[first] > 1) if len(runs) else np.empty(0, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + 8, -1)
    return len(text) - blanks, symbols, sum(lines.values()) - len(lines), int(np.count_nonzero(np.cumsum(edges)[:-1]))


def common_words(docs: DataFrame, text: str, lang: str) -> dict[str, CommonWords]:
    """The words that occur most in each language, over all of its documents."""
    words = docs.select(F.col(lang).cast("string").alias("lang"), F.explode(F.split(text, r"[\x20\x09-\x0D]+")).alias("word"))
    counts = stored(words.filter("lang is not null and word != ''").groupBy("lang", "word").agg(F.count("*").alias("n")))
    totals = (counts.groupBy("lang").agg(F.sum("n").alias("total")).filter(F.col("total") >= LEAST_LANGUAGE_WORDS)
              .orderBy(F.desc("total"), "lang").limit(MOST_LANGUAGES))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= COMMON_WORDS).join(totals, "lang")
    found = {}
    for row in top.groupBy("lang", "total").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("n")).collect():
        found[row.lang] = CommonWords({word.encode("utf-8", "surrogatepass"): i for i, word in enumerate(row.words)},
                                      np.array([*row.n, row.total - sum(row.n)], np.float64))
    return found


def measure(text: str | None, lang: str | None, common: dict[str, CommonWords]) -> Measures:
    """All measures of a text. In no language with common words, it takes the nearest of those that have them."""
    text = text or ""
    words = words_of(text)
    candidates = [common[lang]] if lang in common else common.values()
    nearest = min((distance(word_counts(words, c.bins), c.counts) for c in candidates), default=None) if words else None
    classes = class_counts(text.encode("utf-8", "surrogatepass")).tolist()
    return Measures(len(words), *repetition(text, words), classes, nearest)


def class_references(measured: DataFrame) -> dict[str, np.ndarray]:
    """The share of every character class in the median document of each language, by documents that pass the counts."""
    size = F.aggregate("classes", F.lit(0).cast("long"), lambda total, n: total + n)
    shares = [F.percentile_approx(F.col("classes")[i] / size, 0.5, 1000).alias(name) for i, name in enumerate(CLASSES[:-1])]
    rows = measured.filter("lang is not null and not base_failed").groupBy("lang").agg(F.sum("n_words").alias("total"), *shares)
    largest = rows.filter(F.col("total") >= LEAST_LANGUAGE_WORDS).orderBy(F.desc("total"), "lang").limit(MOST_LANGUAGES)
    return {row.lang: np.array(row[2:]) for row in largest.collect()}


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", least_words: int = 20,
          most_repeated: int = 30, judged_words: int = 40, word_limit: float = 0.48, class_limit: float = 0.3) -> DataFrame:
    """One row per document: ``key``, its counts, word_distance, class_distance, base_failed and kept.

    Documents of fewer than ``least_words`` words, or with over ``most_repeated`` percent of their words in runs of eight
    that occur twice or more, fail the counts. Others are dropped if their words are further than ``word_limit`` from
    those of their language, or their character classes further than ``class_limit``; but only from ``judged_words``
    words on, since a short text strays by chance. A document whose language is null or too rare for a reference is
    compared with the nearest; if there are no references, the distances are null and the counts alone decide. Null and
    empty texts have no words and fail. Repeated rows are judged each on its own.
    """
    held = docs.sparkSession.sparkContext.broadcast(common_words(docs, text, lang))

    def measures() -> Callable[..., tuple]:
        return lambda k, t, language: (k, language, *measure(t, language, held.value))

    schema = ("id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
              " classes array<long>, word_distance double")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = stored(map_rows(docs.select(F.col(key).cast("long"), text, F.col(lang).cast("string")), measures, schema).withColumn("base_failed", failed))
    references = class_references(measured)

    def compare() -> Callable[..., tuple]:
        def apply(language: str | None, classes: list[int], *others: object) -> tuple:
            known = [references[language]] if language in references else references.values()
            counts = np.array(classes)
            return *others, min((distance(counts, r) for r in known), default=None) if counts.any() else None
        return apply

    results = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "word_distance", "base_failed"]
    types = ", ".join(f"{name} {measured.schema[name].dataType.simpleString()}" for name in results)
    compared = map_rows(measured.select("lang", "classes", *results), compare, f"{types}, class_distance double")
    strays = (F.col("n_words") >= judged_words) & ((F.col("word_distance") > word_limit) | (F.col("class_distance") > class_limit))
    return compared.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strays, F.lit(False))).withColumnRenamed("id", key)
