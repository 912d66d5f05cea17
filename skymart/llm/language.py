"""Language identification in two steps: the language family first, then the language within it.

Texts become counts of hashed letter bigrams and trigrams. One linear support vector machine per pair of
families picks the family, and one per pair of its languages tells those close relatives apart. They always pick
one of the languages taught; how familiar a text's letters are in it tells whether the text is in that language at all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.words import map_rows

UNDETERMINED = "und"
BINS = 4096

#: Language codes by family. A language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "semitic": ["ar", "he", "mt"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "uralic": ["et", "fi", "hu"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


_tables: dict[str, np.ndarray] = {}


def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    if "letters" not in _tables:
        _tables["letters"] = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), np.bool_, 0x110000)
    return _tables["letters"]


def features(text: str | None) -> np.ndarray | None:
    """Unit vector of the text's hashed letter bigrams and trigrams; None if it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    points = np.concatenate(([0], np.where(letter, points, 0), [0])).astype(np.uint32)
    pairs = points[:-1] * np.uint32(0x9E3779B1) + points[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + points[2:] * np.uint32(0x27D4EB2F) + np.uint32(1)
    inside = points[1:-1] != 0
    bins = np.concatenate((pairs[:-1][inside], triples[inside])) * np.uint32(0x165667B1) >> np.uint32(20)
    counts = np.sqrt(np.bincount(bins, minlength=BINS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def linear_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights, bias last, that minimise the squared hinge loss with classes weighted equally."""
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        moved = ahead - 0.25 * (penalty * ahead - 2 * (share * slack * y) @ x)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


@dataclass(frozen=True)
class Choice:
    """Tells named classes apart by one linear separator for each pair of them."""

    names: list[str]
    separators: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Choice:
        names = sorted(set(labels.tolist()))
        rows = [linear_svm(x[chosen := np.isin(labels, pair)], labels[chosen] == pair[0]) for pair in combinations(names, 2)]
        return cls(names, np.array(rows, np.float32).reshape(len(rows), BINS + 1))

    def pick(self, x: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs, ties to the larger total, and its confidence in its closest pair."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        sure = 1 / (1 + np.exp(-4.0 * (self.separators[:, :-1] @ x + self.separators[:, -1])))
        against = np.full((len(self.names), len(self.names)), np.nan)
        for (i, j), p in zip(combinations(range(len(self.names)), 2), sure.tolist(), strict=True):
            against[i, j], against[j, i] = p, 1 - p
        best = np.lexsort((np.nansum(against, 1), np.nansum(against > 0.5, 1)))[-1]
        return self.names[best], float(np.nanmin(against[best]))


@dataclass(frozen=True)
class LanguageModel:
    """The family choice, for each family the choice among its languages, and what is usual in each language.

    ``usual`` has the logarithm of how much more often than by chance each bin occurs in a language's texts.
    """

    family: Choice | None
    members: dict[str, Choice]
    usual: dict[str, np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        x = features(text) if self.family else None
        if x is None:
            return UNDETERMINED, 0.0
        family, sure = self.family.pick(x)
        language, within = self.members[family].pick(x)
        return language, sure * within

    def familiarity(self, text: str | None) -> float:
        """Mean over the text's bigrams and trigrams of how usual they are in its predicted language.

        About 0 or less where letters follow each other as by chance or as in another language, and minus infinity
        for a text without letters. The mean does not depend on the text's length.
        """
        x = features(text) if self.family else None
        if x is None:
            return -np.inf
        return float(x**2 @ self.usual[self.members[self.family.pick(x)[0]].pick(x)[0]])


def usual_bins(x: np.ndarray) -> np.ndarray:
    """Logarithm of each bin's mean share in the texts over its share by chance; unseen bins are rare, not impossible."""
    return np.log(((x**2).mean(0) * BINS + 0.05) / 1.05)


def drawn(key: Column, share: Column) -> Column:
    """Whether a row is in a sample of this share of all rows, by hashes of its key; a trillionth is not too small a share."""
    millionths = F.pmod(F.xxhash64(key), F.lit(1_000_000)) + F.pmod(F.xxhash64(key, F.lit(0)), F.lit(1_000_000)) / 1_000_000
    return millionths < 1_000_000 * share


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_rows: int = 2000) -> LanguageModel:
    """Learn from labelled texts; rows with a null text or language and texts without letters teach nothing.

    About ``sample_rows`` rows, spread evenly over the languages and chosen by a hash of ``key``, are learned
    from; their whole texts count. Without any usable row the model answers ``und`` for every text.
    """
    labelled = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel(None, {}, {})
    shares = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample_rows / len(sizes) / n))))
    sample = labelled.filter(drawn(F.col(key), shares[F.col(lang)])).select(text, lang)

    def vectors() -> Callable[..., tuple | None]:
        return lambda t, label: None if (x := features(t)) is None else (label, x.tobytes())

    rows = sorted(map(tuple, map_rows(sample, vectors, "lang string, vector binary").collect()))
    if not rows:
        return LanguageModel(None, {}, {})
    labels = np.array([row[0] for row in rows], object)
    x = np.stack([np.frombuffer(row[1], np.float32) for row in rows])
    families = np.array([FAMILY_OF.get(label, label) for label in labels], object)
    return LanguageModel(Choice.fit(x, families), {f: Choice.fit(x[families == f], labels[families == f]) for f in set(families)},
                         {name: usual_bins(x[labels == name]) for name in set(labels)})


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, lang_pred and score from 0 to 1.

    A text that is null, empty or without letters is ``und`` with score 0. Repeated rows are answered each.
    """
    kind = docs.schema[key].dataType.simpleString()

    def predict() -> Callable[..., tuple]:
        return lambda k, t: (k, *model.predict(t))

    return map_rows(docs.select(key, text), predict, f"{key} {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float, text: str = "text") -> DataFrame:
    """The documents, all columns unchanged, with a familiarity of at least ``least`` in one of the model's languages."""
    accepts = F.udf(lambda t: model.familiarity(t) >= least, "boolean", useArrow=True)
    return docs.filter(accepts(text))
