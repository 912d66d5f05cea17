"""Personal data in texts: fixed patterns, and identifiers found through the words that introduce them.

Matches of the fixed patterns are seeds. The words before a seed form a lexical pattern; patterns and the values
that they introduce make a graph over which trust passes back and forth, and values that trusted patterns
introduce count as personal data wherever they occur, though no fixed pattern matches them.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm import spans
from skymart.llm.words import map_rows
from skymart.session import checkpointed

KINDS = ["email", "ip", "card", "phone"]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Values that may be identifiers: seven digits or more with separators between them; account numbers in groups of four;
#: and seven letters and digits or more, four of them digits, with hyphens between them.
VALUE = re.compile(r"""[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?![\w-])
    |[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}(?:\x20?(?=[A-Z]{0,30}[0-9])[A-Z0-9]{4})+(?:\x20?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?(?![\w-])
    |(?=(?:[A-Za-z-]*[0-9]){4})(?=[0-9-]*[A-Za-z])[A-Za-z0-9](?:-?[A-Za-z0-9]){6,}(?![\w-])""", re.VERBOSE)
LIKELY = re.compile(rf"(?<![\w.+-])(?:{VALUE.pattern})", re.VERBOSE)
#: No identifier is longer.
LONGEST = 64
#: Letters and hyphens up to a digit, and where in them a value can start.
TO_DIGIT = re.compile(r"(?<![A-Za-z-])[A-Za-z-]*+[0-9]")
START = re.compile(r"(?<![^\W_])[A-Za-z0-9]")
#: The two words before a place, read backwards from there.
BACKWARDS = re.compile(r"\W*+([^\W\d_]++)\W++([^\W\d_]++)")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the email pattern, found from each at sign so that texts without one cost nothing."""
    end = 0
    while (at := text.find("@", end)) >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = EMAIL.match(text, start)
        end = match.end() if match else at + 1
        if match:
            yield start, end


def _in_byte(part: str) -> bool:
    return len(part := part.lstrip("0")) < 4 and int(part or 0) <= 255


def seeds(text: str) -> list[tuple[int, int, str, int]]:
    """(start, rank, kind, end) of every match of the fixed patterns that holds its kind's conditions."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(_in_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        if len(m[0]) >= 14 and 14 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(start, rank, KINDS[rank], end) for start, rank, end in sorted(found)]


def instances(text: str, base: list[tuple[int, int, str, int]]) -> Iterator[tuple[int, int, str, str, bool]]:
    """(start, end, value, pattern, is seed) of every seed and likely identifier that two words introduce."""
    taken = [(start, end) for start, _, _, end in base]
    starts, reach = [start for start, _ in taken], [-1, *accumulate((end for _, end in taken), max)]
    free = [m.span() for m in LIKELY.finditer(text) if len(m[0]) <= LONGEST and reach[bisect_left(starts, m.end())] <= m.start()]
    backwards = text[::-1] if taken or free else ""
    for seed, places in ((True, taken), (False, free)):
        for start, end in places:
            if before := BACKWARDS.match(backwards, len(text) - start):
                yield start, end, text[start:end], f"{before[2][::-1]} {before[1][::-1]}".lower(), seed


def occurrences(text: str, lengths: list[int]) -> Iterator[tuple[int, int, str]]:
    """(start, end, value) of everything of the given ``lengths``, ascending, that has the form of an identifier.

    Unlike the likely identifiers these overlap, so that a value is also found next to other numbers.
    """
    for start in (first.start() for run in TO_DIGIT.finditer(text) for first in START.finditer(text, *run.span())):
        for length in lengths:
            if (end := start + length) > len(text):
                break
            if not text[end : end + 1].isalnum() and VALUE.fullmatch(text, start, end):
                yield start, end, text[start:end]


def trusted_values(links: DataFrame, rounds: int, min_seeds: int, trust: float) -> DataFrame:
    """Values, not seeds, that patterns of at least ``trust`` introduce.

    ``links`` has pattern, value and seed. A pattern is worth the mean worth of its distinct values, and is
    used only if ``min_seeds`` of them are seeds; a value is worth as much as its best pattern, a seed 1.
    """
    links = checkpointed(links.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    worth = links.select("value", F.col("seed").cast("double").alias("worth")).groupBy("value").agg(F.max("worth").alias("worth"))
    for _ in range(rounds):
        patterns = (links.join(worth.select("value", "worth"), "value").groupBy("pattern").agg(F.avg("worth").alias("score"), F.count_if("seed").alias("seeds"))
                    .filter(F.col("seeds") >= min_seeds))
        worth = checkpointed(links.join(patterns, "pattern", "left").groupBy("value").agg(
            F.max(F.when(F.col("seed"), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))).alias("worth"), F.max("seed").alias("seed")))
    return worth.filter(~F.col("seed") & (F.col("worth") >= trust)).select("value")


def find_personal(docs: DataFrame, key: str = "doc_id", text: str = "text", rounds: int = 3, min_seeds: int = 5,
                  trust: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``base`` spans of the fixed patterns and ``found`` spans with the
    contextual ones, of kind ``context``, added. Those are all occurrences of the trusted values outside ``base`` spans.

    Null and empty texts have no spans. ``key`` must be unique.
    """
    kind = docs.schema[key].dataType.simpleString()
    places = "array<struct<start: long, end: long, value: string, pattern: string, seed: boolean>>"

    def scan() -> Callable[..., tuple]:
        def apply(k: object, t: str | None) -> tuple:
            base = seeds(t or "")
            return (k, [dict(zip(("start", "rank", "kind", "end"), s, strict=True)) for s in base],
                    [dict(zip(("start", "end", "value", "pattern", "seed"), s, strict=True)) for s in instances(t or "", base)])
        return apply

    scanned = checkpointed(map_rows(docs.select(key, text), scan, f"{key} {kind}, base {spans.SPANS}, places {places}"))
    trusted = checkpointed(trusted_values(scanned.select(F.explode("places").alias("at")).select("at.*"), rounds, min_seeds, trust))
    lengths = sorted(row[0] for row in trusted.select(F.char_length("value")).distinct().collect())

    def look_up() -> Callable[..., tuple | None]:
        def apply(k: object, t: str | None) -> tuple | None:
            met = [dict(zip(("start", "end", "value"), s, strict=True)) for s in occurrences(t or "", lengths)]
            return (k, met) if met else None
        return apply

    met = map_rows(docs.select(key, text), look_up, f"id {kind}, met array<struct<start: long, end: long, value: string>>")
    hidden = met.select("id", F.explode("met").alias("at")).select("id", "at.*").join(trusted, "value")
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), F.lit("context").alias("kind"), "end")
    more = hidden.groupBy("id").agg(F.collect_set(span).cast(spans.SPANS).alias("more"))
    outside = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] <= m["start"]) & (m["end"] <= b["end"])))
    return scanned.join(more, F.col(key) == F.col("id"), "left").select(
        key, "base", F.concat("base", F.coalesce(outside, spans.none())).alias("found"))


def masked(text: str, places: list[tuple[int, int]], mark: str) -> str:
    """The text with every character between the given places replaced."""
    parts, at = [], 0
    for start, end in sorted(places):
        parts += [text[at:start], mark * (end - max(at, start))]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal(docs: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "*") -> DataFrame:
    """The documents with each character of their personal data replaced by ``mark``.

    Texts keep their lengths; null texts stay null, and all rows and other columns stay as they are.
    """
    found = find_personal(docs, key, text).filter(F.size("found") > 0).select(F.col(key).alias("__id"), F.col("found").alias("__found"))

    @F.arrow_udf("string")
    def mask(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array([t.as_py() and masked(t.as_py(), list(zip(a.as_py(), b.as_py(), strict=True)), mark)
                         for t, a, b in zip(texts, starts, ends, strict=True)], pa.string())

    joined = docs.join(found, F.col(key) == F.col("__id"), "left")
    # Only texts with personal data leave the JVM.
    hidden = mask(F.when(F.col("__found").isNotNull(), F.col(text)), F.col("__found.start"), F.col("__found.end"))
    return joined.withColumn(text, F.coalesce(hidden, F.col(text))).drop("__id", "__found")
