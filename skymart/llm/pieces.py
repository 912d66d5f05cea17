"""Encoding texts to the pieces of a SentencePiece byte-pair model, and decoding them.

Words not met before are strung together and indexed by a suffix array, in which every piece of the model finds all
of its occurrences by binary search. The occurrences, sorted by where they end, are the edges of a graph; relaxing
them in that order settles the last piece of every beginning of every word, and so the encoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from skymart.llm.words import map_rows, small_batches

SPACE = "▁"
#: Characters of new words that one suffix array covers.
CHUNK = 200_000
#: Words that are relaxed one by one once so few are left that go on: arrays do not pay for them.
FEW = 8


def merged(symbols: list[str], ranks: dict[str, int]) -> list[str]:
    """Byte-pair encoding by definition: merge the pair of lowest rank, leftmost first, until none is known."""
    # The last entry is an empty symbol, which joins nothing. Merged symbols become None, and their pairs in the heap void.
    symbols: list[str | None] = [*symbols, ""]
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    heap = [(ranks[a + b], i) for i, (a, b) in enumerate(pairwise(symbols[:-1])) if a + b in ranks]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        if symbols[i] is None or not symbols[j := after[i]] or ranks.get(symbols[i] + symbols[j]) != rank:
            continue
        symbols[i], symbols[j], after[i] = symbols[i] + symbols[j], None, after[j]
        before[after[i]] = i
        for first in (before[i], i):
            if first >= 0 and symbols[after[first]] and (known := ranks.get(symbols[first] + symbols[after[first]])) is not None:
                heappush(heap, (known, first))
    return [s for s in symbols if s]


class PieceModel:
    """The pieces of a model and how merging makes them, as arrays that travel to every task.

    Only byte-pair models that keep texts as they are, mark spaces and fall back to bytes are supported.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        own = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.bytes_from = model.piece_to_id("<0x00>")
        self.text_of = [bytes([i - self.bytes_from]) if model.is_byte(i) else b"" if model.is_control(i) else model.id_to_piece(i).encode()
                        for i in ids]
        order = sorted(own, key=lambda i: (-model.get_score(i), i))
        self.ranks = {model.id_to_piece(i): int(-model.get_score(i)) for i in order}
        self.id_of = {model.id_to_piece(i): i for i in own}
        words = {p: r for p, r in self.ranks.items() if len(p) == 1 or p.strip(SPACE)}
        halves = {p: self._halves(p, words) for p in words if len(p) > 1}
        pieces = [p for p in words if len(p) == 1 or len(halves[p]) == 2]
        place = {p: i for i, p in enumerate(pieces)}
        self.ids = np.array([self.id_of[p] for p in pieces] + [-1], np.int32)
        self.lengths = np.array([len(p) for p in pieces] + [1], np.int64)
        self.longest = int(self.lengths.max())
        self.points = np.zeros((len(pieces), self.longest), np.uint32)
        for i, p in enumerate(pieces):
            self.points[i, : len(p)] = list(map(ord, p))
        self.rank = np.array([words[p] if len(p) > 1 else -1 for p in pieces] + [-1], np.int64)
        self.left, self.right = (np.array([place[halves[p][side]] if len(p) > 1 else -1 for p in pieces] + [-1], np.int64) for side in (0, 1))
        pairs = self.left * len(self.rank) + self.right
        made = np.flatnonzero(self.left >= 0)
        self.pair_keys = np.sort(pairs[made])
        self.pair_ranks = self.rank[made][np.argsort(pairs[made])]

    @staticmethod
    def _halves(piece: str, ranks: dict[str, int]) -> list[str]:
        """What merging makes of a piece's characters just before the piece itself: two parts, if it can be made."""
        parts = {piece[a:b] for a in range(len(piece)) for b in range(a + 2, len(piece) + 1)} - {piece}
        return merged(list(piece), {part: ranks[part] for part in parts & ranks.keys()})

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbouring pieces as it is.

        Undoes the merges inside both, last one first, and looks for a merge across the border that would have
        come before. The unknown character, the last place, merges with nothing.
        """
        apart = np.ones(len(left), bool)
        open_, limit = np.arange(len(left)), np.full(len(left), np.iinfo(np.int64).max)
        while len(open_):
            keys = left * len(self.rank) + right
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            crossed = (self.pair_keys[at] == keys) & (self.pair_ranks[at] < limit)
            apart[open_[crossed]] = False
            a, b = self.rank[left], self.rank[right]
            go_left = a > b
            on = ~crossed & (np.maximum(a, b) >= 0)
            limit = np.where(go_left, a, b + 1)[on]
            left, right = np.where(go_left, self.right[left], left)[on], np.where(go_left, right, self.left[right])[on]
            open_ = open_[on]
        return apart

    @cached_property
    def _merges(self) -> tuple[dict[int, int], list[int], list[int], list[int]]:
        return dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist(), strict=True)), self.rank.tolist(), self.left.tolist(), self.right.tolist()

    def stays_apart(self, left: int, right: int) -> bool:
        """``stay_apart`` for a single pair."""
        pairs, rank, left_of, right_of = self._merges
        limit = len(rank) * len(rank)
        while pairs.get(left * len(rank) + right, limit) >= limit:
            a, b = rank[left], rank[right]
            if a < 0 and b < 0:
                return True
            limit, left, right = (a, right_of[left], right) if a > b else (b + 1, left, left_of[right])
        return False


def suffix_array(points: np.ndarray, depth: int) -> np.ndarray:
    """Places of a text in the order of their next ``depth`` characters at least."""
    # Few characters occur, so that many fit side by side into one number, and then as many ranks.
    occurs = np.zeros(int(points.max()) + 1, np.int64)
    occurs[points] = 1
    rank, step = np.cumsum(occurs)[points], 1
    while True:
        bits = int(rank.max()).bit_length()
        key, span = rank, step
        for _ in range(63 // bits - 1):
            if span < depth:
                key = key << bits
                key[:-span] |= rank[span:]
                span += step
        order = np.argsort(key)
        if span >= depth:
            return order
        ordered = key[order]
        rank = np.empty_like(key)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        step = span


def occurrences(model: PieceModel, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and first character of every occurrence of every piece in a text."""
    order = suffix_array(points, model.longest)
    padded = np.concatenate((points, np.zeros(model.longest, points.dtype)))
    inside = np.arange(model.longest) < model.lengths[:-1, None]

    def bound(rows: np.ndarray, low: np.ndarray, after_equal: bool) -> np.ndarray:
        """First place in the order, from ``low`` on, whose text does not come before each piece, or else after it."""
        high, at = np.full(len(rows), len(order)), np.arange(len(rows))
        pieces, within = model.points[rows], inside[rows]
        while (low < high).any():
            middle = (low + high) // 2
            there = padded[order[np.minimum(middle, len(order) - 1)][:, None] + np.arange(model.longest)] * within
            first = (there != pieces).argmax(1)
            mine, theirs = pieces[at, first], there[at, first]
            before = (theirs <= mine if after_equal else theirs < mine) & (low < high)
            high = np.where(before | (low >= high), high, middle)
            low = np.where(before, middle + 1, low)
        return low

    rows = np.arange(len(model.points))
    start = bound(rows, np.zeros(len(rows), np.int64), False)
    there = padded[order[np.minimum(start, len(order) - 1)][:, None] + np.arange(model.longest)] * inside
    rows = np.flatnonzero((there == model.points).all(1) & (start < len(order)))
    start = start[rows]
    counts = bound(rows, start, True) - start
    piece = np.repeat(rows, counts)
    return piece, order[np.arange(counts.sum()) + np.repeat(start - np.cumsum(counts) + counts, counts)]


def encode_words(model: PieceModel, words: list[str]) -> list[bytes]:
    """Ids, as little-endian 32-bit integers, of words in which a space can only come first."""
    points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(sizes + 1) - sizes - 1
    begin_of = np.repeat(begins, sizes + 1)
    piece, start = occurrences(model, points)
    end = start + model.lengths[piece]
    order = np.argsort((end - begin_of[start]) << 40 | end << 8 | (255 - model.lengths[piece]))
    piece, start, end = piece[order], start[order], end[order]
    last = np.full(len(points) + 1, len(model.ids) - 1)
    new_end = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1], [True]))) if len(end) else np.zeros(1, int)
    offset = (end - begin_of[start])[new_end[:-1]]
    for a, b in pairwise(np.flatnonzero(np.concatenate(([True], offset[1:] != offset[:-1], [True]))) if len(offset) else []):
        if b - a <= FEW:
            _relax_one_by_one(model, *(part[new_end[a] :].tolist() for part in (piece, start, end, begin_of[start])), last)
            break
        edge, stop = new_end[a:b], new_end[a + 1 : b + 1]
        while len(edge):
            settled = start[edge] == begin_of[start[edge]]
            inner = np.flatnonzero(~settled)
            settled[inner] = model.stay_apart(last[start[edge[inner]]], piece[edge[inner]])
            last[end[edge[settled]]] = piece[edge[settled]]
            more = ~settled & (edge + 1 < stop)
            edge, stop = edge[more] + 1, stop[more]
    return _read_back(model, points, begins, sizes, last)


def _relax_one_by_one(model: PieceModel, piece: list[int], start: list[int], end: list[int], begin: list[int], last: np.ndarray) -> None:
    """Settle the last pieces at all further ends, for which the edges come in order."""
    settled, apart = {}, {}
    for p, s, e, b in zip(piece, start, end, begin, strict=True):
        if e in settled:
            continue
        if s != b:
            pair = settled.get(s, -1), p
            if pair[0] < 0:
                pair = int(last[s]), p
            if pair not in apart:
                apart[pair] = model.stays_apart(*pair)
            if not apart[pair]:
                continue
        settled[e] = p
    last[list(settled)] = list(settled.values())


def _read_back(model: PieceModel, points: np.ndarray, begins: np.ndarray, sizes: np.ndarray, last: np.ndarray) -> list[bytes]:
    """Follow the last pieces from the end of every word to its beginning."""
    at, word, found = begins + sizes, np.arange(len(begins)), []
    while len(word) > FEW:
        on = at > begins[word]
        at, word = at[on], word[on]
        found.append((at, last[at]))
        at = at - model.lengths[last[at]]
    rest = []
    for place, begin in zip(at.tolist(), begins[word].tolist(), strict=True):
        while place > begin:
            rest.append(place)
            place -= int(model.lengths[last[place]])
    found.append((np.array(rest, np.int64), last[rest]))
    at, piece = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(at)
    at, ids = at[order], model.ids[piece[order]]
    unknown = ids < 0
    spelt = points[at[unknown] - 1]
    widths = np.ones(len(ids), np.int64)
    widths[unknown] += (spelt >= 0x80).astype(np.int64) + (spelt >= 0x800) + (spelt >= 0x10000)
    at, ids, unknown = (np.repeat(part, widths) for part in (at, ids, unknown))
    ids[unknown] = np.frombuffer(spelt.tobytes().decode("utf-32-le").encode(), np.uint8) + np.int32(model.bytes_from)
    raw, cuts = ids.astype("<u4").tobytes(), 4 * np.searchsorted(at, np.append(begins, len(points)), side="right")
    return [raw[a:b] for a, b in pairwise(cuts.tolist())]


def _split(text: str | None) -> list[str]:
    """Words of a text, without the space before each; two spaces in a row have an empty word between them.

    A line feed is never part of a longer piece, so a line's first word can be encoded without what precedes it.
    """
    return text.replace(SPACE, " ").replace("\n", " \n").split(" ") if text else []


class PieceEncoder:
    """Encodes texts, many at a time, and keeps the ids of words that it has met; if they become too many, only those
    that the next texts have too.
    """

    def __init__(self, model: PieceModel, most_words: int = 200_000) -> None:
        self.model, self.most_words = model, most_words
        self.known: dict[str, bytes] = {}
        self.spaces: dict[int, bytes] = {}

    def _run(self, count: int) -> bytes:
        """Ids of a run of spaces that no word joins."""
        if count not in self.spaces:
            ids = [self.model.id_of[p] for p in merged([SPACE] * count, self.model.ranks)]
            self.spaces[count] = np.array(ids, "<u4").tobytes()
        return self.spaces[count]

    def _learn(self, words: set[str]) -> None:
        chunk, size = [], 0
        for word in sorted(words):
            chunk.append(word)
            size += len(word) + 1
            if size >= CHUNK:
                self._encode(chunk)
                chunk, size = [], 0
        if chunk:
            self._encode(chunk)

    def _encode(self, words: list[str]) -> None:
        marked = [word if word[0] == "\n" else SPACE + word for word in words]
        self.known.update(zip(words, encode_words(self.model, marked), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = set().union(*map(_split, texts)) - {""}
        if len(self.known) > self.most_words:
            self.known = {word: self.known[word] for word in words & self.known.keys()}
        self._learn(words.difference(self.known))
        return [self._spaced(words) if "" in words else b"".join(map(self.known.__getitem__, words)) for words in map(_split, texts)]

    def _spaced(self, words: list[str]) -> bytes:
        """Ids of a text with spaces in a row: those that no word joins are encoded as one run."""
        alone, out, free = self._run(1), [], 0
        for word in words:
            if not word:
                free += 1
                continue
            ids = self.known[word]
            if free:
                if word[0] != "\n" and ids.startswith(alone):
                    free, ids = free + 1, ids[4:]
                out.append(self._run(free))
                free = 0
            out.append(ids)
        return b"".join(out) + (self._run(free) if free else b"")


def decode(model: PieceModel, ids: bytes) -> str:
    """The text of ids; bytes that are no valid text become replacement characters."""
    raw = b"".join([model.text_of[i] for i in np.frombuffer(ids, "<u4").tolist()])
    return raw.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def encode_texts(docs: DataFrame, model: PieceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key`` and ids, little-endian 32-bit integers in one binary value.

    Ids are those of the SentencePiece library. Null and empty texts have none.
    """
    # A Python worker keeps what is broadcast from task to task, and so the words that its encoder has met.
    shared = docs.sparkSession.sparkContext.broadcast(PieceEncoder(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(encoder.encode(batch.column(1).to_pylist()), pa.binary())], [key, "ids"])

    return docs.select(key, text).mapInArrow(run, f"{key} {docs.schema[key].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, model: PieceModel, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row per row: ``key`` and text. Spaces and the character that marks them both come back as spaces."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[..., tuple]:
        return lambda k, i: (k, decode(shared.value, i or b""))

    return map_rows(encoded.select(key, ids), make, f"{key} {encoded.schema[key].dataType.simpleString()}, text string")
