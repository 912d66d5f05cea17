"""Packing of tokenized documents into training sequences under several limits at once."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How a byte-level vocabulary of this kind splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where white space runs across a space, words can't be encoded one by one.
_RUN = re.compile(r"\s \s|\s \Z")


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit integers; keeps the ids of words it has met.

    ``ranks`` lies beside the JSON file of the same vocabulary, which lists its added tokens. Wherever a text spells
    one of them, it becomes that token's one id, and the text on either side is encoded by itself.
    """

    def __init__(self, ranks: str, most_words: int = 500_000) -> None:
        pairs = (line.split() for line in Path(ranks).read_bytes().splitlines() if line)
        self.model = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        self.most_words = most_words
        added = json.loads(Path(ranks).with_suffix(".json").read_bytes())["added_tokens"]
        self.added = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in added}
        self.spelled = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most_words:
            self.clear()
        self[word] = ids = np.array(self.model.encode_ordinary(word), "<u4").tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        out, at = [], 0
        for token in self.spelled.finditer(text):
            out += self._plain(text[at : token.start()]), self.added[token[0]]
            at = token.end()
        return b"".join([*out, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        if _RUN.search(text):
            return np.array(self.model.encode_ordinary(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, pieces of documents, and tokens that bear loss."""

    tokens: int = 2048
    segments: int = 1024
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` to ``start + length`` of a document; those from ``free`` on bear loss."""

    key: object
    ids: bytes
    free: int
    start: int
    length: int

    def loss(self, length: int | None = None) -> int:
        return max(0, self.start + (self.length if length is None else length) - max(self.start, self.free))

    def split(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.key, self.ids, self.free, self.start, length),
                Piece(self.key, self.ids, self.free, self.start + length, self.length - length))

    def longest(self, tokens: int, loss: int) -> int:
        """The length of its longest beginning with so many tokens and loss-bearing tokens at most."""
        return min(self.length, tokens, max(0, self.free - self.start) + loss)


def pack(pieces: list[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences of the pieces. Each takes, again and again, the piece that fits and whose sizes have the largest
    dot product with the room left; when none fits, the largest remaining piece is cut to fill the room.
    """
    caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    queue = list(pieces)
    sizes = np.array([[p.length, 1, p.loss()] for p in queue], float).reshape(-1, 3)
    waiting = np.ones(len(queue), bool)
    left = len(queue)
    while left:
        room, sequence = caps.copy(), []
        while left and room[0] and room[1]:
            value = np.where(waiting & (sizes <= room).all(1), (sizes / caps) @ (room / caps), -1)
            best = int(value.argmax())
            if value[best] < 0:
                best = int(np.where(waiting, sizes[:, 0], -1).argmax())
                if not (length := queue[best].longest(int(room[0]), int(room[2]))):
                    break
                part, queue[best] = queue[best].split(length)
                sizes[best] = queue[best].length, 1, queue[best].loss()
            else:
                part, waiting[best] = queue[best], False
                left -= 1
            sequence.append(part)
            room -= part.length, 1, part.loss()
        yield sequence


def in_powers(sequence: list[Piece]) -> Iterator[list[Piece]]:
    """The tokens of one sequence as sequences whose lengths are powers of two, largest first."""
    queue, rest = sequence[::-1], sum(p.length for p in sequence)
    while rest:
        room, part = (size := 1 << rest.bit_length() - 1), []
        while room:
            piece = queue.pop()
            if piece.length > room:
                piece, after = piece.split(room)
                queue.append(after)
            part.append(piece)
            room -= piece.length
        rest -= size
        yield part


def pack_documents(docs: DataFrame, ranks: str, end_id: int, key: str = "doc_id", text: str = "text", free_ids: str | None = None,
                   limits: Limits = Limits(), pool_documents: int = 2048, pool_tokens: int = 4_000_000) -> DataFrame:
    """Tokenize documents with the byte-level vocabulary in the file ``ranks`` and pack them into sequences.

    A document is its ids and ``end_id``; a null or empty text is ``end_id`` alone. ``free_ids`` names a column
    with the number of leading ids, such as an instruction's, that bear no loss (null: none).

    One row per piece: ``key``, start, length, doc_tokens, sequence_id, offset and ids (little-endian 32-bit).
    Documents are cut only to fill a sequence. Every task packs its own documents, up to ``pool_documents``
    or about ``pool_tokens`` ids at a time, and ends with sequences of power-of-two lengths, so only limits other
    than tokens leave padding.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    close = np.array([end_id], "<u4").tobytes()
    size = min(limits.tokens, limits.loss_tokens)

    def rows(number: int, sequence: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for p in sequence:
            yield p.key, p.start, p.length, len(p.ids) // 4, number, offset, p.ids[4 * p.start : 4 * (p.start + p.length)]
            offset += p.length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = Encoder(ranks), TaskContext.get().partitionId() << 33
        pool: list[Piece] = []
        held = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, pool
            out, kept = [], []
            sequences = list(pack(pool, limits))
            for i, sequence in enumerate(sequences):
                short = sum(p.length for p in sequence) < size
                if short and not last and i == len(sequences) - 1:
                    kept = sequence
                    continue
                for part in in_powers(sequence) if short and last and i == len(sequences) - 1 else [sequence]:
                    out += rows(number, part)
                    number += 1
            pool = kept
            for at in range(0, len(out), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out[at : at + 10_000], strict=True)], names)

        for batch in batches:
            for values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encoder.ids(values[1] or "") + close
                rest = Piece(values[0], ids, (values[2] or 0) if free_ids else 0, 0, len(ids) // 4)
                pool.append(rest)
                held += rest.length
                if held >= pool_tokens or len(pool) >= pool_documents:
                    yield from packed(last=False)
                    held = sum(p.length for p in pool)
        yield from packed(last=True)

    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(key, text, *([free_ids] if free_ids else [])).mapInArrow(run, schema)
