"""Packing of tokenised examples into training sequences by vector bin packing.

Every sequence has three limits at once: tokens, segments (pieces of examples)
and loss-bearing tokens.  Whole sequences are first cut off long examples.
What is left goes to a pool; an open sequence always takes the piece that fits
and has the greatest dot product with the room left in the three dimensions.
When no piece fits whole, one is cut to fill the gap.  Each task packs the rows
it reads, in pools of bounded size, so nothing is shuffled and a lost task is
simply packed again, with the same result.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import EXACT, column_bytes, word_hashes, word_spans

SCHEMA = ("id long, start long, length long, doc_tokens long, loss_tokens long, sequence_id long, "
          "offset long, ids binary")
TOKENIZER_FILE = "word_bpe_49k.json"


#: The alphabet of byte-level vocabularies: printable bytes stand for themselves, the others for the letters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - PRINTABLE))}


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most; ``min_cut``: a gap below it is padded rather than filled by a cut."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    min_cut: int = 16
    pool: int = 4096


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins text across white space.

    Words are encoded once and kept by the hash of their exact bytes, up to ``room`` words and four times as many ids.
    """

    def __init__(self, path: str, room: int = 500_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.room = Tokenizer.from_file(path), room
        self._clear()

    def _clear(self) -> None:
        self.tails: dict[str, list[int]] = {}
        self.hashes, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Letters, perhaps with points or commas behind them, go straight to the vocabulary model, byte by byte in its alphabet."""
        out: list = []
        for word in words:
            body = word.rstrip(".,")
            lower = body.lower() if body.isascii() else unicodedata.normalize("NFC", body).lower()
            if lower.isalpha() and "\u03a3" not in body:  # a capital sigma's small form depends on its place
                ids = [t.id for t in self.tokenizer.model.tokenize(lower if body.isascii() else lower.encode().decode("latin-1").translate(BYTE_LETTERS))]
                out.append(ids + self._tail(word[len(body):]))
            else:
                out.append(None)
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = e.ids
        return out

    def _tail(self, marks: str) -> list[int]:
        if marks not in self.tails:
            self.tails[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
        return self.tails[marks]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._encode(words)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((t for x in ids for t in x), np.uint32, int(sizes.sum()))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, column: pa.Array, piece: int = 1 << 20) -> Iterator[np.ndarray]:
        """The ids of each row; a null is an empty text."""
        data, rows = column_bytes(column)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(rows, rows[at] + piece, "right")) - 1)
            yield from self._encode_rows(data[rows[at]:rows[to]], rows[at:to + 1] - rows[at])
            at = to

    def _encode_rows(self, data: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        words, bounds = word_hashes(data, rows, EXACT)
        if not len(words):
            yield from (np.zeros(0, np.uint32) for _ in rows[1:])
            return
        distinct, first, which = np.unique(words, return_index=True, return_inverse=True)
        if len(self.hashes) > self.room or len(self.ids) > 4 * self.room:
            self._clear()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            starts, _ = word_spans(data, rows)
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            self._learn(distinct[new], [raw[starts[i]:ends[i]].decode().rstrip(" \t\n\v\f\r") for i in first[new]])
        place = np.searchsorted(self.hashes, distinct)[which]
        sizes, starts = self.sizes[place], self.starts[place]
        total = np.concatenate(([0], np.cumsum(sizes)))
        flat = self.ids[np.arange(total[-1]) + np.repeat(starts - total[:-1], sizes)]
        cuts = total[bounds]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield flat[a:b]


@lru_cache(maxsize=2)
def encoder_of(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that each word is encoded once."""
    return WordEncoder(path)


@dataclass
class Piece:
    """Tokens ``start`` to ``start + len(ids)`` of an example; those before ``prompt`` bear no loss."""

    id: int
    start: int
    ids: np.ndarray
    total: int
    prompt: int

    def loss(self, length: int | None = None) -> int:
        end = self.start + (len(self.ids) if length is None else length)
        return max(0, end - max(self.start, self.prompt))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.id, self.start, self.ids[:length], self.total, self.prompt),
                Piece(self.id, self.start + length, self.ids[length:], self.total, self.prompt))


def pack_pool(pool: list[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences of pieces, each within all limits."""
    caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    need = np.array([[len(p.ids), 1, p.loss()] for p in pool], float).reshape(-1, 3) / caps
    weight = need.mean(0) if len(pool) else caps
    left = np.ones(len(pool), bool)
    while left.any():
        room, sequence = np.ones(3), []
        while True:
            fits = np.flatnonzero(left & (need <= room + 1e-9).all(1))
            if len(fits):
                best = fits[np.argmax(need[fits] @ (weight * room))]
                sequence.append(pool[best])
                room = room - need[best]
                left[best] = False
                continue
            gap = int(round(room[0] * limits.tokens))
            if left.any() and gap >= limits.min_cut and room[1] * limits.segments > 0.5:
                best = int(np.argmax(np.where(left, need[:, 0], -1)))
                length = min(gap, len(pool[best].ids) - 1)
                over = pool[best].loss(length) - int(round(room[2] * limits.loss_tokens))
                length -= max(0, over)
                if length >= limits.min_cut:
                    piece, pool[best] = pool[best].cut(length)
                    sequence.append(piece)
                    need[best] = np.array([len(pool[best].ids), 1, pool[best].loss()]) / caps
            break
        yield sequence


def pack_examples(examples: Iterable[tuple[int, np.ndarray, int]], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences of (id, token ids, prompt tokens) examples, in pools of bounded size."""
    whole = min(limits.tokens, limits.loss_tokens)
    pool: list[Piece] = []
    for id, ids, prompt in examples:
        rest = Piece(id, 0, ids, len(ids), prompt)
        while len(rest.ids) > whole:
            piece, rest = rest.cut(whole)
            yield [piece]
        pool.append(rest)
        if len(pool) >= limits.pool:
            yield from pack_pool(pool, limits)
            pool = []
    yield from pack_pool(pool, limits)


def _table(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for number, pieces in sequences:
        offset = 0
        for p in pieces:
            rows.append((p.id, p.start, len(p.ids), p.total, p.loss(), number, offset, p.ids.astype("<u4").tobytes()))
            offset += len(p.ids)
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:7]), pa.array(columns[7], pa.binary())],
                                      ["id", "start", "length", "doc_tokens", "loss_tokens", "sequence_id", "offset", "ids"])


def pack_texts(examples: DataFrame, id_col: str, text_col: str, prompt_col: str | None = None,
               tokenizer: str | None = None, end_id: int = 1, limits: Limits = Limits()) -> DataFrame:
    """Pieces of tokenised texts placed in sequences: one row per piece.

    ``tokenizer`` is the path of a tokenizer file on every worker; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names there.  An
    example is its prompt, if ``prompt_col`` is given, then its text, then
    ``end_id``; a null or empty text is ``end_id`` alone.  Every token lies in
    exactly one piece.  Pieces in a sequence follow one another without gaps from
    offset 0; ``ids`` holds a piece's ids as little-endian 32-bit integers.
    Repeated rows are packed each for itself, null ids stay null, and an
    empty table gives no rows.  Other columns are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        end = np.array([end_id], np.uint32)

        def encoded() -> Iterator[tuple[int, np.ndarray, int]]:
            for batch in batches:
                prompts = encoder.encode(batch.column("prompt"))
                for id, prompt, text in zip(batch.column("id").to_pylist(), prompts, encoder.encode(batch.column("text"))):
                    yield id, np.concatenate([prompt, text, end]), len(prompt)

        task = TaskContext.get().partitionId() << 32
        ready: list[tuple[int, list[Piece]]] = []
        for n, sequence in enumerate(pack_examples(encoded(), limits)):
            ready.append((task + n, sequence))
            if len(ready) == 512:
                yield _table(ready)
                ready = []
        if ready:
            yield _table(ready)

    prompt = F.col(prompt_col) if prompt_col else F.lit(None)
    return examples.select(F.col(id_col).cast("long").alias("id"), prompt.cast("string").alias("prompt"),
                           F.col(text_col).alias("text")).mapInArrow(pack, SCHEMA)
