"""Packs documents into token windows as they arrive, by the sum-of-squares rule.

Every task packs the documents of its own partition in one pass, without a shuffle.
An array counts the partially filled windows of each fill level.  A document goes to
the level, or to a new window, that leaves the sum of the squared counts smallest:
so no level piles up, and a gap of almost every size stays at hand.  Documents longer
than a window give full windows first, and only their rest is placed.

Windows still open at the end, or once there are more than ``max_open``, are merged:
documents of the emptiest fill the gaps of the fullest and are cut where a gap ends.
What a partition has left, less than one window, goes to windows of lengths that are
powers of two, which batches hold without padding.  Memory is bounded by the open
windows and the longest document.

NULL and empty texts are documents of one token, the end mark.  Repeated rows, and rows
without an id, are packed each on their own.  An empty table gives an empty result.
A partition's windows hold nothing of others, so a task that runs again changes no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from balancebook.llm.tokens import ByteTokenizer, Vocabulary

END_MARK = np.zeros(1, "<u4")
_BATCH_ROWS = 4096
_WINDOW_BITS = 33  # windows of one partition


@dataclass
class Piece:
    """Tokens ``start`` and following of a document."""

    doc: pa.Scalar
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.doc_tokens, self.start, self.ids[:length]),
                Piece(self.doc, self.doc_tokens, self.start + length, self.ids[length:]))


class Windows:
    """The open windows of one task.  Methods return the windows they finish, each a list of pieces."""

    def __init__(self, capacity: int, max_open: int = 4096):
        self.capacity, self.max_open = capacity, max_open
        self.counts = np.zeros(capacity + 1, np.int64)  # by fill level; full windows aren't counted
        self.at_level: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self.open = 0

    def best_level(self, length: int) -> int:
        """The fill level whose window should take ``length`` more tokens; 0 stands for a new window.

        Moving a window from level h to h + length changes the sum of squares by 2 (N[h + length] - N[h] + 1), or
        by 1 - 2 N[h] if that fills it; a new window changes it by 2 N[length] + 1.  Ties go to the fullest window.
        """
        counts, room = self.counts, self.capacity - length
        change = 2 * (counts[length + 1 :] - counts[1 : room + 1] + 1)
        change[-1:] -= 1
        change[counts[1 : room + 1] == 0] = np.iinfo(np.int64).max
        best = room - int(np.argmin(change[::-1])) if room else 0
        return best if best and change[best - 1] <= 2 * counts[length] + 1 else 0

    def _file(self, window: list[Piece], level: int) -> None:
        self.at_level[level].append(window)
        self.counts[level] += 1
        self.open += 1

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece shorter than a window."""
        length = len(piece.ids)
        level = self.best_level(length)
        window: list[Piece] = []
        if level:
            window = self.at_level[level].pop()
            self.counts[level] -= 1
            self.open -= 1
        window.append(piece)
        if level + length == self.capacity:
            yield window
        else:
            self._file(window, level + length)
            if self.open > self.max_open:
                yield from self.merge()

    def merge(self) -> Iterator[list[Piece]]:
        """Fill the gaps of the fullest windows with the documents of the emptiest; at most one window stays open."""
        levels = [(level, window) for level in range(self.capacity - 1, 0, -1) for window in self.at_level[level]]
        self.at_level = [[] for _ in range(self.capacity)]
        self.counts[:] = 0
        self.open = 0
        first, last = 0, len(levels) - 1
        while first < last:
            level, window = levels[first]
            gap, donor = self.capacity - level, levels[last][1]
            while gap and donor:
                piece = donor.pop()
                if len(piece.ids) > gap:
                    piece, rest = piece.cut(gap)
                    donor.append(rest)
                window.append(piece)
                gap -= len(piece.ids)
            levels[first] = (self.capacity - gap, window)
            if not donor:
                last -= 1
            if not gap:
                yield window
                first += 1
        if first == last and (left := sum(len(p.ids) for p in levels[first][1])):
            self._file(levels[first][1], left)

    def finish(self) -> Iterator[list[Piece]]:
        """Merge the open windows and give what is left lengths that need no padding."""
        yield from self.merge()
        left = [piece for windows in self.at_level for window in windows for piece in window]
        total = sum(len(piece.ids) for piece in left)
        while total:
            room = 1 << (total.bit_length() - 1)
            total -= room
            window = []
            while room:
                piece = left.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    left.append(rest)
                window.append(piece)
                room -= len(piece.ids)
            yield window


def pack_online(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, max_open: int = 4096) -> DataFrame:
    """Per piece of a document its ids and its place in a window of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens`` (with the end mark), ``sequence_id``, ``offset`` (place in the window, from 0).
    Other columns of ``docs`` are left out.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path, ByteTokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, windows = vocabulary.value.tokenizer, Windows(capacity, max_open)
        sequence = TaskContext.get().partitionId() << _WINDOW_BITS

        def finished() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                    ids = np.concatenate([tokenizer.ids(text.as_py() or ""), END_MARK])
                    whole = len(ids) - len(ids) % capacity
                    for start in range(0, whole, capacity):
                        yield [Piece(doc, len(ids), start, ids[start : start + capacity])]
                    if whole < len(ids):
                        # A copy, so that an open window keeps no long document alive.
                        yield from windows.add(Piece(doc, len(ids), whole, ids[whole:].copy()))
            yield from windows.finish()

        rows: list[tuple] = []
        for window in finished():
            offset = 0
            for piece in window:
                rows.append((piece.doc, piece.start, len(piece.ids), piece.ids.tobytes(), piece.doc_tokens, sequence, offset))
                offset += len(piece.ids)
            sequence += 1
            if len(rows) >= _BATCH_ROWS:
                yield _as_batch(rows)
                rows = []
        if rows:
            yield _as_batch(rows)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    docs, *columns = zip(*rows, strict=True)
    ids = pa.array([doc.as_py() for doc in docs], docs[0].type)
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)],
                                      ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
