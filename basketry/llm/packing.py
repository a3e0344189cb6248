"""Pack tokenised documents into fixed-length training sequences.

Sum-of-squares packing: a level array counts the partly filled windows at
every fill level, and each document goes to the level where the sum of the
squared counts becomes smallest. That keeps levels diverse, so that later
documents find a window they fill exactly.

Every task packs the rows it reads; nothing is shuffled. A task holds at most
``max_open`` partly filled windows. Beyond that, and at the end of the task,
the pieces of the open windows are laid end to end and cut at window ends, so
a task leaves one window at most that needs padding.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from basketry.llm.tokenizer_files import (
    BYTE_SPLIT,
    UnitCache,
    byte_symbols,
    read_tokenizer,
    split_units,
    unit_text,
)

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_PIECE_TYPES = [pa.int64()] * 6 + [pa.binary()]
_PIECE_NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
#: Pieces per Arrow batch sent back to Spark (at most 8 KB of ids each).
_BATCH = 2_000
#: Encoded units a worker keeps. A million took 64 MB more and were no faster.
_CACHED_UNITS = 300_000
_BYTES = 4  # ids are little-endian unsigned 32-bit integers

_encoders: dict[int, ByteEncoder] = {}


class ByteEncoder:
    """Ids of whole texts as bytes, exactly as the tokenizer gives them.

    New units go through a faster implementation of the same merges, which
    takes a token's id as its rank.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        model = json.loads(tokenizer_json)["model"]
        parts = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = [model["vocab"][a + b] for a, b in parts]
        if made != sorted(made):
            raise ValueError("the vocabulary's ids do not follow its merges")
        byte = {s: b for b, s in enumerate(byte_symbols())}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in self.special}
        fast = Encoding("bytes", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.units = UnitCache(lambda unit: array("I", fast.encode_ordinary(unit_text(unit))).tobytes(), _CACHED_UNITS)

    def encode(self, text: str) -> bytes:
        units = None if any(s in text for s in self.special) else split_units(text)
        if units is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return array("I", ids).tobytes()
        return b"".join(map(self.units.__getitem__, units))


def byte_encoder(tokenizer_json: str) -> ByteEncoder:
    """The worker's encoder for a tokenizer; its cache serves later tasks too."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = ByteEncoder(tokenizer_json)
    return _encoders[key]


class SumOfSquaresPacker:
    """Places pieces of (doc, start, doc_tokens, ids) into numbered windows.

    ``add`` and ``finish`` yield finished windows as (sequence number, pieces).
    """

    def __init__(self, capacity: int, max_open: int = 1024):
        self.capacity, self.max_open = capacity, max_open
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.n_open = 0
        self.next_sequence = 0

    def _closed(self, pieces: list[tuple]) -> tuple[int, list[tuple]]:
        self.next_sequence += 1
        return self.next_sequence - 1, pieces

    def best_level(self, size: int) -> int:
        """The fill level (0: a new window) that keeps the sum of squares least.

        ``size`` is below the capacity. Ties go to the fullest window.
        """
        c, full = self.counts, self.capacity - size
        # moving one window from level h to h + size changes the sum by this much
        change = 2 * (c[size : self.capacity + 1] - c[: full + 1]) + 2
        change[full] = 1 - 2 * c[full]  # a full window counts no more
        change[1:][c[1 : full + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * c[size] + 1
        return full - int(np.argmin(change[::-1]))

    def add(self, doc, ids: bytes) -> Iterator[tuple[int, list[tuple]]]:
        total, window = len(ids) // _BYTES, self.capacity * _BYTES
        whole = len(ids) - len(ids) % window
        for at in range(0, whole, window):
            yield self._closed([(doc, at // _BYTES, total, ids[at : at + window])])
        if whole == len(ids):
            return
        rest = (doc, whole // _BYTES, total, ids[whole:])
        size = (len(ids) - whole) // _BYTES
        level = self.best_level(size)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        pieces.append(rest)
        if level + size == self.capacity:
            yield self._closed(pieces)
            return
        self.open.setdefault(level + size, []).append(pieces)
        self.counts[level + size] += 1
        self.n_open += 1
        if self.n_open > self.max_open:
            yield from self._lay_end_to_end(keep_last=True)

    def _lay_end_to_end(self, keep_last: bool) -> Iterator[tuple[int, list[tuple]]]:
        pieces = [p for level in sorted(self.open) for w in self.open[level] for p in w]
        self.open, self.n_open = {}, 0
        self.counts[:] = 0
        window, room = [], self.capacity
        for doc, start, total, ids in pieces:
            while ids:
                part = ids[: room * _BYTES]
                window.append((doc, start, total, part))
                taken = len(part) // _BYTES
                ids, start, room = ids[len(part) :], start + taken, room - taken
                if not room:
                    yield self._closed(window)
                    window, room = [], self.capacity
        if window and keep_last:
            self.open[self.capacity - room] = [window]
            self.counts[self.capacity - room] = 1
            self.n_open = 1
        elif window:
            yield self._closed(window)

    def finish(self) -> Iterator[tuple[int, list[tuple]]]:
        yield from self._lay_end_to_end(keep_last=False)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``capacity`` ids.

    One row per piece: the document, ``start`` (its ids before the piece),
    ``length``, ``doc_tokens`` (all ids of the document with the end id),
    ``sequence_id``, ``offset`` in the sequence and the ids as little-endian
    unsigned 32-bit integers. A null or empty text is the end id alone; rows
    with the same or a null id are packed like any others; an empty table
    gives no rows. Special strings inside a text are encoded as the tokenizer
    does by default. Further columns are not carried.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = int(end_id).to_bytes(_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer.value)
        packer = SumOfSquaresPacker(capacity)
        first = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def lay(windows):
            for number, pieces in windows:
                offset = 0
                for doc, start, total, ids in pieces:
                    n = len(ids) // _BYTES
                    rows.append((doc, start, n, total, first + number, offset, ids))
                    offset += n

        def batch():
            columns = zip(*rows) if rows else [[] for _ in _PIECE_TYPES]
            arrays = [pa.array(c, t) for c, t in zip(columns, _PIECE_TYPES)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, _PIECE_NAMES)

        for part in batches:
            for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                lay(packer.add(doc, encoder.encode(text.as_py() or "") + end))
                if len(rows) >= _BATCH:
                    yield batch()
        lay(packer.finish())
        yield batch()

    columns = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return columns.mapInArrow(pack, PIECES)
