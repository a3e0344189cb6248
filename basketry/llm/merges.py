"""Encode and decode text with a word-level BPE vocabulary, in numpy.

The symbols of many words lie in one flat array. Each round looks up all
neighbouring pairs by binary search in the sorted keys of the merge table,
and every word merges its pair of lowest rank; words without a pair left drop
out. Each distinct unit between white space is encoded once per worker.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from basketry.llm.tokenizer_files import LONGEST_CACHED, byte_symbols, read_tokenizer

#: What the vocabulary counts as one word; white space separates and vanishes.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Between white space. str.split does the same faster, but for four separators
#: (U+001C to U+001F) that Unicode does not count as white space.
_UNIT = regex.compile(r"[^\p{White_Space}]+")
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_NO_RANK = np.iinfo(np.int32).max
#: Texts encoded together.
_SLICE = 512
#: Encoded units that a worker keeps, about 50 MB; it starts afresh beyond that.
_CACHED_UNITS = 250_000

_codecs: dict[int, WordCodec] = {}


class MergeTable:
    """Merge rules as sorted pair keys with their ranks and results."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str = ""):
        self.width = max(vocab.values()) + 1
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        left, right, result = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.results = keys[order], order.astype(np.int32), result[order]
        symbols = byte_symbols()
        self.inner = np.array([vocab.get(s, -1) for s in symbols], dtype=np.int64)
        self.last = np.array([vocab.get(s + suffix, -1) for s in symbols], dtype=np.int64)

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word; words must not be empty."""
        if not words:
            return []
        flat = np.frombuffer(b"".join(words), dtype=np.uint8)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols = self.inner[flat]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[flat[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        known = symbols >= 0
        symbols, word = symbols[known], word[known]
        done_symbols, done_words = [], []
        while len(symbols):
            symbols, word, merged = self._round(symbols, word, len(words))
            rest = ~merged[word]
            done_symbols.append(symbols[rest])
            done_words.append(word[rest])
            symbols, word = symbols[~rest], word[~rest]
        if not done_symbols:
            return [np.empty(0, dtype=np.int32)] * len(words)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        symbols = symbols[np.argsort(word, kind="stable")].astype(np.int32)
        return np.split(symbols, np.cumsum(np.bincount(word, minlength=len(words)))[:-1])

    def _round(self, symbols, word, n_words):
        """Merge every word's pair of lowest rank; also tells which words merged."""
        pair = symbols[:-1] * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        found = (self.keys[at] == pair) & (word[:-1] == word[1:])
        rank = np.where(found, self.ranks[at], _NO_RANK)
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lowest = np.full(n_words, _NO_RANK, dtype=np.int32)
        lowest[word[first]] = np.minimum.reduceat(np.r_[rank, _NO_RANK].astype(np.int32), first)
        here = np.flatnonzero(found & (rank == lowest[word[:-1]]))
        # in a run such as "aaaa" pairs overlap: take every other one from the left
        new_run = np.diff(here, prepend=-2) != 1
        here = here[(here - here[new_run][np.cumsum(new_run) - 1]) % 2 == 0]
        symbols = symbols.copy()
        symbols[here] = self.results[at[here]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[here + 1] = False
        merged = np.zeros(n_words, dtype=bool)
        merged[word[here]] = True
        return symbols[keep], word[keep], merged


class WordCodec:
    """Encodes whole texts to ids and ids back to text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.table = MergeTable(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        named = model["vocab"] | self.special
        self.tokens = np.full(max(named.values()) + 1, "", dtype=object)
        self.tokens[list(named.values())] = list(named)
        self._split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.units: dict[str, bytes] = {
            s: np.int32(i).tobytes() for s, i in self.special.items()
        }

    def _plain_units(self, text: str) -> list[str]:
        # lower-cased one character at a time, so a final sigma stays the usual one
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return _UNIT.findall(text) if _SEPARATORS.search(text) else text.split()

    def _units(self, text: str) -> list[str]:
        if "<|" not in text and not any(s in text for s in self.special):
            return self._plain_units(text)
        units, at = [], 0
        for m in self._split_special.finditer(text):
            units += [*self._plain_units(text[at : m.start()]), m[0]]
            at = m.end()
        return units + self._plain_units(text[at:])

    def _learn(self, units: set[str]) -> dict[str, bytes]:
        """Encode new units together; returns those too long to keep."""
        names = list(units)
        words = [[w.encode() for w in _WORD.findall(u)] for u in names]
        ids = iter(self.table.encode([w for ws in words for w in ws]))
        found = {u: b"".join(next(ids).tobytes() for _ in ws) for u, ws in zip(names, words)}
        self.units.update((u, v) for u, v in found.items() if len(u) <= LONGEST_CACHED)
        return {u: v for u, v in found.items() if len(u) > LONGEST_CACHED}

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.units) > _CACHED_UNITS:
            self.units = {s: self.units[s] for s in self.special}
        split = [self._units(t) for t in texts]
        new = set().union(*split).difference(self.units)
        long = self._learn(new)
        get = self.units.__getitem__ if not long else lambda u: self.units.get(u) or long.get(u, b"")
        return [np.frombuffer(b"".join(map(get, units)), dtype=np.int32) for units in split]

    def decode(self, ids: np.ndarray) -> str:
        """Vocabulary entries joined by one blank, as a tokenizer without decoder does."""
        return " ".join(self.tokens[ids].tolist())


def word_codec(tokenizer_json: str) -> WordCodec:
    """The worker's codec for a tokenizer; its cache serves later tasks too."""
    key = hash(tokenizer_json)
    if key not in _codecs:
        _codecs[key] = WordCodec(tokenizer_json)
    return _codecs[key]


def _encode(codec: WordCodec, texts: pa.Array) -> pa.Array:
    ids = codec.encode_batch([t or "" for t in texts.to_pylist()])
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def _decode(codec: WordCodec, ids: pa.Array) -> pa.Array:
    ends = np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy())
    return pa.array(map(codec.decode, np.split(ids.flatten().to_numpy(), ends[:-1])), pa.string())


def _over_slices(function: Callable[[pa.Array], pa.Array], column: pa.Array, kind: pa.DataType) -> pa.Array:
    parts = [function(column.slice(at, _SLICE)) for at in range(0, len(column), _SLICE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def encode_text(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Ids (array of int) of every whole text; null and empty texts give no ids."""
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = word_codec(tokenizer.value)
        for column in batches:
            yield _over_slices(lambda texts: _encode(codec, texts), column, pa.list_(pa.int32()))

    return encode(text.cast("string"))


def decode_ids(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Text of every id array, special tokens included; null gives an empty text."""
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = word_codec(tokenizer.value)
        for column in batches:
            yield _over_slices(lambda ids: _decode(codec, ids), column, pa.string())

    return decode(ids)


def encode_and_decode(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Struct of ``ids``, as ``encode_text`` gives them, and the text ``decoded`` from them.

    One worker does both with one vocabulary, which takes half the memory of two steps.
    """
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    names = ["ids", "decoded"]
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = word_codec(tokenizer.value)

        def encode_slice(texts: pa.Array) -> pa.Array:
            ids = _encode(codec, texts)
            return pa.StructArray.from_arrays([ids, _decode(codec, ids)], names)

        for column in batches:
            yield _over_slices(encode_slice, column, kind)

    return both(text.cast("string"))
