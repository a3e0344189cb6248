"""Token counts of every prefix of a text, without encoding it again.

For each word the count of tokens at every prefix comes from dynamic
programming: the encoding of a prefix is the encoding of a shorter prefix plus
one token, and exactly one such last token may stand next to the one before
it. Two tokens may be neighbours if no merge across their border would have
come before the merges that built them. Sums over words then answer how many
tokens a text has, and how much of it fits a budget.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from basketry.llm.tokenizer_files import (
    BYTE_SPLIT,
    UnitCache,
    byte_symbols,
    read_tokenizer,
    split_units,
    unit_text,
)

_WORD = regex.compile(BYTE_SPLIT)
_BLANKS = regex.compile(r"\s*")
_ALWAYS = 1 << 60

_counters: dict[int, PrefixCounter] = {}


class PrefixCounter:
    """Exact token counts of prefixes under a byte-level BPE vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(a, b): r for r, (a, b) in enumerate(merges)}
        #: token -> its two parts and the rank of the merge that makes it
        self.parts = {a + b: (a, b, r) for (a, b), r in reversed(self.rank.items())}
        self.longest = max(map(len, self.parts), default=1)
        self.byte = byte_symbols()
        special = [t["content"] for t in spec["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        #: whether a token may follow another one, or begin a word after ""
        self.fits = UnitCache(self._fits)
        self.words = UnitCache(self._count_word)
        self.units = UnitCache(lambda unit: self._count_plain(unit_text(unit)))

    def neighbours(self, left: str, right: str) -> bool:
        """Whether BPE leaves these two tokens side by side.

        Walks both tokens' edges back in time, latest merge first. At each
        step the symbols at the border must not have merged with each other
        before they were merged into what the step came from.
        """
        left_until = right_until = _ALWAYS
        while True:
            rank = self.rank.get((left, right), _ALWAYS)
            if rank < left_until and rank <= right_until and rank < _ALWAYS:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[2] > b[2]:
                left, left_until = a[1], a[2]
            else:
                right, right_until = b[0], b[2]

    def prefix_counts_of_word(self, word: str) -> list[int]:
        """Counts of tokens of the word's first 0, 1, ... bytes.

        The word is given in the vocabulary's characters for bytes.
        """
        counts, last = [0], [""]
        parts, fits = self.parts, self.fits
        near = 0
        for end in range(1, len(word) + 1):
            # only one start is right; mostly the last token grows or a new one begins
            for start in (near, end - 1, *range(end - 2, max(0, end - self.longest) - 1, -1)):
                token = word[start:end]
                if (token in parts or end - start == 1) and fits[last[start], token]:
                    counts.append(counts[start] + 1)
                    last.append(token)
                    near = start
                    break
        return counts

    def _fits(self, pair: tuple[str, str]) -> bool:
        before, token = pair
        return self.neighbours(before, token) if before else self._whole(token)

    def _whole(self, token: str) -> bool:
        """Whether encoding the token's own text gives back that token."""
        if len(token) == 1:
            return True
        left, right, _ = self.parts[token]
        return self._whole(left) and self._whole(right) and self._last_merge(left, right)

    def _last_merge(self, left: str, right: str) -> bool:
        """Whether nothing across the border merges before the two whole parts do."""
        a, b = self.parts.get(left), self.parts.get(right)
        left_until = right_until = _ALWAYS
        while a is not None or b is not None:
            if b is None or a is not None and a[2] > b[2]:
                left, left_until = a[1], a[2]
            else:
                right, right_until = b[0], b[2]
            rank = self.rank.get((left, right), _ALWAYS)
            if rank < left_until and rank <= right_until:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
        return True

    def _bytes(self, text: str) -> str:
        return "".join(map(self.byte.__getitem__, text.encode()))

    def _count_word(self, word: str) -> int:
        return self.prefix_counts_of_word(self._bytes(word))[-1]

    def _count_plain(self, text: str) -> int:
        return sum(map(self.words.__getitem__, _WORD.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of the whole text; a special string counts as one token."""
        special = self._special.findall(text)
        if special:
            return len(special) + sum(map(self.count, self._special.split(text)))
        units = split_units(text)
        return self._count_plain(text) if units is None else sum(map(self.units.__getitem__, units))

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, ... characters of a text without special strings.

        Every entry is what encoding that prefix by itself would give, so a
        cut through a run of white space or a contraction counts as such.
        """
        counts = np.zeros(len(text) + 1, dtype=np.int64)
        total = 0
        blanks_until = 0
        for m in _WORD.finditer(text):
            word, at = m[0], m.start()
            blank = _BLANKS.match(text, at)
            if blank.end() > max(at, blanks_until):  # a run of white space starts here
                counts[at + 1 : blank.end() + 1] = total + self._at_characters(blank[0])
                blanks_until = blank.end()
            seen = max(blanks_until - at, 0)
            if len(word) > seen:
                inside = self._at_characters(word)
                if len(word) == 3 and word[0] == "'":  # 're, 've, 'll: half of it is two words
                    inside[1] = self.words["'"] + self.words[word[1]]
                counts[at + seen + 1 : m.end() + 1] = total + inside[seen:]
            total += self.words[word]
        return counts

    def _at_characters(self, word: str) -> np.ndarray:
        sizes = [len(c.encode()) for c in word]
        return np.array(self.prefix_counts_of_word(self._bytes(word)))[np.cumsum(sizes)]

    def fitting_characters(self, text: str, budget: int) -> int:
        """Characters of the longest prefix that has at most ``budget`` tokens."""
        return len(text) - int(np.argmax(self.prefix_counts(text)[::-1] <= budget))


def prefix_counter(tokenizer_json: str) -> PrefixCounter:
    """The worker's counter for a tokenizer; its cache serves later tasks too."""
    key = hash(tokenizer_json)
    if key not in _counters:
        _counters[key] = PrefixCounter(tokenizer_json)
    return _counters[key]


def count_tokens(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Tokens (long) of every whole text; null and empty texts have none."""
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = prefix_counter(tokenizer.value)
        for column in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in column], pa.int64())

    return count(text.cast("string"))


def fitting_prefix(spark: SparkSession, text: Column, tokenizer_path: str, budget: int) -> Column:
    """Characters (long) of the longest prefix of at most ``budget`` tokens.

    Null and empty texts give 0. Special strings count as ordinary text.
    """
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @arrow_udf("long")
    def fit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = prefix_counter(tokenizer.value)
        for column in batches:
            yield pa.array(
                [counter.fitting_characters(t.as_py() or "", budget) for t in column], pa.int64()
            )

    return fit(text.cast("string"))
