"""Identify languages in two steps: the family first, then the language.

Linear support vector machines separate the families one against one, and the
languages inside each family in the same way. Features are hashed letter
sequences, counted over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

UNKNOWN = "und"
#: Family of each language code; a language not listed is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "is": "germanic", "nl": "germanic",
    "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance",
    "ro": "romance",
    "bg": "slavic", "cs": "slavic", "hr": "slavic", "pl": "slavic", "ru": "slavic",
    "sk": "slavic", "sl": "slavic", "sr": "slavic", "uk": "slavic",
    "et": "uralic", "fi": "uralic", "hu": "uralic",
}
_DRAWS = 1 << 50  # values of the hash that draws a sample; far more than there are rows
_BUCKETS = 4096
#: Characters looked at together; a longer text is cut at a word end.
_BLOCK = 1 << 20
_letters: np.ndarray | None = None


def letter_table() -> np.ndarray:
    """For every code point whether it is a letter."""
    global _letters
    if _letters is None:
        _letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    return _letters


def _blocks(text: str) -> Iterator[str]:
    while len(text) > _BLOCK:
        cut = max(text.rfind(" ", 0, _BLOCK), 0) or _BLOCK
        yield text[:cut]
        text = text[cut:]
    yield text


def text_features(text: str) -> np.ndarray | None:
    """Mean counts per word of hashed sequences of one to three letters.

    Word edges are part of a sequence. None for a text without letters.
    """
    counts, words = np.zeros(_BUCKETS, dtype=np.int64), 0
    for block in _blocks(text.lower()):
        codes = np.frombuffer(f" {block} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = np.where(letter_table()[codes], codes, 0)
        inside = codes > 0
        words += int(np.count_nonzero(inside[1:] & ~inside[:-1]))
        two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
        grams = np.concatenate([codes[inside], two[inside[:-1] | inside[1:]], three[inside[1:-1]]])
        buckets = (grams * np.uint32(0xC2B2AE35)) >> np.uint32(20)  # the top 12 bits
        counts += np.bincount(buckets, minlength=_BUCKETS)
    return (counts / words).astype(np.float32) if words else None


def fit_svm(x: np.ndarray, positive: np.ndarray, steps: int = 300, penalty: float = 1e-2):
    """Weights and bias of a linear SVM (squared hinge loss, classes weighted alike)."""
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    direction = np.ones(x.shape[1])
    for _ in range(30):  # the steepest curvature, by power iteration
        direction = (share * (x @ direction)) @ x
        curvature = np.linalg.norm(direction)
        direction /= curvature
    step = 1 / (2.2 * curvature + penalty)
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):  # accelerated gradient descent
        slack = np.maximum(0, 1 - y * (x @ ahead))
        gradient = penalty * ahead - 2 * (share * slack * y) @ x
        new = ahead - step * gradient
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w[:-1], w[-1]


@dataclass
class LanguageModel:
    """One-against-one machines: (group, one class, the other) with their weights."""

    languages: dict[str, list[str]]  # family -> its languages
    duels: list[tuple[str, str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, _BUCKETS)))
    biases: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def decide(self, margins: np.ndarray) -> tuple[str, float]:
        """The language and a confidence between 0 and 1."""
        if not self.languages:
            return UNKNOWN, 0.0
        family, sure = self._winner("", list(self.languages), margins)
        language, surer = self._winner(family, self.languages[family], margins)
        return language, min(sure, surer)

    def _winner(self, group: str, names: list[str], margins: np.ndarray) -> tuple[str, float]:
        lowest = {n: np.inf for n in names}
        wins = dict.fromkeys(names, 0)
        for (g, a, b), m in zip(self.duels, margins):
            if g == group and a in wins:
                wins[a if m >= 0 else b] += 1
                lowest[a], lowest[b] = min(lowest[a], m), min(lowest[b], -m)
        best = max(names, key=lambda n: (wins[n], lowest[n], n))
        return best, float(1 / (1 + np.exp(-3 * min(lowest[best], 100))))


def fit_languages(labels: list[str], x: np.ndarray, families: dict[str, str]) -> LanguageModel:
    """Machines between families, and between the languages of each family."""
    names = sorted(set(labels))
    groups: dict[str, list[str]] = {}
    for n in names:
        groups.setdefault(families.get(n, f"only {n}"), []).append(n)
    model = LanguageModel(groups)
    label = np.array(labels)
    spread = x.std(axis=0) + 1e-3 if len(x) else np.ones(_BUCKETS)
    family_of = {n: f for f, members in groups.items() for n in members}
    family = np.array([family_of[n] for n in labels])
    duels = [("", a, b, family) for a, b in combinations(groups, 2)]
    duels += [(f, a, b, label) for f, members in groups.items() for a, b in combinations(members, 2)]
    fitted = []
    for _, a, b, of in duels:
        rows = (of == a) | (of == b)
        scaled = x[rows] / spread
        size = np.sqrt((scaled**2).sum(axis=1).mean())
        w, bias = fit_svm(scaled / size, of[rows] == a, penalty=1e-3)
        fitted.append((w / size / spread, bias))
    model.duels = [d[:3] for d in duels]
    if fitted:
        model.weights, model.biases = np.array([f[0] for f in fitted]), np.array([f[1] for f in fitted])
    return model


def train_languages(
    docs: DataFrame,
    training: Column,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    per_language: int = 400,
    families: dict[str, str] | None = None,
) -> LanguageModel:
    """Fit on about ``per_language`` rows of each language where ``training`` holds.

    The sample is drawn by a hash of the id and reduced to one fixed-size
    vector a row before it reaches the driver. Rows with a null language or
    text are not used; without any rows the model knows no language.
    """
    rows = docs.where(training & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = rows.groupBy(F.col(lang_col).alias("lang")).count().collect()
    if not counts:
        return LanguageModel({})
    share = F.create_map(
        *[F.lit(v) for r in counts for v in (r["lang"], min(1.0, per_language / r["count"]))]
    )
    drawn = F.pmod(F.xxhash64(F.col(id_col)), F.lit(_DRAWS)) < share[F.col(lang_col)] * _DRAWS

    @arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        found = (text_features(t.as_py()) for t in texts)
        return pa.array([None if f is None else f.tobytes() for f in found], pa.binary())

    sample = rows.where(drawn).select(F.col(lang_col), vector(F.col(text_col))).collect()
    sample = [(lang, np.frombuffer(v, dtype=np.float32)) for lang, v in sample if v is not None]
    x = np.array([v for _, v in sample], dtype=np.float64).reshape(-1, _BUCKETS)
    return fit_languages([lang for lang, _ in sample], x, families or FAMILIES)


def predict_language(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for every whole text.

    A null or empty text, and one without a letter, gives ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for column in batches:
            found = []
            for text in column:
                x = text_features(text.as_py() or "")
                margins = None if x is None else model.weights @ x + model.biases
                found.append((UNKNOWN, 0.0) if x is None else model.decide(margins))
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang", "score"],
            )

    return predict(text.cast("string"))
