"""Score texts for toxicity, learned from toxic examples and unlabelled text.

Confirmed toxic texts are few, and a text without a label may be toxic too. A
logistic classifier is therefore trained on the positive-unlabelled risk: the
share of toxic texts (the class prior) takes the toxic part out of the
unlabelled texts' loss, and the remainder is kept from falling below zero.
Features are the presence of word stems that toxic texts use more or less often
than unlabelled ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

_WORD = re.compile(r"[^\W\d_]+")
#: A word's stems are its first letters, so that unseen endings count as well.
_STEMS = (5, 7)
#: Standard errors by which a stem's use must differ to become a feature.
_SURPRISING = 5.0
_DRAWS = 1 << 50  # values of the hash that draws a sample; far more than there are rows


def stems(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w[:n] for n in _STEMS for w in words}


@dataclass
class ToxicityModel:
    """Stem weights; a text's score is the logistic of the sum over its stems."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -5.0

    def score(self, text: str) -> float:
        found = self.weights.keys() & stems(text)
        total = self.bias + sum(self.weights[w] for w in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit_nnpu(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    steps: int = 400,
    rate: float = 0.05,
    penalty: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    With ``P`` the mean loss over positives, ``U`` over unlabelled rows and
    ``+``/``-`` for the label assumed, the risk is
    ``prior * P(+) + max(0, U(-) - prior * P(-))``. While the second part is
    negative, a step undoes the overfitting instead.
    """
    p = np.hstack([positive, np.ones((len(positive), 1))]).astype(np.float32)
    u = np.hstack([unlabelled, np.ones((len(unlabelled), 1))]).astype(np.float32)
    w = np.zeros(p.shape[1], dtype=np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for k in range(1, steps + 1):
        zp, zu = np.clip(p @ w, -50, 50), np.clip(u @ w, -50, 50)
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        toxic = prior * ((sp - 1) @ p) / len(p)
        clean = su @ u / len(u) - prior * (sp @ p) / len(p)
        if np.logaddexp(0, zu).mean() < prior * np.logaddexp(0, zp).mean():
            gradient = -clean
        else:
            gradient = toxic + clean
        gradient = gradient + penalty * np.append(w[:-1], np.float32(0))
        mean = 0.9 * mean + 0.1 * gradient  # Adam
        square = 0.999 * square + 0.001 * gradient**2
        w -= rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxic_col: str = "toxic",
    most_positive: int = 4_000,
    most_unlabelled: int = 8_000,
    vocabulary: int = 1_000,
) -> ToxicityModel:
    """Train on rows where ``training`` holds, which reads the id column only.

    At most ``most_positive`` toxic rows and about ``most_unlabelled`` rows of
    any label are drawn by a hash of the id; up to ``vocabulary`` stems whose
    use differs most, and clearly, between the two become features. The prior is the toxic
    share of all labelled training rows. Null ids and labels are not used;
    without toxic rows every text scores near zero.
    """
    known = labels.where(training & F.col(toxic_col).isNotNull())
    n, toxic = known.agg(F.count("*"), F.sum((F.col(toxic_col) == 1).cast("long"))).first()
    if not toxic:
        return ToxicityModel()
    prior = min(max(toxic / n, 1e-4), 0.9)
    draw = F.xxhash64(F.col(id_col), F.lit(7))
    positive = (
        known.where(F.col(toxic_col) == 1)
        .select(F.col(id_col).alias("_positive"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(most_positive)
    )
    share = min(1.0, most_unlabelled / max(docs.count(), 1))
    distinct = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}]+"))
    first = [F.expr(f"transform(words, w -> left(w, {n}))") for n in _STEMS]
    sample = (
        docs.where(training)
        .join(F.broadcast(positive), F.col(id_col) == F.col("_positive"), "left")
        .select(
            F.col("_positive").isNotNull().cast("int").alias("p"),
            (F.pmod(draw, F.lit(_DRAWS)) < share * _DRAWS).cast("int").alias("u"),
            distinct.alias("words"),
        )
        .where("p + u > 0")
        .select("p", "u", F.array_union(*first).alias("stems"))
    )
    n_p, n_u = sample.agg(F.sum("p"), F.sum("u")).first()
    if not n_p or not n_u:
        return ToxicityModel()
    p, u, both = F.col("p") / n_p, F.col("u") / n_u, (F.col("p") + F.col("u")) / (n_p + n_u)
    surprise = F.abs(p - u) / F.sqrt(both * (1 - both + 1e-9) * (1 / n_p + 1 / n_u))
    words = [
        r["stem"]
        for r in sample.select("p", "u", F.explode("stems").alias("stem"))
        .where("stem <> ''")
        .groupBy("stem")
        .agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
        .where(surprise >= _SURPRISING)
        .orderBy(surprise.desc(), "stem")
        .limit(vocabulary)
        .collect()
    ]
    place = {w: i for i, w in enumerate(words)}

    @arrow_udf("binary")
    def presence(column: pa.Array) -> pa.Array:
        rows = []
        for found in column:
            bits = np.zeros(len(place), dtype=bool)
            bits[[place[w] for w in place.keys() & set(found.as_py())]] = True
            rows.append(np.packbits(bits).tobytes())
        return pa.array(rows, pa.binary())

    rows = sample.select("p", "u", presence("stems").alias("x")).collect()
    x = np.array([np.frombuffer(r["x"], dtype=np.uint8) for r in rows])
    x = np.unpackbits(x.reshape(len(rows), -1), axis=1, count=len(words))
    weights, bias = fit_nnpu(x[[r["p"] > 0 for r in rows]], x[[r["u"] > 0 for r in rows]], prior)
    return ToxicityModel(dict(zip(words, map(float, weights))), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        return pa.array([model.score(t.as_py() or "") for t in texts], pa.float64())

    return score(text.cast("string"))
