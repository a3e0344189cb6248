"""Embeddings as vectors of whole numbers.

Sums and products of whole numbers are exact, so results over them do not
depend on how Spark deals out the rows or on tasks that run again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Entries must stay below this size after scaling, as doubles hold no larger whole numbers.
_LARGEST = float(2**52)


def whole_numbers(vector: Column, scale: int, shift: int = 0) -> Column:
    """Every entry ``c`` as ``floor(scale * c) + shift`` (array of long).

    Null for a vector that is null, empty, or holds a null, NaN or infinite entry
    or one beyond 2^52 after scaling.
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = (F.size(vector) > 0) & F.forall(scaled, lambda c: c.isNotNull() & (F.abs(c) < _LARGEST))
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c) + shift))


def of_usual_length(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has the most common length; the longer one of a tie."""
    lengths = rows.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == (usual["length"] if usual else 0))


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists without nulls, one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
