"""Keep a table's own columns apart from those that an operator needs meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_aside(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with new names for columns that begin with "_", and those names by the old.

    Operators name their passing columns so; ``put_back`` restores the table's.
    """
    taken, names = {c.lower() for c in df.columns}, {}
    for column in df.columns:
        if column.startswith("_"):
            name = f"own{column}"
            while name.lower() in taken:
                name = f"own_{name}"
            taken.add(name.lower())
            names[column] = name
    return df.withColumnsRenamed(names), names


def put_back(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed({new: old for old, new in names.items()})
