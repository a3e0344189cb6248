"""Store registry: listing, pruning, and judging create / delete requests.

Base stores are fixed; custom stores live in a small registry table and are
only live while their ticket file exists. All operations are joins of the
request or registry table with the set of store files present.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import text
from basketry.operators.validation import BASE_STORES, store_file_name

MAX_NAME_LENGTH = 80


def _default_name(store: Column) -> Column:
    return F.concat(F.lit("Tienda "), store.cast("string"))


def prune_registry(registry: DataFrame, files: DataFrame) -> DataFrame:
    """Registry rows whose store still has a ticket file."""
    return registry.join(files, store_file_name(F.col("id_tienda")) == files.source_file, "left_semi")


def list_stores(spark, registry: DataFrame, files: DataFrame) -> DataFrame:
    """Base stores first, then live custom stores, each by id: orden, id_tienda,
    nombre, es_base."""
    base = spark.createDataFrame([(s,) for s in BASE_STORES], "id_tienda int").select(
        "id_tienda", _default_name(F.col("id_tienda")).alias("nombre"), F.lit(True).alias("es_base")
    )
    custom = prune_registry(registry, files).select(
        F.col("id_tienda").cast("int").alias("id_tienda"),
        F.coalesce(F.col("nombre"), _default_name(F.col("id_tienda"))).alias("nombre"),
        F.lit(False).alias("es_base"),
    )
    both = base.unionByName(custom)
    # The store list is the registry plus four rows: a handful of rows.
    w = F.row_number().over(Window.orderBy(F.col("es_base").desc(), "id_tienda"))
    return both.select(w.cast("int").alias("orden"), "id_tienda", "nombre", "es_base")


def _create_errors(store: Column, name: Column, registered: Column, has_file: Column) -> Column:
    is_base = store.isin(list(BASE_STORES))
    return F.array_compact(
        F.array(
            F.when(store <= 0, F.lit("id_not_positive")),
            F.when(is_base, F.lit("base_store")),
            F.when(registered & has_file, F.lit("already_registered")).when(
                has_file & ~registered & ~is_base, F.lit("file_exists")
            ),
            F.when(name == F.lit(""), F.lit("empty_name")),
            F.when(F.length(name) > MAX_NAME_LENGTH, F.lit("name_too_long")),
        )
    )


def _clean_name(col: Column) -> Column:
    return F.coalesce(text.strip(col), F.lit(""))


def register_stores(requests: DataFrame, registry: DataFrame, files: DataFrame) -> DataFrame:
    """Judge every 'create' request alone against the initial registry and files."""
    creates = requests.where(F.col("action") == "create")
    reg = registry.select(F.col("id_tienda").cast("bigint").alias("_reg_id")).distinct()
    fl = files.select(F.col("source_file").alias("_file"))
    judged = creates.join(reg, creates.id_tienda == reg._reg_id, "left").join(
        fl, store_file_name(creates.id_tienda) == fl._file, "left"
    )
    registered = F.col("_reg_id").isNotNull()
    has_file = F.col("_file").isNotNull()
    name = _clean_name(F.col("nombre"))
    recreate = registered & ~has_file
    errores = F.when(recreate, F.array().cast("array<string>")).otherwise(
        _create_errors(F.col("id_tienda"), name, registered, has_file)
    )
    ok = F.size(errores) == 0
    return judged.select(
        "request_id",
        "id_tienda",
        ok.alias("ok"),
        errores.alias("errores"),
        F.when(ok, name).alias("nombre_final"),
    )


def remove_stores(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Judge every 'delete' request alone against the registry."""
    deletes = requests.where(F.col("action") == "delete")
    reg = registry.select(F.col("id_tienda").cast("bigint").alias("_reg_id")).distinct()
    judged = deletes.join(reg, deletes.id_tienda == reg._reg_id, "left")
    error = F.when(F.col("id_tienda").isin(list(BASE_STORES)), F.lit("base_protected")).when(
        F.col("_reg_id").isNull(), F.lit("not_registered")
    )
    return judged.select("request_id", "id_tienda", error.isNull().alias("ok"), error.alias("error"))


APPLY_SCHEMA = (
    "request_id bigint, requested_at timestamp, action string, id_tienda bigint, ok boolean, errores array<string>, "
    "registered boolean, has_file boolean, nombre string"
)


def _apply_store_history(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one store's requests in time order from its initial state.

    A store's state is (registered, has_file, name); requests for other
    stores never change it, so stores replay independently.
    """
    pdf = pdf.sort_values(["requested_at", "request_id"])
    registered = bool(pdf["init_registered"].iloc[0])
    has_file = bool(pdf["init_file"].iloc[0])
    name = pdf["init_name"].iloc[0]
    out = []
    for row in pdf.itertuples(index=False):
        store = int(row.id_tienda)
        errs: list[str] = []
        if row.action == "create":
            clean = (row.nombre or "").strip()
            if registered and not has_file:
                name, has_file = clean, True
            else:
                if store <= 0:
                    errs.append("id_not_positive")
                if store in BASE_STORES:
                    errs.append("base_store")
                if registered and has_file:
                    errs.append("already_registered")
                elif has_file and store not in BASE_STORES:
                    errs.append("file_exists")
                if not clean:
                    errs.append("empty_name")
                if len(clean) > MAX_NAME_LENGTH:
                    errs.append("name_too_long")
                if not errs:
                    registered, has_file, name = True, True, clean
        elif row.action == "delete":
            if store in BASE_STORES:
                errs.append("base_protected")
            elif not registered:
                errs.append("not_registered")
            else:
                registered, has_file, name = False, False, None
        else:
            errs.append("unsupported_action")
        out.append(
            (row.request_id, row.requested_at, row.action, store, not errs, errs, registered, has_file, name)
        )
    return pd.DataFrame(out, columns=["request_id", "requested_at", "action", "id_tienda", "ok", "errores",
                                      "registered", "has_file", "nombre"])


def apply_store_requests(requests: DataFrame, registry: DataFrame, files: DataFrame) -> DataFrame:
    """Replay create/delete requests per store, in order of time then id.

    Each store's request history is replayed by one pandas call grouped by
    store (``applyInPandas``); the result carries, per request, its verdict
    and the store's state after it.
    """
    reg = registry.select(
        F.col("id_tienda").cast("bigint").alias("id_tienda"),
        F.col("nombre").alias("init_name"),
        F.lit(True).alias("_registered"),
    )
    fl = files.select(F.col("source_file").alias("_file"))
    start = requests.join(reg, "id_tienda", "left").join(fl, store_file_name(F.col("id_tienda")) == fl._file, "left")
    start = start.select(
        "request_id",
        "requested_at",
        "action",
        "id_tienda",
        "nombre",
        F.col("init_name"),
        F.coalesce(F.col("_registered"), F.lit(False)).alias("init_registered"),
        F.col("_file").isNotNull().alias("init_file"),
    )
    return start.groupBy("id_tienda").applyInPandas(_apply_store_history, APPLY_SCHEMA)

