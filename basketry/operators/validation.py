"""Strict validation of uploaded ticket files, file by file.

An upload is judged whole: it is refused at file level (unregistered store,
no data lines, no readable store, several stores) or every non-blank line is
checked and the upload is accepted only when no line has an error. Accepted
lines are appended to their store's ticket data; every line of a refused
upload goes to quarantine.

Per-line checks are Column expressions. The order-dependent parts (the rank
of a line among the non-blank lines, the error list capped at 15 entries,
the append position in a store file) are running totals computed by
:func:`basketry.operators.ranking.running_total`, so a very large upload or
store file never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import text
from basketry.operators.joins import broadcast_if_small
from basketry.operators.ranking import running_total

BASE_STORES = (102, 103, 107, 110)
CATEGORY_ID_STORES = (102,)
MAX_REPORTED_ERRORS = 15
MIN_VALID_RATIO = 0.95

UPLOAD_KEY = ["upload_id"]


def store_file_name(store: Column) -> Column:
    return F.concat(store.cast("string"), F.lit("_Tran.csv"))


def registered_stores(spark, registry: DataFrame, files: DataFrame) -> DataFrame:
    """Base stores plus registry stores whose ticket file has rows."""
    base = spark.createDataFrame([(s,) for s in BASE_STORES], "id_tienda int")
    custom = registry.select(F.col("id_tienda").cast("int").alias("id_tienda")).join(
        files, store_file_name(F.col("id_tienda")) == files.source_file, "left_semi"
    )
    return base.unionByName(custom).distinct()


def _non_blank(uploads: DataFrame) -> DataFrame:
    return uploads.where(text.strip(F.col("value")) != F.lit(""))


def ranked_lines(uploads: DataFrame) -> DataFrame:
    """Non-blank upload lines with n = their rank among them, in line order."""
    lines = _non_blank(uploads).withColumn("_one", F.lit(1))
    return running_total(lines, UPLOAD_KEY, "line_no", "_one", "n").drop("_one")


def infer_store(uploads: DataFrame, registered: DataFrame) -> DataFrame:
    """upload_id, tienda, estado, tiendas (see module docstring).

    A store field beyond INT names no store, as in the batch parser.
    """
    header = uploads.groupBy("upload_id").agg(
        F.first("target_store", ignorenulls=True).alias("target_store")
    )
    fields = text.split_fields(text.strip(F.col("value")))
    store_val = F.when(F.size(fields) >= 2, text.parse_int(F.get(fields, 1), "int"))
    line_stats = _non_blank(uploads).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sort_array(F.collect_set(store_val)).alias("t"),
    )
    reg = broadcast_if_small(registered.select(F.col("id_tienda").alias("_reg")))
    joined = header.join(line_stats, "upload_id", "left")
    candidate = F.coalesce(F.col("target_store"), F.when(F.size("t") == 1, F.col("t")[0]))
    joined = joined.withColumn("_cand", candidate).join(
        reg, F.col("_cand") == F.col("_reg"), "left"
    )
    has_target = F.col("target_store").isNotNull()
    registered_cand = F.col("_reg").isNotNull()
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
    t = F.coalesce(F.col("t"), F.array().cast("array<int>"))
    estado = (
        F.when(has_target & ~registered_cand, F.lit("store_not_registered"))
        .when(n_lines == 0, F.lit("empty_file"))
        .when(has_target, F.lit("ok"))
        .when(F.size(t) == 0, F.lit("no_store"))
        .when(F.size(t) > 1, F.lit("several_stores"))
        .when(~registered_cand, F.lit("store_not_registered"))
        .otherwise(F.lit("ok"))
    )
    tienda = F.coalesce(
        F.col("target_store"), F.when(F.size(t) == 1, t[0])
    ).cast("int")
    tiendas = F.when(has_target, F.array().cast("array<int>")).otherwise(t)
    return joined.select(
        "upload_id",
        tienda.alias("tienda"),
        estado.alias("estado"),
        tiendas.alias("tiendas"),
        n_lines.cast("bigint").alias("n_lines"),
        "target_store",
    )


def line_errors(expected_store: Column) -> Column:
    """Error codes of one upload line (``value``) for the expected store."""
    stripped = text.strip(F.col("value"))
    lowered = F.lower(stripped)
    is_header = lowered.startswith("fecha|") | lowered.contains("tienda|cliente")
    fields = text.split_fields(F.col("value"))
    n_fields = F.size(fields)

    fecha = text.parse_date(F.get(fields, 0))
    store_s = text.ascii_digits(text.strip(F.get(fields, 1)))
    client_s = text.ascii_digits(text.strip(F.get(fields, 2)))
    store_numeric = store_s.rlike(text.SIGNED_INT_PATTERN)
    client_numeric = client_s.rlike(text.SIGNED_INT_PATTERN)
    store_value = store_s.try_cast("bigint")
    client_unsigned = F.regexp_replace(client_s, r"^[+-]", "")
    client_not_positive = client_s.startswith("-") | client_unsigned.rlike("^0+$")

    tokens = text.split_tokens(F.get(fields, 3))
    bad_token = F.exists(tokens, lambda t: ~text.is_digit_token(t))
    out_of_range = F.exists(
        tokens,
        lambda t: text.is_digit_token(t)
        & F.coalesce(~text.ascii_digits(t).try_cast("bigint").between(1, 50), F.lit(True)),
    )
    is_category_store = expected_store.isin(list(CATEGORY_ID_STORES))

    codes = F.array_compact(
        F.array(
            F.when(n_fields > 4, F.lit("many_fields")),
            F.when(fecha.isNull(), F.lit("bad_date")),
            F.when(~store_numeric, F.lit("store_not_numeric")).when(
                F.coalesce(store_value != expected_store.cast("bigint"), F.lit(True)), F.lit("wrong_store")
            ),
            F.when(~client_numeric, F.lit("client_not_numeric")).when(
                client_not_positive, F.lit("client_not_positive")
            ),
            F.when(F.size(tokens) == 0, F.lit("no_items")),
            F.when((F.size(tokens) > 0) & bad_token, F.lit("item_not_numeric")),
            F.when((F.size(tokens) > 0) & is_category_store & out_of_range, F.lit("category_out_of_range")),
        )
    )
    return (
        F.when(is_header, F.array(F.lit("header")))
        .when(n_fields < 4, F.array(F.lit("few_fields")))
        .otherwise(codes)
    )


def per_upload(df: DataFrame) -> DataFrame:
    """A table with one row per upload, broadcast when its size allows.

    Joining line rows with such a table by a shuffle would send every line
    of a very large upload to one task; broadcasting the per-upload side
    keeps the line rows where they are.
    """
    return broadcast_if_small(df)


def validate_lines(uploads: DataFrame, inferred: DataFrame) -> DataFrame:
    """Per non-blank line of uploads with estado 'ok': upload_id, line_no, n, errores."""
    ok = per_upload(inferred.where(F.col("estado") == "ok").select("upload_id", "tienda"))
    lines = ranked_lines(uploads).join(ok, "upload_id")
    return lines.select(
        "upload_id",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("n").cast("int").alias("n"),
        line_errors(F.col("tienda")).alias("errores"),
        "value",
    )


def _walk(checked: DataFrame) -> DataFrame:
    """Running count of reported codes per upload and where the walk stops.

    ``before`` = codes reported by earlier lines; the walk stops after the
    first line whose running count reaches the cap.
    """
    with_count = checked.withColumn("_k", F.size("errores").cast("bigint"))
    walked = running_total(with_count, UPLOAD_KEY, "n", "_k", "_through")
    return walked.withColumn("before", F.col("_through") - F.col("_k")).withColumn(
        "seen", F.col("before") < F.lit(MAX_REPORTED_ERRORS)
    )


def validation_report(inferred: DataFrame, checked: DataFrame) -> DataFrame:
    """upload_id, tienda, ok, lineas_validas, lineas_totales, n_errores."""
    walked = _walk(checked)
    walk_stats = walked.groupBy("upload_id").agg(
        F.sum(F.when(F.col("seen") & (F.col("_k") == 0), 1).otherwise(0)).alias("validas"),
        F.sum(F.when(F.col("seen"), F.col("_k")).otherwise(0)).alias("listed"),
        F.count(F.lit(1)).alias("totales"),
    )
    rep = inferred.join(walk_stats, "upload_id", "left")
    file_level = F.col("estado") != "ok"
    listed = F.coalesce(F.col("listed"), F.lit(0))
    capped = listed >= MAX_REPORTED_ERRORS
    validas = F.coalesce(F.col("validas"), F.lit(0))
    totales = F.coalesce(F.col("totales"), F.lit(0))
    low_ratio = F.coalesce(
        F.try_divide(validas.cast("double"), totales.cast("double")) < F.lit(MIN_VALID_RATIO), F.lit(False)
    )
    n_errores = listed + F.when(capped, 1).otherwise(0) + F.when(low_ratio, 1).otherwise(0)
    unregistered_target = (F.col("estado") == "store_not_registered") & F.col("target_store").isNotNull()
    lineas_totales = F.when(
        (F.col("estado") == "empty_file") | unregistered_target, F.lit(0)
    ).otherwise(F.col("n_lines"))
    return rep.select(
        "upload_id",
        "tienda",
        F.when(file_level, F.lit(False)).otherwise((n_errores == 0) & (validas >= 1)).alias("ok"),
        F.when(file_level, F.lit(0)).otherwise(validas).cast("bigint").alias("lineas_validas"),
        F.when(file_level, lineas_totales).otherwise(totales).cast("bigint").alias("lineas_totales"),
        F.when(file_level, F.lit(1)).otherwise(n_errores).cast("bigint").alias("n_errores"),
    )


def validation_error_list(inferred: DataFrame, checked: DataFrame, report: DataFrame) -> DataFrame:
    """The capped, ordered error list: upload_id, pos, codigo, linea."""
    refused = per_upload(report.where(~F.col("ok")).select("upload_id"))
    walked = _walk(checked).join(refused, "upload_id", "left_semi")
    shift = per_upload(report.select(
        "upload_id",
        F.coalesce(
            F.try_divide(F.col("lineas_validas").cast("double"), F.col("lineas_totales").cast("double"))
            < MIN_VALID_RATIO,
            F.lit(False),
        )
        .cast("int")
        .alias("_shift"),
    ))
    line_entries = (
        walked.where(F.col("seen") & (F.col("_k") > 0))
        .select("upload_id", "n", "before", F.posexplode("errores").alias("i", "codigo"))
        .join(shift, "upload_id")
        .select(
            "upload_id",
            (F.col("before") + F.col("i") + 1 + F.col("_shift")).cast("int").alias("pos"),
            "codigo",
            F.col("n").cast("int").alias("linea"),
        )
    )
    totals = walked.groupBy("upload_id").agg(
        F.sum(F.when(F.col("seen"), F.col("_k")).otherwise(0)).alias("listed")
    ).join(shift, "upload_id")
    more = totals.where(F.col("listed") >= MAX_REPORTED_ERRORS).select(
        "upload_id",
        (F.col("listed") + 1 + F.col("_shift")).cast("int").alias("pos"),
        F.lit("more_omitted").alias("codigo"),
        F.lit(None).cast("int").alias("linea"),
    )
    ratio = shift.join(inferred.where(F.col("estado") == "ok").select("upload_id"), "upload_id").join(
        refused, "upload_id", "left_semi"
    ).where(F.col("_shift") == 1).select(
        "upload_id", F.lit(1).alias("pos"), F.lit("low_valid_ratio").alias("codigo"),
        F.lit(None).cast("int").alias("linea"),
    )
    file_level = inferred.where(F.col("estado") != "ok").select(
        "upload_id", F.lit(1).alias("pos"), F.col("estado").alias("codigo"), F.lit(None).cast("int").alias("linea")
    )
    return line_entries.unionByName(more).unionByName(ratio).unionByName(file_level)


def quarantine_lines(uploads: DataFrame, checked: DataFrame, report: DataFrame, errors: DataFrame) -> DataFrame:
    """Every non-blank line of refused uploads with the upload's first reason."""
    refused = per_upload(report.where(~F.col("ok")).select("upload_id"))
    first = per_upload(errors.where(F.col("pos") == 1).select("upload_id", F.col("codigo").alias("motivo")))
    codes = checked.select("upload_id", "line_no", "errores")
    lines = _non_blank(uploads).join(refused, "upload_id", "left_semi")
    return (
        lines.join(first, "upload_id", "left")
        .join(codes, ["upload_id", "line_no"], "left")
        .select(
            "upload_id",
            F.col("line_no").cast("int").alias("line_no"),
            "value",
            "motivo",
            F.coalesce(F.col("errores"), F.array().cast("array<string>")).alias("errores"),
        )
    )


def accepted_lines(uploads: DataFrame, report: DataFrame) -> DataFrame:
    """Trimmed non-blank lines of accepted uploads."""
    ok = per_upload(report.where(F.col("ok")).select("upload_id", "tienda"))
    return (
        _non_blank(uploads)
        .join(ok, "upload_id")
        .select(
            "upload_id",
            "tienda",
            F.col("line_no").cast("int").alias("line_no"),
            "received_at",
            text.strip(F.col("value")).alias("linea"),
        )
    )


def append_positions(accepted: DataFrame, files: DataFrame) -> DataFrame:
    """Store-file rows for accepted lines, numbered after each file's last line.

    ``files`` has the last ``line_no`` of every ``source_file``, or all lines.

    Uploads go in order of received_at then upload_id, lines in line order.
    The offset of an upload inside its file is a running total over the
    per-upload line counts (one row per upload), and the position inside
    the upload is the line's rank among the upload's lines.
    """
    ranked = running_total(
        accepted.withColumn("_one", F.lit(1)), UPLOAD_KEY, "line_no", "_one", "_k"
    ).drop("_one")
    uploads_lines = accepted.groupBy("upload_id", "tienda").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("received_at").alias("_at")
    ).withColumn("source_file", store_file_name(F.col("tienda")))
    w = Window.partitionBy("source_file").orderBy("_at", "upload_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = uploads_lines.select(
        "upload_id", "source_file", F.coalesce(F.sum("_lines").over(w), F.lit(0)).alias("_before")
    )
    last = files.groupBy("source_file").agg(F.max("line_no").alias("_last"))
    offsets = per_upload(offsets.join(last, "source_file", "left"))
    return ranked.join(offsets, "upload_id").select(
        "source_file",
        (F.coalesce(F.col("_last"), F.lit(0)) + F.col("_before") + F.col("_k")).cast("bigint").alias("line_no"),
        F.col("linea").alias("value"),
        "upload_id",
    )
