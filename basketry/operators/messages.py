"""Error messages for the people who upload ticket files, in Spanish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import text
from basketry.operators.validation import MIN_VALID_RATIO

#: Message of each error code; names in braces stand for details of the line or upload.
MESSAGES = {
    "header": "parece encabezado; el CSV no debe tener header",
    "few_fields": "formato incorrecto (se esperan 4 campos separados por |)",
    "many_fields": "demasiados campos | ({fields})",
    "bad_date": "fecha inválida '{date}' (use AAAA-MM-DD)",
    "store_not_numeric": "id de tienda debe ser numérico",
    "wrong_store": "tienda {line_store} debe ser {store}",
    "client_not_numeric": "id_cliente debe ser numérico",
    "client_not_positive": "id_cliente debe ser mayor que 0",
    "no_items": "falta lista de categorías/productos",
    "item_not_numeric": "ítem no numérico '{bad_item}'",
    "category_out_of_range": "categoría {bad_category} fuera de rango 1-50",
    "more_omitted": "… (más errores omitidos)",
    "low_valid_ratio": "Solo {valid}/{lines} líneas válidas (mínimo {ratio}%)",
    "store_not_registered": "Tienda {store} no registrada. Créala antes de subir datos.",
    "empty_file": "El archivo no tiene líneas de datos",
    "no_store": "No se pudo leer id de tienda en la columna 2",
    "several_stores": "Varias tiendas en un archivo ({stores}). Sube datos por tienda.",
}


def _plain_number(digits: Column) -> Column:
    """Digits of any script with an optional sign, as a plain whole number of any length."""
    ascii_text = text.ascii_digits(text.strip(digits))
    number = F.regexp_replace(ascii_text, r"^[+-]?0*(?=[0-9])", "")
    return F.when(ascii_text.startswith("-") & (number != "0"), F.concat(F.lit("-"), number)).otherwise(number)


def _details() -> dict[str, Column]:
    """What the braces stand for, from an upload line ``value`` and its upload's row."""
    fields = text.split_fields(F.col("value"))
    tokens = text.split_tokens(F.get(fields, 3))

    def out_of_range(t: Column) -> Column:
        return text.is_digit_token(t) & ~F.coalesce(text.ascii_digits(t).try_cast("bigint").between(1, 50), F.lit(False))

    return {
        "fields": F.size(fields),
        "date": text.strip(F.get(fields, 0)),
        "line_store": _plain_number(F.get(fields, 1)),
        "bad_item": F.get(F.filter(tokens, lambda t: ~text.is_digit_token(t)), 0),
        "bad_category": _plain_number(F.get(F.filter(tokens, out_of_range), 0)),
        "store": F.col("tienda"),
        "stores": F.array_join(F.col("tiendas").cast("array<string>"), ", "),
        "valid": F.col("lineas_validas"),
        "lines": F.col("lineas_totales"),
        "ratio": F.lit(round(100 * MIN_VALID_RATIO)),
    }


def _message(template: str, details: dict[str, Column]) -> Column:
    parts = []
    for i, piece in enumerate(template.replace("}", "{").split("{")):
        parts.append(details[piece].cast("string") if i % 2 else F.lit(piece))
    return F.concat(*parts)


def validation_messages(errors: DataFrame, inferred: DataFrame, report: DataFrame, checked: DataFrame) -> DataFrame:
    """Every listed error with its message: upload_id, pos, codigo, linea, mensaje.

    An upload lists few errors, so only few lines are looked up, each by upload
    and line.
    """
    uploads = inferred.select("upload_id", "tienda", "tiendas").join(
        report.select("upload_id", "lineas_validas", "lineas_totales"), "upload_id"
    )
    lines = checked.where(F.size("errores") > 0).select("upload_id", F.col("n").alias("linea"), "value")
    known = errors.join(lines, ["upload_id", "linea"], "left").join(uploads, "upload_id", "left")
    details = _details()
    message = F.lit(None).cast("string")
    for code, template in MESSAGES.items():
        message = F.when(F.col("codigo") == code, _message(template, details)).otherwise(message)
    where = F.when(F.col("linea").isNotNull(), F.concat(F.lit("Línea "), F.col("linea"), F.lit(": ")))
    return known.select(
        "upload_id", "pos", "codigo", "linea", F.concat(F.coalesce(where, F.lit("")), message).alias("mensaje")
    )
