"""Category and product dimensions.

Both dimensions are small by nature (a category id is 1..50; the product file
is a catalog, not a fact table), but the product map is still size-checked
before it is broadcast; see :func:`basketry.operators.joins.broadcast_if_small`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import text

# Category ids are 1..50 by definition of the category file.
MIN_CATEGORY = 1
MAX_CATEGORY = 50


def category_in_range(col) -> F.Column:
    return col.between(MIN_CATEGORY, MAX_CATEGORY)


def fallback_category_name(id_col) -> F.Column:
    """Display name for a category id with no row in the category file."""
    return F.concat(F.lit("Categoría "), id_col.cast("string"))


def dim_categories(spark: SparkSession, names: DataFrame) -> DataFrame:
    """One row per id 1..50: the stored name exactly as written, or the
    fallback name 'Categoría N' when the file has no row for the id."""
    ids = spark.range(MIN_CATEGORY, MAX_CATEGORY + 1).select(F.col("id").cast("int").alias("id_categoria"))
    named = names.select(
        F.col("id_categoria").cast("int").alias("id_categoria"),
        F.col("nombre_categoria").alias("nombre"),
    ).where(category_in_range(F.col("id_categoria")))
    # At most one row per id is promised; the min keeps the result unique
    # if a file ever repeats an id.
    named = named.groupBy("id_categoria").agg(F.min("nombre").alias("nombre"))
    return ids.join(F.broadcast(named), "id_categoria", "left").select(
        "id_categoria",
        F.coalesce(F.col("nombre"), fallback_category_name(F.col("id_categoria"))).alias(
            "nombre_categoria"
        ),
    )


def dim_product_category(catalog: DataFrame) -> DataFrame:
    """Map each SKU to the category of its first usable catalog row.

    Row 1 is the header. A row is usable when sku and categoria both read as
    signed integers (after trimming) and the category lies in 1..50. SKUs
    compare as numbers, so '007' and '7' are the same product.
    """
    sku = text.parse_int(F.col("sku"), "bigint")
    cat = text.parse_int(F.col("categoria"), "int")
    usable = (
        catalog.where(F.col("row_no") != 1)
        .select(F.col("row_no"), sku.alias("id_producto"), cat.alias("id_categoria"))
        .where(
            F.col("id_producto").isNotNull()
            & F.col("id_categoria").isNotNull()
            & category_in_range(F.col("id_categoria"))
        )
    )
    return usable.groupBy("id_producto").agg(
        F.min_by("id_categoria", "row_no").alias("id_categoria")
    )
