"""Day, week, category and client tables, the run summary and overall figures.

Every aggregation here is decomposable (count, sum, min, max) and Spark
combines it map-side before the shuffle, so a hot key such as the counter
client 1000 or the largest store is reduced to one row per task before it
moves. The categories of a client are counted in a set of 50 bits, which also
combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import iso_week_label, weekday_name


def por_dia(tickets: DataFrame) -> DataFrame:
    """Units and tickets per (fecha, id_tienda), with month and weekday."""
    return (
        tickets.groupBy("fecha", "id_tienda")
        .agg(
            F.sum("cantidad").alias("unidades"),
            F.count(F.lit(1)).alias("n_transacciones"),
        )
        .select(
            "fecha",
            "id_tienda",
            "unidades",
            "n_transacciones",
            F.month("fecha").alias("mes"),
            weekday_name(F.col("fecha")).alias("dia_semana"),
        )
    )


def weeks_of_days(days: DataFrame) -> DataFrame:
    """Units and tickets per ISO week label and store, summed up from the daily table."""
    return days.groupBy(iso_week_label(F.col("fecha")).alias("anio_semana"), "id_tienda").agg(
        F.sum("unidades").alias("unidades"), F.sum("n_transacciones").alias("n_transacciones")
    )


def por_semana(tickets: DataFrame) -> DataFrame:
    """Units and tickets per ISO week label and store."""
    return weeks_of_days(por_dia(tickets))


def por_categoria(units: DataFrame, categories: DataFrame) -> DataFrame:
    """Units per (fecha, id_tienda, id_categoria) with the category name.

    ``categories`` is the 50-row category dimension, broadcast by construction.
    """
    counts = units.groupBy("fecha", "id_tienda", "id_categoria").agg(
        F.count(F.lit(1)).alias("cantidad")
    )
    return counts.join(F.broadcast(categories), "id_categoria", "left").select(
        "fecha", "id_tienda", "id_categoria", "nombre_categoria", "cantidad"
    )


def category_set(categories: str) -> Column:
    """An array of category ids (1..50) as the bits of one number.

    Sets are then united by ``bit_or``, which tasks do before the shuffle.
    """
    return F.expr(f"aggregate({categories}, 0L, (bits, c) -> bits | shiftleft(1L, c))")


def client_table(tickets: DataFrame, keys=("id_tienda", "id_cliente")) -> DataFrame:
    """Lifetime figures per client key from tickets with their baskets.

    n_transacciones, unidades, n_categorias (distinct), fecha_min, fecha_max,
    dias_activos = max(1, days spanned + 1) and frecuencia_semanal =
    n_transacciones / (dias_activos / 7).
    """
    keys = list(keys)
    agg = tickets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_transacciones"),
        F.sum("cantidad").alias("unidades"),
        F.bit_count(F.bit_or(category_set("categorias"))).cast("bigint").alias("n_categorias"),
        F.min("fecha").alias("fecha_min"),
        F.max("fecha").alias("fecha_max"),
    )
    dias = F.greatest(F.lit(1), F.datediff("fecha_max", "fecha_min") + 1).cast("int")
    return agg.select(
        *keys,
        "n_transacciones",
        "unidades",
        "n_categorias",
        "fecha_min",
        "fecha_max",
        dias.alias("dias_activos"),
    ).withColumn(
        "frecuencia_semanal",
        F.col("n_transacciones").cast("double") / (F.col("dias_activos").cast("double") / F.lit(7.0)),
    )


def por_cliente(tickets: DataFrame) -> DataFrame:
    """Client table per (id_tienda, id_cliente)."""
    return client_table(tickets)


def summary_of_tables(days: DataFrame, clients: DataFrame) -> DataFrame:
    """One row: totals, date range and the ascending list of stores, from the daily
    table and the client table (one row per store and client)."""
    totals = days.agg(
        F.coalesce(F.sum("unidades"), F.lit(0)).cast("bigint").alias("total_unidades"),
        F.coalesce(F.sum("n_transacciones"), F.lit(0)).cast("bigint").alias("total_transacciones"),
        F.min("fecha").alias("fecha_min"),
        F.max("fecha").alias("fecha_max"),
        F.sort_array(F.collect_set("id_tienda")).alias("tiendas"),
    )
    return totals.crossJoin(clients.agg(F.count(F.lit(1)).alias("total_clientes"))).select(
        "total_unidades", "total_transacciones", "total_clientes", "fecha_min", "fecha_max", "tiendas"
    )


def meta_summary(tickets: DataFrame) -> DataFrame:
    """One row: totals, date range and the ascending list of stores."""
    return summary_of_tables(por_dia(tickets), por_cliente(tickets))


def store_distribution(clients: DataFrame) -> DataFrame:
    """Tickets, units and distinct clients per store, from the client table."""
    return clients.groupBy("id_tienda").agg(
        F.sum("n_transacciones").alias("n_transacciones"),
        F.sum("unidades").alias("unidades"),
        F.count(F.lit(1)).alias("n_clientes"),
    )


def avg_basket_size(tickets: DataFrame) -> DataFrame:
    """Units, tickets and average units per ticket over all tickets."""
    return tickets.agg(
        F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("unidades"),
        F.count(F.lit(1)).alias("n_transacciones"),
    ).select(
        "unidades",
        "n_transacciones",
        F.try_divide(F.col("unidades").cast("double"), F.col("n_transacciones")).alias("promedio"),
    )


def daily_tickets(por_dia_df: DataFrame) -> DataFrame:
    """Tickets per date over all stores."""
    return por_dia_df.groupBy("fecha").agg(F.sum("n_transacciones").alias("n_transacciones"))


def _ranked_days(por_dia_df: DataFrame, n: int, busiest: bool) -> DataFrame:
    daily = daily_tickets(por_dia_df)
    order = F.col("n_transacciones").desc() if busiest else F.col("n_transacciones").asc()
    top = daily.orderBy(order, F.col("fecha").asc()).limit(n)
    # ``top`` has at most n rows; the window below ranks only those.
    w = Window.orderBy(order, F.col("fecha").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rango"),
        "fecha",
        weekday_name(F.col("fecha")).alias("dia_semana"),
        "n_transacciones",
    )


def peak_days(por_dia_df: DataFrame, n: int = 5) -> DataFrame:
    """The n dates with most tickets, earlier date first on ties."""
    return _ranked_days(por_dia_df, n, busiest=True)


def valley_days(por_dia_df: DataFrame, n: int = 3) -> DataFrame:
    """The n dates with fewest tickets (dates with tickets only)."""
    return _ranked_days(por_dia_df, n, busiest=False)
