"""The approximate dashboard variants stay within their stated bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.operators.dashboard import DEFAULT_FILTER
from basketry.plans import batch, dashboard


def test_approx_kpis_within_two_percent(spark, medium_dir):
    exact = dashboard.kpis(spark, medium_dir).first()
    approx = dashboard.approx_kpis(spark, medium_dir).first()
    assert (approx.unidades, approx.n_transacciones) == (exact.unidades, exact.n_transacciones)
    assert abs(approx.n_clientes - exact.n_clientes) <= 0.02 * exact.n_clientes


def test_approx_quartiles_are_observed_values_near_the_exact_rank(spark, medium_dir):
    exact = {r.id_cliente: r for r in dashboard.boxplot_cliente(spark, medium_dir).collect()}
    approx = {r.id_cliente: r for r in dashboard.approx_boxplot_cliente(spark, medium_dir).collect()}
    assert set(exact) == set(approx)
    sizes = {}
    for r in (
        batch.por_tx(spark, medium_dir)
        .where(DEFAULT_FILTER.days())
        .where(F.col("id_cliente").isin(list(exact)))
        .select("id_cliente", "cantidad")
        .collect()
    ):
        sizes.setdefault(r.id_cliente, []).append(r.cantidad)
    for client, values in sizes.items():
        values.sort()
        n = len(values)
        slack = max(1, int(0.01 * n))
        for p, name in ((0.25, "q1"), (0.5, "mediana"), (0.75, "q3")):
            got = getattr(approx[client], name)
            assert got in values
            ranks = [i for i, x in enumerate(values) if x == got]
            pos = p * (n - 1)
            assert min(abs(i - pos) for i in ranks) <= slack + 1
