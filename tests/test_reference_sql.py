"""Each job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from basketry.plans import batch, dashboard, ingest, models, reference_sql, stores
from tests.compare import assert_same_rows

CASES = {
    "parse_ticket_lines": (batch.parse_ticket_lines, reference_sql.PARSE_TICKET_LINES),
    "batch_parse_rejects": (batch.batch_parse_rejects, reference_sql.BATCH_PARSE_REJECTS),
    "dim_categories": (batch.dim_categories, reference_sql.DIM_CATEGORIES),
    "dim_product_category": (batch.dim_product_category, reference_sql.DIM_PRODUCT_CATEGORY),
    "ticket_units": (batch.ticket_units, reference_sql.TICKET_UNITS),
    "ticket_category_units": (batch.ticket_category_units, reference_sql.TICKET_CATEGORY_UNITS),
    "por_tx": (batch.por_tx, reference_sql.POR_TX),
    "canastas": (batch.canastas, reference_sql.CANASTAS),
    "por_dia": (batch.por_dia, reference_sql.POR_DIA),
    "por_semana": (batch.por_semana, reference_sql.POR_SEMANA),
    "por_categoria": (batch.por_categoria, reference_sql.POR_CATEGORIA),
    "por_cliente": (batch.por_cliente, reference_sql.POR_CLIENTE),
    "meta_summary": (batch.meta_summary, reference_sql.META_SUMMARY),
    "build_aggregates": (batch.build_aggregates, reference_sql.BUILD_AGGREGATES),
    "store_distribution": (batch.store_distribution, reference_sql.STORE_DISTRIBUTION),
    "avg_basket_size": (batch.avg_basket_size, reference_sql.AVG_BASKET_SIZE),
    "peak_days": (batch.peak_days, reference_sql.PEAK_DAYS),
    "valley_days": (batch.valley_days, reference_sql.VALLEY_DAYS),
    "kpis": (dashboard.kpis, reference_sql.KPIS),
    "top_categorias": (dashboard.top_categorias, reference_sql.TOP_CATEGORIAS),
    "top_clientes": (dashboard.top_clientes, reference_sql.TOP_CLIENTES),
    "serie_dia": (dashboard.serie_dia, reference_sql.SERIE_DIA),
    "serie_semana": (dashboard.serie_semana, reference_sql.SERIE_SEMANA),
    "categorias_volumen": (dashboard.categorias_volumen, reference_sql.CATEGORIAS_VOLUMEN),
    "category_share": (dashboard.category_share, reference_sql.CATEGORY_SHARE),
    "actividad_dia_semana": (dashboard.actividad_dia_semana, reference_sql.ACTIVIDAD_DIA_SEMANA),
    "actividad_dia_mes": (dashboard.actividad_dia_mes, reference_sql.ACTIVIDAD_DIA_MES),
    "heatmap_actividad": (dashboard.heatmap_actividad, reference_sql.HEATMAP_ACTIVIDAD),
    "boxplot_cliente": (dashboard.boxplot_cliente, reference_sql.BOXPLOT_CLIENTE),
    "box_stats": (dashboard.box_stats, reference_sql.BOX_STATS),
    "heatmap_correlacion": (dashboard.heatmap_correlacion, reference_sql.HEATMAP_CORRELACION),
    "clients_in_range": (dashboard.clients_in_range, reference_sql.CLIENTS_IN_RANGE),
    "client_metrics_in_range": (dashboard.client_metrics_in_range, reference_sql.CLIENT_METRICS_IN_RANGE),
    "cooccurrence_pairs": (models.cooccurrence_pairs, reference_sql.COOCCURRENCE_PAIRS),
    "category_basket_counts": (models.category_basket_counts, reference_sql.CATEGORY_BASKET_COUNTS),
    "train_rules": (models.train_rules, reference_sql.TRAIN_RULES),
    "train_rules_remapped": (models.train_rules_remapped, reference_sql.TRAIN_RULES_REMAPPED),
    "rules_meta": (models.rules_meta, reference_sql.RULES_META),
    "recommend_for_clients": (models.recommend_for_clients, reference_sql.RECOMMEND_FOR_CLIENTS),
    "recommend_for_categories": (models.recommend_for_categories, reference_sql.RECOMMEND_FOR_CATEGORIES),
    "recommend_for_client_ids": (models.recommend_for_client_ids, reference_sql.RECOMMEND_FOR_CLIENT_IDS),
    "client_retention": (batch.client_retention, reference_sql.CLIENT_RETENTION),
    "items_without_category": (batch.items_without_category, reference_sql.ITEMS_WITHOUT_CATEGORY),
    "standardize_features": (models.standardize_features, reference_sql.STANDARDIZE_FEATURES),
    "assign_clusters": (models.assign_clusters, reference_sql.ASSIGN_CLUSTERS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize(
    "name",
    [
        "ticket_units", "por_cliente", "batch_parse_rejects", "train_rules", "kpis", "recommend_for_clients",
        "recommend_for_client_ids", "client_retention", "items_without_category",
    ],
)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


UPLOAD_CASES = {
    "infer_store": (ingest.infer_store, reference_sql.INFER_STORE),
    "validate_lines": (ingest.validate_lines, reference_sql.VALIDATE_LINES),
    "validation_report": (ingest.validation_report, reference_sql.VALIDATION_REPORT),
    "validation_error_list": (ingest.validation_error_list, reference_sql.VALIDATION_ERROR_LIST),
    "accepted_lines": (ingest.accepted_lines, reference_sql.ACCEPTED_LINES),
    "quarantine_lines": (ingest.quarantine_lines, reference_sql.QUARANTINE_LINES),
    "append_store_lines": (ingest.append_store_lines, reference_sql.APPEND_STORE_LINES),
    "ingest_store_upload": (ingest.ingest_store_upload, reference_sql.INGEST_STORE_UPLOAD),
    "list_stores": (stores.list_stores, reference_sql.LIST_STORES),
    "prune_registry": (stores.prune_registry, reference_sql.PRUNE_REGISTRY),
    "register_stores": (stores.register_stores, reference_sql.REGISTER_STORES),
    "remove_stores": (stores.remove_stores, reference_sql.REMOVE_STORES),
}


@pytest.mark.parametrize("name", sorted(UPLOAD_CASES))
def test_upload_and_store_jobs_match_reference_sql(spark, medium_dir, name):
    job, sql = UPLOAD_CASES[name]
    assert_same_rows(job(spark, medium_dir), medium_dir, sql)
