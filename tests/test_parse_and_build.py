"""Parsing, category resolution and the ticket tables on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry.functions import text
from basketry.operators import aggregates, catalog, parse, rules, tickets
from basketry.plans import batch, build

RAW_SCHEMA = "source_file string, line_no bigint, value string"
CATALOG_SCHEMA = "row_no bigint, sku string, categoria string"


def lines(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def sku_map(spark, rows):
    return catalog.dim_product_category(spark.createDataFrame(rows, CATALOG_SCHEMA))


@pytest.fixture(scope="module")
def odd_lines(spark):
    # Made-up store-file lines covering the faults a real file carries.
    return lines(
        spark,
        [
            ("102_Tran.csv", 1, "fecha|tienda|id_cliente|items"),
            ("102_Tran.csv", 2, "2023-05-14|102|77|5 10 10"),
            ("102_Tran.csv", 3, "   "),
            ("102_Tran.csv", 4, "2023-05-14|102|77"),
            ("102_Tran.csv", 5, "2023-02-30|102|77|5"),
            ("102_Tran.csv", 6, "2023-1-5|102|0|51 3 x 12a -3 +7 3.5"),
            ("102_Tran.csv", 7, "2023-01-05| 102 |-1|１２ 7|extra|fields"),
            ("102_Tran.csv", 8, "2023-01-05|1O2|5|1"),
            ("102_Tran.csv", 9, "2023-01-05|102|abc|1"),
            ("102_Tran.csv", 10, "2023-01-05|102|9|99 51\r"),
            ("102_Tran.csv", 11, "\t2023-01-06|102|9|4\t4  4\r"),
            ("102_Tran.csv", 11, "\t2023-01-06|102|9|4\t4  4\r"),
            ("102_Tran.csv", 12, "\t2023-01-06|102|9|4\t4  4\r"),
            ("103_Tran.csv", 1, "2023-01-07|103|8|700 51 50 007 99999999999999999999"),
            ("103_Tran.csv", 2, "04/05/2023|103|8|700"),
            ("103_Tran.csv", 3, "2023-01-07|102|8|700 3"),
        ],
    )


@pytest.fixture(scope="module")
def small_map(spark):
    # SKU 700 has two categories (first wins); 7 is written with zeros.
    return sku_map(
        spark,
        [
            (1, "sku", "categoria"),
            (2, "700", "20"),
            (3, "700", "21"),
            (4, "0007", "33"),
            (5, "800", "99"),
            (6, "S/N", "4"),
            (7, None, "4"),
        ],
    )


def test_parse_keeps_readable_lines_and_names_first_fault(spark, odd_lines):
    got = {(r.source_file, r.line_no): r for r in parse.classify_lines(odd_lines).collect()}
    assert (("102_Tran.csv", 3)) not in got  # blank lines are skipped
    assert got[("102_Tran.csv", 1)].motivo == "bad_date"  # a header fails on its date
    assert got[("102_Tran.csv", 4)].motivo == "few_fields"
    assert got[("102_Tran.csv", 5)].motivo == "bad_date"
    assert got[("102_Tran.csv", 8)].motivo == "bad_store"
    assert got[("102_Tran.csv", 9)].motivo == "bad_client"
    assert got[("103_Tran.csv", 2)].motivo == "bad_date"
    ok = got[("102_Tran.csv", 6)]
    assert ok.motivo is None and ok.fecha == dt.date(2023, 1, 5) and ok.id_cliente == 0
    extra = got[("102_Tran.csv", 7)]
    assert extra.motivo is None and extra.id_tienda == 102 and extra.id_cliente == -1


def test_parse_ticket_lines_items_and_ids(spark, odd_lines):
    got = {r.id_transaccion: r for r in parse.parse_ticket_lines(odd_lines).collect()}
    assert got["102_Tran.csv:2"].items == [5, 10, 10]
    assert got["102_Tran.csv:6"].items == [51, 3]  # junk tokens are ignored
    assert got["102_Tran.csv:7"].items == [12, 7]  # fullwidth digits count
    assert got["102_Tran.csv:11"].items == [4, 4, 4]  # tabs and double spaces
    # 20-digit token does not fit BIGINT and is ignored
    assert got["103_Tran.csv:1"].items == [700, 51, 50, 7]
    # the copy of line 11 counts once; identical line 12 is its own ticket
    assert "102_Tran.csv:12" in got
    assert sum(1 for k in got if k == "102_Tran.csv:11") == 1


def test_resolve_units_per_store_rules(spark, odd_lines, small_map):
    classified = parse.classify_lines(odd_lines).where(F.col("motivo").isNull())
    units = tickets.resolve_units(classified, small_map)
    got = {}
    for r in units.collect():
        got.setdefault((r.source_file, r.line_no), []).append(r.id_categoria)
    # store 102 writes categories: 51 dropped, 3 kept
    assert sorted(got[("102_Tran.csv", 6)]) == [3]
    # a ticket with only unusable items vanishes
    assert ("102_Tran.csv", 10) not in got
    # SKU store: 700 -> first category 20; 51 unmapped dropped; 50 unmapped
    # kept; 007 is SKU 7 -> 33
    assert sorted(got[("103_Tran.csv", 1)]) == [20, 33, 50]
    # the store comes from the line: a 102 line in 103's file uses categories
    assert sorted(got[("103_Tran.csv", 3)]) == [3]


def test_batch_rejects_include_no_units(spark, odd_lines, small_map, tmp_path):
    from basketry.plans.pipeline import TicketPipeline

    p = TicketPipeline(spark, str(tmp_path), raw=odd_lines)
    p.sku_map = small_map
    rej = {(r.source_file, r.line_no): r.motivo for r in p.parse_rejects().collect()}
    assert rej[("102_Tran.csv", 10)] == "no_units"
    assert rej[("102_Tran.csv", 1)] == "bad_date"
    assert ("102_Tran.csv", 3) not in rej


def test_dim_product_category_first_valid_row(spark, small_map):
    got = {r.id_producto: r.id_categoria for r in small_map.collect()}
    assert got == {700: 20, 7: 33}


def test_dim_categories_fallback(spark):
    names = spark.createDataFrame([(1, "Lácteos"), (23, "Salsas "), (31, "Bebidas"), (9, "Bebidas")],
                                  "id_categoria int, nombre_categoria string")
    got = {r.id_categoria: r.nombre_categoria for r in catalog.dim_categories(spark, names).collect()}
    assert len(got) == 50
    assert got[1] == "Lácteos" and got[23] == "Salsas " and got[17] == "Categoría 17"
    assert got[9] == got[31] == "Bebidas"


@pytest.fixture(scope="module")
def three_tickets(spark):
    # The three-line hand-checkable example (store 102, category ids).
    raw = lines(
        spark,
        [
            ("102_Tran.csv", 1, "2013-03-15|102|99001|5 10"),
            ("102_Tran.csv", 2, "2013-03-16|102|99002|3 8 12"),
            ("102_Tran.csv", 3, "2013-03-17|102|99001|5 10 20"),
        ],
    )
    classified = parse.classify_lines(raw).where(F.col("motivo").isNull())
    units = tickets.resolve_units(classified, sku_map(spark, [(1, "sku", "categoria")]))
    return units, tickets.tickets_with_baskets(units)


def test_hand_checked_ticket_tables(spark, three_tickets):
    units, tks = three_tickets
    por_tx = {r.id_transaccion: r for r in tickets.por_tx(tks).collect()}
    assert [por_tx[f"102_Tran.csv:{i}"].cantidad for i in (1, 2, 3)] == [2, 3, 3]
    assert [por_tx[f"102_Tran.csv:{i}"].dia_semana for i in (1, 2, 3)] == ["Friday", "Saturday", "Sunday"]
    dia = {r.fecha.day: (r.unidades, r.n_transacciones) for r in aggregates.por_dia(tks).collect()}
    assert dia == {15: (2, 1), 16: (3, 1), 17: (3, 1)}
    semana = [tuple(r) for r in aggregates.por_semana(tks).collect()]
    assert semana == [("2013-W11", 102, 8, 3)]
    cli = {r.id_cliente: r for r in aggregates.por_cliente(tks).collect()}
    assert (cli[99001].n_transacciones, cli[99001].unidades, cli[99001].n_categorias, cli[99001].dias_activos) == (2, 5, 3, 3)
    assert cli[99001].frecuencia_semanal == pytest.approx(4.6667, abs=1e-4)
    assert cli[99002].frecuencia_semanal == pytest.approx(7.0)
    cestas = sorted(r.categorias for r in tickets.canastas(tks).collect())
    assert cestas == [[3, 8, 12], [5, 10], [5, 10, 20]]
    meta = aggregates.meta_summary(tks).first()
    assert (meta.total_unidades, meta.total_transacciones, meta.total_clientes) == (8, 3, 2)
    assert meta.tiendas == [102]


def test_hand_checked_pairs_and_rule(spark, three_tickets):
    _, tks = three_tickets
    baskets = rules.multi_category_baskets(tickets.canastas(tks))
    pairs = {(r.a, r.b): r.n_ab for r in rules.cooccurrence_pairs(baskets).collect()}
    assert pairs[(5, 10)] == 2
    assert all(pairs[k] == 1 for k in [(3, 8), (3, 12), (8, 12), (5, 20), (10, 20)])
    got = {(r.antecedent, r.consequent): r for r in rules.train_rules(baskets, min_baskets=0).collect()}
    r = got[(5, 10)]
    assert (r.support, r.confidence, r.lift) == (0.6667, 1.0, 1.5)
    assert got[(10, 5)].lift == r.lift and got[(10, 5)].support == r.support
    assert rules.train_rules(baskets).count() == 0  # fewer than 100 baskets


def test_rules_rank_and_recommendations_exclude_bought(spark):
    rule_rows = spark.createDataFrame(
        [(1, 2, 0.1, 0.5, 2.0, 1), (1, 3, 0.1, 0.5, 2.0, 2), (2, 3, 0.1, 0.4, 1.5, 1)],
        "antecedent int, consequent int, support double, confidence double, lift double, rango int",
    )
    names = spark.createDataFrame([(i, f"c{i}") for i in range(1, 51)], "id_categoria int, nombre_categoria string")
    history = spark.createDataFrame([(7, [1]), (8, [1, 2])], "id_cliente bigint, categorias array<int>")
    recs = {(r.id_cliente, r.id_categoria): r for r in rules.recommend_for_clients(history, rule_rows, names).collect()}
    assert recs[(7, 2)].rango == 1 and recs[(7, 3)].rango == 2  # tie broken by consequent
    assert (8, 2) not in recs and (8, 1) not in recs
    assert recs[(8, 3)].score == pytest.approx(1.6)  # 2.0*0.5 + 1.5*0.4


def test_units_stay_on_the_row_of_their_ticket(spark, odd_lines, small_map):
    classified = parse.classify_lines(odd_lines)
    resolved = tickets.resolve_tickets(classified, small_map)
    joined = tickets.resolve_tickets(classified, small_map, max_rows=0)  # more products than may be looked up

    def rows(df):
        return sorted(str((r.source_file, r.line_no, r.value, r.motivo, r.fecha, sorted(r.unidades))) for r in df.collect())

    assert rows(resolved) == rows(joined)
    units = tickets.resolve_units(classified.where("motivo IS NULL"), small_map)
    for one_row, grouped in (
        (tickets.unit_rows(resolved), units),
        (tickets.resolved_baskets(resolved), tickets.tickets_with_baskets(units)),
        (tickets.resolved_category_units(resolved), tickets.ticket_category_units(units)),
    ):
        assert sorted(map(tuple, one_row.select(grouped.columns).collect())) == sorted(map(tuple, grouped.collect()))
    # the tables of tickets need no grouping of unit rows
    plan = tickets.resolved_baskets(resolved)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1  # loaded-twice lines


def test_items_are_looked_up_from_the_text_of_their_field(spark, small_map):
    # made up for the test: every white space between items, and tokens at the edge of BIGINT
    fields = [f"7{c}50{c}{c}700{c}" for c in text.WHITESPACE_CHARS]
    fields += ["", " ", "0 00 0007 +7 -7 7.0 7a \u200b7 7\n", "9223372036854775807 9223372036854775808 00000000000000000000050", "\u0667 \uff15"]
    rows = [("102_Tran.csv", i, f"2024-01-05|{store}|9|{f}") for i, (store, f) in enumerate((s, f) for s in (102, 103) for f in fields)]
    classified = parse.classify_lines(spark.createDataFrame(rows, "source_file string, line_no bigint, value string"))
    resolved = tickets.resolve_tickets(classified, small_map)
    joined = tickets.resolve_tickets(classified, small_map, max_rows=0)

    def units(df):
        return {r.line_no: sorted(r.unidades) for r in df.collect()}

    assert units(resolved) == units(joined)
    assert len(units(resolved)) == 2 * len(fields)
    # no expression that Spark interprets for each item
    assert "lambdafunction" not in resolved._jdf.queryExecution().optimizedPlan().toString()


def test_recommendations_need_no_row_per_bought_category(spark):
    rule_rows = spark.createDataFrame(
        [(1, 3, 0.1234, 1.1111), (2, 4, 0.1234, 1.1111), (50, 3, 0.5, 0.0001), (1, 50, 0.3, 0.5)],
        "antecedent int, consequent int, confidence double, lift double",
    )
    names = spark.createDataFrame([(3, "c3"), (4, "c4")], "id_categoria int, nombre_categoria string")
    history = spark.createDataFrame([(7, [1]), (7, [2, 1]), (8, [49]), (9, [])], "id_cliente bigint, categorias array<int>")
    got = rules.recommend_for_clients(history, rule_rows, names, n=2)
    # 0.15 first, then two equal scores of which the lower category stays
    assert sorted(map(tuple, got.collect())) == [(7, 1, 50, None, 0.15), (7, 2, 3, "c3", 0.137)]
    assert "explode(" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_rules_read_baskets_once_without_a_row_per_pair(spark):
    baskets = spark.createDataFrame([([1, 2, 50],), ([1, 2],), ([2, 50],)], "categorias array<int>")
    got = rules.train_rules(baskets, min_baskets=3)
    found = {(r.antecedent, r.consequent): (r.support, r.confidence, r.lift) for r in got.collect()}
    assert found == {
        (1, 2): (0.6667, 1.0, 1.0), (2, 1): (0.6667, 0.6667, 1.0), (2, 50): (0.6667, 0.6667, 1.0),
        (50, 2): (0.6667, 1.0, 1.0), (1, 50): (0.3333, 0.5, 0.75), (50, 1): (0.3333, 0.5, 0.75),
    }
    assert rules.train_rules(baskets, min_baskets=4).count() == 0
    plan = rules.train_rules(baskets)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "arrays_zip" not in plan and "flatten" not in plan


def test_a_job_makes_only_the_tables_it_reads(spark, tmp_path):
    # Made-up tickets of two days in two ISO weeks.
    rows = [("102_Tran.csv", 1, "2023-05-14|102|7|5 10 10"), ("102_Tran.csv", 2, "2023-05-15|102|7|5"),
            ("102_Tran.csv", 3, "2023-05-15|102|8|6"), ("103_Tran.csv", 1, "2023-05-15|103|7|x")]
    lines(spark, rows).write.parquet(f"{tmp_path}/ticket_text.parquet")
    spark.createDataFrame([(1, "sku", "categoria")], CATALOG_SCHEMA).write.parquet(f"{tmp_path}/product_catalog.parquet")
    spark.createDataFrame([(5, "Pan")], "id_categoria int, nombre_categoria string").write.parquet(f"{tmp_path}/category_names.parquet")
    folder = str(tmp_path)
    assert [r.n_transacciones for r in batch.valley_days(spark, folder).collect()] == [1, 2]
    wh = build.warehouse_for(spark, folder)
    assert [name for name in [*build.TABLE_ORDER, *build.EXTRA_TABLES] if wh.written(name)] == ["por_dia"]
    jobs = [batch.por_tx, batch.canastas, batch.ticket_units, batch.ticket_category_units, batch.por_semana, batch.meta_summary]
    before = [sorted(map(str, job(spark, folder).collect())) for job in jobs]
    assert not wh.ready() and not wh.written("lines")
    counts = {r.tabla: r.filas for r in batch.build_aggregates(spark, folder).collect()}
    assert counts == {"lines": 5, "por_dia": 2, "por_semana": 2, "por_categoria": 4, "por_cliente": 2, "por_tx": 3, "canastas": 3, "meta": 1}
    assert wh.ready() and wh.written("lines")
    assert before == [sorted(map(str, job(spark, folder).collect())) for job in jobs]


def test_only_lines_near_copies_are_moved(spark):
    """Made-up lines: copies lie next to each other, far apart and in blocks of line numbers with gaps."""
    rows = [("102_Tran.csv", n, f"line {n}") for n in range(1, 3000, 3)]
    rows += rows[40:43] + rows[900:901] * 2 + [("103_Tran.csv", 1, "other file"), (None, None, "no place"), (None, None, "no place")]
    raw = spark.createDataFrame(rows, "source_file string, line_no bigint, value string")
    raw = raw.repartition(2 * spark.sparkContext.defaultParallelism)
    assert {tuple(r) for r in parse.copied_blocks(raw).collect()} == {
        ("102_Tran.csv", n // 16) for _, n, _ in rows[40:43] + rows[900:901]} | {(None, None)}
    for most in (parse.MAX_COPIED_BLOCKS, 0):
        got = [tuple(r) for r in parse.dedupe_stored_lines(raw, most).collect()]
        assert len(got) == len(set(got)) and set(got) == set(rows)


def test_last_item_before_a_carriage_return_is_read():
    """Made-up item field, followed in memory by the middle of a character."""
    text = b"12 34\r"
    ends = pa.py_buffer(struct.pack("<2i", 0, len(text)))
    items = pa.StringArray.from_buffers(1, ends, pa.py_buffer(text + b"\x80" * 8))
    assert tickets._tokens(items).to_pylist() == [["12", "34"]]
