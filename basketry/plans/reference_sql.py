"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes, from the input tables registered as views under
their own names, what the job of the same name returns. The statements are
written independently of the Spark operators, straight from the rules in
the job docstrings, and the tests compare the two.
"""

from __future__ import annotations

import unicodedata


def _nd_table() -> tuple[str, str]:
    # Non-ASCII decimal digits (Unicode category Nd) and their ASCII values.
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_ND_SRC, _ND_DST = _nd_table()
_WS = r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _round(expr: str, places: int) -> str:
    # Halves up on the decimal value, as written, not on the binary double.
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {places}) AS DOUBLE)"


def _digits(expr: str) -> str:
    # Only text with non-ASCII characters can hold non-ASCII digits.
    return (
        f"CASE WHEN regexp_matches({expr}, '[^\\x00-\\x7f]') "
        f"THEN translate({expr}, '{_ND_SRC}', '{_ND_DST}') ELSE {expr} END"
    )


def _norm(expr: str) -> str:
    return _digits(_strip(expr))


# Parsed lines: one row per distinct (source_file, line_no) that is not blank,
# with the parsed fields and the first failing check (NULL when readable).
_PARSED = f"""
src AS (SELECT DISTINCT source_file, line_no, value FROM ticket_text),
stripped AS (SELECT *, {_strip('value')} AS t FROM src),
split AS (SELECT source_file, line_no, value, string_split(t, '|') AS p FROM stripped WHERE t <> ''),
fields AS (
  SELECT source_file, line_no, value, len(p) AS nf,
         {_norm('p[1]')} AS f1, {_norm('p[2]')} AS f2, {_norm('p[3]')} AS f3, p[4] AS f4
  FROM split),
typed AS (
  SELECT source_file, line_no, value, nf,
    CASE WHEN regexp_full_match(f1, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         THEN CAST(try_strptime(f1, '%Y-%m-%d') AS DATE) END AS fecha,
    CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS id_tienda,
    CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS id_cliente,
    list_transform(
      list_filter(
        list_transform(
          list_filter(regexp_split_to_array(coalesce({_strip('f4')}, ''), '{_WS}+'), lambda x: x <> ''),
          lambda x: {_digits('x')}),
        lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL),
      lambda x: CAST(x AS BIGINT)) AS items
  FROM fields),
parsed AS (
  SELECT *,
    CASE WHEN nf < 4 THEN 'few_fields' WHEN fecha IS NULL THEN 'bad_date'
         WHEN id_tienda IS NULL THEN 'bad_store' WHEN id_cliente IS NULL THEN 'bad_client' END AS motivo
  FROM typed)
"""

_SKU_MAP = f"""
cat_rows AS (
  SELECT row_no,
    CASE WHEN regexp_full_match({_norm('sku')}, '[+-]?[0-9]+') THEN TRY_CAST({_norm('sku')} AS BIGINT) END AS id_producto,
    CASE WHEN regexp_full_match({_norm('categoria')}, '[+-]?[0-9]+') THEN TRY_CAST({_norm('categoria')} AS INTEGER) END AS id_categoria
  FROM product_catalog WHERE row_no <> 1),
sku_map AS (
  SELECT id_producto, arg_min(id_categoria, row_no) AS id_categoria FROM cat_rows
  WHERE id_producto IS NOT NULL AND id_categoria BETWEEN 1 AND 50 GROUP BY id_producto)
"""

_DIM = """
dim AS (
  SELECT CAST(r.i AS INTEGER) AS id_categoria,
         coalesce(n.nombre_categoria, 'Categoría ' || CAST(r.i AS VARCHAR)) AS nombre_categoria
  FROM range(1, 51) r(i) LEFT JOIN category_names n ON n.id_categoria = r.i)
"""

# Ticket units (one row per unit) and tickets with basket size and basket.
_UNITS = f"""WITH {_PARSED}, {_SKU_MAP}, {_DIM},
items AS (
  SELECT source_file, line_no, fecha, id_tienda, id_cliente, unnest(items) AS item
  FROM parsed WHERE motivo IS NULL),
units AS (
  SELECT i.source_file, i.line_no, i.fecha, i.id_tienda, i.id_cliente,
         i.source_file || ':' || CAST(i.line_no AS VARCHAR) AS id_transaccion,
         CAST(CASE WHEN i.id_tienda = 102 THEN CASE WHEN i.item BETWEEN 1 AND 50 THEN i.item END
              ELSE coalesce(m.id_categoria, CASE WHEN i.item BETWEEN 1 AND 50 THEN i.item END) END AS INTEGER)
           AS id_categoria
  FROM items i LEFT JOIN sku_map m ON i.id_tienda <> 102 AND m.id_producto = i.item),
lines AS (SELECT * FROM units WHERE id_categoria IS NOT NULL),
tickets AS (
  SELECT fecha, id_tienda, id_transaccion, id_cliente, CAST(count(*) AS BIGINT) AS cantidad,
         list_sort(list_distinct(list(id_categoria))) AS categorias
  FROM lines GROUP BY fecha, id_tienda, id_transaccion, id_cliente),
por_tx AS (
  SELECT fecha, id_tienda, id_transaccion, id_cliente, cantidad,
         CAST(month(fecha) AS INTEGER) AS mes, dayname(fecha) AS dia_semana FROM tickets),
por_dia AS (
  SELECT fecha, id_tienda, CAST(sum(cantidad) AS BIGINT) AS unidades, CAST(count(*) AS BIGINT) AS n_transacciones,
         CAST(month(fecha) AS INTEGER) AS mes, dayname(fecha) AS dia_semana
  FROM tickets GROUP BY fecha, id_tienda),
por_semana AS (
  SELECT strftime(fecha, '%G-W%V') AS anio_semana, id_tienda, CAST(sum(cantidad) AS BIGINT) AS unidades,
         CAST(count(*) AS BIGINT) AS n_transacciones
  FROM tickets GROUP BY 1, 2),
por_categoria AS (
  SELECT l.fecha, l.id_tienda, l.id_categoria, d.nombre_categoria, CAST(count(*) AS BIGINT) AS cantidad
  FROM lines l JOIN dim d USING (id_categoria) GROUP BY l.fecha, l.id_tienda, l.id_categoria, d.nombre_categoria),
client_cats AS (
  SELECT id_tienda, id_cliente, CAST(count(DISTINCT id_categoria) AS BIGINT) AS n_categorias
  FROM lines GROUP BY 1, 2),
client_tx AS (
  SELECT id_tienda, id_cliente, CAST(count(*) AS BIGINT) AS n_transacciones,
         CAST(sum(cantidad) AS BIGINT) AS unidades, min(fecha) AS fecha_min, max(fecha) AS fecha_max
  FROM tickets GROUP BY 1, 2),
por_cliente AS (
  SELECT t.id_tienda, t.id_cliente, t.n_transacciones, t.unidades, c.n_categorias, t.fecha_min, t.fecha_max,
         CAST(greatest(1, (t.fecha_max - t.fecha_min) + 1) AS INTEGER) AS dias_activos,
         CAST(t.n_transacciones AS DOUBLE) / (greatest(1, (t.fecha_max - t.fecha_min) + 1) / 7.0) AS frecuencia_semanal
  FROM client_tx t JOIN client_cats c USING (id_tienda, id_cliente))
"""

# The dashboard filter with its default parameters.
_DAY_F = "id_tienda IN (102, 103, 107) AND fecha BETWEEN DATE '2023-03-01' AND DATE '2024-02-29'"
_CLIENT_F = "id_tienda IN (102, 103, 107) AND fecha_max >= DATE '2023-03-01' AND fecha_min <= DATE '2024-02-29'"

PARSE_TICKET_LINES = f"""WITH {_PARSED}
SELECT source_file || ':' || CAST(line_no AS VARCHAR) AS id_transaccion, source_file, line_no, fecha,
       id_tienda, id_cliente, items
FROM parsed WHERE motivo IS NULL"""

BATCH_PARSE_REJECTS = _UNITS + """
SELECT source_file, line_no, value, motivo FROM parsed WHERE motivo IS NOT NULL
UNION ALL
SELECT p.source_file, p.line_no, p.value, 'no_units' FROM parsed p
WHERE p.motivo IS NULL AND NOT EXISTS (
  SELECT 1 FROM lines l WHERE l.source_file = p.source_file AND l.line_no = p.line_no)"""

DIM_CATEGORIES = f"WITH {_DIM} SELECT * FROM dim"

DIM_PRODUCT_CATEGORY = f"WITH {_SKU_MAP} SELECT id_producto, id_categoria FROM sku_map"

TICKET_UNITS = _UNITS + "SELECT fecha, id_tienda, id_cliente, id_transaccion, id_categoria FROM lines"

TICKET_CATEGORY_UNITS = _UNITS + """
SELECT id_transaccion, id_categoria, CAST(count(*) AS BIGINT) AS unidades FROM lines GROUP BY 1, 2"""

POR_TX = _UNITS + "SELECT * FROM por_tx"
CANASTAS = _UNITS + "SELECT fecha, id_tienda, id_transaccion, id_cliente, categorias FROM tickets"
POR_DIA = _UNITS + "SELECT * FROM por_dia"
POR_SEMANA = _UNITS + "SELECT * FROM por_semana"
POR_CATEGORIA = _UNITS + "SELECT * FROM por_categoria"
POR_CLIENTE = _UNITS + "SELECT * FROM por_cliente"

META_SUMMARY = _UNITS + """
SELECT CAST(sum(cantidad) AS BIGINT) AS total_unidades, CAST(count(*) AS BIGINT) AS total_transacciones,
       CAST((SELECT count(*) FROM (SELECT DISTINCT id_tienda, id_cliente FROM tickets)) AS BIGINT) AS total_clientes,
       min(fecha) AS fecha_min, max(fecha) AS fecha_max, list_sort(list_distinct(list(id_tienda))) AS tiendas
FROM tickets"""

BUILD_AGGREGATES = _UNITS + """
SELECT 'lines' AS tabla, CAST(count(*) AS BIGINT) AS filas FROM lines
UNION ALL SELECT 'por_dia', count(*) FROM por_dia
UNION ALL SELECT 'por_semana', count(*) FROM por_semana
UNION ALL SELECT 'por_categoria', count(*) FROM por_categoria
UNION ALL SELECT 'por_cliente', count(*) FROM por_cliente
UNION ALL SELECT 'por_tx', count(*) FROM por_tx
UNION ALL SELECT 'canastas', count(*) FROM tickets
UNION ALL SELECT 'meta', 1"""

STORE_DISTRIBUTION = _UNITS + """
SELECT id_tienda, CAST(count(*) AS BIGINT) AS n_transacciones, CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(count(DISTINCT id_cliente) AS BIGINT) AS n_clientes
FROM tickets GROUP BY id_tienda"""

AVG_BASKET_SIZE = _UNITS + """
SELECT CAST(sum(cantidad) AS BIGINT) AS unidades, CAST(count(*) AS BIGINT) AS n_transacciones,
       CAST(sum(cantidad) AS DOUBLE) / count(*) AS promedio FROM tickets"""

PEAK_DAYS = _UNITS + """, d AS (SELECT fecha, CAST(sum(n_transacciones) AS BIGINT) AS n FROM por_dia GROUP BY fecha)
SELECT CAST(row_number() OVER (ORDER BY n DESC, fecha) AS INTEGER) AS rango, fecha, dayname(fecha) AS dia_semana,
       n AS n_transacciones
FROM d ORDER BY n DESC, fecha LIMIT 5"""

VALLEY_DAYS = _UNITS + """, d AS (SELECT fecha, CAST(sum(n_transacciones) AS BIGINT) AS n FROM por_dia GROUP BY fecha)
SELECT CAST(row_number() OVER (ORDER BY n, fecha) AS INTEGER) AS rango, fecha, dayname(fecha) AS dia_semana,
       n AS n_transacciones
FROM d ORDER BY n, fecha LIMIT 3"""

KPIS = _UNITS + f"""
SELECT (SELECT CAST(coalesce(sum(unidades), 0) AS BIGINT) FROM por_dia WHERE {_DAY_F}) AS unidades,
       (SELECT CAST(coalesce(sum(n_transacciones), 0) AS BIGINT) FROM por_dia WHERE {_DAY_F}) AS n_transacciones,
       (SELECT CAST(count(DISTINCT id_cliente) AS BIGINT) FROM por_cliente WHERE {_CLIENT_F}) AS n_clientes"""

TOP_CATEGORIAS = _UNITS + f""", s AS (
  SELECT id_categoria, nombre_categoria, CAST(sum(cantidad) AS BIGINT) AS unidades
  FROM por_categoria WHERE {_DAY_F} GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY unidades DESC, id_categoria) AS INTEGER) AS rango,
       id_categoria, nombre_categoria, unidades
FROM s ORDER BY unidades DESC, id_categoria LIMIT 10"""

TOP_CLIENTES = _UNITS + f""", s AS (
  SELECT id_cliente, CAST(sum(n_transacciones) AS BIGINT) AS n_transacciones
  FROM por_cliente WHERE {_CLIENT_F} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_transacciones DESC, id_cliente) AS INTEGER) AS rango,
       id_cliente, n_transacciones
FROM s ORDER BY n_transacciones DESC, id_cliente LIMIT 10"""

SERIE_DIA = _UNITS + f"""
SELECT fecha, CAST(sum(n_transacciones) AS BIGINT) AS n_transacciones, CAST(sum(unidades) AS BIGINT) AS unidades
FROM por_dia WHERE {_DAY_F} GROUP BY fecha ORDER BY fecha"""

SERIE_SEMANA = _UNITS + f"""
SELECT anio_semana, CAST(sum(n_transacciones) AS BIGINT) AS n_transacciones FROM por_semana
WHERE id_tienda IN (102, 103, 107)
  AND anio_semana IN (SELECT strftime(fecha, '%G-W%V') FROM por_dia WHERE {_DAY_F})
GROUP BY anio_semana ORDER BY anio_semana"""

CATEGORIAS_VOLUMEN = _UNITS + f""", s AS (
  SELECT nombre_categoria, CAST(sum(cantidad) AS BIGINT) AS unidades
  FROM por_categoria WHERE {_DAY_F} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY unidades DESC, nombre_categoria) AS INTEGER) AS rango,
       nombre_categoria, unidades
FROM s ORDER BY unidades DESC, nombre_categoria LIMIT 10"""

CATEGORY_SHARE = _UNITS + f""", s AS (
  SELECT nombre_categoria, CAST(sum(cantidad) AS BIGINT) AS unidades
  FROM por_categoria WHERE {_DAY_F} GROUP BY 1),
top AS (SELECT * FROM s ORDER BY unidades DESC, nombre_categoria LIMIT 10)
SELECT nombre_categoria, unidades,
       CASE WHEN sum(unidades) OVER () = 0 THEN 0.0
            ELSE 100.0 * unidades / sum(unidades) OVER () END AS porcentaje
FROM top"""

_WEEKDAY_ES = "['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo']"
_MONTH_ES = "['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic']"

ACTIVIDAD_DIA_SEMANA = _UNITS + f"""
SELECT CAST(isodow(fecha) AS INTEGER) AS orden, {_WEEKDAY_ES}[isodow(fecha)] AS dia_semana,
       CAST(sum(n_transacciones) AS BIGINT) AS n_transacciones
FROM por_dia WHERE {_DAY_F} GROUP BY 1, 2 ORDER BY 1"""

ACTIVIDAD_DIA_MES = _UNITS + f"""
SELECT dia_semana, mes, CAST(sum(n_transacciones) AS BIGINT) AS n_transacciones
FROM por_dia WHERE {_DAY_F} GROUP BY 1, 2"""

HEATMAP_ACTIVIDAD = _UNITS + f""", p AS (SELECT * FROM por_dia WHERE {_DAY_F}),
d AS (SELECT DISTINCT CAST(isodow(fecha) AS INTEGER) AS orden FROM p),
m AS (SELECT DISTINCT mes FROM p),
c AS (SELECT CAST(isodow(fecha) AS INTEGER) AS orden, mes, sum(n_transacciones) AS n FROM p GROUP BY 1, 2)
SELECT d.orden, {_WEEKDAY_ES}[d.orden] AS dia_semana, m.mes, {_MONTH_ES}[m.mes] AS mes_label,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_transacciones
FROM d CROSS JOIN m LEFT JOIN c ON c.orden = d.orden AND c.mes = m.mes ORDER BY 1, 3"""

_BOX = """greatest(min(cantidad), q[1] - 1.5 * (q[3] - q[1])) AS minimo, q[1] AS q1, q[2] AS mediana, q[3] AS q3,
       least(max(cantidad), q[3] + 1.5 * (q[3] - q[1])) AS maximo"""

BOXPLOT_CLIENTE = _UNITS + f""", p AS (SELECT * FROM por_tx WHERE {_DAY_F}),
top AS (SELECT id_cliente FROM p GROUP BY id_cliente ORDER BY sum(cantidad) DESC, id_cliente LIMIT 20),
s AS (SELECT id_cliente, quantile_cont(cantidad, [0.25, 0.5, 0.75]) AS q, min(cantidad) AS lo, max(cantidad) AS hi
      FROM p WHERE id_cliente IN (SELECT id_cliente FROM top) GROUP BY id_cliente)
SELECT id_cliente, 'C' || CAST(id_cliente AS VARCHAR) AS nombre,
       greatest(CAST(lo AS DOUBLE), q[1] - 1.5 * (q[3] - q[1])) AS minimo, q[1] AS q1, q[2] AS mediana, q[3] AS q3,
       least(CAST(hi AS DOUBLE), q[3] + 1.5 * (q[3] - q[1])) AS maximo
FROM s"""

BOX_STATS = _UNITS + f""", s AS (
  SELECT count(*) AS n, quantile_cont(cantidad, [0.25, 0.5, 0.75]) AS q, min(cantidad) AS lo, max(cantidad) AS hi
  FROM por_tx WHERE {_DAY_F})
SELECT CAST(n AS BIGINT) AS n, greatest(CAST(lo AS DOUBLE), q[1] - 1.5 * (q[3] - q[1])) AS minimo, q[1] AS q1,
       q[2] AS mediana, q[3] AS q3, least(CAST(hi AS DOUBLE), q[3] + 1.5 * (q[3] - q[1])) AS maximo
FROM s WHERE n > 0"""

_FEATS = ["n_transacciones", "unidades", "n_categorias", "frecuencia_semanal"]
HEATMAP_CORRELACION = _UNITS + f""", c AS (SELECT * FROM por_cliente WHERE {_CLIENT_F}),
g AS (SELECT count(*) AS n, {', '.join(f'stddev_pop({x}) AS sd_{x}' for x in _FEATS)},
      {', '.join(f'corr({a}, {b}) AS r_{a}__{b}' for a in _FEATS for b in _FEATS)} FROM c)
SELECT fila, columna, valor FROM (
  {' UNION ALL '.join(f"SELECT '{a}' AS fila, '{b}' AS columna, " + ("1.0" if a == b else f"coalesce(CASE WHEN isnan(r_{a}__{b}) THEN 0.0 ELSE r_{a}__{b} END, 0.0)") + " AS valor FROM g WHERE n >= 3 AND " + " AND ".join(f"sd_{x} > 0" for x in _FEATS) for a in _FEATS for b in _FEATS)}
)"""

CLIENTS_IN_RANGE = _UNITS + f"SELECT * FROM por_cliente WHERE {_CLIENT_F}"

CLIENT_METRICS_IN_RANGE = _UNITS + f""", fl AS (SELECT * FROM lines WHERE {_DAY_F}),
ft AS (SELECT * FROM tickets WHERE {_DAY_F}),
t AS (SELECT id_tienda, id_cliente, count(*) AS n_transacciones, sum(cantidad) AS unidades,
             min(fecha) AS fecha_min, max(fecha) AS fecha_max FROM ft GROUP BY 1, 2),
c AS (SELECT id_tienda, id_cliente, count(DISTINCT id_categoria) AS n_categorias FROM fl GROUP BY 1, 2)
SELECT t.id_tienda, t.id_cliente, CAST(t.n_transacciones AS BIGINT) AS n_transacciones,
       CAST(t.unidades AS BIGINT) AS unidades, CAST(c.n_categorias AS BIGINT) AS n_categorias,
       t.fecha_min, t.fecha_max, CAST(greatest(1, (t.fecha_max - t.fecha_min) + 1) AS INTEGER) AS dias_activos,
       CAST(t.n_transacciones AS DOUBLE) / (greatest(1, (t.fecha_max - t.fecha_min) + 1) / 7.0) AS frecuencia_semanal
FROM t JOIN c USING (id_tienda, id_cliente)"""

_BASKETS = """, b AS (SELECT * FROM tickets WHERE len(categorias) >= 2),
bc AS (SELECT id_transaccion, unnest(categorias) AS c FROM b),
pairs AS (SELECT x.c AS a, y.c AS b, CAST(count(*) AS BIGINT) AS n_ab
          FROM bc x JOIN bc y ON x.id_transaccion = y.id_transaccion AND x.c < y.c GROUP BY 1, 2),
cnt AS (SELECT c, CAST(count(*) AS BIGINT) AS n_c FROM bc GROUP BY c),
nb AS (SELECT CAST(count(*) AS BIGINT) AS n FROM b)"""

_RULES = _BASKETS + f""",
stats AS (SELECT p.a, p.b, p.n_ab, ca.n_c AS n_a, cb.n_c AS n_b, nb.n FROM pairs p
          JOIN cnt ca ON ca.c = p.a JOIN cnt cb ON cb.c = p.b CROSS JOIN nb WHERE nb.n >= 100),
dir AS (SELECT a AS x, b AS y, n_ab, n_a AS n_x, n_a, n_b, n FROM stats
        UNION ALL SELECT b, a, n_ab, n_b, n_a, n_b, n FROM stats),
kept AS (SELECT CAST(x AS INTEGER) AS antecedent, CAST(y AS INTEGER) AS consequent,
                {_round("CAST(n_ab AS DOUBLE) / n", 4)} AS support,
                {_round("CAST(n_ab AS DOUBLE) / n_x", 4)} AS confidence,
                {_round("(CAST(n_ab AS DOUBLE) / n) / ((CAST(n_a AS DOUBLE) / n) * (CAST(n_b AS DOUBLE) / n))", 4)} AS lift
         FROM dir WHERE CAST(n_ab AS DOUBLE) / n_x >= 0.08),
rules AS (SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY antecedent ORDER BY lift DESC, confidence DESC, consequent) AS INTEGER) AS rango
  FROM kept) WHERE rango <= 25)"""

# The same rules after looking the categories of SKU-store baskets up once
# more as SKUs (values outside 1..50 dropped, duplicates merged).
_REMAPPED = """, rb AS (
  SELECT t.id_transaccion, t.id_tienda, x.c FROM tickets t, unnest(t.categorias) AS x(c)),
rm AS (
  SELECT rb.id_transaccion,
         CASE WHEN rb.id_tienda = 102 THEN rb.c ELSE coalesce(m.id_categoria, rb.c) END AS c
  FROM rb LEFT JOIN sku_map m ON rb.id_tienda <> 102 AND m.id_producto = rb.c),
remapped AS (
  SELECT id_transaccion, list_sort(list_distinct(list(c))) AS categorias FROM rm
  WHERE c BETWEEN 1 AND 50 GROUP BY id_transaccion)"""

COOCCURRENCE_PAIRS = _UNITS + _BASKETS + " SELECT CAST(a AS INTEGER) AS a, CAST(b AS INTEGER) AS b, n_ab FROM pairs"

CATEGORY_BASKET_COUNTS = _UNITS + _BASKETS + """
SELECT CAST(c AS INTEGER) AS id_categoria, n_c AS n_canastas, (SELECT n FROM nb) AS n_total FROM cnt"""

TRAIN_RULES = _UNITS + _RULES + " SELECT * FROM rules"

RULES_META = _UNITS + _RULES + """
SELECT CAST((SELECT count(*) FROM rules) AS BIGINT) AS n_reglas, (SELECT n FROM nb) AS n_canastas,
       CAST(0.08 AS DOUBLE) AS min_confidence, CAST((SELECT count(*) FROM cnt) AS BIGINT) AS n_categorias"""

RECOMMEND_FOR_CLIENTS = _UNITS + _RULES + f""",
h AS (SELECT DISTINCT id_cliente, unnest(categorias) AS c FROM tickets WHERE {_DAY_F}),
cand AS (SELECT h.id_cliente, r.consequent, sum(r.lift * r.confidence) AS score
         FROM h JOIN rules r ON r.antecedent = h.c
         WHERE NOT EXISTS (SELECT 1 FROM h h2 WHERE h2.id_cliente = h.id_cliente AND h2.c = r.consequent)
         GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY id_cliente ORDER BY round(score, 9) DESC, consequent) AS INTEGER) AS rango
           FROM cand)
SELECT r.id_cliente, r.rango, r.consequent AS id_categoria, d.nombre_categoria, {_round("r.score", 3)} AS score
FROM ranked r JOIN dim d ON d.id_categoria = r.consequent WHERE r.rango <= 8"""

RECOMMEND_FOR_CATEGORIES = _UNITS + _RULES + f""",
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY antecedent ORDER BY lift DESC, consequent) AS INTEGER) AS r
           FROM rules)
SELECT antecedent AS id_categoria_origen, r AS rango, consequent AS id_categoria, d.nombre_categoria,
       {_round("lift", 3)} AS score, {_round("confidence", 3)} AS confidence
FROM ranked JOIN dim d ON d.id_categoria = ranked.consequent WHERE r <= 8"""

RECOMMEND_FOR_CLIENT_IDS = _UNITS + _RULES + f""",
h AS (SELECT DISTINCT q.request_id, q.id_cliente, unnest(t.categorias) AS c
      FROM recommendation_requests q JOIN tickets t USING (id_cliente)
      WHERE list_contains(coalesce(q.tiendas, [102, 103, 107, 110]), t.id_tienda)
        AND (q.fecha_min IS NULL OR t.fecha >= q.fecha_min) AND (q.fecha_max IS NULL OR t.fecha <= q.fecha_max)),
cand AS (SELECT h.request_id, h.id_cliente, r.consequent,
                sum(CAST(r.lift AS DECIMAL(14, 4)) * CAST(r.confidence AS DECIMAL(5, 4))) AS score
         FROM h JOIN rules r ON r.antecedent = h.c
         WHERE NOT EXISTS (SELECT 1 FROM h h2 WHERE h2.request_id = h.request_id AND h2.c = r.consequent)
         GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, consequent) AS INTEGER) AS rango
           FROM cand)
SELECT r.request_id, r.id_cliente, r.rango, r.consequent AS id_categoria, d.nombre_categoria, {_round("r.score", 3)} AS score
FROM ranked r JOIN dim d ON d.id_categoria = r.consequent WHERE r.rango <= 8"""

CLIENT_RETENTION = _UNITS + """,
m AS (SELECT DISTINCT id_cliente, CAST(date_trunc('month', fecha) AS DATE) AS mes FROM por_tx),
f AS (SELECT id_cliente, min(mes) AS cohorte FROM m GROUP BY 1),
n AS (SELECT cohorte, count(*) AS n_cohorte FROM f GROUP BY 1)
SELECT cohorte, CAST(datediff('month', cohorte, mes) AS INTEGER) AS meses, n_cohorte, count(*) AS n_clientes,
       count(*) / n_cohorte AS retencion
FROM m JOIN f USING (id_cliente) JOIN n USING (cohorte) GROUP BY cohorte, mes, n_cohorte"""

ITEMS_WITHOUT_CATEGORY = _UNITS + """
SELECT item AS id_producto, count(*) AS n_unidades, count(DISTINCT id_transaccion) AS n_transacciones,
       list_sort(list(DISTINCT id_tienda)) AS tiendas, min(fecha) AS fecha_min, max(fecha) AS fecha_max,
       item IN (SELECT id_producto FROM cat_rows WHERE id_producto IS NOT NULL) AS en_catalogo
FROM (SELECT i.*, i.source_file || ':' || CAST(i.line_no AS VARCHAR) AS id_transaccion FROM items i) i
WHERE id_tienda <> 102 AND item NOT BETWEEN 1 AND 50 AND item NOT IN (SELECT id_producto FROM sku_map)
GROUP BY item"""

STANDARDIZE_FEATURES = _UNITS + f""", s AS (SELECT {', '.join(f'avg({x}) AS m_{x}, stddev_pop({x}) AS s_{x}' for x in _FEATS)} FROM por_cliente)
SELECT id_tienda, id_cliente,
  {', '.join(f'CASE WHEN s_{x} = 0 THEN 0.0 ELSE ({x} - m_{x}) / s_{x} END AS z_{x}' for x in _FEATS)}
FROM por_cliente CROSS JOIN s"""

_CENTROIDS = [(-0.5,) * 4, (0.0,) * 4, (1.0,) * 4, (4.0,) * 4]
_D2 = [
    " + ".join(f"(z_{x} - ({c[j]})) * (z_{x} - ({c[j]}))" for j, x in enumerate(_FEATS))
    for c in _CENTROIDS
]
ASSIGN_CLUSTERS = f"""SELECT id_tienda, id_cliente,
  CAST(CASE WHEN d0 <= least(d1, d2, d3) THEN 0 WHEN d1 <= least(d2, d3) THEN 1 WHEN d2 <= d3 THEN 2 ELSE 3 END AS INTEGER)
    AS cluster_id,
  least(d0, d1, d2, d3) AS distancia2
FROM (SELECT id_tienda, id_cliente, {', '.join(f'{d} AS d{i}' for i, d in enumerate(_D2))}
      FROM ({STANDARDIZE_FEATURES}) zz) dd"""


# --- upload validation ----------------------------------------------------------

_BASE = "(VALUES (102), (103), (107), (110)) b(id)"

_UPLOADS = f"""WITH files AS (SELECT DISTINCT source_file FROM ticket_text),
registered AS (
  SELECT id FROM {_BASE}
  UNION SELECT id_tienda FROM store_registry
  WHERE CAST(id_tienda AS VARCHAR) || '_Tran.csv' IN (SELECT source_file FROM files)),
stripped_up AS (SELECT *, {_strip('value')} AS t FROM upload_lines),
nonblank AS (
  SELECT upload_id, line_no, value, t, received_at,
         row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS n
  FROM stripped_up WHERE t <> ''),
hdr AS (SELECT upload_id, max(target_store) AS target_store, min(received_at) AS received_at
        FROM upload_lines GROUP BY upload_id),
tvals AS (
  SELECT upload_id, CASE WHEN len(string_split(t, '|')) >= 2 AND regexp_full_match({_norm("string_split(t, '|')[2]")}, '[+-]?[0-9]+')
                         THEN TRY_CAST({_norm("string_split(t, '|')[2]")} AS BIGINT) END AS s
  FROM nonblank),
tagg AS (SELECT upload_id, count(*) AS n_lines,
                list_sort(list_distinct(list(s) FILTER (WHERE s IS NOT NULL))) AS tl
         FROM tvals GROUP BY upload_id),
inf AS (SELECT h.upload_id, h.target_store, h.received_at, coalesce(a.n_lines, 0) AS n_lines,
               coalesce(a.tl, CAST([] AS BIGINT[])) AS tl
        FROM hdr h LEFT JOIN tagg a USING (upload_id)),
inferred AS (
  SELECT upload_id, target_store, received_at, n_lines,
    CASE WHEN target_store IS NOT NULL AND target_store NOT IN (SELECT id FROM registered) THEN 'store_not_registered'
         WHEN n_lines = 0 THEN 'empty_file'
         WHEN target_store IS NOT NULL THEN 'ok'
         WHEN len(tl) = 0 THEN 'no_store'
         WHEN len(tl) > 1 THEN 'several_stores'
         WHEN tl[1] NOT IN (SELECT id FROM registered) THEN 'store_not_registered'
         ELSE 'ok' END AS estado,
    CAST(coalesce(target_store, CASE WHEN len(tl) = 1 THEN tl[1] END) AS INTEGER) AS tienda,
    CASE WHEN target_store IS NOT NULL THEN CAST([] AS INTEGER[]) ELSE CAST(tl AS INTEGER[]) END AS tiendas
  FROM inf),
vlines AS (
  SELECT l.upload_id, l.line_no, l.n, l.value, i.tienda AS e, lower(l.t) AS low, string_split(l.value, '|') AS p
  FROM nonblank l JOIN inferred i USING (upload_id) WHERE i.estado = 'ok'),
vfields AS (
  SELECT *, len(p) AS nf, {_norm('p[1]')} AS f1, {_norm('p[2]')} AS f2, {_norm('p[3]')} AS f3,
         list_transform(list_filter(regexp_split_to_array(coalesce({_strip('p[4]')}, ''), '{_WS}+'), lambda x: x <> ''),
                        lambda x: {_digits('x')}) AS toks
  FROM vlines),
codes AS (
  SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, CAST(n AS INTEGER) AS n,
    CASE WHEN starts_with(low, 'fecha|') OR contains(low, 'tienda|cliente') THEN ['header']
         WHEN nf < 4 THEN ['few_fields']
         ELSE list_filter([
           CASE WHEN nf > 4 THEN 'many_fields' END,
           CASE WHEN NOT regexp_full_match(f1, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                  OR try_strptime(f1, '%Y-%m-%d') IS NULL THEN 'bad_date' END,
           CASE WHEN NOT regexp_full_match(f2, '[+-]?[0-9]+') THEN 'store_not_numeric'
                WHEN TRY_CAST(f2 AS BIGINT) IS NULL OR TRY_CAST(f2 AS BIGINT) <> e THEN 'wrong_store' END,
           CASE WHEN NOT regexp_full_match(f3, '[+-]?[0-9]+') THEN 'client_not_numeric'
                WHEN starts_with(f3, '-') OR regexp_full_match(regexp_replace(f3, '^[+-]', ''), '0+')
                THEN 'client_not_positive' END,
           CASE WHEN len(toks) = 0 THEN 'no_items' END,
           CASE WHEN len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[0-9]+'))) > 0 THEN 'item_not_numeric' END,
           CASE WHEN e = 102 AND len(list_filter(toks, lambda x: regexp_full_match(x, '[0-9]+')
                  AND coalesce(TRY_CAST(x AS BIGINT) NOT BETWEEN 1 AND 50, true))) > 0
                THEN 'category_out_of_range' END
         ], lambda x: x IS NOT NULL) END AS errores
  FROM vfields),
walk AS (
  SELECT *, len(errores) AS k,
         sum(len(errores)) OVER (PARTITION BY upload_id ORDER BY n ROWS UNBOUNDED PRECEDING) - len(errores) AS before
  FROM codes),
per AS (
  SELECT upload_id, sum(CASE WHEN before < 15 AND k = 0 THEN 1 ELSE 0 END) AS validas,
         sum(CASE WHEN before < 15 THEN k ELSE 0 END) AS listed, count(*) AS totales
  FROM walk GROUP BY upload_id),
rep AS (
  SELECT i.upload_id, i.tienda, i.estado, i.target_store, i.n_lines, i.received_at,
         coalesce(p.validas, 0) AS validas, coalesce(p.listed, 0) AS listed, coalesce(p.totales, 0) AS totales,
         CASE WHEN i.estado = 'ok' AND p.validas * 1.0 / p.totales < 0.95 THEN 1 ELSE 0 END AS low,
         CASE WHEN coalesce(p.listed, 0) >= 15 THEN 1 ELSE 0 END AS capped
  FROM inferred i LEFT JOIN per p USING (upload_id)),
report AS (
  SELECT upload_id, tienda,
    CASE WHEN estado <> 'ok' THEN false ELSE listed + capped + low = 0 AND validas >= 1 END AS ok,
    CAST(CASE WHEN estado <> 'ok' THEN 0 ELSE validas END AS BIGINT) AS lineas_validas,
    CAST(CASE WHEN estado = 'empty_file' OR (estado = 'store_not_registered' AND target_store IS NOT NULL) THEN 0
              WHEN estado <> 'ok' THEN n_lines ELSE totales END AS BIGINT) AS lineas_totales,
    CAST(CASE WHEN estado <> 'ok' THEN 1 ELSE listed + capped + low END AS BIGINT) AS n_errores,
    estado, listed, low, received_at
  FROM rep),
line_entries AS (
  SELECT w.upload_id, w.n, w.before, unnest(w.errores) AS codigo, unnest(generate_series(1, len(w.errores))) AS i
  FROM walk w WHERE w.before < 15 AND w.k > 0),
errs AS (
  SELECT r.upload_id, CAST(e.before + e.i + r.low AS INTEGER) AS pos, e.codigo, CAST(e.n AS INTEGER) AS linea
  FROM line_entries e JOIN report r USING (upload_id) WHERE NOT r.ok
  UNION ALL SELECT upload_id, CAST(listed + 1 + low AS INTEGER), 'more_omitted', CAST(NULL AS INTEGER)
  FROM report WHERE NOT ok AND estado = 'ok' AND listed >= 15
  UNION ALL SELECT upload_id, 1, 'low_valid_ratio', CAST(NULL AS INTEGER) FROM report WHERE NOT ok AND low = 1
  UNION ALL SELECT upload_id, 1, estado, CAST(NULL AS INTEGER) FROM report WHERE estado <> 'ok'),
accepted AS (
  SELECT l.upload_id, r.tienda, CAST(l.line_no AS INTEGER) AS line_no, l.received_at, l.t AS linea
  FROM nonblank l JOIN report r USING (upload_id) WHERE r.ok)
"""

INFER_STORE = _UPLOADS + "SELECT upload_id, tienda, estado, tiendas FROM inferred"
VALIDATE_LINES = _UPLOADS + "SELECT upload_id, line_no, n, errores FROM codes"
VALIDATION_REPORT = _UPLOADS + """
SELECT upload_id, tienda, ok, lineas_validas, lineas_totales, n_errores FROM report"""
VALIDATION_ERROR_LIST = _UPLOADS + "SELECT upload_id, pos, codigo, linea FROM errs"
ACCEPTED_LINES = _UPLOADS + "SELECT * FROM accepted"
QUARANTINE_LINES = _UPLOADS + """
SELECT l.upload_id, CAST(l.line_no AS INTEGER) AS line_no, l.value, e.codigo AS motivo,
       coalesce(c.errores, CAST([] AS VARCHAR[])) AS errores
FROM nonblank l JOIN report r USING (upload_id)
LEFT JOIN (SELECT upload_id, codigo FROM errs WHERE pos = 1) e USING (upload_id)
LEFT JOIN codes c ON c.upload_id = l.upload_id AND c.line_no = l.line_no
WHERE NOT r.ok"""
APPEND_STORE_LINES = _UPLOADS + """,
last AS (SELECT source_file, max(line_no) AS last_no FROM ticket_text GROUP BY source_file),
app AS (SELECT CAST(tienda AS VARCHAR) || '_Tran.csv' AS source_file, upload_id, line_no, received_at, linea FROM accepted)
SELECT a.source_file,
       CAST(coalesce(l.last_no, 0) + row_number() OVER (PARTITION BY a.source_file ORDER BY a.received_at, a.upload_id, a.line_no) AS BIGINT) AS line_no,
       a.linea AS value, a.upload_id
FROM app a LEFT JOIN last l USING (source_file)"""
INGEST_STORE_UPLOAD = _UPLOADS + """
SELECT upload_id, tienda, ok, lineas_validas, lineas_totales, n_errores,
       CAST(CASE WHEN ok THEN lineas_validas ELSE 0 END AS BIGINT) AS agregadas
FROM report"""

# --- store administration ---------------------------------------------------------

_STORE_FILES = "WITH files AS (SELECT DISTINCT source_file FROM ticket_text)"

LIST_STORES = _STORE_FILES + f""",
s AS (SELECT CAST(id AS INTEGER) AS id_tienda, 'Tienda ' || CAST(id AS VARCHAR) AS nombre, true AS es_base FROM {_BASE}
      UNION ALL
      SELECT id_tienda, coalesce(nombre, 'Tienda ' || CAST(id_tienda AS VARCHAR)), false FROM store_registry
      WHERE CAST(id_tienda AS VARCHAR) || '_Tran.csv' IN (SELECT source_file FROM files))
SELECT CAST(row_number() OVER (ORDER BY es_base DESC, id_tienda) AS INTEGER) AS orden, id_tienda, nombre, es_base FROM s"""

PRUNE_REGISTRY = _STORE_FILES + """
SELECT id_tienda, nombre FROM store_registry
WHERE CAST(id_tienda AS VARCHAR) || '_Tran.csv' IN (SELECT source_file FROM files)"""

REGISTER_STORES = _STORE_FILES + f""",
c AS (SELECT r.request_id, r.id_tienda, coalesce({_strip('r.nombre')}, '') AS name,
             r.id_tienda IN (SELECT id_tienda FROM store_registry) AS registered,
             CAST(r.id_tienda AS VARCHAR) || '_Tran.csv' IN (SELECT source_file FROM files) AS has_file,
             r.id_tienda IN (102, 103, 107, 110) AS is_base
      FROM store_requests r WHERE r.action = 'create'),
j AS (SELECT *, CASE WHEN registered AND NOT has_file THEN CAST([] AS VARCHAR[]) ELSE list_filter([
        CASE WHEN id_tienda <= 0 THEN 'id_not_positive' END,
        CASE WHEN is_base THEN 'base_store' END,
        CASE WHEN registered AND has_file THEN 'already_registered'
             WHEN has_file AND NOT registered AND NOT is_base THEN 'file_exists' END,
        CASE WHEN name = '' THEN 'empty_name' END,
        CASE WHEN length(name) > 80 THEN 'name_too_long' END], lambda x: x IS NOT NULL) END AS errores
      FROM c)
SELECT request_id, id_tienda, len(errores) = 0 AS ok, errores, CASE WHEN len(errores) = 0 THEN name END AS nombre_final FROM j"""

REMOVE_STORES = """
SELECT request_id, id_tienda,
  NOT (id_tienda IN (102, 103, 107, 110) OR id_tienda NOT IN (SELECT id_tienda FROM store_registry)) AS ok,
  CASE WHEN id_tienda IN (102, 103, 107, 110) THEN 'base_protected'
       WHEN id_tienda NOT IN (SELECT id_tienda FROM store_registry) THEN 'not_registered' END AS error
FROM store_requests WHERE action = 'delete'"""

TRAIN_RULES_REMAPPED = _UNITS + _REMAPPED + _RULES.replace(
    "b AS (SELECT * FROM tickets WHERE len(categorias) >= 2)",
    "b AS (SELECT * FROM remapped WHERE len(categorias) >= 2)",
) + " SELECT * FROM rules"
