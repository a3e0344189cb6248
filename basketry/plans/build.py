"""Batch build of the fact table, the six aggregate tables and the run summary.

The build removes loaded-twice rows, resolves items to categories and writes one
compact row per line, in the order of the store files. Every table is then written
from those rows. Nothing is kept in memory between the tables.

Tables live in a warehouse folder under the session's work folder, keyed by a
fingerprint of the inputs. A success marker, written last, records the row
counts; a later build without ``force`` finds it and leaves the tables alone.

A job that needs some tables only does not wait for the whole build: it resolves
the tickets, writes the aggregate tables that it reads, and reads ticket tables
straight from the resolved tickets. A later build goes on from there.
"""

from __future__ import annotations

import hashlib
import json
import pathlib
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.pipeline import TABLE_PLANS, TicketPipeline, pipeline
from basketry.session import work_root
from basketry.sources import fs
from basketry.sources.tables import table_path

# Bump when the layout or meaning of a written table changes, so that
# tables written by an older version are never read as current.
LAYOUT_VERSION = "2"

TABLE_ORDER = [
    "lines",
    "por_dia",
    "por_semana",
    "por_categoria",
    "por_cliente",
    "por_tx",
    "canastas",
    "meta",
]

# Column order and types of each table as the jobs read it back.
TABLE_SCHEMAS = {
    "lines": "fecha date, id_tienda int, id_cliente bigint, id_transaccion string, id_categoria int",
    "por_dia": "fecha date, id_tienda int, unidades bigint, n_transacciones bigint, mes int, dia_semana string",
    "por_semana": "anio_semana string, id_tienda int, unidades bigint, n_transacciones bigint",
    "por_categoria": "fecha date, id_tienda int, id_categoria int, nombre_categoria string, cantidad bigint",
    "por_cliente": (
        "id_tienda int, id_cliente bigint, n_transacciones bigint, unidades bigint, "
        "n_categorias bigint, fecha_min date, fecha_max date, dias_activos int, "
        "frecuencia_semanal double"
    ),
    "por_tx": (
        "fecha date, id_tienda int, id_transaccion string, id_cliente bigint, "
        "cantidad bigint, mes int, dia_semana string"
    ),
    "canastas": "fecha date, id_tienda int, id_transaccion string, id_cliente bigint, categorias array",
    "meta": (
        "total_unidades bigint, total_transacciones bigint, total_clientes bigint, "
        "fecha_min date, fecha_max date, tiendas array"
    ),
    "quarantine": "source_file string, line_no bigint, value string, motivo string",
    "tickets": (
        "fecha date, id_tienda int, id_transaccion string, id_cliente bigint, "
        "cantidad bigint, categorias array"
    ),
    "ticket_category_units": "id_transaccion string, id_categoria int, unidades bigint",
}
# Element types of the array columns above.
ARRAY_TYPES = {"array": "array<int>"}

# Written besides the published tables: the build's quarantine of unreadable
# lines; tickets with both basket size and basket, which the in-range client
# metrics read without joining two tables; and the units per ticket and category.
EXTRA_TABLES = ["quarantine", "tickets", "ticket_category_units"]

# Every row of these follows from one resolved ticket.
TICKET_TABLES = ["lines", "por_tx", "canastas", "tickets", "ticket_category_units"]
# These follow from other tables, which are written first.
SUMMARY_TABLES = ["por_semana", "meta"]

INPUT_TABLES = ["ticket_text", "product_catalog", "category_names"]

_build_lock = threading.RLock()

# Table writes submitted at the same time once the shared inputs are stored.
PARALLEL_WRITES = 4


def _schema_columns(name: str) -> list[tuple[str, str]]:
    cols = []
    for part in TABLE_SCHEMAS[name].split(","):
        col, type_name = part.split()
        cols.append((col, ARRAY_TYPES.get(type_name, type_name)))
    return cols


@dataclass
class Warehouse:
    """Tables under one folder. With a ``source``, missing ones are made when they are read."""

    spark: SparkSession
    root: str
    source: TicketPipeline | None = None

    @property
    def marker(self) -> str:
        return f"{self.root}/_BUILD_SUCCESS"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ready(self) -> bool:
        return fs.exists(self.spark, self.marker)

    def counts(self) -> dict[str, int]:
        return json.loads(fs.read_text(self.spark, self.marker))

    def written(self, name: str) -> bool:
        return fs.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        df = self._made(name) if self.source and not self.written(name) else self.read_any(name)
        return df.select(*[F.col(n).cast(t).alias(n) for n, t in _schema_columns(name)])

    def _made(self, name: str) -> DataFrame:
        with _build_lock:
            if not self.written(name):
                self.resolve(self.source)
                df = TABLE_PLANS[name](self.source, self.read)
                if name in TICKET_TABLES:
                    return df
                self.write(name, df)
        return self.read_any(name)

    def resolve(self, p: TicketPipeline, force: bool = False) -> None:
        """Let the pipeline read its resolved tickets from here, written first when missing.

        They stay in the order of the store files, by store and mostly by date, so that
        Parquet's row-group statistics skip most of the other stores and dates.
        """
        if force or not self.written("resolved"):
            self.write("resolved", p.resolved)
        p.resolved = self.read_any("resolved")

    def read_any(self, name: str) -> DataFrame:
        """A table written here with the schema it was written with."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))


@lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of the source that makes the tables, part of the warehouse key:
    tables written by other code are never read as current."""
    h = hashlib.sha256()
    pkg = pathlib.Path(__file__).resolve().parent.parent
    parts = ("functions", "operators", "plans", "sources", "streaming")
    for f in sorted(f for part in parts for f in (pkg / part).rglob("*.py")):
        h.update(str(f.relative_to(pkg)).encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


def warehouse_for(
    spark: SparkSession, data_dir: str, extra_key: str = "", root: str | None = None
) -> Warehouse:
    base = root or f"{work_root(spark)}/warehouse"
    key = fs.fingerprint(spark, [table_path(data_dir, t) for t in INPUT_TABLES])
    suffix = f"-{extra_key}" if extra_key else ""
    return Warehouse(spark, f"{base}/v{LAYOUT_VERSION}-{code_version()}-{key}{suffix}")


def _run_build(p: TicketPipeline, wh: Warehouse, force: bool) -> dict[str, int]:
    spark = p.spark
    fs.remove_own(spark, wh.marker)
    wh.resolve(p, force)
    missing = [name for name in TABLE_PLANS if force or not wh.written(name)]
    # Independent jobs, submitted side by side to keep all cores busy.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for names in (set(missing) - set(SUMMARY_TABLES), set(missing) & set(SUMMARY_TABLES)):
            plans = {name: TABLE_PLANS[name](p, wh.read_any) for name in missing if name in names}
            for job in [pool.submit(wh.write, name, df) for name, df in plans.items()]:
                job.result()
    counts = {name: wh.read_any(name).count() for name in TABLE_ORDER + EXTRA_TABLES}
    fs.write_text(spark, wh.marker, json.dumps(counts, sort_keys=True))
    return counts


def build_aggregates(
    spark: SparkSession,
    data_dir: str,
    force: bool = False,
    raw: DataFrame | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build (or find) the tables and return one row per table: tabla, filas.

    ``raw`` replaces the folder's store-file lines, for instance when accepted
    uploads were appended; pass a ``warehouse`` of its own in that case.
    """
    wh = warehouse or warehouse_for(spark, data_dir)
    with _build_lock:
        if force or not wh.ready():
            counts = _run_build(pipeline(spark, data_dir, raw), wh, force or raw is not None)
        else:
            counts = wh.counts()
    rows = [(name, int(counts[name])) for name in TABLE_ORDER]
    return spark.createDataFrame(rows, "tabla string, filas bigint")


def ensure_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The folder's warehouse, which makes missing tables when they are read."""
    wh = warehouse_for(spark, data_dir)
    wh.source = pipeline(spark, data_dir)
    return wh
