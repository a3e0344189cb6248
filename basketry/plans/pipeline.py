"""The batch pipeline as lazy DataFrames: raw lines -> tickets -> units.

:class:`TicketPipeline` wires the operators over one data folder. Nothing is
computed until an action runs; each property returns a new plan over the
same inputs, so Catalyst sees the whole chain and prunes columns and pushes
filters into the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import aggregates, catalog, parse, tickets
from basketry.sources import tables


@dataclass
class TicketPipeline:
    spark: SparkSession
    data_dir: str
    raw: DataFrame | None = None

    @cached_property
    def raw_lines(self) -> DataFrame:
        """Store-file lines; ``raw`` replaces the folder's ticket_text when given
        (for instance the store files with accepted uploads appended)."""
        if self.raw is not None:
            return self.raw.select("source_file", "line_no", "value")
        return tables.ticket_text(self.spark, self.data_dir)

    @cached_property
    def sku_map(self) -> DataFrame:
        return catalog.dim_product_category(tables.product_catalog(self.spark, self.data_dir))

    @cached_property
    def categories(self) -> DataFrame:
        return catalog.dim_categories(self.spark, tables.category_names(self.spark, self.data_dir))

    @cached_property
    def classified(self) -> DataFrame:
        if self.raw is not None:
            return parse.classify_lines(self.raw_lines)
        return parse.classify_distinct_lines(parse.dedupe_stored_lines(self.raw_lines))

    @cached_property
    def resolved(self) -> DataFrame:
        """One row per non-blank line, with its units or the reason why it has none."""
        return tickets.resolve_tickets(self.classified, self.sku_map)

    @property
    def units(self) -> DataFrame:
        """Unit rows keyed by (source_file, line_no)."""
        return tickets.unit_rows(self.resolved)

    @property
    def tickets(self) -> DataFrame:
        return tickets.resolved_baskets(self.resolved)

    def parse_rejects(self) -> DataFrame:
        """Non-blank lines that give no ticket, with the first failing check.

        A readable line whose items give no unit gets 'no_units'.
        """
        return self.resolved.where(F.col("motivo").isNotNull()).select("source_file", "line_no", "value", "motivo")


def pipeline(spark: SparkSession, data_dir: str, raw: DataFrame | None = None) -> TicketPipeline:
    return TicketPipeline(spark, data_dir, raw)


#: The tables of the batch build as lazy plans over a pipeline; the second argument
#: reads tables that are written already.
TABLE_PLANS: dict[str, Callable[[TicketPipeline, Callable[[str], DataFrame]], DataFrame]] = {
    "lines": lambda p, read: tickets.ticket_units(p.units),
    "por_dia": lambda p, read: aggregates.por_dia(p.tickets),
    "por_semana": lambda p, read: aggregates.weeks_of_days(read("por_dia")),
    "por_categoria": lambda p, read: aggregates.por_categoria(p.units, p.categories),
    "por_cliente": lambda p, read: aggregates.por_cliente(p.tickets),
    "por_tx": lambda p, read: tickets.por_tx(p.tickets),
    "canastas": lambda p, read: tickets.canastas(p.tickets),
    "meta": lambda p, read: aggregates.summary_of_tables(read("por_dia"), read("por_cliente")),
    "quarantine": lambda p, read: p.parse_rejects(),
    "tickets": lambda p, read: p.tickets,
    "ticket_category_units": lambda p, read: tickets.resolved_category_units(p.resolved),
}
