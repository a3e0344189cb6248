"""Store files that change: original lines, appended lines and removed files.

The original tables are never rewritten. A change is written down as a *view*,
a data folder with one small JSON file that names the folder of the original
tables, the folders of appended lines in order, the store files removed since,
and the last line number of every store file there is. Every job that takes a
data folder also takes a view, so a dashboard, a rule model or a segmentation
over changed store data needs no copy of it.

The list of store files is kept with the view. For a plain data folder it is
gathered once, by a scan of two columns, and stored in the work folder. It grows
with the number of stores, not with their tickets.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketry.session import work_root
from basketry.sources import fs

LINE_COLUMNS = ["source_file", "line_no", "value"]
_NAME = "_store_view.json"


@dataclass(frozen=True)
class StoreView:
    """``base`` holds the original tables, or ``text`` the original ticket files.

    ``files`` maps every store file to its last line number, 0 for an empty one.
    ``parts`` are folders of appended lines. A file in ``removed`` lost its
    original lines and those of so many parts. ``registry`` replaces the
    original registry of custom stores.
    """

    base: str
    files: dict[str, int]
    parts: list[str] = field(default_factory=list)
    removed: dict[str, int] = field(default_factory=dict)
    registry: str | None = None
    text: str | None = None

    def with_lines(self, spark: SparkSession, part: str) -> StoreView:
        """Add a folder of lines, already numbered after the last line of their file."""
        if part in self.parts:
            return self
        return replace(self, parts=[*self.parts, part], files=self.files | _last_lines(spark.read.parquet(part)))

    def without(self, source_files: set[str]) -> StoreView:
        """Remove store files with all their lines."""
        kept = {name: last for name, last in self.files.items() if name not in source_files}
        return replace(self, files=kept, removed=self.removed | {name: len(self.parts) for name in source_files})

    def with_empty(self, source_files: set[str]) -> StoreView:
        """Create store files without lines; files there already stay as they are."""
        return replace(self, files={name: 0 for name in source_files} | self.files)

    def lines(self, spark: SparkSession) -> DataFrame:
        """All lines that count now: ``source_file``, ``line_no`` and ``value``."""
        if self.text:
            from basketry.sources.files import read_ticket_files

            sources = [read_ticket_files(spark, self.text)]
        else:
            sources = [spark.read.parquet(f"{self.base}/ticket_text.parquet")]
        sources += [spark.read.parquet(part) for part in self.parts]
        out = None
        for i, lines in enumerate(sources):
            gone = [name for name, parts in self.removed.items() if i <= parts]
            kept = lines.select(*LINE_COLUMNS)
            if gone:
                kept = kept.where(~F.col("source_file").isin(gone))
            out = kept if out is None else out.unionByName(kept)
        return out

    def file_table(self, spark: SparkSession) -> DataFrame:
        """One row per store file: ``source_file`` and its last ``line_no``."""
        return spark.createDataFrame(sorted(self.files.items()), "source_file string, line_no bigint")

    def save(self, spark: SparkSession, folder: str) -> str:
        """Write the view and return its folder; an equal view there is left alone."""
        content, path = json.dumps(asdict(self), sort_keys=True), f"{folder}/{_NAME}"
        if not fs.exists(spark, path) or fs.read_text(spark, path) != content:
            fs.write_text(spark, path, content)
        return folder


def _last_lines(lines: DataFrame) -> dict[str, int]:
    rows = lines.groupBy("source_file").agg(F.max("line_no").alias("last")).collect()
    return {r.source_file: r.last for r in rows}


def saved_view(spark: SparkSession, folder: str) -> StoreView | None:
    """The view written in this folder, or none for a folder of tables."""
    path = f"{folder.rstrip('/')}/{_NAME}"
    return StoreView(**json.loads(fs.read_text(spark, path))) if fs.exists(spark, path) else None


def open_view(spark: SparkSession, data_dir: str) -> StoreView:
    """The store data of a view or of a folder of tables."""
    data_dir = data_dir.rstrip("/")
    view = saved_view(spark, data_dir)
    if view:
        return view
    table = f"{data_dir}/ticket_text.parquet"
    folder = f"{work_root(spark)}/store-files/{fs.fingerprint(spark, [table])}"
    view = saved_view(spark, folder)
    if not view:
        view = StoreView(data_dir, _last_lines(spark.read.parquet(table)))
        view.save(spark, folder)
    return view


class ViewLog:
    """Views numbered by micro-batch, so that a batch that runs again starts from
    the view before it and replaces its own."""

    def __init__(self, spark: SparkSession, root: str, first: StoreView):
        self.spark, self.root, self.first = spark, root, first

    def folder(self, batch_id: int) -> str:
        return f"{self.root}/{batch_id:012d}"

    def before(self, batch_id: int) -> StoreView:
        names = [name for name in fs.list_names(self.spark, self.root) if name.isdigit() and int(name) < batch_id]
        return saved_view(self.spark, f"{self.root}/{max(names)}") if names else self.first

    def latest(self) -> str | None:
        """Folder of the last view."""
        names = [name for name in fs.list_names(self.spark, self.root) if name.isdigit()]
        return f"{self.root}/{max(names)}" if names else None
