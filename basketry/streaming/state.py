"""Small helpers for exactly-once micro-batch sinks.

Each micro-batch writes its output under a folder named by its batch id with
overwrite, so a batch that is retried after a failure replaces its own
partial output instead of adding to it. Running state kept as a table is
versioned the same way: the state after batch N is computed from the state
committed by the batches before N, never from itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources import fs


def stream_source(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None):
    """Read one input table of a data folder as a file stream."""
    static_schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").schema
    reader = spark.readStream.schema(static_schema).option("basePath", data_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-file glob: the stream source needs a directory or a pattern.
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}.parque[t]")


def landing_source(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int = 1):
    """Read files landing in a folder as a stream, a few files per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


class BatchOutput:
    """Per-batch output folders ``<root>/batch_id=<n>``, read back as one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/batch_id={batch_id}")

    def read(self, schema: str | None = None) -> DataFrame | None:
        if not fs.exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema) if schema else None
        return self.spark.read.parquet(self.root).drop("batch_id")


class VersionedState:
    """A state table rewritten per batch: ``<root>/v=<n>`` plus commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _marker(self, version: int) -> str:
        return f"{self.root}/_committed/{version}"

    def committed_before(self, batch_id: int) -> int | None:
        """Latest committed version below ``batch_id`` (-1 = initial state)."""
        for v in range(batch_id - 1, -2, -1):
            if fs.exists(self.spark, self._marker(v)):
                return v
        return None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def write(self, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        fs.write_text(self.spark, self._marker(version), "ok")

    def latest(self) -> DataFrame | None:
        marker_dir = f"{self.root}/_committed"
        if not fs.exists(self.spark, marker_dir):
            return None
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(marker_dir)
        fsys = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        versions = [int(s.getPath().getName()) for s in fsys.listStatus(path)]
        return self.read(max(versions)) if versions else None

