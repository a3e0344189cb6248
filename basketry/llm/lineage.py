"""Cut the lineage of a DataFrame by writing it to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.session import work_root

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once; later reads survive lost executors.

    Its shuffle files are removed when the result is written, so a long chain
    of steps holds no more disk than its largest step.
    """
    spark = df.sparkSession
    work_root(spark)  # names the folder where the session has none
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        return df.checkpoint()
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)
