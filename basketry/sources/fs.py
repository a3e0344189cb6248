"""Small file-system calls through Hadoop's FileSystem, so that markers and
fingerprints work the same on local disk, HDFS or an object store."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, content: str) -> None:
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a path this library wrote itself (a marker or a staging folder)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short hash of the given paths with their sizes and modification times.

    Tables built from inputs are kept under this key, so changed inputs
    never reuse tables built from older ones.
    """
    h = hashlib.sha256()
    for path in sorted(paths):
        fs, p = _fs_path(spark, path)
        h.update(path.encode("utf-8"))
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            h.update(f"|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}".encode())
    return h.hexdigest()[:16]
