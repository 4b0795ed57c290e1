"""Files and folders, reached the way Spark reaches them, so any store that Spark reads will do."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as it takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    store, at = file_system(spark, path)
    return bool(store.exists(at))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    store, at = file_system(spark, pattern)
    return [status.getPath().toString() for status in store.globStatus(at) or []]


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files that match a pattern, and the data files of folders that do, as Spark writes them."""
    found = []
    for path in matching_paths(spark, pattern):
        store, at = file_system(spark, path)
        if store.getFileStatus(at).isDirectory():
            found += matching_paths(spark, f"{path}/[!_.]*")
        else:
            found.append(path)
    return sorted(found)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, compressed or not; only its beginning is read."""
    store, at = file_system(spark, path)
    jvm, stream = spark.sparkContext._jvm, store.open(at)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(store.getConf()).getCodec(at)
    if codec is not None:
        stream = codec.createInputStream(stream)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def csv_layouts(spark: SparkSession, files: list[str]) -> list[list[str]]:
    """The files grouped by their header line; empty files have none and are left out."""
    layouts: dict[str, list[str]] = {}
    for path in files:
        layouts.setdefault(first_line(spark, path), []).append(path)
    return [own for header, own in layouts.items() if header] or [files]
