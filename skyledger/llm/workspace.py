"""Intermediate tables of one run, kept in the folder that all machines of the cluster share.

A table that is written and read back has a short plan, a size that Spark's
optimizer knows, and survives the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import checkpoint_dir


class Workspace:
    """A fresh folder below ``spark.checkpoint.dir`` for the tables of one run."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/tables-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as read from storage."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run saved and needs no more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def numbered(df: DataFrame, key: str, group: str | None = None, rows_per_bucket: int = 50_000) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... without gaps, over all rows or within each value of ``group``.

    Rows are spread over hash buckets of ``key`` and counted there; a row's
    number is its place in the bucket plus the rows of the buckets before.
    So no task holds more than a bucket, however large a group is. ``key``
    breaks ties within a bucket; rows that share it are numbered in any order,
    so save the result before reading it twice if ``key`` repeats.
    """
    buckets = max(1, df.count() // rows_per_bucket)
    by = [group] if group else []
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    # One row per bucket: a few numbers for each fifty thousand rows.
    sizes = dealt.groupBy(*by, "_bucket").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_bucket")
    starts = sizes.select(*by, "_bucket", (F.sum("_rows").over(before) - F.col("_rows")).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(key))
    return (
        dealt.withColumn("_place", place)
        .join(starts, [*by, "_bucket"])
        .withColumn("number", F.col("_start") + F.col("_place") - 1)
        .drop("_bucket", "_place", "_start")
    )
