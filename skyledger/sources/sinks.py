"""Writing and reading fact tables and reports.

A stored fact table is Parquet, partitioned by month. Each write adds its rows in
a folder of its own and then, as its last step, a list of the folders that make
up the whole table from now on. Readers take the newest list and open only those
folders. So a stopped write is never seen, a month without rows any more is gone,
and a table that was written many times costs no more to read than a new one.
A table has one writer at a time.

Folders that the last two lists do not name any more are removed if this process
wrote them; :func:`unused_folders` names those that earlier processes left.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.session import checkpoint_dir
from skyledger.sources.files import file_system, matching_paths

#: Folders of rows that this process has written and not removed yet.
_WRITTEN: set[str] = set()


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Folders below ``path`` that match, by their last parts."""
    depth = pattern.count("/") + 1
    return ["/".join(found.split("/")[-depth:]) for found in matching_paths(spark, f"{path}/{pattern}")]


def _lists(spark: SparkSession, path: str) -> list[str]:
    """The lists of all finished writes, the newest last."""
    return sorted(_folders(spark, f"{path}/writes", "*.txt"))


def _live(spark: SparkSession, path: str, name: str) -> list[str]:
    """The folders that a list names, as ``run=.../month=...``."""
    return [r.value for r in spark.read.text(f"{path}/writes/{name}").collect() if r.value]


def _publish(spark: SparkSession, path: str, name: str, folders: Sequence[str]) -> None:
    """Write a list under another name first, so that it appears as a whole."""
    store, draft = file_system(spark, f"{path}/writes/.{uuid.uuid4().hex}")
    stream = store.create(draft, False)
    stream.write(bytearray("\n".join(folders).encode()))
    stream.close()
    if not store.rename(draft, file_system(spark, f"{path}/writes/{name}")[1]):
        raise RuntimeError(f"another write to {path} finished at the same time")


def write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ("month",), replace: str | Sequence[str] = ()
) -> DataFrame:
    """Replace the partitions that ``df`` has rows for, and those that ``replace`` names; return its rows as stored.

    ``replace`` is ``"all"`` for the whole table, or a list of values of the only
    partition column. Other partitions stay as they were.
    """
    spark, run = df.sparkSession, f"run={uuid.uuid4().hex}"
    df.write.partitionBy(*partition_cols).parquet(f"{path}/rows/{run}")
    _WRITTEN.add(f"{path}/rows/{run}")
    new = _folders(spark, f"{path}/rows", "/".join([run, *[f"{c}=*" for c in partition_cols]]))
    lists = _lists(spark, path)
    before = _live(spark, path, lists[-1]) if lists else []
    part = lambda folder: folder.split("/", 1)[1]
    gone = {part(f) for f in new} | {f"{partition_cols[0]}={value}" for value in replace if replace != "all"}
    kept = [] if replace == "all" else [f for f in before if part(f) not in gone]
    number = int(lists[-1].removesuffix(".txt")) + 1 if lists else 1
    _publish(spark, path, f"{number:012d}.txt", [*kept, *new])
    _remove_old(spark, path, {f.split("/")[0] for f in [*before, *kept, *new]} | {run})
    return _read_folders(spark, path, df.schema, new)


def _remove_old(spark: SparkSession, path: str, used: set[str]) -> None:
    for folder in [f for f in _WRITTEN if posixpath.dirname(f) == f"{path}/rows" and posixpath.basename(f) not in used]:
        store, at = file_system(spark, folder)
        store.delete(at, True)
        _WRITTEN.discard(folder)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of a table's older or stopped writes, which no reader opens any more and which may be deleted."""
    lists = _lists(spark, path)
    used = {f.split("/")[0] for f in _live(spark, path, lists[-1])} if lists else set()
    return [f"{path}/rows/{run}" for run in _folders(spark, f"{path}/rows", "run=*") if run not in used]


def _read_folders(spark: SparkSession, path: str, schema: T.StructType, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return empty_table(spark, schema)
    rows = spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*[f"{path}/rows/{f}" for f in folders])
    return rows.select(*schema.fieldNames())


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that a table written by :func:`write_partitioned` has now; none if it was never written."""
    lists = _lists(spark, path)
    return _read_folders(spark, path, schema, _live(spark, path, lists[-1]) if lists else [])


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table (a side table or an audit) as a whole."""
    df.write.mode("overwrite").parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a small, bounded report (a top-k list, a stage curve) as one CSV with a header."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def default_store(spark: SparkSession) -> str:
    """A fresh folder for stored tables when the caller names none, inside the shared checkpoint folder.

    Each call gets its own folder, so runs that name no store never share
    tables; pass ``store`` explicitly to refresh or restart a stored run.
    """
    return posixpath.join(checkpoint_dir(spark).rstrip("/"), "skyledger-store", uuid.uuid4().hex)


def table_path(store: str, name: str, carrier: str | None = None) -> str:
    """Where a store keeps a table; tables about one carrier lie in that carrier's folder."""
    return posixpath.join(store.rstrip("/"), *([carrier.strip().upper()] if carrier else []), name)
