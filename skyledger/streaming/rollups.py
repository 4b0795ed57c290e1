"""Structured Streaming jobs that keep stored rollups current as raw rows arrive.

The rollups are additive sums (departures, minutes, seats, passengers,
distance sum and count; fare passengers and totals), so Spark's streaming
aggregation keeps them in its checkpointed state store. Each micro-batch emits,
in update mode, the new absolute sums of the groups it changed; the sink merges
those rows into the stored table and replaces only the partitions (months or
quarters) they touch. Because the emitted values are absolute, replaying a
batch after a restart stores the same rows, and a write that was stopped half
way is never read: nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.expressions import airport_code, carrier_code, number_or_zero
from skyledger.plans.segments import SEGMENT_KEYS, SUM_COLUMNS, carrier_rows, segment_measures, segment_sums
from skyledger.session import cut_lineage
from skyledger.sources.sinks import empty_table, read_partitioned, write_partitioned
from skyledger.sources.tables import DB1B_SCHEMA, T100_SCHEMA


def merge_partitions(updates: DataFrame, path: str, keys: Sequence[str], partition_cols: Sequence[str]) -> list[Row]:
    """Replace the rows of ``keys`` in the stored table by ``updates``; return the partitions that they touch.

    Only the files of those partitions are read and written again.
    """
    updates = cut_lineage(updates)
    touched = updates.select(*partition_cols).distinct().collect()
    if touched:
        same = [reduce(and_, [F.col(c).eqNullSafe(F.lit(part[c])) for c in partition_cols]) for part in touched]
        stored = read_partitioned(updates.sparkSession, path, updates.schema).where(reduce(or_, same)).alias("old")
        replaced = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in keys])
        kept = stored.join(updates.select(*keys).alias("new"), replaced, "left_anti")
        # Each partition's rows go to a few tasks, and all partitions together to one task for each
        # core. Otherwise every task would write a file into every partition.
        cores = max(1, updates.sparkSession.sparkContext.defaultParallelism)
        part = F.pmod(F.xxhash64(*keys), F.lit(-(-cores // len(touched))))
        rows = kept.unionByName(updates).repartition(cores, *partition_cols, part)
        write_partitioned(rows, path, partition_cols)
    return touched


def _start(
    sums: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    many_groups: bool = False,
) -> StreamingQuery:
    w = sums.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    # A new query takes these settings from the session when it starts.
    spark = sums.sparkSession
    settings = _state_settings(spark, many_groups)
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return w.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _state_settings(spark: SparkSession, many_groups: bool) -> dict[str, str]:
    """How a new query keeps its sums.

    Each micro-batch commits every part of the state, however few rows it changes,
    so the state gets one part for each core. The default store holds all groups in
    memory, in two versions; ``many_groups`` keeps them in RocksDB on the executors'
    disks, where a commit uploads only what has changed.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {"spark.sql.shuffle.partitions": str(min(parts, max(1, spark.sparkContext.defaultParallelism)))}
    if many_groups:
        store = "spark.sql.streaming.stateStore"
        settings[f"{store}.providerClass"] = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        settings[f"{store}.rocksdb.changelogCheckpointing.enabled"] = "true"
    return settings


# Segments ------------------------------------------------------------------------------


def segment_sums_stream(stream: DataFrame, carrier: str = "WN", on_time_days: int | None = None) -> DataFrame:
    """Streaming additive segment sums of one carrier; optionally only rows published on time."""
    rows = stream
    if on_time_days is not None:
        rows = stream.where(on_time(on_time_days))
    return segment_sums(carrier_rows(rows, carrier))


def on_time(days: int):
    """True when a raw row was published at most ``days`` after its flight month began (UTC)."""
    start = F.unix_date(F.try_to_date(F.format_string("%04d-%02d-01", "year", "month"), "yyyy-MM-dd"))
    limit = (start + F.lit(int(days))).cast("bigint") * F.lit(86_400_000_000)
    ok = F.unix_micros("extracted_at") <= limit
    return F.coalesce(ok & F.col("year").isNotNull() & F.col("month").isNotNull(), F.lit(False))


def start_segments_rollup(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    carrier: str = "WN",
    on_time_days: int | None = None,
    available_now: bool = True,
    after_batch: Callable[[list[str]], None] | None = None,
) -> StreamingQuery:
    """Maintain stored segment sums (partitioned by month) from a stream of raw T-100 rows.

    ``after_batch`` is called with the months that each micro-batch has changed.
    """
    sums = segment_sums_stream(stream, carrier, on_time_days)

    def sink(batch: DataFrame, batch_id: int) -> None:
        touched = merge_partitions(batch, store, SEGMENT_KEYS, ["month"])
        if after_batch is not None:
            after_batch([part["month"] for part in touched])

    return _start(sums, sink, checkpoint, available_now)


def start_late_rows_sink(stream: DataFrame, path: str, checkpoint: str, days: int, available_now: bool = True) -> StreamingQuery:
    """Write rows published later than ``days`` after their flight month to a side table (exactly once)."""
    late = stream.where(~on_time(days))
    w = late.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_segments_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The segment facts derived from stored sums; groups whose ASMs are not positive drop out."""
    schema = segment_sums_stream(empty_table(spark, T100_SCHEMA)).schema
    return segment_measures(read_partitioned(spark, store, schema).select(*SEGMENT_KEYS, *SUM_COLUMNS))


# Fare samples ------------------------------------------------------------------------------

FARE_SUM_KEYS = ["carrier", "year", "quarter", "origin", "dest"]


def fare_sums_stream(stream: DataFrame) -> DataFrame:
    """Streaming ticket-sample sums per normalised carrier, quarter and market."""
    rows = stream.select(
        carrier_code("reporting_carrier").alias("carrier"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        airport_code("origin").alias("origin"),
        airport_code("dest").alias("dest"),
        number_or_zero(F.col("passengers")).alias("p"),
        number_or_zero(F.col("market_fare")).alias("f"),
    ).where(F.col("carrier").isNotNull())
    return rows.groupBy(*FARE_SUM_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("p").alias("passengers"), F.sum("f").alias("fare_total")
    )


def start_fare_sample_rollup(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain stored fare-sample sums (partitioned by year and quarter) from a stream of DB1B rows."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_partitions(batch, store, FARE_SUM_KEYS, ["year", "quarter"])

    return _start(fare_sums_stream(stream), sink, checkpoint, available_now, many_groups=True)


def read_fare_sample_rollup(spark: SparkSession, store: str) -> DataFrame:
    schema = fare_sums_stream(empty_table(spark, DB1B_SCHEMA)).schema
    return read_partitioned(spark, store, schema)

