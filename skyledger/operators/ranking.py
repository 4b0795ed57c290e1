"""Top-k and gaps-and-islands operators.

Per-group top-k uses ``row_number`` with a rank filter, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle: each task forwards at most k
rows per group, so a month or scenario holding a large share of the rows never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import cut_lineage

TIE_BREAK = ("origin", "dest", "fleet_type")


def margin_order(descending: bool = True, column: str = "margin", tie_break: Sequence[str] = TIE_BREAK) -> list[Column]:
    """Order by margin (nulls last in both directions), ties broken by the route key ascending."""
    main = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    return [main, *[F.col(c).asc_nulls_last() for c in tie_break]]


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows in ``order`` (a single ordered take, no full sort)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, with their rank as an int."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``rank``, from 1, and ``size``, the rows of the group, for every row of groups of any size.

    Rows are dealt to tasks by ranges of the order, so a large group is spread
    over several tasks. A row's rank is its place in its task plus the rows that
    earlier tasks hold of its group, a table of one row for each task and group.
    """
    by = [*map(F.col, group), *order]
    # A checkpoint keeps each task's rows and their order.
    dealt = cut_lineage(df.repartitionByRange(*by).sortWithinPartitions(*by))
    dealt = dealt.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())
    held = dealt.groupBy(*group, "_part").agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
    whole = Window.partitionBy(*group or [F.lit(0)])
    before = F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")
    held = held.select(*group, "_part", (before - F.col("_first") + 1).alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    ranked = dealt.join(held, [*group, "_part"])
    return ranked.select(*df.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "size")


def consecutive_runs(df: DataFrame, entity: Sequence[str], index: str) -> DataFrame:
    """Label runs of consecutive integer ``index`` values per entity.

    Adds ``run_id``: rows of one entity whose indexes are consecutive share it.
    The window is partitioned by entity, so a partition holds one entity's
    periods only.
    """
    w = Window.partitionBy(*entity).orderBy(F.col(index))
    return df.withColumn("run_id", F.col(index) - F.row_number().over(w))
