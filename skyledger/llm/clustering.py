"""Cluster vectors around centroids in whole numbers, with a distance matrix that is brought up to date, not rebuilt.

Vectors are scaled to integers, so every sum is exact and the result does not
depend on the order of rows. Each vector keeps its dot product with every
centroid. When centroids move, only the components that changed are multiplied
and added to those products; the nearest centroid follows from them and the
squared lengths. Each round's table is stored, so a lost machine costs no more
than that round's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.workspace import Workspace

#: Largest component whose squared distances still fit 64 bits, for up to 64 components.
LARGEST = 1 << 27
STATE = "id long, x array<long>, dots array<long>, cluster int, distance long"


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _moved(old: np.ndarray, new: np.ndarray):
    """Take the dot products from the centroids ``old`` to ``new`` and assign each vector to the nearest."""
    change = new - old
    changed = [(c, np.flatnonzero(row)) for c, row in enumerate(change) if row.any()]
    length = (new * new).sum(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, dots = _matrix(batch["x"], new.shape[1]), _matrix(batch["dots"], len(new)).copy()
            if len(x) and max(x.max(), -x.min()) > LARGEST:
                raise ValueError(f"a scaled component is larger than {LARGEST}; use a smaller scale")
            for c, at in changed:
                dots[:, c] += x[:, at] @ change[c, at]
            far = length - 2 * dots
            nearest = far.argmin(1) if len(x) else np.zeros(0, np.int64)
            distance = far[np.arange(len(x)), nearest] + (x * x).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["x"], _lists(dots), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                ["id", "x", "dots", "cluster", "distance"],
            )

    return run


def _task_sums(clusters: int, width: int):
    """One task's sums for each cluster: its components, then its number of vectors and their distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, width + 2), np.int64)
        for batch in batches:
            x, cluster = _matrix(batch["x"], width), batch["cluster"].to_numpy()
            np.add.at(total, cluster, np.column_stack([x, np.ones(len(x), np.int64), batch["distance"].to_numpy()]))
        cluster, part = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(total[cluster, part])],
            ["cluster", "part", "total"],
        )

    return run


def _sums(state: DataFrame, clusters: int, width: int) -> np.ndarray:
    """The same sums over all tasks: a matrix of ``clusters`` by ``width + 2`` numbers, whatever the number of vectors."""
    parts = state.select("x", "cluster", "distance").mapInArrow(
        _task_sums(clusters, width), "cluster int, part int, total long"
    )
    total = np.zeros((clusters, width + 2), np.int64)
    for r in parts.groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect():
        total[r.cluster, r.part] = r.total
    return total


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    width: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign every vector of ``width`` finite components to one of ``clusters`` centroids.

    A component ``x`` counts as ``floor(scale * x)``. The vectors whose ids have
    the smallest SHA-256 of ``seed:id`` are the first centroids. Each round
    assigns all vectors to the nearest centroid (the first of equals) and moves
    every centroid that has vectors to the floor of their mean; a last
    assignment follows. Returns ``(id_col, cluster, distance, cluster_inertia,
    inertia, centroid)``: the squared distance, its sum over the cluster and
    over all vectors, and the centroid's components.

    Vectors that are null, of another width, or hold null or non-finite
    components are left out. Repeated rows count each time. Vectors without an
    id start as centroids only if too few have one. With fewer vectors than
    ``clusters``, each starts one. An empty table gives an empty result, and
    other columns are ignored.
    """
    spark, space = vectors.sparkSession, Workspace(vectors.sparkSession)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size(vector_col) == width) & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("x"),
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    columns = f"{id_col} long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], columns)

    new = np.array([r.x for r in first], np.int64)
    old = np.zeros_like(new)
    # Every vector's product with a centroid at the origin is 0.
    state = kept.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(new)))
    for number in range(rounds + 1):
        state = space.save(state.select("id", "x", "dots").mapInArrow(_moved(old, new), STATE), f"round-{number}")
        if number:
            space.drop(f"round-{number - 1}")
        total = _sums(state, len(new), width)
        count = total[:, width]
        if number < rounds:
            old, new = new, np.where(count[:, None] > 0, total[:, :width] // np.maximum(count, 1)[:, None], new)

    inertia = total[:, width + 1]
    # One row for each centroid.
    about = spark.createDataFrame(
        [(c, int(inertia[c]), int(inertia.sum()), new[c].tolist()) for c in range(len(new))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return state.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
