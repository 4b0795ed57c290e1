"""Link vectors of high cosine similarity by an epsilon grid order join.

Vectors of one direction are compared as one, with their number.

On the unit sphere, a cosine of c is a distance of sqrt(2 - 2c), the epsilon.
Vectors are sorted by the cells of a grid of that width over their leading
principal directions. The sorted sequence is cut into intervals, and intervals
into longer ones, up to a few. From these few down, pairs of intervals are joined
with their parts as long as their bounding boxes are within epsilon. What is
left at the bottom are pairs of short intervals, whose vectors are compared in
double precision, again from long stretches down to short ones.

Links are counted where they are found. For the components, each pair of
intervals reports one edge for each vector at most, to the smallest vector that
the links found there lead to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.workspace import Workspace
from skyledger.operators.graph import connected_components

DIRECTIONS = 8
INTERVAL = 4096
STRETCH = 512
FAN = 16
#: A direction that more than one vector in so many has is looked up by broadcast; there are fewer of these.
FREQUENT = 1000


def unit_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of ``width`` components in double precision, and which rows have one.

    Null vectors, zero vectors and those with null or non-finite components
    have none. Shorter vectors are filled up with zeros.
    """
    sizes = np.array([len(v) if v is not None else 0 for v in column.to_pylist()]) if column.null_count else np.diff(
        column.offsets.to_numpy()
    )
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    largest = np.abs(rows).max(1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    rows[~good] = 0
    rows[good] /= largest[good, None]
    rows[good] /= np.linalg.norm(rows[good], axis=1, keepdims=True)
    return rows, good


def _units(width: int):
    """Unit vectors as bytes, null for vectors that have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, good = unit_rows(batch["v"], width)
            units = pa.array([r.tobytes() if g else None for r, g in zip(rows, good)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], units], ["id", "unit"])

    return run


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, width)


def _products(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _vectors(batch["unit"], width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    return run


def _cells(directions: np.ndarray, epsilon: float):
    """Add the grid cell of each unit vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_vectors(batch["unit"], len(directions)) @ directions / epsilon).astype(np.int32)
            ends = pa.array(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32))
            cell = pa.ListArray.from_arrays(ends, pa.array(cells.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cell], [*batch.schema.names, "cell"])

    return run


def _intervals(directions: np.ndarray, interval: int):
    """Cut a sorted partition into intervals: one row with the vectors, their ids and copies, and their bounding box."""

    def row(part: int, number: int, ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        seen = rows @ directions
        columns = [[part], [number], [ids.tobytes()], [rows.tobytes()], [seen.min(0).tolist()], [seen.max(0).tolist()]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "number", "ids", "rows", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, rows = np.zeros((0, 2), np.int64), np.zeros((0, len(directions)))
        for batch in batches:
            ids = np.concatenate([ids, np.column_stack([batch["id"].to_numpy(), batch["copies"].to_numpy()])])
            rows = np.concatenate([rows, _vectors(batch["unit"], len(directions))])
            while len(ids) >= interval:
                yield row(part, number, ids[:interval], rows[:interval])
                ids, rows, number = ids[interval:], rows[interval:], number + 1
        if len(ids):
            yield row(part, number, ids, rows)

    return run


def _near(a: np.ndarray, b: np.ndarray, epsilon: float) -> bool:
    """Whether the bounding boxes of two stretches are within epsilon."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap) <= epsilon * epsilon * (1 + 1e-9)


def links_between(
    a: np.ndarray, b: np.ndarray, copies_a: np.ndarray, copies_b: np.ndarray, directions: np.ndarray, least: float, same: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links of two intervals: their numbers for each row of ``a`` and ``b``, and a spanning set of edges (rows of a, of b).

    A link to a row counts as often as the row has copies. With ``same``, both are
    one interval, and each pair counts once on either side.
    """
    epsilon = np.sqrt(2 - 2 * least)
    seen_a, seen_b = a @ directions, b @ directions
    count_a, count_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    edges: list[tuple[np.ndarray, np.ndarray]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if same and k < i or not _near(seen_a[i:j], seen_b[k:m], epsilon):
            continue
        if j - i > STRETCH or m - k > STRETCH:
            # Cuts are the same on both sides, so stretches of one interval meet themselves or lie apart.
            half = STRETCH * -(-max(j - i, m - k) // (2 * STRETCH))
            left = [(i, min(i + half, j)), (min(i + half, j), j)]
            right = [(k, min(k + half, m)), (min(k + half, m), m)]
            todo += [(*x, *y) for x in left for y in right if x[0] < x[1] and y[0] < y[1]]
            continue
        linked = a[i:j] @ b[k:m].T >= least
        if same and i == k:
            linked = np.triu(linked, 1)
        if linked.any():
            count_a[i:j] += linked @ copies_b[k:m]
            count_b[k:m] += copies_a[i:j] @ linked
            edges.append(_spanning(linked, i, k))
    join = lambda side: np.concatenate([np.zeros(0, np.int64), *(e[side] for e in edges)])
    return count_a, count_b, join(0), join(1)


def _spanning(linked: np.ndarray, i: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join what ``linked`` joins, no more than it has rows and columns."""
    rows = np.flatnonzero(linked.any(1))
    left, right = [], []
    joined = np.zeros(linked.shape[1], bool)
    waiting = set(rows.tolist())
    while waiting:
        front = [waiting.pop()]
        while front:
            row = front.pop()
            new = np.flatnonzero(linked[row] & ~joined)
            joined[new] = True
            left += [row] * len(new)
            right += new.tolist()
            if len(new):
                met = [r for r in np.flatnonzero(linked[:, new].any(1)).tolist() if r in waiting]
                for other in met:
                    left.append(other)
                    right.append(int(new[np.argmax(linked[other, new])]))
                waiting.difference_update(met)
                front += met
    return np.array(left, np.int64) + i, np.array(right, np.int64) + k


def _compare(directions: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                get = lambda name, kind: np.frombuffer(batch[name][n].as_buffer(), kind)
                (ids_a, copies_a), (ids_b, copies_b) = (get(f"ids_{s}", np.int64).reshape(-1, 2).T for s in "ab")
                a, b = (get(f"rows_{s}", np.float64).reshape(-1, len(directions)) for s in "ab")
                same = batch["a"][n].as_py() == batch["b"][n].as_py()
                count_a, count_b, left, right = links_between(a, b, copies_a, copies_b, directions, least, same)
                # A counted row has no neighbour, an edge no count.
                ids = np.concatenate([ids_a[count_a > 0], ids_b[count_b > 0], ids_a[left]])
                other = np.concatenate([np.zeros((count_a > 0).sum() + (count_b > 0).sum(), np.int64), ids_b[right]])
                count = np.concatenate([count_a[count_a > 0], count_b[count_b > 0], np.zeros(len(left), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(other), pa.array(count)], ["id", "other", "links"])

    return run


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95
) -> DataFrame:
    """Links of each vector to others with a cosine of at least ``least``, and the group they lead to.

    Returns ``(id_col, n_links, component_id, kept)``: how many other vectors it
    is linked with, the smallest id that links lead to, its own included, and
    whether that is its own, so that keeping these rows keeps one of each group.

    Null and zero vectors, and those with null or non-finite components, link
    with nothing, nor do vectors without an id. A vector that is shorter than
    others is filled up with zeros. Equal vectors are linked, repeated rows
    included; different vectors of one id share their links. Other columns are
    ignored, and an empty table gives an empty result.
    """
    space = Workspace(vectors.sparkSession)
    number, vector = F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")
    given = vectors.select(number.alias("id"), F.when(number.isNotNull(), vector).alias("v"))
    width = max(1, given.agg(F.max(F.size("v"))).first()[0] or 1)
    units = given.mapInArrow(_units(width), "id long, unit binary")
    distinct = space.save(units.where("unit is not null").groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")

    total = np.zeros(width * width)
    sums = distinct.select("unit").mapInArrow(_products(width), "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    for row in sums.collect():
        total[row.at] = row.total
    # The number of rows only scales the products; the mean's share of them does not matter for an order.
    directions = np.linalg.eigh(total.reshape(width, width))[1][:, ::-1][:, : min(DIRECTIONS, width)]
    epsilon = float(np.sqrt(2 - 2 * least))

    cells = distinct.mapInArrow(_cells(directions, epsilon), "unit binary, id long, copies long, cell array<int>")
    order = [F.get("cell", F.lit(k)) for k in range(directions.shape[1])]
    parts = max(1, distinct.count() // (8 * INTERVAL))
    sorted_ = cells.repartitionByRange(parts, *order, "id").sortWithinPartitions(*order, "id").select("id", "copies", "unit")
    blocks = space.save(
        sorted_.mapInArrow(
            _intervals(directions, INTERVAL),
            "part long, number long, ids binary, rows binary, low array<double>, high array<double>",
        ),
        "blocks",
    )

    # Levels of the hierarchy: intervals, then FAN of them together, and so on.
    place = F.row_number().over(Window.orderBy("part", "number")) - 1
    levels = [space.save(blocks.select("part", "number", "low", "high", place.alias("node")), "level-0")]
    least_of = lambda c, f: F.array(*[f(F.get(c, F.lit(k))) for k in range(directions.shape[1])]).alias(c)
    while (top := levels[-1]).count() > FAN:
        above = top.groupBy((F.col("node") / FAN).cast("int").alias("node")).agg(least_of("low", F.min), least_of("high", F.max))
        levels.append(space.save(above, f"level-{len(levels)}"))
    box = lambda nodes, s: nodes.select(
        (F.col("node") / FAN).cast("int").alias(f"up_{s}"), F.col("node").alias(s), F.col("low").alias(f"low_{s}"), F.col("high").alias(f"high_{s}")
    )
    gap = F.zip_with(
        F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0)),
    )
    distance = F.aggregate(gap, F.lit(0.0), lambda s, x: s + x * x)
    pairs = vectors.sparkSession.range(1).select(F.lit(0).alias("up_a"), F.lit(0).alias("up_b"))
    for level in reversed(range(len(levels))):
        nodes = levels[level]
        near = pairs.join(box(nodes, "a"), "up_a").join(box(nodes, "b"), "up_b")
        near = near.where((F.col("a") <= F.col("b")) & (distance <= epsilon**2 * (1 + 1e-9)))
        pairs = space.save(near.select(F.col("a").alias("up_a"), F.col("b").alias("up_b")), f"pairs-{level}")

    numbered = blocks.join(levels[0].select("part", "number", "node"), ["part", "number"])
    side = lambda s: numbered.select(F.col("node").alias(s), F.col("ids").alias(f"ids_{s}"), F.col("rows").alias(f"rows_{s}"))
    found = space.save(
        pairs.select(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
        .join(side("a"), "a")
        .join(side("b"), "b")
        .mapInArrow(_compare(directions, least), "id long, other long, links long"),
        "links",
    )
    counts = found.where("links > 0").groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("links = 0"), [], "id", "other")
    digest = F.unhex(F.sha2("unit", 256)).alias("digest")
    known = space.save(
        distinct.select("id", "copies", digest)
        .join(counts, "id", "left")
        .join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
        .select(
            "digest", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "id").alias("component"),
        ),
        "known",
    )
    # Each vector takes the result of its direction. Frequent directions need no shuffle for it.
    each = space.save(units.select("id", digest), "digests")
    frequent = F.col("copies") * FREQUENT > known.agg(F.sum("copies")).first()[0]
    often = F.broadcast(known.where(frequent))
    rest = each.join(often, "digest", "left_anti").join(known.where(~frequent), "digest")
    linked = each.join(often, "digest").union(rest).select("id", "links", "component")
    alone = each.where("digest is null").select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone).toDF(id_col, "n_links", "component_id").withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_col)))
