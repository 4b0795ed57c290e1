"""A Merkle manifest of a dataset: one hash for all rows, and for each row what proves that it belongs to it.

Each group of rows (a source, say) is a tree whose leaves ascend by id, and the
groups' roots are the leaves of a last tree. A row's place among its group's
leaves comes from counts, not from a sort: for each run of 64 ids, a 64-bit word
marks those that the group has, and only words with marks are stored. Words are
merged where the rows lie. A row's place is the number of rows in the words
before its own, from a directory of sums of sums, and the marks before its id.

Trees are then reduced in blocks of neighbouring places, several levels at a
time. From the top down, every block hands its own path on to its nodes, so
a row's whole proof is put together in one task and need not be stored.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.workspace import Workspace
from skyledger.session import cut_lineage

FAN = 3
#: Levels that one block of nodes goes through at once, and the nodes of a block.
BLOCK_LEVELS = 6
BLOCK = FAN**BLOCK_LEVELS
#: Entries of a directory that one entry of the next directory sums up, as a power of two.
STEP = 12


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: for each value its UTF-8 length, a colon and its text, or a dash where it is null."""
    text = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _places(rows: DataFrame, space: Workspace) -> DataFrame:
    """Add ``slot``, a row's place in its tree, counted from 0, and ``size``, the tree's number of rows.

    Rows without an id come first, by leaf. They are given marks by the first 60
    bits of their leaf.
    """
    number = F.coalesce("id", F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long"))
    rows = rows.select(
        "*",
        F.col("id").isNotNull().alias("named"),
        F.shiftright(number, 6).alias("word"),
        number.bitwiseAND(F.lit(63)).cast("int").alias("bit"),
    )
    one = F.expr("shiftleft(1L, bit)")
    word = ["tree", "named", "word"]
    marks = rows.groupBy(*word).agg(F.bit_or(one).alias("marks"), F.count("*").alias("rows"))
    marks = space.save(marks, "marks")

    # Directories: each entry sums up to 4,096 entries of the one below, until one window can take a tree's rest.
    levels = [marks.select(*word, "rows")]
    while levels[-1].groupBy("tree").count().agg(F.max("count")).first()[0] > 1 << STEP:
        upper = levels[-1].groupBy("tree", "named", F.shiftright("word", STEP).alias("word")).agg(F.sum("rows").alias("rows"))
        levels.append(space.save(upper, f"directory-{len(levels)}"))
    before = lambda *by: F.sum("rows").over(Window.partitionBy(*by).orderBy("named", "word")) - F.col("rows")
    starts = levels[-1].select(*word, before("tree").alias("start"))
    for lower in reversed(levels[:-1]):
        up = F.shiftright("word", STEP).alias("up")
        inner = lower.select(*word, up, "rows").withColumn("inner", before("tree", "named", "up"))
        starts = inner.join(starts.withColumnRenamed("word", "up"), ["tree", "named", "up"]).select(
            *word, (F.col("start") + F.col("inner")).alias("start")
        )
    sizes = levels[-1].groupBy("tree").agg(F.sum("rows").alias("size"))
    index = space.save(marks.join(starts, word).join(sizes, "tree"), "index")

    found = rows.join(index, word)
    lower = F.bit_count(F.col("marks").bitwiseAND(F.bitwise_not(F.expr("shiftleft(-1L, bit)")))).cast("long")
    # Where ids repeat, marks are fewer than rows; the few rows of such a word are put in order.
    repeats = F.bit_count("marks") < F.col("rows")
    ordered = F.row_number().over(Window.partitionBy(*word).orderBy("bit", "leaf")) - F.lit(1)
    single = found.where(~repeats).withColumn("slot", F.col("start") + lower)
    double = found.where(repeats).withColumn("slot", F.col("start") + ordered)
    return single.union(double).drop(*word[1:], "bit", "marks", "rows", "start")


def _in_order(trees: DataFrame) -> DataFrame:
    """One tree over the roots of all others, by their names, whatever their number."""
    # A checkpoint keeps each task's rows, so a row's place is its task's start and its place there.
    dealt = cut_lineage(trees.repartitionByRange("tree").sortWithinPartitions("tree"))
    dealt = dealt.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    starts, total = {}, 0
    for r in dealt.groupBy("part").count().orderBy("part").collect():
        starts[r.part] = total
        total += r["count"]
    start = F.get(F.array(*[F.lit(starts.get(p, 0)).cast("long") for p in range(max(starts, default=0) + 1)]), F.col("part"))
    slot = F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + start
    return dealt.select(F.lit("").alias("tree"), F.col("tree").alias("below"), "hash", F.lit(total).cast("long").alias("size"), slot.alias("slot"))


def _levels(size: int) -> int:
    """Levels from ``size`` nodes to one."""
    found = 0
    while size > 1:
        size, found = -(-size // FAN), found + 1
    return found


def _reduced(hashes: list[str], size: int) -> list[list[str]]:
    """A block's nodes, level by level, up to its only one; ``size`` counts the nodes of its whole tree."""
    found = [hashes]
    for _ in range(min(BLOCK_LEVELS, _levels(size))):
        below = found[-1]
        found.append([_digest("".join(below[k : k + FAN])) for k in range(0, len(below), FAN)])
    return found


def _block_root(table: pa.Table) -> pa.Table:
    rows = table.sort_by("slot")
    tree, size, slot = rows["tree"][0].as_py(), rows["size"][0].as_py(), rows["slot"][0].as_py()
    root = _reduced(rows["hash"].to_pylist(), size)[-1][0]
    return pa.table(
        {"tree": pa.array([tree], pa.string()), "size": [-(-size // BLOCK)], "slot": [slot // BLOCK], "hash": [root]}
    )


NODES = "tree string, size long, slot long, hash string"


def _upwards(nodes: DataFrame, space: Workspace, name: str) -> list[DataFrame]:
    """All rounds of a set of trees: the given nodes, then the roots of their blocks, until each tree has one."""
    rounds = [nodes]
    largest = nodes.agg(F.max("size")).first()[0]
    while largest > 1:
        block = F.expr(f"slot div {BLOCK}").alias("block")
        above = rounds[-1].select("tree", "size", "slot", "hash", block).groupBy("tree", "block").applyInArrow(_block_root, NODES)
        rounds.append(space.save(above, f"{name}-{len(rounds)}"))
        largest = -(-largest // BLOCK)
    return rounds


def _paths(hashes: list[str], size: int, above: str) -> list[str]:
    """Each node's path to the top: for each level the hashes left of its own, ``*``, those right of it, and ``/``."""
    levels = _reduced(hashes, size)
    paths = [above]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[k - k % FAN : k - k % FAN + FAN] for k in range(len(nodes))]
        paths = [
            f"{''.join(run[: k % FAN])}*{''.join(run[k % FAN + 1 :])}/{paths[k // FAN]}" for k, run in enumerate(runs)
        ]
    return paths


def fold(leaf: str, path: str) -> str:
    """The root that a leaf and the hashes on its path lead to."""
    for level in path.split("/")[:-1]:
        left, right = level.split("*")
        leaf = _digest(left + leaf + right)
    return leaf


def _downwards(rounds: list[DataFrame], tops: DataFrame, finish: Callable[[pa.Table, list[str], dict], pa.Table], schema: str) -> DataFrame:
    """Hand paths down from the trees' tops (``tree, block, path, subroot``) to the first round's nodes."""

    def hand(make):
        def run(nodes: pa.Table, blocks: pa.Table) -> pa.Table:
            nodes, block = nodes.sort_by("slot"), blocks.slice(0, 1).to_pylist()
            if not len(nodes) or not block:
                return make(nodes.slice(0, 0), [], {"subroot": None})
            return make(nodes, _paths(nodes["hash"].to_pylist(), nodes["size"][0].as_py(), block[0]["path"]), block[0])

        return run

    def inner(nodes: pa.Table, paths: list[str], block: dict) -> pa.Table:
        same = pa.array([block["subroot"]] * len(nodes), pa.string())
        return pa.table({"tree": nodes["tree"], "block": nodes["slot"], "path": pa.array(paths, pa.string()), "subroot": same})

    above = tops
    for number, nodes in reversed(list(enumerate(rounds))):
        make, result = (inner, "tree string, block long, path string, subroot string") if number else (finish, schema)
        nodes = nodes.withColumn("block", F.expr(f"slot div {BLOCK}")).groupBy("tree", "block")
        above = nodes.cogroup(above.groupBy("tree", "block")).applyInArrow(hand(make), result)
    return above


def merkle_manifest(
    docs: DataFrame, leaf: Column, group: str = "source", id_col: str = "doc_id", received: Column | None = None
) -> DataFrame:
    """The place of every row in the Merkle tree of its dataset, and whether its received form still fits there.

    ``leaf`` is a row's digest (:func:`record_digest`), ``received`` that of the
    row as another copy of the dataset has it; by default the same. Three
    neighbouring nodes make one of the next level; the last ones may be fewer.
    Returns ``(id_col, leaf, subroot, root, proof_sha256, folded_root,
    verified)``: the group's root, the dataset's, a digest of the hashes beside
    the row's path from the bottom up, the root that the received row leads to,
    and whether it is the dataset's.

    Groups are ordered by name, null first. Rows without an id come first in
    their group, by leaf, and so do the rows of one id; every row is a leaf,
    repeated ones too. An empty table gives an empty result.
    """
    space = Workspace(docs.sparkSession)
    named = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    received = leaf if received is None else received
    rows = docs.select(F.col(id_col).cast("long").alias("id"), named.alias("tree"), leaf.alias("leaf"), received.alias("received"))
    rows = space.save(rows, "leaves")
    columns = f"{id_col} long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if rows.isEmpty():
        return docs.sparkSession.createDataFrame([], columns)
    placed = space.save(_places(rows, space).withColumnRenamed("leaf", "hash"), "placed")

    groups = _upwards(placed, space, "groups")
    roots = space.save(_in_order(groups[-1].select("tree", "hash")), "roots")
    whole = _upwards(roots, space, "whole")
    root = whole[-1].first()["hash"]

    def of_group(nodes: pa.Table, paths: list[str], block: dict) -> pa.Table:
        zeros = pa.array([0] * len(nodes), pa.int64())
        return pa.table({"tree": nodes["below"], "block": zeros, "path": pa.array(paths, pa.string()), "subroot": nodes["hash"]})

    def of_row(nodes: pa.Table, paths: list[str], block: dict) -> pa.Table:
        folded = [fold(leaf, path) for leaf, path in zip(nodes["received"].to_pylist(), paths)]
        proofs = [_digest(path.replace("*", "").replace("/", "")) for path in paths]
        text = lambda values: pa.array(values, pa.string())
        return pa.table(
            {
                id_col: nodes["id"], "leaf": nodes["hash"], "subroot": text([block["subroot"]] * len(nodes)),
                "root": text([root] * len(nodes)), "proof_sha256": text(proofs), "folded_root": text(folded),
                "verified": pa.array([f == root for f in folded], pa.bool_()),
            }
        )

    top = docs.sparkSession.createDataFrame([("", 0, "", root)], "tree string, block long, path string, subroot string")
    tops = _downwards(whole, top, of_group, "tree string, block long, path string, subroot string")
    return _downwards(groups, tops, of_row, columns)
