"""Deal documents to shards of even size that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Groups larger than a quarter of a shard
are seated first, each on as few shards as have room for it. The other linked
documents start on random shards with free places. In each round, the members of a group that sit elsewhere ask to move to the shard where
most of their group is; a shard with less room than requests grants its share of
them. Rounds end when none moves. Documents without links then fill every shard
up to its quota.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.workspace import Workspace, numbered
from skyledger.session import cut_lineage

LAW = "rows"


def seat_groups(copies: list[int], quota: list[int]) -> tuple[list[list[tuple[int, int, int]]], list[int]]:
    """Places for groups of the given sizes, and the places left on each shard.

    A group's places are runs of members: (first member, shard, first slot).
    """
    free, left = list(quota), list(copies)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in copies]

    def seat(group: int, shard: int) -> None:
        runs[group].append((copies[group] - left[group], shard, quota[shard] - free[shard]))
        taken = min(left[group], free[shard])
        left[group] -= taken
        free[shard] -= taken

    # Groups that fill whole shards first; then what is left of each, the largest first, where it fits best.
    for group in range(len(copies)):
        while left[group] and left[group] >= max(free):
            seat(group, free.index(max(free)))
    for group in sorted(range(len(copies)), key=lambda g: -left[g]):
        while left[group]:
            fits = [s for s, places in enumerate(free) if places >= left[group]]
            seat(group, min(fits, key=free.__getitem__) if fits else free.index(max(free)))
    return runs, free


def _shard_at(number: Column, places: list[int]) -> tuple[Column, list[int]]:
    """The shard of a free place, counted over all shards, and the number of each shard's first one."""
    starts = [sum(places[:s]) for s in range(len(places))]
    edges = F.array(*[F.lit(x).cast("long") for x in starts])
    # The last shard whose free places start at or before the number, and that has any.
    return (F.size(F.filter(edges, lambda e: e <= number)) - 1).cast("int"), starts


def shard_documents(
    docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Give each document a shard from 0 to ``shards - 1`` and a slot, counted from 0 without gaps in each shard.

    Numbers of documents differ by one at most between shards. Returns
    ``(id_col, size, text_crc32, shard, slot)``, with the text's UTF-8 bytes
    plus 16 and its CRC-32. A null text counts as empty and is linked with empty
    ones. Repeated documents keep their rows. Other columns are ignored, and an
    empty table gives an empty result.

    A group of equal texts that is larger than a shard takes as few shards as
    can hold it.
    """
    space = Workspace(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = space.save(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("one"),
            F.xxhash64(text, F.lit(1)).alias("two"),
        ),
        "rows",
    )
    n = rows.count()
    quota = [n // shards + (s < n % shards) for s in range(shards)]

    text_key = ["one", "two", "size"]
    groups = rows.groupBy(*text_key).agg(F.count("*").alias("copies")).where("copies > 1")
    groups = space.save(groups, "groups")

    # Groups over a quarter of a shard: a few for each shard at most, so their sizes fit the driver.
    is_large = 4 * F.col("copies") > n // shards
    large = groups.where(is_large).orderBy(F.desc("copies"), *text_key).collect()
    runs, room_left = seat_groups([r.copies for r in large], quota)
    seats = docs.sparkSession.createDataFrame(
        [(r.one, r.two, r["size"], k, own) for k, (r, own) in enumerate(zip(large, runs))],
        "one long, two long, size long, group int, runs array<struct<start: long, shard: int, slot: long>>",
    )
    seated = numbered(rows.join(F.broadcast(seats), text_key), "id", "group")
    run = F.element_at(F.filter("runs", lambda x: x["start"] <= F.col("number")), -1)
    seated = seated.withColumn("shard", run["shard"]).withColumn("slot", run["slot"] + F.col("number") - run["start"])

    # Documents of one group that start on the same shard move together: one row stands for them.
    first, _ = _shard_at(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(max(1, sum(room_left)))), room_left)
    linked = space.save(rows.join(groups.where(~is_large), text_key).select(*rows.columns, first.alias("first")), "linked")
    held = linked.groupBy(*text_key, "first").agg(F.count("*").alias("docs")).withColumn("shard", F.col("first"))
    held = cut_lineage(held)
    while True:
        load = {r.shard: r.docs for r in held.groupBy("shard").agg(F.sum("docs").alias("docs")).collect()}
        room = F.array(*[F.lit(max(0, room_left[s] - load.get(s, 0))) for s in range(shards)])
        here = held.groupBy(*text_key, "shard").agg(F.sum("docs").alias("docs"))
        goal = here.groupBy(*text_key).agg(F.max(F.struct("docs", F.xxhash64("one", "shard").alias("tie"), "shard"))["shard"].alias("goal"))
        asked = held.join(goal, text_key)
        demand = {r.goal: r.docs for r in asked.where("goal != shard").groupBy("goal").agg(F.sum("docs").alias("docs")).collect()}
        if not any(room_left[s] > load.get(s, 0) for s in demand):
            break
        wanted = F.array(*[F.lit(demand.get(s, 0)) for s in range(shards)])
        chance = F.pmod(F.xxhash64(*text_key, "first", "shard"), F.lit(1_000_000)) / 1e6
        granted = (F.col("goal") != F.col("shard")) & (chance * F.get(wanted, F.col("goal")) < F.get(room, F.col("goal")))
        moved = cut_lineage(asked.select(*text_key, "first", "docs", F.when(granted, F.col("goal")).otherwise(F.col("shard")).alias("shard"), granted.alias("moved")))
        if moved.where("moved").isEmpty():
            break
        held = moved.drop("moved")

    # Linked documents take the next slots; those beyond a shard's places fill other shards, as those without links do.
    placed = linked.join(held.drop("docs"), [*text_key, "first"]).select(*rows.columns, "shard")
    placed = space.save(numbered(placed, "id", "shard").withColumnRenamed("number", "slot"), "placed")
    limit = F.get(F.array(*[F.lit(x) for x in room_left]), F.col("shard"))
    stay = placed.where(F.col("slot") < limit)
    taken = {r.shard: r["count"] for r in stay.groupBy("shard").count().collect()}
    free = rows.join(groups, text_key, "left_anti").union(placed.where(F.col("slot") >= limit).select(*rows.columns))
    places = [room_left[s] - taken.get(s, 0) for s in range(shards)]
    at, starts = _shard_at(F.col("number"), places)
    base = F.array(*[F.lit(quota[s] - places[s] - starts[s]).cast("long") for s in range(shards)])
    filled = numbered(free, "id").withColumn("shard", at).withColumn("slot", F.col("number") + F.get(base, F.col("shard")))
    columns = [F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"]
    before = F.get(F.array(*[F.lit(q - x).cast("long") for q, x in zip(quota, room_left)]), F.col("shard"))
    stay = stay.withColumn("slot", F.col("slot") + before)
    return seated.select(*columns).union(stay.select(*columns)).union(filled.select(*columns))
