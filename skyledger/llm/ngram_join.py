"""Find texts that share most of their five-word shingles, by sketches of their sets and exact comparison.

Rows of the incidence matrix are documents, columns are shingles. The product
of the matrix with its transpose would count shared shingles for every pair.
Only pairs that can reach the threshold are counted, in these steps:

1. Documents with equal shingle sets are one row of the matrix from here on.
2. Columns: the ``columns`` smallest shingle hashes of each document. Hashes
   order all shingles alike, so among the smallest of two documents' union each
   is shared with a chance of at least the similarity. With 32 columns and a
   similarity of 0.75 a linked pair shares none with a chance below 1e-19, and
   fewer than :func:`least_overlap` asks for with one below 1e-9. Documents
   with fewer shingles have all their columns. Overlaps add up per pair, and
   pairs below that bound, or whose sizes alone rule the threshold out, go.
3. The pairs that are left get their exact overlap from the whole texts. Texts
   that candidate pairs connect meet in one task, each sent there once.

A column that many documents share would give pairs by the square. The first few
such columns pair each document with one document of the column, another one in
each column, which joins most near copies. What these pairs miss is found by a
fourth step:

4. Put each document's columns in one order, the most frequent last. A linked
   pair shares at least a known number of columns, so the first one it shares is
   not among the last of either document. Pairs whose first one is not frequent
   are known from step 2. For the others, documents that frequent columns
   connect, that share most of a wider sketch with others, and that are not all
   in one group yet, are dealt to blocks. Each
   pair of blocks that can hold a new link counts the shared shingles of all its
   documents by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shingles import set_keys, shingle_sets
from skyledger.llm.workspace import Workspace
from skyledger.operators.graph import connected_components
from skyledger.session import cut_lineage, merged

COLUMNS = 32
FREQUENT = 40
FIRST = 4
BLOCK = 1000
DENSE = 256
SKETCH = "id long, n long, key1 long, key2 long, low array<long>"
WIDE = 2048
MISS = 1e-9


def least_overlap(columns: int, similarity: float, miss: float = MISS) -> int:
    """The overlap among the ``columns`` smallest hashes of a union that a linked pair stays below with a chance under ``miss``."""
    total = 0.0
    for k in range(columns + 1):
        ways = lgamma(columns + 1) - lgamma(k + 1) - lgamma(columns - k + 1)
        total += exp(ways + k * log(similarity) + (columns - k) * log1p(-similarity)) if similarity < 1 else float(k == columns)
        if total >= miss:
            return k
    return columns


def _sketches(columns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"]))
            one, two = set_keys(sets)
            # Signed numbers keep the order of their bits after the top bit is flipped.
            low = [(s[:columns] ^ np.uint64(1 << 63)).view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, low)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(one),
                    pa.array(two),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *low]))),
                ],
                ["id", "n", "key1", "key2", "low"],
            )

    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"]))
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["id", "grams"]
        )


def _joined_groups(percent: int):
    """Groups that links between the documents of two blocks join, as pairs."""

    def run(table: pa.Table) -> pa.Table:
        component = table["component"].to_numpy()
        sets = [np.asarray(s) for c in table["grams"].chunks for s in _slices(c)]
        size = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), size)
        _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Only shingles of several documents count; they are numbered anew, without gaps.
        several = holders > 1
        number = np.cumsum(several) - 1
        row, column = row[several[column]], number[column[several[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(several.sum()), WIDE):
            first, last = np.searchsorted(column, [start, start + WIDE])
            part = np.zeros((len(sets), WIDE), np.float32)
            part[row[first:last], column[first:last] - start] = 1
            both += part @ part.T
        both = both.astype(np.int64)
        linked = 100 * both >= percent * (size[:, None] + size - both)

        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        left = np.ones(len(sets), bool)
        for root in range(len(sets)):
            if left[root]:
                near, reached = np.array([root]), []
                while len(near):
                    left[near] = False
                    reached.append(near)
                    near = np.flatnonzero(linked[near].any(0) & left)
                joined = np.unique(component[np.concatenate(reached)])
                a.append(np.full(len(joined) - 1, joined[0]))
                b.append(joined[1:])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def _slices(lists: pa.ListArray) -> Iterator[np.ndarray]:
    values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _crowded(postings: DataFrame, percent: int, columns: int, frequent: int) -> DataFrame:
    """Frequent columns that can be the first one a linked pair shares: ``(id, n, gram)``."""
    bound = max(1, least_overlap(columns, percent / 100))
    fewest = F.least(F.lit(bound), F.ceil(F.col("n") * percent / 100))
    return (
        postings.where(F.col("docs") > frequent)
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("docs", "gram"))).alias("own"))
        .withColumn("few", (F.size("own") - fewest + 1).cast("int"))
        .where("few > 0")
        .select("id", "n", F.explode(F.expr("slice(own.gram, 1, few)")).alias("gram"))
    )


def _block_pairs(crowded: DataFrame, block: int) -> DataFrame:
    """Documents for each pair of blocks that can hold links between groups: ``(id, component, family, low, high)``.

    A family is what frequent columns connect. Its largest group so far needs no
    comparison within itself, so it has blocks of its own, which meet only others.
    """
    mixed = crowded.groupBy("gram").agg(F.min("id").alias("hub"), F.min("component").alias("c"), F.max("component").alias("d"))
    members = cut_lineage(merged(crowded, mixed.where("c != d").select("gram", "hub"), "gram"))
    families = connected_components(members.where("id != hub").select("id", "hub").distinct(), [], "id", "hub")
    members = merged(
        members.select("id", "n", "component").distinct(),
        families.select(F.col("node").alias("id"), F.col("component").alias("family")),
        "id",
    )
    # A block has up to `block` documents, and fewer long ones.
    load = members.groupBy("family", "component").agg(F.sum(1 + F.col("n") / 1000).alias("load"))
    sizes = load.groupBy("family").agg(F.max(F.struct("load", "component")).alias("main"), F.sum("load").alias("all"))
    sizes = sizes.select(
        "family",
        F.col("main.component").alias("main"),
        F.ceil(F.col("main.load") / block).alias("mains"),
        F.greatest(F.lit(1), F.ceil((F.col("all") - F.col("main.load")) / block)).alias("others"),
    )
    deal = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    return (
        merged(members, sizes, "family")
        .withColumn("own", F.when(F.col("component") == F.col("main"), F.col("others") + deal("mains")).otherwise(deal("others")))
        .withColumn("other", F.explode(F.expr("sequence(0, others + mains - 1)")))
        .where("own != other and least(own, other) < others")
        .select("id", "component", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def _mixed(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """Crowded columns whose documents are not all in one group yet, with each document's ``component``.

    The other columns, such as all those within one large group of near copies, can join nothing new.
    """
    held = merged(crowded, groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    ends = held.groupBy("gram").agg(F.min("component").alias("c"), F.max("component").alias("d"))
    return merged(held, ends.where("c != d").select("gram"), "gram", "left_semi")


def _dense(crowded: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The crowded documents that share enough of a wider sketch with others to link at all.

    A document with a common passage and much text of its own is not among them.
    """
    ids = crowded.select("id").distinct()
    wide = merged(texts, ids, "id", "left_semi").mapInArrow(_sketches(DENSE), SKETCH)
    columns = wide.select("id", "n", F.explode("low").alias("gram"))
    held = columns.groupBy("gram").agg(F.count("*").alias("docs")).where("docs > 1").select("gram")
    bounds = F.array(*[F.lit(least_overlap(k, percent / 100)) for k in range(DENSE + 1)])
    shared = merged(columns, held, "gram").groupBy("id", "n").agg(F.count("*").alias("shared"))
    enough = F.col("shared") >= F.get(bounds, F.least("n", F.lit(DENSE)).cast("int"))
    return merged(crowded, shared.where(enough).select("id"), "id", "left_semi")


def _compared(percent: int):
    """The pairs that link, from the whole texts of a cell."""

    def run(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        own = dict(zip(texts["id"].to_pylist(), (s for c in texts["text"].chunks for s in shingle_sets(c))))
        links = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
            both = len(np.intersect1d(own[a], own[b], assume_unique=True))
            if 100 * both >= percent * (len(own[a]) + len(own[b]) - both):
                links.append((a, b))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _links(pairs: DataFrame, rows: DataFrame, texts: DataFrame, percent: int, block: int, space: Workspace) -> DataFrame:
    """Compare candidate pairs exactly, in cells of about ``block`` documents that candidates connect.

    A text goes to the cells of its pairs once each, so near copies of one text
    meet in one place however many pairs they form.
    """
    families = space.save(connected_components(pairs, [], "a", "b"), "families")
    load = merged(families, rows.select(F.col("id").alias("node"), "n"), "node").groupBy("component").agg(F.sum(1 + F.col("n") / 1000).alias("load"))
    sizes = load.withColumn("blocks", F.ceil(F.col("load") / block))
    cells = 1 + int(sizes.where("blocks = 1").agg(F.sum("load")).first()[0] or 0) // block
    # Small families share cells; large ones have a cell for each two blocks that hold candidates.
    home = F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(cells)))
    placed = merged(families, sizes, "component").select(
        F.col("node").alias("id"), (F.col("blocks") > 1).alias("large"), home.alias("home"), F.pmod(F.xxhash64("id"), F.col("blocks")).alias("place")
    )
    cell = ["large", "home", "low", "high"]
    dealt = merged(pairs, placed.withColumnsRenamed({"id": "a", "place": "_a"}), "a")
    dealt = merged(dealt, placed.select(F.col("id").alias("b"), F.col("place").alias("_b")), "b")
    dealt = space.save(dealt.select("a", "b", "large", "home", F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high")), "cells")
    wanted = dealt.select(F.explode(F.array("a", "b")).alias("id"), *[F.col(c).alias(c) for c in cell]).distinct()
    found = merged(wanted, texts, "id").groupBy(*cell).cogroup(dealt.groupBy(*cell)).applyInArrow(_compared(percent), "a long, b long")
    return space.save(found, "links")


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 75,
    columns: int = COLUMNS,
    frequent: int = FREQUENT,
    block: int = BLOCK,
) -> DataFrame:
    """Shingle count and group of near copies for each document.

    Two documents link when their shared shingles are at least ``percent``
    percent of all that either has. Returns ``(id_col, n_shingles,
    component_id)``: the size of the document's set, and the smallest id that
    links lead to, its own without links. Ids must be unique integers.

    Null and empty texts have no shingles and link with nothing. A null id is a
    group of its own (null). Other columns are ignored. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    space = Workspace(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = space.save(texts.mapInArrow(_sketches(columns), SKETCH), "sketches")

    # 1. One row for each distinct set.
    key = ["n", "key1", "key2"]
    reps = sketches.where("n > 0 and id is not null").groupBy(*key).agg(F.min("id").alias("id"))
    rows = space.save(merged(sketches.drop(*key[1:]), reps.select("id"), "id", "left_semi"), "rows")

    # 2. Candidate pairs from shared columns, with the number of columns that they share.
    entries = rows.select("id", "n", F.explode("low").alias("gram"))
    hub = F.min_by(F.struct("id", "n"), F.xxhash64("id", "gram"))
    shared = space.save(entries.groupBy("gram").agg(F.count("*").alias("docs"), hub.alias("hub")).where("docs > 1"), "shared")
    postings = space.save(merged(entries, shared.drop("hub"), "gram"), "postings")
    within = _pairs(postings.where(F.col("docs") <= frequent), percent)
    often = postings.where(F.col("docs") > frequent).groupBy("id").agg(F.count("*").alias("often"))
    hubs = shared.where(F.col("docs") > frequent).select("gram", "hub")
    first = merged(rows.select("id", "n", F.explode(F.slice("low", 1, FIRST)).alias("gram")), hubs, "gram").where("id != hub.id")
    pairs = _likely(within, often, percent, columns).union(_ordered(first, percent)).distinct()

    pairs = space.save(pairs, "pairs")
    crowded = space.save(_crowded(postings, percent, columns, frequent), "crowded")

    # The texts that are still needed, fetched once.
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(crowded.select("id")).distinct()
    texts = space.save(merged(texts, ids, "id", "left_semi"), "texts")

    # 3. Exact overlaps.
    links = _links(pairs, rows, texts, percent, block, space)
    groups = space.save(connected_components(links, [], "a", "b"), "groups")

    # 4. Links that only frequent columns show.
    crowded = space.save(_mixed(crowded, groups), "mixed")
    crowded = space.save(_dense(crowded, texts, percent), "dense")
    meet = space.save(_block_pairs(crowded, block), "block-pairs")
    full = merged(texts, meet.select("id").distinct(), "id", "left_semi").mapInArrow(_full_sets, "id long, grams array<long>")
    late = merged(meet, full, "id").groupBy("family", "low", "high").applyInArrow(_joined_groups(percent), "a long, b long")
    groups = connected_components(links.union(space.save(late, "links-late")), [], "a", "b")

    found = merged(reps, groups.select(F.col("node").alias("id"), "component"), "id", "left").select(
        *key, F.coalesce("component", "id").alias("component_id")
    )
    return merged(sketches.drop("low"), found, key, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two sets' sizes let their similarity reach the threshold."""
    return F.expr(f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})")


def _ordered(found: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of a document and the representative of one of its columns."""
    return found.where(_alike("n", "hub.n", percent)).select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b"))


def _pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` within columns of a bounded number of documents: ``(a, b, n, both)``.

    ``n`` is the size of the larger set, and ``both`` the number of columns they share.
    """
    docs = postings.groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("docs")).where("size(docs) > 1")
    pairs = docs.select(F.posexplode("docs").alias("at", "a"), "docs").select("a", F.explode(F.expr("slice(docs, at + 2, size(docs))")).alias("b"))
    pairs = pairs.where(_alike("a.n", "b.n", percent))
    return pairs.groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(F.max(F.greatest("a.n", "b.n")).alias("n"), F.count("*").alias("both"))


def _likely(pairs: DataFrame, often: DataFrame, percent: int, columns: int) -> DataFrame:
    """Drop pairs that share too few columns, even if they share all frequent ones that both have (``often``)."""
    enough = least_overlap(columns, percent / 100)
    of = lambda side: often.select(F.col("id").alias(side), F.col("often").alias(f"_{side}"))
    counted = merged(merged(pairs, of("a"), "a", "left"), of("b"), "b", "left")
    both = F.col("both") + F.least(F.coalesce("_a", F.lit(0)), F.coalesce("_b", F.lit(0)))
    return counted.where((F.col("n") < columns) | (both >= enough)).select("a", "b")
