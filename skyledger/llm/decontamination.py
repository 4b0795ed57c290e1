"""Find short test items inside long training documents, by an exact prefix filter on shingle hashes and verification.

Of an item's five-word shingles, the ones with
the smallest hashes are its sketch. Its size tells how many: if a document
contains the required share of the item, it cannot miss all of them, however
long the document is. Documents are searched for sketch hashes only; shingles
above the largest of these are left out before the search. Pairs that share one are then compared shingle by shingle.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.workspace import Workspace

WIDTH = 5


def words(text: Column) -> Column:
    """Lower-case words of a text, parted by white space."""
    return F.filter(F.split(F.lower(text), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def _shingles(make) -> Column:
    """``make(five words)`` for each run of five words of the column ``words``; fewer words are one run."""
    last = F.size("words") - WIDTH
    # Places after the last word are null, which both hashing and joining pass over.
    run = lambda i: make(*[F.get("words", i + k) for k in range(WIDTH)])
    return F.when(F.size("words") > 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), run)).otherwise(F.array())


def leaked_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    percent: int = 75,
) -> DataFrame:
    """Pairs of a document and a test item of which it contains at least ``percent`` percent.

    Returns ``(id_col, item_col, shared, shingles)``, one row per pair: how many
    of the item's distinct five-word shingles the document has, and how many
    there are. A text of fewer than five words is one shingle, so such an item is
    found where it is the whole document. Null and empty texts and rows without
    an id match nothing. Repeated documents or items count once. Other
    columns are ignored, and an empty table on either side gives no rows.
    """
    space = Workspace(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    item = items.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("words")).where("item is not null")
    item = space.save(
        item.select("item", F.array_distinct(_shingles(lambda *w: F.concat_ws(" ", *w))).alias("phrases"))
        .where("size(phrases) > 0")
        .withColumn("size", F.size("phrases")),
        "items",
    )

    # A document that has the required share lacks at most size - needed of the shingles: one more can't all be missing.
    needed = F.ceil(F.col("size") * percent / 100)
    hashes = F.array_sort(F.transform("phrases", lambda p: F.xxhash64(*[F.get(F.split(p, " "), k) for k in range(WIDTH)])))
    sketch = item.select("item", F.slice(hashes, F.lit(1), (F.col("size") - needed + 1).cast("int")).alias("low"))
    sketch = space.save(sketch.select(F.explode("low").alias("hash"), "item"), "sketches")
    # The largest sketch hash of all items: nothing above it can match.
    ceiling = sketch.agg(F.max("hash")).first()[0]
    if ceiling is None:
        ceiling = -(1 << 63)
    found = (
        texts.select("id", words(F.col("text")).alias("words"))
        .select("id", F.explode(F.filter(_shingles(F.xxhash64), lambda h: h <= F.lit(ceiling))).alias("hash"))
        .join(sketch, "hash")
        .select("id", "item")
        .distinct()
    )
    found = space.save(found, "candidates")

    # Exact shingles of the documents that have a candidate.
    phrases = (
        texts.join(found.select("id").distinct(), "id", "left_semi")
        .select("id", words(F.col("text")).alias("words"))
        .select("id", F.explode(F.array_distinct(_shingles(lambda *w: F.concat_ws(" ", *w)))).alias("phrase"))
    )
    wanted = item.select("item", "size", F.explode("phrases").alias("phrase"))
    return (
        phrases.join(wanted, "phrase")
        .join(found, ["id", "item"], "left_semi")
        .groupBy("id", "item", "size")
        .agg(F.countDistinct("phrase").alias("shared"))
        .where(100 * F.col("shared") >= percent * F.col("size"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "shared", F.col("size").alias("shingles"))
    )
