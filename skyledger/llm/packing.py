"""Pack tokenized documents into as few training sequences of fixed length as possible.

Documents longer than a sequence are cut; others stay whole. Pieces are dealt at
random into groups of bounded size. In a group, each piece goes, longest first,
where it leaves least room. If that takes more sequences than the tokens need,
a local search empties the emptiest ones: it moves pieces, or exchanges one for
one or for two of another sequence, whenever that raises the sum of the squared
fills. Sequences that stay underfull are opened, and their pieces go to a next
round with fewer groups, until one group is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tokens import word_encoder
from skyledger.llm.workspace import Workspace

GROUP_PIECES = 20_000


def _cut(tokenizer: str, capacity: int, end_id: int, keep_ids: bool):
    """Encode documents, end each with ``end_id``, and cut them into pieces of at most ``capacity`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer).encode
        end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put items, longest first, into the bin that they leave fullest; returns the items of each bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search: shift fill from the emptiest bin to others until it is empty or no exchange helps, then the next.

    An exchange must leave the other bin fuller. As that bin is the fuller one
    already, each exchange raises the sum of squared fills, so the search ends.
    """
    needed = -(-sum(lengths) // capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    order = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=fill.__getitem__)
    used = sum(map(bool, bins))
    for low in order:
        if used <= needed:
            break
        improved = True
        while bins[low] and improved:
            improved = False
            for item in sorted(bins[low], key=lengths.__getitem__, reverse=True):
                for other in reversed(order):
                    if other == low or fill[other] < fill[low] or fill[other] == capacity:
                        continue
                    back = _exchange(lengths[item], bins[other], lengths, capacity - fill[other])
                    if back is None:
                        continue
                    gain = lengths[item] - sum(lengths[i] for i in back)
                    bins[low] = [i for i in bins[low] if i != item] + back
                    bins[other] = [i for i in bins[other] if i not in back] + [item]
                    fill[low] -= gain
                    fill[other] += gain
                    improved = True
                    break
                if improved:
                    break
        used -= not bins[low]
    return [b for b in bins if b]


def _exchange(size: int, items: list[int], lengths: list[int], room: int) -> list[int] | None:
    """Items to take out for one of ``size``, none, one or two, that leave the bin fullest; None if it can't get fuller."""
    if size <= room:
        return []
    least = size - room  # to be taken out, but less than size
    ranked = sorted(items, key=lengths.__getitem__)
    sizes = [lengths[i] for i in ranked]
    best, out = size, None
    at = bisect_left(sizes, least)
    if at < len(sizes) and sizes[at] < best:
        best, out = sizes[at], [ranked[at]]
    low, high = 0, len(sizes) - 1
    while low < high and best > least:
        both = sizes[low] + sizes[high]
        if both < least:
            low += 1
        else:
            if both < best:
                best, out = both, [ranked[low], ranked[high]]
            high -= 1
    return out


def _pack_group(capacity: int, last: bool):
    """Pack the pieces of one group; ``sequence`` counts from 0, and is null for pieces left to the next round."""

    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_pylist()
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.full(len(lengths), -1), np.zeros(len(lengths), np.int64)
        # At most half of the pieces go on, so the rounds come to an end.
        left = 0 if last else len(lengths) // 2
        for number, items in enumerate(sorted(bins, key=lambda b: sum(lengths[i] for i in b))):
            if sum(lengths[i] for i in items) <= 0.99 * capacity and len(items) <= left:
                left -= len(items)
            else:
                at = 0
                for i in items:
                    sequence[i], offset[i] = number, at
                    at += lengths[i]
        table = table.append_column("sequence", pa.array(sequence, pa.int64(), mask=sequence < 0))
        return table.append_column("offset", pa.array(offset))

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = False,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Place every document in a training sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a file for :class:`~skyledger.llm.tokens.WordEncoder`,
    readable on all machines. Returns for each piece ``(id_col, piece, start,
    length, ids_crc32, sequence_id, offset)``: its number and first token in its
    document, its length, the CRC-32 of its ids, and its place; with
    ``keep_ids`` also ``ids``, as little-endian unsigned 32-bit numbers.

    Null and empty texts are one piece, the end token. Repeated documents are
    packed as often as they come. An empty table gives an empty result, and
    other columns are ignored.
    """
    space = Workspace(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, piece int, start long, length long, ids_crc32 long, ids binary"
    left = space.save(texts.mapInArrow(_cut(tokenizer, capacity, end_id, keep_ids), schema), "pieces")
    packed, level = [], 0
    while True:
        groups = max(1, -(-left.count() // group_pieces))
        dealt = left.withColumn("group", F.pmod(F.xxhash64("id", "piece", F.lit(level)), F.lit(groups)))
        done = space.save(
            dealt.groupBy("group").applyInArrow(
                _pack_group(capacity, groups == 1), f"{schema}, group long, sequence long, offset long"
            ),
            f"packed-{level}",
        )
        packed.append(done.where("sequence is not null").withColumn("level", F.lit(level)))
        if groups == 1:
            break
        left, level = done.where("sequence is null").drop("group", "sequence", "offset"), level + 1
    result = packed[0]
    for more in packed[1:]:
        result = result.union(more)
    # Rounds, groups and sequences within a group make up a number that no other sequence has.
    number = F.shiftleft(F.col("level").cast("long"), 56) + F.shiftleft("group", 24) + F.col("sequence")
    return result.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", number.alias("sequence_id"), "offset",
        *["ids"] * keep_ids,
    )


def training_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves, ``(sequence_id, ids)``, from pieces packed with ``keep_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda s, x: F.concat(s, x["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))
