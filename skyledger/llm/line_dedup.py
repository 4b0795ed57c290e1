"""Drop lines that many documents share, by one sorted stream of line hashes.

Hashes of all lines are dealt to tasks by ranges of (hash, document, position)
and sorted within them, so each task sees the documents of a line one after the
other, and a line that very many documents hold is spread over several tasks.
Where a line goes on in the next task, a summary of one or two rows for each
task tells both how many documents hold it. The result is a compressed bitmap
of the lines to keep for each document, not its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.workspace import Workspace
from skyledger.session import cut_lineage

SPACE = " \t\n\v\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What orders the stream: two hashes of the line, then the document (its id and a hash of its text), then the line's number.
ORDER = ["one", "two", "id", "digest", "line"]

Key = tuple[int, int]


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without white space around it, A-Z as a-z."""
    bare = F.btrim(line, F.lit(SPACE))
    plain = F.octet_length(bare) == F.char_length(bare)
    # Lower case of ASCII text changes A-Z alone, and is much faster than replacing letters one by one.
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Numbers of a batch; a null id counts as one of its own, apart from 0."""
    found = {c: batch[c].fill_null(0).to_numpy() for c in ORDER}
    found["none"] = batch["id"].is_null().to_numpy(zero_copy_only=False)
    return found


def _changes(rows: dict[str, np.ndarray], names: tuple[str, ...]) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns; the first one does."""
    new = np.ones(len(rows["one"]), bool)
    new[1:] = np.logical_or.reduce([rows[c][1:] != rows[c][:-1] for c in names])
    return new


_LINE = ("one", "two")
_DOCUMENT = (*_LINE, "id", "none", "digest")


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last line of a task: its documents there, and the first and last of those."""
    runs: list[list] = []
    last = None
    for batch in batches:
        rows = _columns(batch)
        if not batch.num_rows:
            continue
        starts = np.flatnonzero(_changes(rows, _LINE))
        documents = np.add.reduceat(_changes(rows, _DOCUMENT).astype(np.int64), starts)
        name = lambda k: f"{rows['none'][k]}:{rows['id'][k]}:{rows['digest'][k]}"
        ends = np.append(starts[1:], batch.num_rows) - 1
        # The runs between the first and the last end within the task.
        for k in sorted({0, len(starts) - 1}):
            key = (int(rows["one"][starts[k]]), int(rows["two"][starts[k]]))
            run = [batch["part"][0].as_py(), *key, name(starts[k]), name(ends[k]), int(documents[k])]
            if k == 0 and last and tuple(last[1:3]) == key:
                last[5] += run[5] - (last[4] == run[3])
                last[4] = run[4]
            else:
                last = run
                runs = [*runs[:1], run]
    table = list(zip(*runs)) if runs else [[]] * 6
    types = [pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(table, types)], ["part", "one", "two", "first", "last", "docs"]
    )


def _across(edges: list) -> tuple[dict[Key, int], set[int]]:
    """Documents of each line that several tasks hold, and the tasks whose first line began in an earlier one."""
    held: dict[Key, int] = {}
    later, before = set(), None
    for run in sorted(edges, key=lambda r: r.part):
        key = (run.one, run.two)
        if before is not None and (before.one, before.two) == key and before.part != run.part:
            held[key] = held.get(key, before.docs) + run.docs - (before.last == run.first)
            later.add(run.part)
        before = run
    return held, later


def _repeated(least: int, keep_first: bool, held: dict[Key, int], later: set[int]):
    """Lines to drop, from a task's sorted rows; only lines of fewer than ``least`` documents wait for the next batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, np.ndarray] | None = None
        dropped: Key | None = None  # the last line of the batch before, if it is dropped
        fresh = True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _columns(batch)
            if waiting is not None:
                rows = {c: np.concatenate([waiting[c], rows[c]]) for c in rows}
            starts = np.flatnonzero(_changes(rows, _LINE))
            documents = np.add.reduceat(_changes(rows, _DOCUMENT).astype(np.int64), starts)
            key = lambda k: (int(rows["one"][starts[k]]), int(rows["two"][starts[k]]))
            for k in {0, len(starts) - 1}:
                documents[k] = held.get(key(k), documents[k])
            goes = documents >= least
            began = fresh and batch["part"][0].as_py() in later
            if dropped == key(0):
                goes[0] = began = True
            size = np.diff(np.append(starts, len(rows["one"])))
            out = np.repeat(goes, size)
            if keep_first:
                out[starts[1:] if began else starts] = False
            waits = not goes[-1]
            waiting = {c: v[starts[-1] :] for c, v in rows.items()} if waits else None
            dropped, fresh = (None if waits else key(len(starts) - 1)), False
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["id"][out], mask=rows["none"][out]), pa.array(rows["digest"][out]), pa.array(rows["line"][out])],
                ["id", "digest", "line"],
            )

    return run


@F.pandas_udf(T.BinaryType())
def _bitmap(size: pd.Series, dropped: pd.Series) -> pd.Series:
    def pack(n: int, lines: np.ndarray | None) -> bytes:
        keep = np.ones(n, bool)
        if lines is not None:
            keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(n, lines) for n, lines in zip(size, dropped)], dtype=object)


@F.pandas_udf(T.StringType())
def _kept(text: pd.Series, keep: pd.Series) -> pd.Series:
    def pick(lines: list[str], packed: bytes) -> str:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=len(lines))
        return "\n".join(line for line, bit in zip(lines, bits) if bit)

    return pd.Series([pick(t.split("\n"), k) for t, k in zip(text, keep)], dtype=object)


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))


def repeated_lines(
    docs: DataFrame,
    least_docs: int = 10,
    least_chars: int = 1,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Which lines of each document to keep when those found in ``least_docs`` documents or more go.

    Lines are compared by :func:`line_key`; keys of fewer than ``least_chars``
    characters always stay. With ``keep_first``, the first line of each key
    stays too, by document id and position. Returns one row for each row of
    ``docs``: ``(id_col, digest, n_lines, n_dropped, keep)``, where ``digest``
    is a hash of the text and ``keep`` a compressed bitmap with one bit a line,
    for :func:`kept_texts`.

    A null or empty text is one empty line. Rows with the same id and text
    count as one document, and a null id is an id like others. Other columns
    are ignored. An empty table gives an empty result.
    """
    space = Workspace(docs.sparkSession)
    texts = _documents(docs, id_col, text_col)
    lines = texts.select("id", "digest", F.posexplode(F.split("text", "\n")).alias("line", "own"))
    lines = lines.select("id", "digest", "line", line_key(F.col("own")).alias("key"))
    if least_chars > 0:
        lines = lines.where(F.char_length("key") >= least_chars)
    # Two hashes with seeds of their own.
    lines = lines.select(F.xxhash64("key").alias("one"), F.xxhash64(F.lit(1), "key").alias("two"), "id", "digest", "line")
    # A repeated row must not lose the first line that its copy keeps.
    lines = space.save(lines.distinct() if keep_first else lines, "lines")
    # A checkpoint keeps each task's rows as they are, so both passes see the same ranges.
    stream = cut_lineage(lines.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER))
    stream = stream.withColumn("part", F.spark_partition_id())

    # One or two rows for each task.
    held, later = _across(
        stream.mapInArrow(_edges, "part int, one long, two long, first string, last string, docs long").collect()
    )
    dropped = stream.mapInArrow(_repeated(least_docs, keep_first, held, later), "id long, digest long, line int")
    dropped = dropped.groupBy("id", "digest").agg(F.collect_set("line").alias("dropped")).alias("gone")

    sizes = texts.select("id", "digest", F.size(F.split("text", "\n")).alias("n_lines")).alias("all")
    same = F.col("all.id").eqNullSafe(F.col("gone.id")) & (F.col("all.digest") == F.col("gone.digest"))
    return sizes.join(dropped, same, "left").select(
        F.col("all.id").alias(id_col),
        "all.digest",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        _bitmap("n_lines", "dropped").alias("keep"),
    )


def kept_texts(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of ``docs`` without the lines that :func:`repeated_lines` drops: ``(id_col, n_lines, n_dropped, text)``."""
    texts = _documents(docs, id_col, text_col).alias("texts")
    own = bitmaps.dropDuplicates([id_col, "digest"]).alias("own")
    same = F.col("texts.id").eqNullSafe(F.col(f"own.{id_col}")) & (F.col("texts.digest") == F.col("own.digest"))
    return texts.join(own, same).select(
        F.col("texts.id").alias(id_col), "n_lines", "n_dropped", _kept("text", "keep").alias("text")
    )
