"""Count the tokens of each field and section of a document, as its whole text is encoded.

A document's fields are joined by line breaks and encoded once, so tokens are
those that a model sees. Each token covers a span of characters; sections are
intervals of the same text. A token that reaches over a boundary is counted by
one of the rules below.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.tokens import byte_letters

#: Where a token on a boundary counts: with its first character, with the section that has most of it (the first
#: of equals), or in parts, by characters.
RULES = ("first", "most", "split")


#: How byte-level tokenizers part a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Blanks that are too many for the fast encoder.
BLANKS = re.compile(r"\s{100000}")


class SpanEncoder:
    """Character spans of the tokens of a byte-level tokenizer.

    Only the tokens' lengths in bytes matter here. So the file's merges are
    handed to a faster encoder under numbers of its own, which stand for lengths.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            merges = json.load(f)["model"]["merges"]
        letters = {letter: bytes([b]) for b, letter in byte_letters().items()}
        ranks = {own: number for number, own in enumerate(letters.values())}
        for merge in merges:
            joined = "".join(merge.split(" ") if isinstance(merge, str) else merge)
            ranks.setdefault(b"".join(map(letters.__getitem__, joined)), len(ranks))
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = np.array([len(token) for token in ranks])
        self.path = path

    def spans(self, text: str) -> np.ndarray:
        """Start and end of each token, in characters; a token with a part of a character covers it."""
        if len(text) > 100_000 and BLANKS.search(text):
            return self._plain_spans(text)
        lengths = self.bytes[np.array(self.encoding.encode_ordinary(text), np.int64)]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        if not text.isascii():
            data = np.frombuffer(text.encode(), np.uint8)
            # Bytes that go on with a character have 10 as their first bits.
            character = np.cumsum((data & 0xC0) != 0x80) - 1
            starts, ends = character[starts], character[ends - 1] + 1
        return np.column_stack([starts, ends])

    def _plain_spans(self, text: str) -> np.ndarray:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return np.array(tokenizer.encode(text, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)


_ENCODERS: dict[str, SpanEncoder] = {}


def share_tokens(spans: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section. ``bounds``: where sections start, ascending from 0; the last one has no end."""
    n = len(bounds)
    first = np.searchsorted(bounds, spans[:, 0], "right") - 1
    last = np.searchsorted(bounds, np.maximum(spans[:, 1] - 1, spans[:, 0]), "right") - 1
    inside = first == last
    counts = np.bincount(first[inside], minlength=n).astype(float)
    for (start, end), a, b in zip(spans[~inside], first[~inside], last[~inside]):
        edges = np.clip(np.append(bounds[a : b + 1], end), start, end)
        part = np.diff(edges) / (end - start)
        if rule == "split":
            counts[a : b + 1] += part
        else:
            counts[a + (int(np.argmax(part)) if rule == "most" else 0)] += 1
    return counts


def _count(tokenizer: str, fields: Sequence[str], rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.setdefault(tokenizer, None) or SpanEncoder(tokenizer)
        _ENCODERS[tokenizer] = encoder
        for batch in batches:
            columns = [batch[f"f{k}"].to_pylist() for k in range(len(fields))]
            doc, field, section, start, length, tokens = ([] for _ in range(6))
            for row, values in zip(batch["id"].to_pylist(), zip(*columns)):
                lines = [(value or "").split("\n") for value in values]
                sizes = np.array([len(line) + 1 for own in lines for line in own])
                bounds = np.cumsum(sizes) - sizes
                text = "\n".join(value or "" for value in values)
                counts = share_tokens(encoder.spans(text), bounds, rule)
                doc += [row] * len(sizes)
                for name, own in zip(fields, lines):
                    field += [name] * len(own)
                    section += range(len(own))
                start.append(bounds)
                length.append(sizes - 1)
                tokens.append(counts)
            join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(field, pa.string()), pa.array(section, pa.int32()),
                 pa.array(join(start), pa.int64()), pa.array(join(length), pa.int64()), pa.array(join(tokens), pa.float64())],
                ["id", "field", "section", "start", "length", "tokens"],
            )

    return run


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    fields: Sequence[str] = ("text",),
    rule: str = "most",
) -> DataFrame:
    """Tokens of every line of every field: ``(id_col, field, section, start, length, tokens)``.

    ``tokenizer`` is the path of a byte-level file of the ``tokenizers``
    library, readable on all machines. ``section`` counts a field's lines from
    0; ``start`` and ``length`` are characters of the joined fields. A line
    break belongs to the line before it. ``rule`` is one of ``RULES``. The
    counts of a document add up to the tokens of its joined text.

    Null fields count as empty and have one section without tokens of its own.
    Repeated documents keep their rows. An empty table gives an empty result.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}, not {rule}")
    columns = [F.col(name).cast("string").alias(f"f{k}") for k, name in enumerate(fields)]
    return (
        docs.select(F.col(id_col).cast("long").alias("id"), *columns)
        .mapInArrow(
            _count(tokenizer, tuple(fields), rule),
            "id long, field string, section int, start long, length long, tokens double",
        )
        .withColumnRenamed("id", id_col)
    )
