"""Score the quality of whole texts with a regularised quadratic discriminant.

Each text gives a few statistics of its letters, words and repetitions,
transformed so that good texts spread evenly around their mean. Each class has
a mean and a covariance, shrunk towards the variances of all labelled texts. A
score is the share of the good class in the two weighted normal densities.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shingles import WIDTH, hasher, mix, text_blocks, word_bounds
from skyledger.llm.training_rows import held_out
from skyledger.llm.workspace import Workspace

STATISTICS = (
    "words", "word_length", "short_words", "capitals", "symbols", "sentence_marks", "digits", "lines",
    "repeated_words", "same_word_again", "repeated_phrases",
)

_CAPITAL, _LETTER, _DIGIT, _MARK, _SYMBOL, _LINE = range(6)


def _kinds() -> np.ndarray:
    """For each byte value, one of the kinds above, or 6 for white space and control characters."""
    kind = np.full(256, 6, np.int8)
    kind[33:127] = _SYMBOL
    kind[[ord(c) for c in ".,;:?'\"()-"]] = _MARK
    kind[48:58] = _DIGIT
    kind[65:91] = _CAPITAL
    kind[97:123] = kind[128:] = _LETTER
    kind[10] = _LINE
    return kind


_KIND = _kinds()


def _repeats(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each text, how many of its values came before in it."""
    _, first = np.unique(mix(values ^ mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.bincount(text, minlength=texts) - np.bincount(text[first], minlength=texts)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; null and empty texts give zeros."""
    out = [np.zeros((0, len(STATISTICS)))]
    for _, data, offsets in text_blocks(texts):
        n = len(offsets) - 1
        size = np.diff(offsets)
        text = np.repeat(np.arange(n), size)
        kinds = np.bincount(text * 7 + _KIND[data], minlength=7 * n).reshape(n, 7).astype(float)
        starts, ends, before = word_bounds(data, offsets)
        words = np.diff(before)
        of = np.repeat(np.arange(n), words)
        hashes = hasher(data)(starts, ends)
        again = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
        runs = np.zeros(max(0, len(hashes) - WIDTH + 1), np.uint64)
        for k in range(WIDTH):
            runs = mix(runs + hashes[k : k + len(runs)])
        whole = of[: len(runs)] == of[len(of) - len(runs) :]
        # The added words keep a single odd word of a short text from counting like a text full of them.
        share = lambda part, all_, added=10: np.arcsin(np.sqrt(np.clip(part / (all_ + added), 0, 1)))
        letters = kinds[:, _CAPITAL] + kinds[:, _LETTER]
        out.append(
            np.stack(
                [
                    np.log1p(words),
                    np.log1p(np.bincount(of, ends - starts, n) / np.maximum(words, 1)),
                    share(np.bincount(of, ends - starts == 1, n), words),
                    share(kinds[:, _CAPITAL], letters),
                    share(kinds[:, _SYMBOL], size),
                    share(kinds[:, _MARK], size),
                    share(kinds[:, _DIGIT], size),
                    share(kinds[:, _LINE], words),
                    share(_repeats(hashes, of, n), words),
                    share(np.bincount(of[1:][again], minlength=n), words),
                    share(_repeats(runs[whole], of[: len(runs)][whole], n), words),
                ],
                axis=1,
            )
        )
    return np.concatenate(out)


@dataclass(frozen=True)
class Discriminant:
    """Two weighted normal densities; ``factors`` are the inverted Cholesky factors of their covariances."""

    log_weights: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
        """From the number of rows, sums and sums of products of the classes 0 and 1."""
        means = sums / counts[:, None]
        covariances = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        overall = sums.sum(0) / counts.sum()
        spread = np.diag(products.sum(0) / counts.sum()) - overall**2
        target = np.diag(np.maximum(spread, 1e-6))
        factors = np.stack([np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * c + shrinkage * target)) for c in covariances])
        return cls(np.log(counts / counts.sum()), means, factors)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The share of class 1, from 0 to 1."""
        logs = []
        for weight, mean, factor in zip(self.log_weights, self.means, self.factors):
            distance = (((x - mean) @ factor.T) ** 2).sum(1)
            logs.append(weight + np.log(np.diag(factor)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_quality(statistics: DataFrame, shrinkage: float) -> Discriminant | None:
    """Fit on rows with ``x`` (array of statistics) and ``y`` (0 or 1). None unless both classes have rows.

    Spark sums up rows and products; only these sums, of a fixed number, reach the driver.
    """
    d = len(STATISTICS)
    terms = F.concat(
        F.array(F.lit(1.0)), "x", F.flatten(F.transform("x", lambda a: F.transform("x", lambda b: a * b)))
    )
    sums = (
        statistics.select("y", F.posexplode(terms).alias("at", "term")).groupBy("y", "at").agg(F.sum("term").alias("total"))
    )
    total = np.zeros((2, 1 + d + d * d))
    for row in sums.collect():
        total[row.y, row.at] = row.total
    if not total[:, 0].all():
        return None
    return Discriminant.fit(total[:, 0], total[:, 1 : d + 1], total[:, d + 1 :].reshape(2, d, d), shrinkage)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = text_statistics(batch["text"])
        ends = pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], ["id", "x"])


def _scores(model: Discriminant | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(len(batch), len(STATISTICS))
            score = np.full(len(batch), 0.5) if model is None else model.score(x)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score)], ["id", "score"])

    return run


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    folds: int = 4,
    test_fold: int = 2,
    accept: float = 0.7,
    shrinkage: float = 0.02,
    without_model: int = 0,
) -> DataFrame:
    """Score every document from 0 (poor) to 1 (good): ``(id_col, held_out, score, predicted)``.

    Labels 0 and 1 of documents outside the held-out fold teach the model; only
    the text counts. ``predicted`` is 1 from ``accept`` on. Null and empty texts
    are scored like any other, by statistics of 0. Null labels teach nothing.
    Unless both classes have labels, there is no model: a warning says so, all
    scores are 0.5, and ``predicted`` is ``without_model``. Repeated documents
    keep their rows, and other columns are ignored.
    """
    space = Workspace(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    statistics = space.save(texts.mapInArrow(_statistics, "id long, x array<double>"), "statistics")
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("y")).where(
        F.col("y").isin(0, 1) & ~held_out("id", folds, test_fold)
    )
    model = fit_quality(statistics.join(known, "id"), shrinkage)
    if model is None:
        warnings.warn(f"no quality model: {label_col} needs labels 0 and 1 outside the held-out fold", stacklevel=2)
    predicted = F.lit(without_model) if model is None else (F.col("score") >= accept).cast("int")
    return statistics.mapInArrow(_scores(model), "id long, score double").select(
        F.col("id").alias(id_col),
        held_out("id", folds, test_fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
