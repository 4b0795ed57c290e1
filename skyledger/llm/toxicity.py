"""Score the toxicity of whole texts by weak supervision: many rough voters, a label model, a linear classifier.

Voters are lexicons of word stems and patterns of whole texts. The stems come
from labelled texts: beginnings of words, and whole words, that toxic texts use
far more often than chance explains. They are dealt over several lexicons, one
voter each. The label model takes from all texts how often voters speak and how
they vary together. For independent voters the covariances off the diagonal
follow from one number for each voter, the difference its vote makes; what is
left over shows voters that repeat each other, which then count less. Its
posterior labels of all texts teach a logistic regression on the votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shingles import hasher, mix, shingle_sets, text_blocks, word_bounds
from skyledger.llm.training_rows import bounded_sample, held_out
from skyledger.llm.workspace import Workspace

#: Insults that vote before anything is learned.
INSULTS = (
    "bastard", "clown", "coward", "creep", "disgusting", "dumb", "fool", "freak", "garbage", "idiot", "imbecile",
    "jerk", "loser", "moron", "pathetic", "pig", "scum", "stupid", "trash", "vermin", "worthless",
)
STEM_BYTES = (4, 5, 6, 7, 8)
SHARDS = 3
VOTERS = SHARDS * (len(STEM_BYTES) + 1) + 5
LETTERS = np.array([not (chr(b).isalpha() or b >= 128) for b in range(256)])


def _stems(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all words' beginnings, by length, then of the whole words: (kind, text of each, hash of each)."""
    starts, ends, before = word_bounds(data, offsets, LETTERS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    hashes = hasher(data)
    for kind, length in enumerate(STEM_BYTES):
        long = ends - starts >= length
        yield kind, text[long], mix(hashes(starts[long], starts[long] + length) + np.uint64(length))
    yield len(STEM_BYTES), text, hashes(starts, ends)


def _usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a batch use each stem."""
    for batch in batches:
        toxic = batch["y"].to_numpy() == 1
        for first, data, offsets in text_blocks(batch["text"], 8 << 20):
            own = toxic[first : first + len(offsets) - 1]
            for kind, text, stems in _stems(data, offsets):
                _, once = np.unique(mix(stems ^ mix(text.astype(np.uint64))), return_index=True)
                stem, at = np.unique(stems[once], return_inverse=True)
                bad = np.bincount(at, own[text[once]], len(stem)).astype(np.int64)
                uses = np.bincount(at, minlength=len(stem))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(stem), kind)), pa.array(stem.view(np.int64)), pa.array(bad), pa.array(uses)],
                    ["kind", "stem", "toxic", "uses"],
                )


def _smallest_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        least = [int(s[0].view(np.int64)) if len(s) else 0 for s in shingle_sets(batch["text"])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], ["text", "y", "least"])


def learn_lexicon(labelled: DataFrame, most: int, precision: float = 0.8) -> list[tuple[int, int]]:
    """Stems that labelled texts (``text``, ``y``) use for toxicity, as (kind, hash), the surest first.

    A stem counts if so many of the texts that use it are toxic that chance,
    tried once for each stem, would hardly bring about a single one, and at least
    the share ``precision``. ``most`` bounds their number.
    """
    # Near copies mostly share their smallest shingle. One text stands for them, or all its words would seem toxic.
    labelled = labelled.mapInArrow(_smallest_shingle, "text string, y int, least long").dropDuplicates(["least", "y"])
    n, bad = labelled.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    if not 0 < bad < n:
        return []
    base = bad / n
    usage = labelled.mapInArrow(_usage, "kind long, stem long, toxic long, uses long").groupBy("kind", "stem")
    usage = usage.agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
    rate = (F.col("toxic") / F.col("uses")).alias("rate")
    other = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - base))).otherwise(0.0)
    surprise = F.col("uses") * (rate * F.log(rate / base) + other)
    sure = (
        usage.where(F.col("toxic") >= precision * F.col("uses"))
        .withColumn("surprise", surprise)
        .where(F.col("surprise") > np.log(1e7))
        .orderBy(F.desc("surprise"), "kind", "stem")
        .limit(most)
    )
    return [(r.kind, r.stem) for r in sure.collect()]


def _member(stems: np.ndarray, lexicon: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    """Places of ``stems`` that the sorted ``lexicon`` holds; ``sieve`` rules most others out by 16 of their bits."""
    near = np.flatnonzero(sieve[(stems & np.uint64(0xFFFF)).astype(np.int64)])
    if not len(near) or not len(lexicon):
        return near[:0]
    at = np.minimum(np.searchsorted(lexicon, stems[near]), len(lexicon) - 1)
    return near[lexicon[at] == stems[near]]


def _votes(lexicon: list[tuple[int, int]]):
    """Votes of all voters (1 or 0) for each text, under the given lexicon."""
    kinds = len(STEM_BYTES) + 1
    by_kind = [np.sort(np.array([s for k, s in lexicon if k == kind], np.int64).view(np.uint64)) for kind in range(kinds)]
    joined = np.frombuffer("".join(INSULTS).encode(), np.uint8)
    edges = np.cumsum([0, *map(len, INSULTS)])
    insults = np.sort(hasher(joined)(edges[:-1], edges[1:]))

    def sieve(words: np.ndarray) -> np.ndarray:
        bits = np.zeros(1 << 16, bool)
        bits[(words & np.uint64(0xFFFF)).astype(np.int64)] = True
        return bits

    sieves = [sieve(words) for words in by_kind]
    insult_sieve = sieve(insults)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = np.zeros((len(batch), VOTERS), bool)
            for first, data, offsets in text_blocks(batch["text"]):
                n = len(offsets) - 1
                own = votes[first : first + n]
                hits = np.zeros(n, np.int64)
                for kind, text, stems in _stems(data, offsets):
                    found = _member(stems, by_kind[kind], sieves[kind])
                    shard = (stems[found] >> np.uint64(40)) % np.uint64(SHARDS)
                    own[text[found], kind * SHARDS + shard.astype(np.int64)] = True
                    hits = np.maximum(hits, np.bincount(text[found], minlength=n))
                named = np.bincount(text[_member(stems, insults, insult_sieve)], minlength=n)
                words = np.bincount(text, minlength=n)
                cries = np.bincount(np.repeat(np.arange(n), np.diff(offsets)), data == ord("!"), n)
                own[:, -5:] = np.stack([hits > 1, hits * 50 > words, named > 0, named > 1, cries * 10 > words], axis=1)
            ends = pa.array(np.arange(0, votes.size + 1, VOTERS, dtype=np.int32))
            flat = pa.array(votes.ravel().astype(np.int8))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(ends, flat)], ["id", "votes"])

    return run


def label_model(n: int, moments: np.ndarray, prior: float, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, float]:
    """Log-likelihood ratios of a vote and of silence for each voter, from joint counts of votes alone.

    ``moments[i, j]`` is the share of the ``n`` texts for which voters i and j
    both vote, ``prior`` the share of toxic texts. Returns (vote, silence,
    log-odds of the prior); a text's log-odds are the sum of its voters' ratios
    and the prior's.
    """
    rate = np.diag(moments).copy()
    spread = prior * (1 - prior)
    covariance = moments - np.outer(rate, rate)
    scale = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    apart = ~np.eye(len(rate), dtype=bool)
    gain = np.minimum(rate / max(prior, 1e-6), 1.0)
    for _ in range(rounds):
        fitted = spread * np.outer(gain, gain)
        # Pairs that vary together far beyond what toxicity explains repeat each other.
        repeat = (covariance - fitted) / np.outer(scale, scale)
        use = apart & (repeat < 0.5)
        top = (covariance * gain * use).sum(1)
        bottom = spread * (gain**2 * use).sum(1)
        new = np.where(bottom > 0, top / np.maximum(bottom, 1e-12), gain)
        gain = 0.5 * gain + 0.5 * np.clip(new, 0.0, np.minimum(1.0, rate / max(prior, 1e-6)))
    least = 1 / (n + 2)
    if_toxic = np.clip(rate + (1 - prior) * gain, least, 1 - least)
    if_not = np.clip(rate - prior * gain, least, 1 - least)
    repeat = np.clip((covariance - spread * np.outer(gain, gain)) / np.outer(scale, scale), 0, 1)
    weight = 1 / (1 + (repeat * apart).sum(1))
    weight = weight * (rate > 0)
    return (
        weight * np.log(if_toxic / if_not),
        weight * np.log((1 - if_toxic) / (1 - if_not)),
        float(np.log(prior / (1 - prior))),
    )


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    folds: int = 3,
    test_fold: int = 1,
    accept: float = 0.7,
    most_labelled: int = 20_000,
    most_stems: int = 5_000,
) -> DataFrame:
    """Score every document from 0 (clean) to 1 (toxic): ``(id_col, held_out, score, predicted)``.

    Labels 0 and 1 of documents outside the held-out fold give the lexicon and
    the share of toxic texts, from a sample of about ``most_labelled`` of them.
    The label model and the classifier see all documents, but no label.
    ``predicted`` is 1 from ``accept`` on. Null and empty texts get no votes
    and score like any text that no voter speaks for. Without usable labels,
    insults and patterns vote alone. Repeated documents keep their rows, and
    other columns are ignored.
    """
    space = Workspace(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("y")).where(
        F.col("y").isin(0, 1) & ~held_out("id", folds, test_fold)
    )
    labelled = space.save(texts.join(bounded_sample(known, "id", most_labelled), "id").select("text", "y"), "labelled")
    lexicon = learn_lexicon(labelled, most_stems)
    votes = space.save(texts.mapInArrow(_votes(lexicon), "id long, votes array<tinyint>"), "votes")

    # Few distinct rows of votes stand for all texts.
    patterns = space.save(votes.groupBy("votes").agg(F.count("*").alias("texts")), "patterns")
    n = patterns.agg(F.coalesce(F.sum("texts"), F.lit(0))).first()[0]
    rate = labelled.agg((F.sum("y") + 1) / (F.count("*") + 20)).first()[0] or 0.05
    cast = patterns.select("texts", F.posexplode("votes").alias("i", "vote"), "votes").where("vote = 1")
    both = cast.select("texts", "i", F.posexplode("votes").alias("j", "vote")).where("vote = 1").groupBy("i", "j")
    moments = np.zeros((VOTERS, VOTERS))
    for row in both.agg(F.sum("texts").alias("texts")).collect():
        moments[row.i, row.j] = row.texts / n
    vote, silence, prior = label_model(n, moments, min(max(rate, 1e-4), 0.5))

    ratios = F.zip_with(
        "votes", F.array(*[F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b")) for a, b in zip(vote, silence)]),
        lambda v, r: F.when(v == 1, r["a"]).otherwise(r["b"]),
    )
    posterior = patterns.withColumn("log_odds", F.aggregate(ratios, F.lit(prior), lambda s, x: s + x)).withColumn(
        "p", 1 / (1 + F.exp(-F.col("log_odds")))
    )
    features = array_to_vector(F.col("votes").cast("array<double>")).alias("features")
    taught = posterior.select(
        features, F.explode(F.array(F.struct(F.lit(1.0).alias("y"), F.col("p").alias("w")),
                                    F.struct(F.lit(0.0).alias("y"), (1 - F.col("p")).alias("w")))).alias("s"), "texts"
    ).select("features", F.col("s.y").alias("label"), (F.col("s.w") * F.col("texts")).alias("weight"))
    weights, intercept = np.zeros(VOTERS), prior
    if n:
        fit = LogisticRegression(weightCol="weight", regParam=1e-5, standardization=False, maxIter=60).fit(taught)
        weights, intercept = fit.coefficients.toArray(), float(fit.intercept)
    log_odds = F.aggregate(
        F.zip_with("votes", F.array(*[F.lit(float(w)) for w in weights]), lambda v, w: v * w),
        F.lit(intercept),
        lambda s, x: s + x,
    )
    return votes.select("id", (1 / (1 + F.exp(-log_odds))).alias("score")).select(
        F.col("id").alias(id_col),
        held_out("id", folds, test_fold).alias("held_out"),
        "score",
        (F.col("score") >= accept).cast("int").alias("predicted"),
    )
