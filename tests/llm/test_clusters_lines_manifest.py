"""Clustering, repeated lines and the Merkle manifest against plain versions, on small made-up rows and the odd tables."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import line_dedup
from skyledger.llm.clustering import cluster_vectors
from skyledger.llm.manifest import fold, merkle_manifest, record_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Clustering ------------------------------------------------------------------------

def plain_clusters(vectors, clusters, rounds, width, scale):
    kept = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in vectors
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, digest(f"2:{r[0]}"), r[1]))[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda k: (far(v, centroids[k]), k))
    for _ in range(rounds):
        own = defaultdict(list)
        for _, v in kept:
            own[nearest(v)].append(v)
        centroids = [[sum(x) // len(own[k]) for x in zip(*own[k])] if k in own else c for k, c in enumerate(centroids)]
    return sorted((str(i), k := nearest(v), far(v, centroids[k]), tuple(centroids[k])) for i, v in kept)


def rows_of(found):
    return sorted((str(r.vec_id), r.cluster, r.distance, tuple(r.centroid)) for r in found)


@pytest.mark.parametrize("clusters", [7, 500])
def test_clusters_equal_a_plain_version(spark, clusters):
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.normal(c, 0.3, (60, 8)) for c in (-1, 0, 2)]).tolist()
    rows += [rows[0]] * 40 + [[0.25] * 8] * 3
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    table = [*enumerate(rows + odd), (None, rows[5]), (3, rows[3])]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in table], "vec_id long, embedding array<double>, cluster int, x string")
    found = cluster_vectors(frame, clusters, 4, 8).collect()
    assert rows_of(found) == plain_clusters(table, clusters, 4, 8, 256)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster)


def test_clusters_of_the_odd_table_and_of_none(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    want = plain_clusters([(r.vec_id, r.embedding) for r in table.collect()], 40, 5, 64, 256)
    assert rows_of(cluster_vectors(table).collect()) == want
    assert cluster_vectors(table.limit(0)).collect() == []


def test_components_too_large_for_exact_sums_stop_the_run(spark):
    frame = spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="smaller scale"):
        cluster_vectors(frame).collect()


# Lines -----------------------------------------------------------------------------

def plain_lines(docs, least, keep_first):
    """Text left of each row, with its numbers of lines and of dropped ones."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    texts = [(i, t or "") for i, t in docs]
    holders, first = defaultdict(set), {}
    for i, t in texts:
        for k, line in enumerate(t.split("\n")):
            holders[key(line)].add((i, t))
    gone = {k for k, own in holders.items() if k and len(own) >= least}
    for i, t in sorted(set(texts), key=lambda r: (r[0] is not None, r[0])):
        for k, line in enumerate(t.split("\n")):
            first.setdefault(key(line), (i, t, k))
    out = []
    for i, t in texts:
        lines = t.split("\n")
        kept = [x for k, x in enumerate(lines) if key(x) not in gone or (keep_first and first[key(x)] == (i, t, k))]
        out.append((str(i), len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.fixture(scope="module")
def lined(spark):
    """Made-up documents: one line in all of them, some in a few, odd white space and case, and odd rows."""
    rng = np.random.default_rng(2)
    texts = []
    for k in range(1200):
        lines = [f"line {x}" for x in rng.integers(0, 900, rng.integers(1, 9))] + ["\tAll rights RESERVED \r", "all rights reserved"]
        lines += [" Ünique Ä" if k % 90 == 0 else "", "x" * (k % 5)]
        texts.append("\n".join(rng.permutation(lines)))
    texts += [None, "", "\n", " \n\t", "all rights reserved", "a" * 200_000 + "\nline 5", "\n".join(["ALL RIGHTS RESERVED"] * 5000)]
    # Two rows come twice, and some have no id.
    rows = [*enumerate(texts), (3, texts[3]), (4, texts[4]), (None, texts[8]), (None, texts[9])]
    return spark.createDataFrame([(i, t, 1, "d") for i, t in rows], "doc_id long, text string, line int, digest string").cache()


@pytest.mark.parametrize("least,keep_first", [(10, False), (2, True), (3, False)])
def test_kept_lines_equal_a_plain_version(lined, least, keep_first):
    found = line_dedup.kept_texts(lined, line_dedup.repeated_lines(lined, least, keep_first=keep_first)).collect()
    got = sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in found)
    assert got == plain_lines([(r.doc_id, r.text) for r in lined.collect()], least, keep_first)


def test_lines_of_the_odd_table_and_of_none(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    found = line_dedup.kept_texts(table, line_dedup.repeated_lines(table)).collect()
    got = sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in found)
    assert got == plain_lines([(r.doc_id, r.text) for r in table.collect()], 10, False)
    assert line_dedup.repeated_lines(table.limit(0)).collect() == []


# Manifest --------------------------------------------------------------------------

def plain_tree(leaves):
    """The root, and for each leaf the hashes beside its path."""
    beside, own = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(k, min(k + 3, len(leaves))) for k in range(0, len(leaves), 3)]
        for run in runs:
            for k in run:
                for leaf in own[k]:
                    beside[leaf] += [leaves[j] for j in run if j != k]
        leaves, own = [digest("".join(leaves[k] for k in r)) for r in runs], [[x for k in r for x in own[k]] for r in runs]
    return leaves[0], beside


def plain_manifest(rows):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for r in rows:
        groups[r.source].append((r.doc_id is not None, r.doc_id or 0, digest(value(r.doc_id) + value(r.source) + value(r.text)), r.doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[2] for r in sorted(groups[s], key=lambda r: r[:3])]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    out = []
    for s, above in zip(names, upper):
        for r, beside in zip(sorted(groups[s], key=lambda r: r[:3]), trees[s][1]):
            out.append((str(r[3]), r[2], trees[s][0], root, digest("".join(beside + above))))
    return sorted(out)


def check_manifest(table):
    record = lambda text: record_digest(F.col("doc_id"), F.col("source"), text)
    lost = F.replace(F.col("text"), F.lit("\n"), F.lit(""))
    found = merkle_manifest(table, record(F.col("text")), received=record(lost)).collect()
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found)
    assert got == plain_manifest(table.collect())
    whole = {str(r.doc_id) for r in table.collect() if "\n" not in (r.text or "")}
    broken = {str(r.doc_id) for r in table.collect() if "\n" in (r.text or "")}
    assert {str(r.doc_id) for r in found if r.verified} == whole
    assert {str(r.doc_id) for r in found if not r.verified} == broken
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_manifest_equals_a_plain_version(spark):
    ids = [*range(2500), *(k * 10**13 for k in range(1, 300)), -1, -64, -65, 2**63 - 1, -(2**63)]
    rows = [(i, "big" if k % 3 else f"s{k % 5}", f"text {k}" + "\n" * (k % 2), "x") for k, i in enumerate(ids)]
    rows += [(1, "big", "again", "x"), (1, "big", "again", "x"), (5, None, None, "x"), (6, "", "", "x"), (7, "ä", "alone", "x")]
    rows += [(None, "big", f"no id {k}", "x") for k in range(9)]
    check_manifest(spark.createDataFrame(rows, "doc_id long, source string, text string, hash string"))


def test_manifest_of_the_odd_table_and_of_one_row(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    leaf = record_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    found = merkle_manifest(table, leaf).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == plain_manifest(table.collect())
    assert all(r.verified for r in found)
    one = merkle_manifest(table.limit(1), leaf).first()
    assert one.leaf == one.subroot == one.root == one.folded_root
    assert merkle_manifest(table.limit(0), leaf).collect() == []


def test_fold_follows_a_path():
    assert fold("b", "a*c/*/") == digest(digest("abc"))
    assert fold("b", "") == "b"
