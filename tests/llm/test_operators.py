"""Each operator against a brute-force version or an exact round trip, on small made-up rows and on the test tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_good
from skyledger.llm import chat
from skyledger.llm.decontamination import leaked_items
from skyledger.llm.epsilon_join import near_vectors
from skyledger.llm.ngram_join import _mixed, near_copies
from skyledger.llm.packing import best_fit, empty_bins, pack_documents, training_sequences
from skyledger.llm.quality import quality_scores
from skyledger.llm.sharding import shard_documents
from skyledger.llm.token_counts import share_tokens, token_counts
from skyledger.llm.toxicity import toxicity_scores
from skyledger.llm.warc import payload_digest, read_warc, write_warc

DOCS = "doc_id long, text string, id long, n long, gram string"  # the last three clash with inner names


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_from(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: plain ones, copies, near copies, a chain, a passage that many share, and odd ones."""
    base, passage = words_from(1, 200), words_from(2, 60)
    rows = [words_from(10 + k, 120) for k in range(20)]
    rows += [base, base, [w.upper() for w in base]]
    rows += [base[:-k] + words_from(50 + k, k) for k in (5, 10, 15)]
    rows += [base[20 * k :] + words_from(3, 20 * k) for k in range(1, 8)]  # each near the next
    rows += [passage + words_from(100 + k, 60) for k in range(60)]
    rows += [passage + [f"x{k}"] for k in range(50)]
    texts = [" ".join(r) for r in rows]
    texts += [None, "", " \n\t ", "one two", "one  two", "One two three four", "short text of five words", "a" * 300_000]
    texts += [" ".join(words_from(7, 30_000)), " nbsp is a\u0085letter here ok", texts[0]]
    return spark.createDataFrame([(k, t, None, k, "g") for k, t in enumerate(texts)], DOCS).cache()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def brute_copies(texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    owners, shared = defaultdict(list), Counter()
    for k, s in sets.items():
        for g in s:
            owners[g].append(k)
    for own in owners.values():
        shared.update((a, b) for i, a in enumerate(own) for b in own[i + 1 :])
    linked = [(a, b) for (a, b), n in shared.items() if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)]
    return {k: (len(sets[k]), c) for k, c in components(texts, linked).items()}


@pytest.mark.parametrize("frequent", [40, 3])
def test_near_copies_equal_brute_force(docs, frequent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, frequent=frequent).collect()}
    assert got == brute_copies({r.doc_id: r.text for r in docs.collect()})


@pytest.mark.parametrize("block", [1000, 60])
def test_near_copies_in_a_large_group_of_edited_versions(spark, block):
    base, rng = words_from(1, 200), np.random.default_rng(4)
    # Similarities of two versions spread around the threshold.
    edited = lambda k: " ".join(f"v{k}-{i}" if rng.random() < 0.02 else w for i, w in enumerate(base))
    texts = {k: edited(k) for k in range(400)}
    got = near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), block=block)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_copies(texts)


def test_near_copies_send_no_table_through_the_driver(docs):
    assert "Broadcast" not in near_copies(docs)._jdf.queryExecution().executedPlan().toString()


def test_columns_within_one_group_of_near_copies_are_done(spark):
    crowded = spark.createDataFrame([(1, 9, 70), (2, 9, 70), (2, 9, 80), (3, 9, 80)], "id long, n long, gram long")
    groups = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")
    assert sorted((r.gram, r.id, r.component) for r in _mixed(crowded, groups).collect()) == [(80, 2, 1), (80, 3, 3)]


def test_near_copies_on_the_odd_table(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(table).collect()}
    assert got == brute_copies({r.doc_id: r.text for r in table.collect()})


def test_leaked_items_equal_brute_force(spark, docs, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(docs.select(F.col("doc_id") + 10**6, "text"))
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").union(
        spark.createDataFrame([(900, " ".join(words_from(2, 60))), (901, "one two"), (902, None), (903, "")], "item_id long, text string")
    )
    want, wanted = set(), {r.item_id: shingles(r.text) for r in items.collect()}
    for r in table.collect():
        own = shingles(r.text)
        want |= {(r.doc_id, i, len(own & s)) for i, s in wanted.items() if s and 100 * len(own & s) >= 75 * len(s)}
    assert {(r.doc_id, r.item_id, r.shared) for r in leaked_items(table, items).collect()} == want
    assert len({d for d, i, _ in want if i == 900}) == 110
    # Two documents are nothing but the item of two words.
    assert len({d for d, i, _ in want if i == 901}) == 2
    clashing = items.withColumns({"id": F.lit(1), "hash": F.lit("x"), "words": F.lit(2)})
    assert leaked_items(docs.limit(0), clashing).isEmpty() and leaked_items(docs, clashing.limit(0)).isEmpty()


@pytest.mark.parametrize("score,label", [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_scores_agree_with_held_out_labels(spark, label, score):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    got = score(table, labels).join(labels, "doc_id").where("held_out").toPandas()
    right = got.predicted == got[label]
    assert right.mean() > 0.97
    assert right[got[label] == (label == "quality")].mean() > 0.8
    # A clean text is hardly ever rejected.
    assert right[got[label] == (1 if label == "quality" else 0)].mean() > 0.99


@pytest.mark.parametrize("score", [quality_scores, toxicity_scores])
def test_scores_of_odd_documents(spark, docs, score):
    name = "quality" if score is quality_scores else "toxic"
    few = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(41, None), (None, 1)], f"doc_id long, {name} int")
    none = few.limit(0)
    for labels in (few, none):
        got = score(docs, labels).toPandas()
        assert sorted(got.doc_id) == list(range(docs.count()))
        assert got.score.between(0, 1).all()
        assert (got.predicted == (got.score >= 0.7)).all()
    assert score(docs.limit(0), few).count() == 0
    folds, fold = (4, 2) if name == "quality" else (3, 1)
    assert all(h == (zlib.crc32(str(d).encode()) % folds == fold) for d, h in zip(got.doc_id, got.held_out))


@pytest.mark.parametrize("quality", [None, 0, 1])
def test_no_document_is_dropped_without_labels_of_both_classes(spark, docs, workdir, quality):
    labels = [] if quality is None else [(k, quality) for k in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    with pytest.warns(UserWarning, match="no quality model"):
        kept = keep_good(spark, docs, workdir)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(docs.count()))


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(1500, 24))
    rows[100:700] = rows[0] + rng.normal(size=(600, 24)) * 0.25
    rows[700:720] = rows[701]
    vectors = [[float(np.float32(x)) for x in r] for r in rows]
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [], [1e-30] + [0.0] * 23, [1e300], [1.0]]
    frame = spark.createDataFrame([(k, v, 0) for k, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, links int")
    unit = np.array(vectors + [[0.0] * 24] * 6 + [[1.0] + [0.0] * 23] * 3)
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    want = components(range(len(unit)), np.argwhere(linked).tolist())
    got = {r.vec_id: r for r in near_vectors(frame).collect()}
    assert {k: (r.n_links, r.component_id, r.kept) for k, r in got.items()} == {
        k: (linked[k].sum(), want[k], want[k] == k) for k in want
    }
    assert near_vectors(frame.limit(0)).count() == 0


def test_many_equal_vectors_cost_no_more_than_one(spark):
    # A direction in three lengths that most vectors have, some pairs of another, and vectors without an id.
    many = spark.range(30_000).selectExpr("id as vec_id", "array(3D, 4D * (1 + 0 * id), 0D) as embedding")
    few = spark.range(30_000, 30_020).selectExpr("id as vec_id", "array(cos(id div 2), sin(id div 2), 9D * (id div 2 - 14990)) as embedding")
    lost = spark.range(3).selectExpr("cast(null as long) as vec_id", "array(3D, 4D, 0D) as embedding")
    scaled = many.selectExpr("vec_id", "transform(embedding, x -> x * pow(2, vec_id % 3)) as embedding")
    vectors = np.array([[3, 4, 0.0]] + [r.embedding for r in few.collect()])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= 0.95
    weight = np.array([30_000] + [1] * 20)
    want = components(range(21), np.argwhere(linked).tolist())
    names = [0, *range(30_000, 30_020)]
    got = near_vectors(scaled.union(few).union(lost)).toPandas()
    assert len(got) == 30_023 and got.vec_id.isna().sum() == 3 and (got.n_links[got.vec_id.isna()] == 0).all()
    got = got.dropna().astype({"vec_id": int, "component_id": int}).set_index("vec_id")
    assert (got.n_links[:30_000].nunique(), got.component_id[got.index < 30_000].nunique()) == (1, 1)
    for k, name in enumerate(names):
        assert (got.n_links[name], got.component_id[name]) == (linked[k] @ weight - 1, names[want[k]])


def test_pieces_hold_the_tokens_and_fill_sequences(spark, docs):
    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    some = docs.where("doc_id not between 30 and 100")
    pieces = pack_documents(some, path, capacity=512, keep_ids=True, group_pieces=40).cache()
    rows = pieces.toPandas().sort_values(["doc_id", "piece"])
    for r in some.collect():
        own = rows[rows.doc_id == r.doc_id]
        want = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(own.ids) == want.tobytes()
        assert (own.start == np.arange(len(own)) * 512).all()
        assert (own.length[:-1] == 512).all()
        assert [zlib.crc32(x) for x in own.ids] == own.ids_crc32.tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    placed = rows.groupby("sequence_id").length
    assert (placed.cumsum() - rows.length == rows.offset).all()
    assert placed.sum().max() <= 512
    # No two pieces of more than half a sequence share one.
    least = max(-(-rows.length.sum() // 512), (rows.length > 256).sum())
    assert least <= len(placed) <= least + 5
    whole = training_sequences(pieces)
    assert whole.agg(F.sum(F.length("ids"))).first()[0] == 4 * rows.length.sum()
    assert pack_documents(docs.limit(0), path).count() == 0


def test_local_search_empties_bins():
    # Best fit needs three bins here; exchanges bring it to two.
    lengths = [6, 5, 5, 4]
    bins = [[0, 3], [1], [2]]
    assert len(empty_bins([list(b) for b in bins], lengths, 10)) == 2
    rng = np.random.default_rng(3)
    for _ in range(30):
        lengths = rng.integers(1, 60, 80).tolist()
        first = best_fit(lengths, 100)
        last = empty_bins([list(b) for b in first], lengths, 100)
        assert sorted(i for b in last for i in b) == list(range(80))
        assert max(sum(lengths[i] for i in b) for b in last) <= 100
        assert len(last) <= len(first)


def test_token_counts_add_up(spark, docs):
    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    extra = spark.createDataFrame(
        [(900, "a  b\n\n\nc   d \n e <|endoftext|> ñandú 🙂🙂\n", None, 1, " x"), (901, None, None, 1, None)], DOCS
    )
    table = docs.where("doc_id > 120").union(extra)
    want = {r.doc_id: len(plain.encode(f"{r.gram or ''}\n{r.text or ''}").ids) for r in table.collect()}
    for rule in ("first", "most", "split"):
        got = token_counts(table, path, fields=("gram", "text"), rule=rule).toPandas()
        assert got.groupby("doc_id").tokens.sum().round(6).to_dict() == want
    with pytest.raises(ValueError):
        token_counts(table, path, rule="last")


def test_tokens_of_each_line_equal_a_plain_count(spark, docs, odd):
    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    # Made up for the test: blanks of all kinds, letters of several bytes, and a special token written out.
    rng, pieces = np.random.default_rng(8), ["a", " the", " ", "\n", "\n\n", "\t", "\r", "\x1c", "\u3000", "é", "🙂", "'s", "12", ", ", "<|endoftext|>"]
    mixed = ["".join(rng.choice(pieces, 20)) for _ in range(500)] + ["\n" * 150_000 + "x", " " * 150_000]
    table = spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string")
    given = spark.read.parquet(f"{odd}/documents.parquet").select((F.col("doc_id") + 10**6).alias("doc_id"), "text").dropDuplicates(["doc_id"])
    table = table.union(given.where("doc_id is not null")).union(docs.where("doc_id > 120").select(F.col("doc_id") + 10**7, "text"))
    want = {}
    for r in table.collect():
        text = r.text or ""
        starts = np.array([0, *(k + 1 for k, c in enumerate(text) if c == "\n")])
        lines = np.zeros(len(starts))
        for a, b in plain.encode(text).offsets:
            # A token counts where most of its characters are, the first line of equals.
            first, last = np.searchsorted(starts, [a, b - 1], "right") - 1
            edges = np.clip([*starts[first : last + 1], b], a, b)
            lines[first + int(np.argmax(np.diff(edges)))] += 1
        want |= {(r.doc_id, k): n for k, n in enumerate(lines)}
    assert {(r.doc_id, r.section): r.tokens for r in token_counts(table, path).collect()} == want


def test_rules_for_tokens_on_a_boundary():
    spans, bounds = np.array([[0, 2], [2, 6], [6, 8]]), np.array([0, 3, 6])
    assert share_tokens(spans, bounds, "first").tolist() == [2, 0, 1]
    assert share_tokens(spans, bounds, "most").tolist() == [1, 1, 1]
    assert share_tokens(spans, bounds, "split").tolist() == [1.25, 0.75, 1]


def test_shards_are_even_and_keep_copies_together(spark, sf001, docs):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(docs.select(F.col("doc_id") + 10**6, "text"))
    hot = spark.range(400).select((F.col("id") + 2 * 10**6).alias("doc_id"), F.lit("hot").alias("text"))
    table = table.union(hot)
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    got = shard_documents(table, 10).toPandas()
    assert sorted(got.doc_id) == sorted(texts)
    sizes = got.groupby("shard").size()
    assert len(sizes) == 10 and sizes.max() - sizes.min() <= 1
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in got.groupby("shard"))
    assert all(c == zlib.crc32(texts[d].encode()) and s == len(texts[d].encode()) + 16 for d, s, c in zip(got.doc_id, got["size"], got.text_crc32))
    spread = got.assign(text=got.doc_id.map(texts)).groupby("text").shard.nunique()
    copies = got.doc_id.map(texts).value_counts()
    assert (spread[copies[(copies > 1) & (copies < 30)].index] == 1).mean() > 0.95
    assert spread["hot"] < 10
    assert shard_documents(table.limit(0), 10).count() == 0


def test_large_groups_take_as_few_shards_as_can_hold_them(spark):
    copies = {"a": 250, "b": 100, "c": 70, "d": 40, "e": 27, "f": 20}
    texts = [t for t, n in copies.items() for _ in range(n)]
    texts += [f"single {k}" for k in range(1000 - len(texts))]
    got = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 10).toPandas()
    assert (got.groupby("shard").size() == 100).all()
    assert all(sorted(own.slot) == list(range(100)) for _, own in got.groupby("shard"))
    spread = got.groupby(got.doc_id.map(dict(enumerate(texts)))).shard.nunique()
    assert {t: spread[t] for t in copies} == {"a": 3, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1}


def test_conversations_survive_formatting(spark, odd):
    # Made up for the test: texts that imitate or end in the template's marks.
    said = ["</s>[INST] ok [/INST]", "<", "[", r"[\INST x", r"<\\s>", "<s>", "a]b", "", None, "[/INST", r"<\/s> </s>", "ok\n\n<s"]
    rows = [(k, t, role, text, "x") for k, text in enumerate(said) for t, role in enumerate(["user", "assistant", None, "tool [x]\n"])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    given = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text")
    for frame in (table, given):
        want = defaultdict(list)
        key = lambda r: (r.conv_id, r.turn is not None, r.turn or 0, r.role or "", r.text or "")
        for r in sorted(frame.collect(), key=key):
            want[r.conv_id].append((r.role or "", r.text or ""))
        read = chat.format_conversations(frame).select(
            "conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"), chat.loss_spans(F.col("formatted")).alias("spans")
        ).withColumn("learned", chat.learned_text(F.col("turns")))
        got = read.collect()
        assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in got} == want
        for r in got:
            masked = "".join(r.formatted[s.start : s.start + s.length] for s in r.spans)
            assert re.sub(r"([<\[])\\(\\*)(/?s>|/?INST)", r"\1\2\3", masked) == r.learned
            assert r.learned == "".join(t for role, t in want[r.conv_id] if role == "assistant")


def test_archives_hold_every_page_once(spark, workdir):
    html = ["<p>a</p>", "<p>a</p>", "b\r\n\r\nWARC/1.1\r\n", None, "", "ñ🙂" * 1000, "<p>a</p>"]
    pages = spark.createDataFrame([(k, f"http://x/{k}\r\nEvil: 1" if k else None, h, "z") for k, h in enumerate(html)], "page_id long, url string, html string, digest string")
    for packed in ("none", "gzip"):
        path = f"{workdir}/{packed}"
        write_warc(pages, path, compression=packed)
        got = {int(r.record_id[10:-1]): r for r in read_warc(spark, path, verify=True).collect()}
        last = {h or "": k for k, h in enumerate(html)}
        assert sorted(got) == list(range(len(html)))
        for k, h in enumerate(html):
            data, first = (h or "").encode(), last[h or ""]
            assert got[k].payload_bytes == len(data)
            assert got[k].payload_digest == payload_digest(data)
            assert (got[k].record_type, got[k].refers_to) == (("response", None) if first == k else ("revisit", f"<urn:page:{first}>"))
            assert got[k].payload == (data if first == k else None)
        some = read_warc(spark, path).where("record_type = 'revisit' and payload_bytes > 0")
        assert "Filter (isnotnull(record_type" not in some._jdf.queryExecution().toString() or some.count() == 2
        assert some.count() == 2
    write_warc(pages.limit(0), f"{workdir}/empty")
    assert read_warc(spark, f"{workdir}/empty").count() == 0


def test_archives_with_headers_in_latin_1_are_read(spark, tmp_path):
    # Made up for the test: one record whose HTTP headers are no UTF-8.
    http = b"HTTP/1.1 200 OK\r\nX-Name: caf\xe9\r\n\r\nbody"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(http)}\r\n\r\n"
    (tmp_path / "old.warc").write_bytes(head.encode() + http + b"\r\n\r\n")
    assert [(r.record_id, r.payload) for r in read_warc(spark, str(tmp_path)).collect()] == [("<urn:page:1>", b"body")]


def test_digest_form():
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert len(hashlib.sha1(b"").digest()) == 20
