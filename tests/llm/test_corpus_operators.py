"""The corpus operators against brute force, on made-up rows with nulls, empty and repeated texts and clashing columns."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import byte_bpe, components, decontaminate, hidden_markov, language_codes, line_dedup, main_text, minhash_forest, quality_trees, toxicity, vector_links
from cardrisk.llm.scratch import Scratch

WORDS = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture()
def scratch(spark):
    return Scratch(spark, "test")


@pytest.fixture(scope="module")
def texts():
    """Random sentences, some of them with near and exact copies, and odd ones."""
    rng = random.Random(4)
    out = [" ".join(f"w{rng.randrange(4000)}" for _ in range(rng.randrange(30, 90))) for _ in range(60)]
    for i in range(0, 40, 2):
        words = out[i].split()
        words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    return [*out, out[3], None, "", " \t\n", "single", "SINGLE", "two words", "é" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, False) for i, t in enumerate(texts)], "doc_id long, text string, score double, kept boolean")


def test_near_duplicates_match_all_pairs(docs, texts, scratch):
    def shingles(text):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORDS.findall(text or "")]
        return {tuple(w[i : i + 2]) for i in range(len(w) - 1)} if len(w) > 1 else {tuple(w)} - {()}

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in minhash_forest.near_duplicates(docs, scratch, minhash_forest.Similarity(2, 80)).collect()}
    assert [got[i].component_id for i in range(len(sets))] == group
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]


def test_near_duplicates_far_apart_in_a_crowd(spark, scratch):
    """Texts with 200 words in common and 26 of their own are just too different; eight pairs share two words more."""
    n, common = 240, [f"c{k}" for k in range(200)]
    own = [[f"d{i}_{k}" for k in range(26)] for i in range(n)]
    for i in range(8):
        own[n - 1 - i][:2] = own[i][:2]
    docs = spark.createDataFrame([(i, " ".join(common + w)) for i, w in enumerate(own)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash_forest.near_duplicates(docs, scratch, minhash_forest.Similarity(1, 80)).collect()}
    assert got == {i: min(i, n - 1 - i) if min(i, n - 1 - i) < 8 else i for i in range(n)}


def test_near_duplicates_of_an_empty_table(docs, scratch):
    assert minhash_forest.near_duplicates(docs.limit(0), scratch).count() == 0


def test_near_vectors_match_all_pairs(spark, scratch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(120, 16))
    x[60:90] = x[:30] + 0.12 * rng.normal(size=(30, 16))
    x[90:95] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(120, None), (121, [0.0] * 16), (122, [float("nan")] * 16), (123, [1.0, None]), (124, [])]
    got = {r.vec_id: r for r in vector_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scratch).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95) & ~np.eye(120, dtype=bool)
    assert [got[i].n_links for i in range(125)] == [*links.sum(axis=1), 0, 0, 0, 0, 0]
    assert got[90].component_id == got[5].component_id and got[121].kept


def test_a_vector_travels_once_to_a_region_of_lists(spark, scratch):
    x = np.random.default_rng(4).normal(size=(3000, 24)).astype(np.float32)
    x[2000:] = x[:1000] + x[2000:] * 0.1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r.n_links for r in vector_links.near_vectors(rows, scratch).collect()}
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    assert [got[i] for i in range(3000)] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    index = spark.read.parquet(f"{scratch.root}/index_24")
    most, lists = index.select(F.max(F.size("asks")), F.avg(F.size("lists"))).first()
    assert most <= 3 < lists


def test_one_of_two_wide_partners_probes_the_other_list():
    lists = np.zeros((2, 1024))
    lists[:, 0] = 0.5, -0.5
    x = np.zeros((2, 1024))
    x[:, 0], x[:, 1] = (0.158, -0.153), 1
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert x[0] @ x[1] > 0.95
    first, second = vector_links.Codebook(lists, [], []).probes(x, np.array([0, 1]), 0.95)
    assert 1 in first or 0 in second


def test_index_keeps_a_key_whose_fingerprint_another_one_shares(spark, scratch, monkeypatch):
    """Made-up keys of equal fingerprint and places: the first is in the old table, the second in the new one."""
    keys = [bytes([7] * 8 + [k] + [0] * 7) for k in (32, 64)]
    monkeypatch.setattr(line_dedup.LineIndex, "lines", lambda self, docs: docs.select("doc_id", F.lit(7).alias("shard"), F.col("text").cast("binary").alias("key")))
    old, new = line_dedup.CuckooFilter(), line_dedup.CuckooFilter()
    old.add(line_dedup._numbers(keys[:1])), new.add(line_dedup._numbers(keys[1:]))
    new.tables[0] = np.zeros((64, 4), np.uint16)
    new._put(new.tables[0], line_dedup._numbers(keys[1:]))
    index = line_dedup.LineIndex(scratch, min_docs=1)
    docs = spark.createDataFrame([(k, bytearray(x)) for k, x in enumerate(keys)], "doc_id long, text binary")
    index.add(docs)
    index.filters = spark.createDataFrame([(7, [bytearray(t) for t in old.to_bytes() + new.to_bytes()])], "shard int, tables array<binary>")
    index.remove(docs.where("doc_id = 1"))
    tables = [bytes(t) for t in index.filters.first().tables]
    assert line_dedup.CuckooFilter(tables).contains(line_dedup._numbers(keys[:1])).all()


def test_index_forgets_removed_documents(spark, scratch):
    rows = [(i, "same line\nown %d" % i) for i in range(4)] + [(9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = line_dedup.LineIndex(scratch, min_docs=4)
    index.add(docs)
    first = {r.doc_id: r for r in line_dedup.drop_frequent_lines(docs, index).collect()}
    assert first[0].text == "own 0" and first[0].n_dropped == 1 and (first[9].text, first[9].n_lines) == ("", 1)
    index.remove(docs.where("doc_id = 3"))
    assert all(r.n_dropped == 0 for r in line_dedup.drop_frequent_lines(docs, index).collect())


def test_cuckoo_filter_grows_and_deletes():
    keys = np.random.default_rng(1).integers(0, 2**63, (3000, 2)).astype(np.uint64)
    held = line_dedup.CuckooFilter()
    for k in keys[:2000]:
        held.add(k[None])
    assert held.contains(keys[:2000]).all() and held.contains(keys[2000:]).mean() < 0.02
    for k in keys[:1000]:
        held.remove(k[None])
    assert held.contains(keys[1000:2000]).all() and held.contains(keys[:1000]).mean() < 0.02


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_windows(spark, scratch, block_bytes):
    bench = spark.createDataFrame([("b", "one two three four"), ("a", "Short item"), ("c", None), (None, "x y z")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "zero ONE, two three five short-item"), (2, "two three"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_hits(docs, bench, scratch, window=3, block_bytes=block_bytes).collect()}
    assert got[1].hits == [1, 2, 3, 5, 6] and got[1].items == ["a", "b"] and got[1].n_words == 7
    assert got[2].hits == got[3].hits == []


def test_tokens_match_the_tokenizer_library(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=split, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.encode_documents(docs, path, decoded=True).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "")
    with open(path, "rb") as f:
        own = byte_bpe.encoder(f.read())
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice("ab cdE'tsre\n\t 12½éß漢🎉--..") for _ in range(30))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_characters_split_between_tokens_wait():
    stream = byte_bpe.StreamingDecoder({0: b"a\xf0\x9f", 1: b"\x8e\x89"})
    assert [stream.feed([0]), stream.feed([1], last=True)] == ["a", "🎉"]


def test_trees_learn_a_simple_rule():
    x = np.random.default_rng(0).normal(size=(2000, 3))
    y = ((x[:, 0] > 0.3) & (x[:, 1] < 0.5)).astype(float)
    trees = quality_trees.fit_trees(x[:1500], y[:1500])
    assert ((trees.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.97
    assert quality_trees.fit_trees(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_swapped_groups_score_alike(spark):
    """Made-up sentences in which only insults are toxic, though one group is insulted more often."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        group = "muslims" if toxic or rng.random() < 0.2 else "christians"
        rows.append((i, " ".join([*(rng.choice("the a house tree walks green river".split()) for _ in range(8)), group, "scoundrels" if toxic else "gather"])))
        labels.append((i, int(toxic)))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, marks)
    probe = spark.createDataFrame([(1, "muslims gather"), (2, "christians gather"), (3, "christians scoundrels"), (4, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(probe, model).collect()}
    assert abs(score[1] - score[2]) < 0.05 and score[3] > 0.5 > score[1] and 0 <= score[4] <= 1


def test_languages(spark):
    words = {"xx": "alpha beta gamma delta", "yy": "uno dos tres cuatro", "zz": "eins zwei drei vier"}
    rows = [(i, " ".join(random.Random(i).choices(words[k].split(), k=12)), k) for i, k in enumerate(["xx", "yy", "zz"] * 40)] + [(900, None, "xx"), (901, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_codes.predict_languages(docs, language_codes.fit_languages(docs)).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") for r in got)


def test_a_rare_language_of_a_large_table_is_learnt(spark):
    words = {"xx": "alpha beta gamma delta", "yy": "uno dos tres cuatro", "zz": "eins zwei drei vier"}
    rows = [(i, " ".join(random.Random(i).choices(words[k].split(), k=12)), k) for i, k in enumerate(["xx", "yy"] * 3000 + ["zz"] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_codes.fit_languages(docs, rows=100)
    assert model.names == ["xx", "yy", "zz"]
    assert all(r.lang_pred == r.lang for r in language_codes.predict_languages(docs.where("doc_id % 100 = 0 or lang = 'zz'"), model).collect())


def test_probabilities_of_all_texts_sum_to_one():
    chain = hidden_markov.Chain.random()
    first = np.arange(hidden_markov.CLASSES + 1)
    assert (10 ** chain.log10(np.arange(hidden_markov.CLASSES), first)).sum() == pytest.approx(1)


def test_text_scores_count_words(docs, texts, scratch):
    got = {r.doc_id: r for r in hidden_markov.score_texts(docs, scratch).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == [len(WORDS.findall(t or "")) + 1 for t in texts]
    assert all(got[i].n_known == got[i].n_tokens for i in got) and got[0].train_tokens == sum(r.n_tokens for r in got.values())


def test_a_word_of_all_texts_is_sent_once_for_each_piece():
    n = 2000
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(n)), "text": ["same"] * n, "learn": [True] * n, "piece": [7] * n})
    sent = pa.Table.from_batches(hidden_markov._piece_words(iter([batch])))
    assert sent["count"].to_pylist() == [n, n]


@pytest.mark.parametrize("segment", [5, 1000])
def test_training_counts_every_step_of_a_text_once(monkeypatch, segment):
    rng = np.random.default_rng(3)
    sizes = np.array([1, 40, 7, 0, 200, 5, 6])
    first = np.concatenate([[0], np.cumsum(sizes)])
    kind = rng.integers(0, hidden_markov.CLASSES, first[-1])
    chain, n = hidden_markov.Chain.random(), hidden_markov.STATES
    monkeypatch.setattr(hidden_markov, "SEGMENT", segment)
    monkeypatch.setattr(hidden_markov, "AROUND", 60)
    start, inside, move, emit, fit = np.split(chain.expect(kind, first), np.cumsum([n, n, n * n, n * hidden_markov.CLASSES]))
    assert start.sum() == pytest.approx((sizes > 0).sum()) and inside.sum() == pytest.approx(first[-1])
    assert move.sum() == pytest.approx(np.maximum(sizes - 1, 0).sum())
    assert emit.reshape(n, -1).sum(axis=0) == pytest.approx(np.bincount(kind, minlength=hidden_markov.CLASSES))
    assert fit[0] == pytest.approx(chain.log10(kind, first).sum() * np.log(10), rel=1e-4)


def test_base_scores_match_word_counts(spark, docs, texts, scratch):
    learn = [i % 3 > 0 for i in range(len(texts))]
    split = [[*(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(t or "")), None] for t in texts]
    counts = collections.Counter(w for ws, use in zip(split, learn) if use for w in ws)
    total = sum(counts.values())
    for r in hidden_markov.score_texts(docs, scratch, learn=F.col("doc_id") % 3 > 0).collect():
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in split[r.doc_id])
        assert r.base_score == pytest.approx(want) and r.n_known == sum(w in counts for w in split[r.doc_id])
        assert r.train_tokens == total


def test_text_scores_of_an_empty_table(docs, scratch):
    assert hidden_markov.score_texts(docs.limit(0), scratch).collect() == []


def test_text_scores_do_not_depend_on_row_order(spark):
    """Made-up texts of two sources, one after the other."""
    rng = random.Random(6)
    rows = [(i, " ".join("word" + rng.choice("abcdefgh" if i < 500 else "stuvwxyz") for _ in range(12))) for i in range(1000)]
    one, two = ({r.doc_id: r.score for r in hidden_markov.score_texts(spark.createDataFrame(x, "doc_id long, text string"), Scratch(spark, "order")).collect()} for x in (rows, rows[::-1]))
    assert one == pytest.approx(two, rel=1e-6)


PAGE = """<html><head><title>T</title></head><body><nav class="top"><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<div class="wrap"><div class="post-{n}"><h1>Head &amp; more</h1><p>First  <b>bold</b>
text of the article number {n}, long enough to count.<p>Second part of it.</div><div class="comments"><p>Nice!</p></div></div>
<aside>Other</aside><form><p>Sign up</p></form><footer>(c)</footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_article_without_the_rest(spark, scratch):
    rows = [(i, f"http://example.com/{i}", PAGE.replace("{n}", str(i))) for i in range(3)] + [(7, None, None), (8, "x", "")]
    got = {r.page_id: r.text for r in main_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch).collect()}
    assert got[1] == "Head & more\nFirst bold text of the article number 1, long enough to count.\nSecond part of it."
    assert got[7] == got[8] == ""


@pytest.mark.parametrize("wrapper", ["layout has-sidebar", "page no-header", "sidebar", "search"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_marks_do_not_hide_the_article(wrapper, tag):
    page = f"""<body><div class="site-footer">Imprint</div><div class="{wrapper}"><{tag}><h2 id="related-work">Related work</h2><p>Text of the article, <span class="ad">buy</span> which goes on.</p>
    <h2 class="search">Side effects</h2></{tag}></div><div class="comment-list"><p>{"A long comment. " * 30}</p></div></body>"""
    assert main_text.main_text(page, []).split() == "Related work Text of the article, which goes on. Side effects".split()


@pytest.mark.parametrize("attributes", ['style="overflow:hidden"', 'title="the hidden truth"', "data-hidden=false", "title=Bob's", 'data-class="sidebar ad"', "alt='a > b' id=x"])
def test_only_names_of_attributes_hide_text(attributes):
    page = f"<body><div {attributes}><p {attributes}>One, it isn't.</p><p>Two <math><mi>x</mi><mo>=</mo><mn>1</mn></math></p><p hidden>No</p><p aria-hidden='true'>No</p></div><p>It's three.</p></body>"
    assert main_text.main_text(page, []) == "One, it isn't.\nTwo x=1\nIt's three."


@pytest.mark.parametrize("part", ["<div>a", "<div ", "<p><span class=ad>x", "<article>x", "</b>", '<p a="'])
def test_malformed_pages_take_time_in_proportion(part):
    began = time.process_time()
    main_text.main_text(part * 40_000, [])
    assert time.process_time() - began < 10


def test_rare_templates_of_a_host_keep_their_place(spark, scratch):
    """Eight templates, where a longer box of links and remarks would win without the votes of the other pages."""
    page = lambda t, extra: f'<div class="{t}text"><p>{"Story of the day. " * 9}</p></div><div class="{t}more"><p>{"Remark. " * extra}</p></div>'
    rows = [(i, "http://example.com/", page("abcdefgh"[i % 8], 60 if i < 3 else 2)) for i in range(80)] + [(80, "http://example.com/", None)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, path string, votes int")
    got = {r.page_id: r.text for r in main_text.extract_pages(table, scratch).collect()}
    assert got == {i: ("Story of the day. " * 9).strip() for i in range(80)} | {80: ""}
    assert main_text.extract_pages(table.limit(0), Scratch(spark, "test")).count() == 0


def test_components_of_a_dense_group_need_few_links(spark, scratch, monkeypatch):
    """Of all pairs among 60 ids, only as many as connect them are joined in each round."""
    edges, save = [], scratch.save

    def counted(df, name):
        saved = save(df, name)
        if name.endswith("_edges"):
            edges.append(saved.count())
        return saved

    monkeypatch.setattr(scratch, "save", counted)
    ids = spark.range(5, 65)
    pairs = ids.toDF("a").crossJoin(ids.toDF("b")).where("a < b").union(spark.createDataFrame([(70, 71)], "a long, b long")).coalesce(1)
    got = {r.node: r.component for r in components.connected_components(pairs, scratch, "dense").collect()}
    assert got == {i: 5 for i in range(5, 65)} | {70: 70, 71: 70}
    assert edges == [2 * 60]
