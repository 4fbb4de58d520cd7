"""Source audit, top-k search and token alignment against brute force, on made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import source_divergence, token_alignment, top_products
from cardrisk.llm.scratch import Scratch

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


@pytest.fixture()
def scratch(spark):
    return Scratch(spark, "test")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def audit(rows, min_docs=3, top=200):
    """The audit of (text, lang, source) rows as plain loops."""
    docs, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        found = [lower(t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        peers = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(peers.values(), collections.Counter())

        def share(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        p, f = share(own), lambda a, b: (a - b) ** 2 // b
        pairs = []
        for s, c in peers.items():
            if s != source:
                q = share(c)
                pairs.append((-sum(f(p[t], q[t]) for t in kept), s.encode()))
        q = share(whole)
        terms = [(-f(p[t], q[t]), t.encode()) for t in kept if own[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_source_audit(spark, scratch, monkeypatch):
    monkeypatch.setattr(source_divergence, "CELLS", 40)  # cuts the columns of counts into many pieces
    rng = random.Random(5)
    words = [*"abcdefghijk", "Ünder", "naïve", "日本", "ZEBRA", "zebra"]
    rows = [(" ".join(rng.choices(words[i % 5 :], k=rng.randrange(12))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "é", None])) for i in range(150)]
    rows += [(None, "en", "s1"), ("", "xx", "only"), ("1 2 _", "yy", "a"), ("once", "yy", "b"), rows[0], rows[0], ("z" * 30000, "en", "long")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "text string, lang string, source string, n long, term string")
    for top in (200, 3):
        got = source_divergence.audit_sources(docs.repartition(5), Scratch(spark, "test"), top_terms=top).collect()
        assert {tuple(r) for r in got} == audit(rows, top=top) and len(got) == len(audit(rows, top=top))
    assert source_divergence.audit_sources(docs.limit(0), scratch).count() == 0


def test_shares_of_counts_beyond_a_product_of_64_bits():
    counts = np.array([1, 10**14, 3 * 10**14 + 7])
    assert source_divergence.shares(counts, 10**15).tolist() == [1 + 10**9 * int(c) // 10**15 for c in counts]


def test_top_products(spark, scratch, monkeypatch):
    monkeypatch.setattr(top_products, "ROWS", 50)
    monkeypatch.setattr(top_products, "QUERIES", 7)
    monkeypatch.setattr(top_products, "SEEDS", 30)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 8)) * rng.choice([0.1, 1, 1.01, 4], 400)[:, None]
    x[30:60] = x[:30] * 1.001
    vectors = [v.tolist() for v in x] + [[0.0] * 8, [0.0] * 8, None, [], [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [0.0] * 7, x[3].tolist(), [1.0, 2.0], [-3.0, 0.5]]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)] + [(400, [1.0] * 8, "x", 1), (None, [1.0] * 8, "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string, score int")
    usable = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all()]
    want = []
    for at, (i, q) in enumerate(usable):
        if i % 4 == 0:
            best = sorted((-int(q @ v), j) for k, (j, v) in enumerate(usable) if k != at and len(v) == len(q))[:20]
            want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    got = [tuple(r) for r in top_products.top_products(table, F.col("vec_id") % 4 == 0, scratch).collect()]
    assert sorted(got) == sorted(want)
    assert top_products.top_products(table.limit(0), F.col("vec_id") % 4 == 0, Scratch(spark, "test")).count() == 0


def test_large_products_are_exact(spark, scratch):
    table = spark.createDataFrame([(0, [2.0**23 + 1, 1.0]), (1, [2.0**23 - 1, 3.0])], "vec_id long, embedding array<double>")
    (got,) = top_products.top_products(table, F.col("vec_id") == 0, scratch).collect()
    assert got.score == 64 * 64 * ((2**23 + 1) * (2**23 - 1) + 3)


def alignments(texts):
    """The alignment of each text as plain loops, with the tokenizer libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    byte, piece = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()
    found = []
    for text in texts:
        a = byte.encode(" " + (text or ""), add_special_tokens=False).ids
        b = piece.encode(text or "")
        x = [bytes(alphabet[c] for c in byte.id_to_token(i)) for i in a]
        y = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(piece.id_to_piece, b)]
        if not text or b"".join(x) != b" " + text.encode() or b"".join(y) != b" " + text.encode():
            found.append(([], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in x]), np.cumsum([len(t) for t in y])
        groups, at = [], (0, 0)
        for end in sorted({*ends_a.tolist()} & {*ends_b.tolist()}):
            to = int(np.searchsorted(ends_a, end)) + 1, int(np.searchsorted(ends_b, end)) + 1
            groups.append((a[at[0] : to[0]], b[at[1] : to[1]]))
            at = to
        found.append((a, b, groups))
    count = collections.Counter()
    for _, _, groups in found:
        count.update({(i, j) for x, y in groups for i in x for j in y})
    best = collections.defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    out = []
    for n, (a, b, groups) in enumerate(found):
        links = [(i, j) for x, y in groups for i in x for j in y]
        line = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(line.encode()).hexdigest() if a else ""
        out.append((n, len(a), len(b), len(groups), len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), digest))
    return out


@pytest.mark.parametrize("large", [1, 4096])
def test_token_alignment(spark, scratch, monkeypatch, large):
    monkeypatch.setattr(token_alignment, "LARGE", large)
    monkeypatch.setattr(token_alignment, "LINKS", 50)
    rng = random.Random(8)
    words = ["the", "quick", "internationalisation", "naïveté", "日本語の", "1234567", "<|endoftext|>", "</s>", "\n\n", "\t", "   ", "don't", "\x00", "🙂🙃", "...", "q" * 40]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)]
    texts += [None, "", " ", "▁", "a▁b", texts[0], "\u0085  ", " " * 5000 + "x", "ab" * 20000, "ﬁ Å", "<unk> <0x41>"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, at int, pairs string")
    got = token_alignment.align_tokens(docs.repartition(3), scratch).collect()
    assert sorted(map(tuple, got)) == alignments(texts)


def test_token_alignment_of_an_empty_table(spark, scratch):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0


def test_gallop_finds_the_first_not_below():
    rng = np.random.default_rng(1)
    among = np.unique(rng.integers(0, 5000, 900))
    values = np.sort(rng.choice(np.arange(among[-1] + 1), 300))
    for start in (np.zeros(300, int), np.full(300, len(among) - 1), rng.integers(0, len(among), 300)):
        assert (token_alignment.gallop(values, among, start) == np.searchsorted(among, values)).all()
