"""The pipeline stages on made-up documents, with nulls, repeated ids, clashing columns and an empty table."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cardrisk.llm import decontaminate, line_dedup
from cardrisk.llm.scratch import Scratch

COLUMNS = "doc_id long, text string, lang string, _id int, _keys string, gone_of string, hits int, n_lines int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", 1, "k", "g", 2, 3) for i, t in rows], COLUMNS)


@pytest.fixture()
def sentence():
    rng = random.Random(6)
    return lambda n=40: " ".join(f"word{rng.randrange(5000)}" for _ in range(n))


def test_contaminated_rows_go_whatever_their_id(spark, sentence):
    item, clean = sentence(15), sentence()
    rows = [(1, f"{clean} {item}"), (1, clean), (None, item.upper()), (None, clean), (2, None), (3, ""), (4, " ".join(item.split()[:9]))]
    bench = spark.createDataFrame([("a", item), ("b", None), (None, clean), ("c", "")], "item_id string, text string")
    docs = documents(spark, rows)
    for size in (60, 1 << 20):
        got = decontaminate.drop_contaminated(docs, bench, Scratch(spark, "test"), block_bytes=size)
        assert got.schema == docs.schema
        assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == sorted([(1, clean), (0, clean), (2, ""), (3, ""), rows[-1]])
    assert decontaminate.drop_contaminated(docs, bench.limit(0), Scratch(spark, "test")).count() == len(rows)
    assert decontaminate.drop_contaminated(docs.limit(0), bench, Scratch(spark, "test")).count() == 0


def test_frequent_lines_of_a_table_with_clashing_columns(spark):
    docs = documents(spark, [(i, f"own {i}\n Shared ") for i in range(12)] + [(None, "shared\nx"), (20, None)])
    index = line_dedup.LineIndex(Scratch(spark, "test"))
    index.add(docs)
    got = line_dedup.drop_frequent_lines(docs, index)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped, r._id, r._keys, r.gone_of) for r in got.collect()} == {i: (f"own {i}", 2, 1, 1, "k", "g") for i in range(12)} | {None: ("x", 2, 1, 1, "k", "g"), 20: ("", 1, 0, 1, "k", "g")}


def test_pipeline_end_to_end(spark, sentence, tmp_path):
    """Bad documents are short runs of digits; one good one copies another, one holds a benchmark item."""
    folder, item = str(tmp_path), sentence(15)
    good = {i: f"{sentence(60)}.\nFollow us today" for i in range(60)}
    good |= {60: good[5].replace("word", "Word", 1), 61: f"{sentence(60)} {item}"}
    bad = {i: "7 7 7 " * (i % 5 + 1) for i in range(100, 160)}
    rows = [*good.items(), *bad.items(), (200, None)]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, _ in rows], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == set(range(60))
    assert all(r.n_tokens > 60 and len(r.ids) == 4 * r.n_tokens for r in got.values())


def test_stages_of_an_empty_table(spark, tmp_path, sentence):
    folder = str(tmp_path)
    documents(spark, [(1, "x")]).limit(0).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
