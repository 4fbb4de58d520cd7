"""How far the sources of a language differ in the words that they use.

Every source gives each term of its language's vocabulary a share p in billionths,
smoothed so that none is zero.  The distance of two sources sums
floor((p - q)^2 / q) over the whole vocabulary, in whole numbers.

Most terms are rare and occur equally often in most sources.  So the vocabulary is
put in an order that brings equal counts together, and the counts of a source
become a column of few runs.  Two columns are compared run by run: where both are
constant, the summand is worked out once and multiplied by the number of terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from cardrisk.llm.scratch import Scratch, broadcast_if_small
from cardrisk.llm.tokens import is_word_byte, slices, words

#: Documents of a language that a term needs to be kept.
MIN_DOCS = 3
#: Terms reported for each source.
TOP_TERMS = 200
BILLION = 1_000_000_000
#: Cells (sources times rows) of the table of counts that a task looks at in one go.
CELLS = 4_000_000

_LETTER = is_word_byte(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, for each language and source of a slice of documents."""
    for batch in slices(batches):
        w = words(batch.column("text"), _LETTER)
        if not len(w.hash):
            continue
        kinds = pc.binary_join_element_wise(batch.column("lang"), batch.column("source"), "\0").dictionary_encode()
        group = kinds.indices.to_numpy().astype(np.int64)
        term, first, number = np.unique(w.hash, return_index=True, return_inverse=True)
        in_doc, times = np.unique(w.text * len(term) + number, return_counts=True)
        key = group[in_doc // len(term)] * len(term) + in_doc % len(term)
        order = np.argsort(key, kind="stable")
        at = np.flatnonzero(np.diff(key[order], prepend=-1))
        key, n, docs = key[order][at], np.add.reduceat(times[order], at), np.diff(np.append(at, len(order)))
        text = w.data.tobytes()
        names = pa.array([text[a:b].decode() for a, b in zip(w.start[first].tolist(), w.end[first].tolist())])
        any_doc = pa.array(np.unique(group, return_index=True)[1][key // len(term)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(any_doc), batch.column("source").take(any_doc), names.take(pa.array(key % len(term))), pa.array(n), pa.array(docs)],
            names=["lang", "source", "term", "n", "docs"],
        )


def shares(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10^9 * count / total) for counts up to ``total``, by long division so that no product outgrows 64 bits."""
    out, rest = np.zeros_like(count), count
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // total, rest * 1000 % total
    return out + 1


def _runs(column: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Value and end of each run of equal counts; ``ends`` has the number of terms up to each row."""
    last = np.flatnonzero(np.append(column[1:] != column[:-1], True))
    return column[last], ends[last]


def divergence(p: tuple[np.ndarray, np.ndarray], q: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum of floor((p - q)^2 / q) over two columns of runs."""
    ends = np.union1d(p[1], q[1])
    a, b = (x[0][np.searchsorted(x[1], ends)] for x in (p, q))
    return int(((a - b) ** 2 // b * np.diff(ends, prepend=0)).sum())


def _compare(totals: dict[str, list[int]]):
    """Distances between all sources of a language over the terms of a sorted partition.

    ``totals`` has, for each source of a language, the occurrences of kept terms
    plus the size of the vocabulary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.filter(pc.equal(langs.indices, number))
                total = totals[lang]
                size = max(1, CELLS // len(total))
                for at in range(0, len(rows), size):
                    sums = found.setdefault(lang, np.zeros((len(total), len(total)), np.int64))
                    sums += _distances(rows.slice(at, size), total)
        for lang, sums in found.items():
            a, b = np.nonzero(sums)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(a)), "place": pa.array(a, pa.int32()), "other": pa.array(b, pa.int32()), "value": pa.array(sums[a, b])})

    return run


def _distances(rows: pa.RecordBatch, total: list[int]) -> np.ndarray:
    counts = rows.column("counts")
    cells = counts.flatten()
    table = np.zeros((len(total), len(rows)), np.int64)
    table[cells.field("place").to_numpy(), np.repeat(np.arange(len(rows)), pc.list_value_length(counts).to_numpy())] = cells.field("n").to_numpy()
    ends = np.cumsum(rows.column("terms").to_numpy())
    columns = [_runs(column, ends) for column in table]
    columns = [(shares(value + 1, n), end) for (value, end), n in zip(columns, total)]
    return np.array([[divergence(p, q) if p is not q else 0 for q in columns] for p in columns])


def audit_sources(docs: DataFrame, scratch: Scratch, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every pair of ``lang`` and ``source`` in ``docs``.

    Part ``pair`` has each other source of the language and the distance to it.
    Part ``term`` has the terms that the source uses more than its language
    does, the ``top_terms`` most striking ones.  A term is a run of ASCII letters
    and other characters beyond ASCII, with A-Z in lower case, that at least
    ``min_docs`` documents of the language have.  Nulls in any column count as ''.
    Repeated rows count as documents of their own, and other columns are
    ignored.  A language without such terms has distances of 0.

    The number of occurrences of each language and source goes to every task.
    That is one number for each, where the result has one row for each two.
    """
    spark = scratch.spark
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = scratch.save(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")
    groups = docs.select("lang", "source").distinct()
    groups = scratch.save(groups.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")

    placed = counts.join(broadcast_if_small(groups), ["lang", "source"])
    terms = placed.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all"), F.sort_array(F.collect_list(F.struct("place", "n"))).alias("counts"))
    terms = scratch.save(terms.where(F.col("docs") >= min_docs).drop("docs"), "terms")
    used = terms.select("lang", "term", "all", F.inline("counts"))
    size = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("all").alias("lang_n"))
    own = used.groupBy("lang", "place").agg(F.sum("n").alias("own_n"))
    totals = groups.join(own, ["lang", "place"], "left").join(size, "lang", "left").fillna(0)
    totals = scratch.save(totals.select("lang", "source", "place", (F.col("own_n") + F.col("v")).alias("own"), (F.col("lang_n") + F.col("v")).alias("whole")), "totals")

    per_lang = {r["lang"]: [x["own"] for x in r["own"]] for r in totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "own"))).alias("own")).toLocalIterator()}
    alike = terms.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    order = ["lang", "counts"]
    sums = alike.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare(per_lang), "lang string, place int, other int, value long")
    sums = sums.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    name = groups.select("lang", "source", "place")
    pairs = name.join(name.select("lang", F.col("source").alias("item"), F.col("place").alias("other")), "lang").where("place <> other")
    pairs = pairs.join(sums, ["lang", "place", "other"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    share = lambda n, total: F.expr(f"1 + (cast({BILLION} as decimal(10, 0)) * cast({n} + 1 as decimal(19, 0))) div {total}")
    striking = used.join(broadcast_if_small(totals), ["lang", "place"]).withColumn("p", share("n", "own")).withColumn("q", share("all", "whole"))
    striking = striking.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(striking.withColumn("rank", rank).where(F.col("rank") <= top_terms))
