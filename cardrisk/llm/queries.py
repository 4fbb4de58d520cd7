"""The corpus operators over whole tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk.llm import byte_bpe, decontaminate, hidden_markov, language_codes, line_dedup, main_text, minhash_forest, quality_trees, source_divergence, token_alignment, top_products, toxicity, vector_links
from cardrisk.llm.scratch import Scratch, crc32_mod


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by 80%."""
    return minhash_forest.near_duplicates(_read(spark, folder, "documents"), Scratch(spark, "near_duplicates"), minhash_forest.Similarity(words=2, percent=80))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents have."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex(Scratch(spark, "repeated_lines"))
    index.add(docs)
    out = line_dedup.drop_frequent_lines(docs, index)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of each document stand in a passage of the benchmark, and of which items."""
    hits = decontaminate.benchmark_hits(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), Scratch(spark, "benchmark_contamination"))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens, and of the text that they decode to."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_documents(docs, decoded=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a quarter of the ids is held out from learning."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = crc32_mod("doc_id", 4) == 2
    model = toxicity.fit_toxicity(docs, _read(spark, folder, "labels"), usable=~held_out)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; a fifth of the ids is held out from learning."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = crc32_mod("doc_id", 5) == 0
    trees = quality_trees.fit_quality(docs, _read(spark, folder, "labels"), usable=~held_out)
    scored = quality_trees.score_quality(docs, trees)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality_trees.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a fifth of the ids is held out from learning."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = crc32_mod("doc_id", 5) == 0
    model = language_codes.fit_languages(docs, usable=~held_out)
    named = language_codes.predict_languages(docs.drop("lang"), model)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page as plain text."""
    out = main_text.extract_pages(_read(spark, folder, "pages"), Scratch(spark, "page_texts"))
    return out.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of cosine 0.95 or more to others, and the groups that they form."""
    return vector_links.near_vectors(_read(spark, folder, "embeddings"), Scratch(spark, "near_vectors"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; a tenth of the ids is held out from learning."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = crc32_mod("doc_id", 10) == 0
    scored = hidden_markov.score_texts(docs, Scratch(spark, "text_probabilities"), learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each source's vocabulary to the other sources of its language, and its most striking terms."""
    return source_divergence.audit_sources(_read(spark, folder, "documents"), Scratch(spark, "source_audit"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth id."""
    return top_products.top_products(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, Scratch(spark, "top_products"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in each document."""
    return token_alignment.align_tokens(_read(spark, folder, "documents"), Scratch(spark, "token_alignment"))
