"""The operators applied to whole tables of a data folder, with production settings.

Each job is a function ``(spark, data_dir)`` that returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm import (
    decontamination, embedding_links, html_text, language_model, line_dedup, mixing, near_duplicates, periodic_runs, repeated_passages, token_counts, top_products, toxicity,
    whitening,
)
from credence.sources.tables import read_table

MAX_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, group_id, kept``: near-duplicate group of every document; the smallest id is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of each document the mix takes."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit``: size of every document for a model that reads 2048 tokens.

    The vocabulary file lies in the folder named by TOKENIZER_DIR.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text, n_lines, n_removed``: every document without lines that stand elsewhere."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_found, containment``: benchmark items found in documents."""
    return decontamination.contained_items(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, severity, toxic``: expected toxicity grade of every document; half a grade or more is toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_severity(docs, read_table(spark, data_dir, "labels"), "toxic")
    scored = model.with_severity(docs.select("doc_id", "text")).drop("text")
    return scored.withColumn("toxic", F.col("severity") >= toxicity.TOXIC_SEVERITY)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256``: what is left of every document without repeated passages."""
    kept = repeated_passages.without_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 chance of every document under a model that learned from six documents in seven."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return language_model.score_texts(read_table(spark, data_dir, "documents"), held_out)


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: near-duplicate embeddings; the smallest id of a component is kept."""
    links = embedding_links.link_embeddings(read_table(spark, data_dir, "embeddings"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the five nearest vectors of every 50th embedding, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    nearest = top_products.largest_products(vectors, F.col("vec_id") % 50 == 0, k=5, scale=256)
    return nearest.withColumnRenamed("id", "vec_id")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for 16 components of every embedding."""
    white = whitening.whiten_vectors(read_table(spark, data_dir, "embeddings"), components=16, scale=64)
    return white.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("long"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in every document, the longest one, and hashes of all runs and of the collapsed text.

    Columns: ``doc_id, n_runs, start, length, period, exponent_milli``
    (thousandths of a period in the longest run; null without one),
    ``runs_sha256`` over lines ``start,length,period``, and ``collapsed_sha256``.
    """
    rows = periodic_runs.collapse_periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.shorter")).alias("length"),
        "longest.period",
        F.expr("-longest.shorter * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
