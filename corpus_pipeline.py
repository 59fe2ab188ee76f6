"""Turn raw documents into a training mix, stage by stage.

Toxic documents go, lines that stand elsewhere go, one document of each group
of near duplicates stays, documents that hold benchmark items go, and the
sources are mixed to their target weights. Each stage is a function
``(spark, docs, data_dir)`` over what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm import decontamination, line_dedup, mixing, near_duplicates, toxicity
from credence.session import materialize, run_folder
from credence.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose expected toxicity is below half a grade, learned from the labelled ones."""
    model = toxicity.fit_severity(docs, read_table(spark, data_dir, "labels"), "toxic")
    return model.with_severity(docs).where(F.col("severity") < toxicity.TOXIC_SEVERITY).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere; those of which nothing is left go."""
    rest = line_dedup.without_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.btrim(F.col("text"), F.lit(" \t\n\x0b\f\r")) == "")
    return rest.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, with ``copy_no``."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), run_folder(spark, f"corpus-{name}"))
    return docs
