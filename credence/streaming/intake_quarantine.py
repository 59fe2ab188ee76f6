"""Intake lines parsed as they arrive, counted and quarantined per file.

A line can only be judged against its file's header, which may arrive in any
batch. Each batch stores the headers it brings, judges the lines whose header
is known with the batch parser, and keeps the others in a table; they are
judged in the batch that brings their header. Counts are stored per batch and
added up when read.

Everything a batch writes lies under its batch id and is overwritten on
replay, and a batch reads only what earlier ones wrote, so a restart from the
checkpoint neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.session import run_folder
from credence.sources import intake
from credence.sources.tables import INTAKE_LINES
from credence.streaming.sources import run_available, table_stream

LINE_SCHEMA = "file_name string, line_no long, line string"


def _earlier(spark: SparkSession, folder: str, table: str, batch_id: int) -> DataFrame:
    """Lines that earlier batches stored in ``table``."""
    if batch_id == 0:
        return spark.createDataFrame([], LINE_SCHEMA)
    rows = spark.read.schema(f"{LINE_SCHEMA}, batch long").parquet(f"{folder}/{table}")
    return rows.where(F.col("batch") < batch_id).drop("batch")


def judge_batch(lines: DataFrame, folder: str, batch_id: int) -> None:
    """Judge one batch of (file_name, line_no, line); write headers, waiting lines, counts and quarantine."""
    spark = lines.sparkSession

    def write(rows: DataFrame, table: str) -> DataFrame:
        path = f"{folder}/{table}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    lines = lines.select("file_name", "line_no", "line")
    known = _earlier(spark, folder, "headers", batch_id)
    new = lines.where("line_no = 1").dropDuplicates(["file_name"]).join(known, "file_name", "left_anti")
    new = write(new.select("file_name", "line_no", "line"), "headers")
    waited = intake.in_files(_earlier(spark, folder, "waiting", batch_id), new.select("file_name"))
    data = lines.where("line_no > 1").unionByName(waited)
    parsed = write(intake.parse_lines(data.unionByName(known).unionByName(new)).select("file_name", "line_no", "line", "reason"), "judged")

    no_header = F.coalesce(F.col("reason") == "missing_header", F.lit(False))
    write(parsed.where(no_header).drop("reason"), "waiting")
    write(parsed.where(F.col("reason").isNotNull() & ~no_header), "quarantine")
    outcomes = parsed.select(
        "file_name", F.col("reason").isNull().cast("long").alias("good"), (F.col("reason").isNotNull() & ~no_header).cast("long").alias("bad"),
        F.lit(0).cast("long").alias("header"),
    ).unionByName(new.select("file_name", *[F.lit(n).cast("long").alias(c) for c, n in (("good", 0), ("bad", 0), ("header", 1))]))
    write(
        outcomes.groupBy("file_name").agg(
            F.sum("good").alias("good_lines"), F.sum("bad").alias("bad_lines"), F.sum("header").alias("header_lines")
        ),
        "counts",
    )


def start_quarantine(lines: DataFrame, folder: str, checkpoint: str):
    """Start the stream (available-now) writing each batch's outcome under ``folder``."""
    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: judge_batch(batch, folder, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's good, quarantined and header lines over all batches written so far."""
    columns = ["good_lines", "bad_lines", "header_lines"]
    counts = spark.read.parquet(f"{folder}/counts").groupBy("file_name")
    return counts.agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/quarantine").drop("batch")


def streaming_intake_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the intake lines through the quarantine; final per-file counts."""
    folder = run_folder(spark, "streaming_intake_quarantine")
    lines = table_stream(spark, data_dir, INTAKE_LINES)
    run_available(start_quarantine(lines, f"{folder}/out", f"{folder}/checkpoint"))
    return file_counts(spark, f"{folder}/out")
