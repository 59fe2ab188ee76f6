"""Running per-model counts of predicted classes over the score log stream.

Redelivered events share a score_id and may arrive in any later batch, so
the stream de-duplicates on score_id with state kept across batches, then
counts per (model_name, prediction). Each batch writes the complete
counts under its batch id (overwriting on replay); the latest batch is
the answer. State lives in the checkpoint, so a restart neither loses
nor double-counts an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import class_probability, threshold_class
from credence.operators.evaluate import PROBABILITIES
from credence.session import run_folder
from credence.sources.tables import SCORE_LOG
from credence.streaming.sources import run_available, state_on_disk, table_stream


def counts_stream(scores: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Per (model_name, prediction) running counts, each score_id counted once.

    By default every score_id seen stays in state, which is exact for any
    arrival order. With ``dedupe_within`` (for example '7 days') copies are
    only recognised within that event-time delay of the watermark on
    scored_at, which bounds the state; rows older than the watermark are
    then dropped as late, so use it only when deliveries are that timely.
    """
    rows = scores.where(F.col("detailed_prediction").isNotNull()).select(
        "score_id", "model_name", "scored_at", class_probability(F.col(PROBABILITIES), "1").alias("p1")
    )
    if dedupe_within is None:
        unique = rows.dropDuplicates(["score_id"])
    else:
        unique = rows.withWatermark("scored_at", dedupe_within).dropDuplicatesWithinWatermark(["score_id"])
    return unique.groupBy("model_name", threshold_class("p1").alias("prediction")).count()


def start_counts(scores: DataFrame, folder: str, checkpoint: str, dedupe_within: str | None = None):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    with state_on_disk(scores.sparkSession):
        writer = counts_stream(scores, dedupe_within).writeStream.outputMode("complete")
        return writer.option("checkpointLocation", checkpoint).foreachBatch(write_batch).trigger(availableNow=True).start()


def latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = spark.read.parquet(folder)
    last = snapshots.agg(F.max("batch").alias("batch"))
    return snapshots.join(last, "batch").select("model_name", "prediction", "count")


def streaming_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score log; final per-model predicted-class counts."""
    folder = run_folder(spark, "streaming_prediction_counts")
    scores = table_stream(spark, data_dir, SCORE_LOG)
    run_available(start_counts(scores, f"{folder}/counts", f"{folder}/checkpoint"))
    return latest_counts(spark, f"{folder}/counts")
