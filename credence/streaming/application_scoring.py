"""New applications scored as a stream by a forest fitted once beforehand.

The model is fitted in batch, saved, and loaded once; every micro-batch
is cast to the training types and scored. The file sink's commit log makes
the output exactly-once: after a stop and a restart from the checkpoint,
no row is missing and none is written twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from credence.operators import models, prepare
from credence.plans import common
from credence.session import run_folder
from credence.sources.tables import UNLABELLED
from credence.streaming.sources import run_available, table_stream


def scoring_stream(model: PipelineModel, applications: DataFrame, training_types: T.StructType) -> DataFrame:
    """(Loan_ID, prediction, p1) for every streamed application, duplicates kept."""
    aligned = common.align_to_training(applications, training_types)
    return models.score(model, aligned, keep=[prepare.ID])


def start_scoring(scored: DataFrame, sink: str, checkpoint: str):
    return (
        scored.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def streaming_application_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest, then score the new applications as a stream; read the sink."""
    folder = run_folder(spark, "streaming_application_scoring")
    fitted = common.fit_split_forest(spark, data_dir)
    fitted.model.write().save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    stream = table_stream(spark, data_dir, UNLABELLED)
    scored = scoring_stream(model, stream, common.training_types(spark, data_dir))
    run_available(start_scoring(scored, f"{folder}/predictions", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/predictions")
