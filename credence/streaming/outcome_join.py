"""Match logged scores with the decisions that arrive later, both read as streams.

Both sides carry a watermark. A score is forgotten once no decision can be
loaded early enough for it, a decision once no score from before it can arrive,
and the keys that recognise copies once the watermark has passed them. State
therefore holds about one waiting period, however long the streams run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from credence.functions.columns import class_probability, encode_label, threshold_class
from credence.operators.evaluate import PROBABILITIES
from credence.operators.prepare import ID, LABEL, STATUS
from credence.streaming.sources import state_on_disk

OUTCOME_COLUMNS = ["score_id", ID, "model_name", "model_version", "scored_at", "loaded_at", LABEL, "p1", "prediction"]


def match_outcomes(scores: DataFrame, applications: DataFrame, days: int = 90, delay: str = "1 hour") -> DataFrame:
    """Each score with every decision on its application loaded within ``days`` of 24 hours after it.

    One row per score_id and distinct (loaded_at, label). Scores without a
    number under class '1' are skipped. ``delay`` is how far rows may arrive out of
    order of scored_at and loaded_at; on streams, later ones are dropped.
    Batch tables give the same rows as streams.
    """
    p1 = class_probability(F.col(PROBABILITIES), "1").alias("p1")
    scores = scores.select("score_id", F.col(ID).alias("_id"), "model_name", "model_version", "scored_at", p1)
    scores = scores.where(F.col("p1").isNotNull() & ~F.isnan("p1"))
    scores = scores.withWatermark("scored_at", delay).dropDuplicates(["score_id", "scored_at"])
    decisions = applications.select(ID, "loaded_at", encode_label(STATUS).alias(LABEL))
    decisions = decisions.withWatermark("loaded_at", delay).dropDuplicates([ID, "loaded_at", LABEL])
    in_time = F.expr(f"loaded_at >= scored_at AND loaded_at <= scored_at + INTERVAL {int(days) * 24} HOURS")
    matched = scores.join(decisions, (F.col("_id") == F.col(ID)) & in_time)
    return matched.withColumn("prediction", threshold_class("p1")).select(*OUTCOME_COLUMNS)


def start_outcomes(scores: DataFrame, applications: DataFrame, folder: str, checkpoint: str, **settings) -> StreamingQuery:
    """Append matches to the Parquet table ``folder``, each exactly once, also after a restart."""
    with state_on_disk(scores.sparkSession):
        writer = match_outcomes(scores, applications, **settings).writeStream.format("parquet").outputMode("append")
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(folder)
