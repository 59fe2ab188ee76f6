"""Raise an alarm when a deployed model's share of rejections shifts.

The stream counts each model's scores and rejections per day. Once a day is
complete, its counts go to a control chart kept per model: two sums, one for
shifts up and one for shifts down, that gather how far days lie from the
model's own baseline. A lasting shift drives one of them over the limit within
days, while single odd days fade away.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Iterator
from math import sqrt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from credence.functions.columns import class_probability, threshold_class
from credence.operators.evaluate import PROBABILITIES
from credence.streaming.sources import state_on_disk

BASELINE_DAYS = 90
SLACK = 0.5
LIMIT = 10.0
ALARMS = "model_name string, day date, direction string, baseline double, reject_share double"
# Days in the baseline, their scores and rejections, and the two sums.
FRESH_CHART = (0, 0, 0, 0.0, 0.0)


def follow(chart: tuple, days: Iterable[tuple]) -> tuple[tuple, list[tuple]]:
    """Take (day, scores, rejections) in order of day; return the new chart and (day, direction, baseline, share) per alarm."""
    alarms = []
    for day, n, k in days:
        learned, scores, rejections, up, down = chart
        if learned < BASELINE_DAYS:
            chart = (learned + 1, scores + n, rejections + k, up, down)
            continue
        b = rejections / scores
        z = (k - b * n) / sqrt(b * (1 - b) * n) if 0 < b < 1 else 0.0
        up, down = max(0.0, up + z - SLACK), max(0.0, down - z - SLACK)
        chart = (learned, scores, rejections, up, down)
        if max(up, down) > LIMIT:
            alarms.append((day, "up" if up > LIMIT else "down", b, k / n))
            chart = FRESH_CHART
    return chart, alarms


class ShareChart(StatefulProcessor):
    """One model's control chart.

    Complete days wait in state until all rows of the batch are in; a timer then
    takes them in order, whatever order they came in.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "day int", "scores long, rejections long")
        self.chart = handle.getValueState("chart", "learned int, scores long, rejections long, up double, down double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        for row in rows:
            self.waiting.updateValue((row.day,), (row.scores, row.rejections))
        self.handle.registerTimer(0)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        days = sorted((day[0], *counts) for day, counts in self.waiting.iterator())
        chart, alarms = follow(tuple(self.chart.get() or FRESH_CHART), days)
        self.chart.update(chart)
        self.waiting.clear()
        first = datetime.date(1970, 1, 1)
        for day, direction, baseline, share in alarms:
            day = first + datetime.timedelta(days=day)
            yield Row(model_name=key[0], day=day, direction=direction, baseline=baseline, reject_share=share)

    def close(self) -> None:
        pass


def share_alarms(scores: DataFrame, delay: str = "1 hour") -> DataFrame:
    """(model_name, day, direction, baseline, reject_share): one row per alarm, over a stream of scores.

    Days are UTC days and count once the watermark, ``delay`` behind the latest
    scored_at, has passed them. Copies of a score_id count once; scores without a
    number under class '1' are skipped.
    """
    p1 = class_probability(F.col(PROBABILITIES), "1").alias("p1")
    rows = scores.select("score_id", "model_name", "scored_at", p1).where(F.col("p1").isNotNull() & ~F.isnan("p1"))
    rows = rows.withWatermark("scored_at", delay).dropDuplicates(["score_id", "scored_at"])
    days = rows.groupBy(F.window("scored_at", "1 day"), "model_name").agg(
        F.count(F.lit(1)).alias("scores"), F.sum(threshold_class("p1")).alias("rejections")
    )
    day = F.floor(F.unix_seconds("window.start") / 86400).cast("int").alias("day")
    days = days.select("model_name", F.window_time("window").alias("ended_at"), day, "scores", "rejections")
    return days.groupBy("model_name").transformWithState(ShareChart(), ALARMS, "Append", "EventTime")


def start_alarms(scores: DataFrame, folder: str, checkpoint: str, delay: str = "1 hour") -> StreamingQuery:
    """Append alarms to the Parquet table ``folder``, each exactly once, also after a restart."""
    with state_on_disk(scores.sparkSession):
        writer = share_alarms(scores, delay).writeStream.format("parquet").outputMode("append")
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(folder)
