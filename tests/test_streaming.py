"""Streaming jobs: several batches, a stop and a restart, and the batch answer."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from credence.operators import models, prepare
from credence.plans import common, intake, monitoring
from credence.sources import intake as intake_source
from credence.streaming import application_scoring, intake_quarantine, prediction_counts
from credence.streaming.sources import parquet_stream, run_available
from tests.conftest import data_dir, rows_of

SF = "sf0.01"


def _cut(table_file: str, out_dir: str, parts: int, seed: int) -> list[str]:
    """Write the table's rows, shuffled, as ``parts`` Parquet files; return their paths in order."""
    table = pq.read_table(table_file)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    staged = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.take(order[i::parts]), path)
        staged.append(path)
    return staged


def _arrive(staged: list[str], source: str) -> None:
    for path in staged:
        os.replace(path, os.path.join(source, os.path.basename(path)))


@pytest.fixture()
def folders(tmp_path):
    names = ["staging", "source", "out"]
    for n in names:
        (tmp_path / n).mkdir()
    return {n: str(tmp_path / n) for n in names} | {"checkpoint": str(tmp_path / "checkpoint")}


def test_intake_quarantine_survives_restart(spark, folders):
    folder = data_dir(SF)
    staged = _cut(f"{folder}/intake_lines.parquet", folders["staging"], 6, seed=1)
    _arrive(staged[:3], folders["source"])
    schema = spark.read.parquet(f"{folder}/intake_lines.parquet").schema

    def run():
        lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folders["source"])
        run_available(intake_quarantine.start_quarantine(lines, folders["out"], folders["checkpoint"]))

    run()
    _arrive(staged[3:], folders["source"])
    run()
    got = rows_of(intake_quarantine.file_counts(spark, folders["out"]).collect())

    lines = spark.read.parquet(f"{folder}/intake_lines.parquet")
    parsed = intake_source.parse_lines(lines)
    want = (
        lines.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(parsed.groupBy("file_name").agg(
            F.count_if(F.col("reason").isNull()).alias("good_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        ), "file_name")
        .select("file_name", "good_lines", "bad_lines", F.lit(1).cast("long").alias("header_lines"))
    )
    assert got == rows_of(want.collect())
    for _, good, bad, header in got:
        assert good > 0 and header == 1
    quarantined = rows_of(intake_quarantine.quarantined_lines(spark, folders["out"]).select("file_name", "line_no", "reason").collect())
    assert quarantined == rows_of(intake_source.bad_lines(parsed).select("file_name", "line_no", "reason").collect())


def test_lines_wait_for_a_header_that_comes_last(spark, folders):
    # Made-up delivered lines; unpaired quotes hide the commas after them only.
    header = "Loan_ID,Gender,Married,Dependents,Education,Self_Employed,ApplicantIncome,CoapplicantIncome,LoanAmount,Loan_Amount_Term,Credit_History,Property_Area,Loan_Status"
    good = 'LP1,"Ma,le",Yes,0,Graduate,No,3500,0,100,360,1,Urban,Y'
    lines = [good] * 30 + [good[:-1] + '"Y', '"' + good.replace('"Ma,le"', "Male"), good.replace("360", "n/a"), " "]
    reasons = [None] * 31 + ["field_count", "not_integer:Loan_Amount_Term", "blank"]
    rows = [("late", k + 2, line) for k, line in enumerate(lines)]
    frame = lambda r: spark.createDataFrame(r, "file_name string, line_no long, line string")
    batch = {r["line_no"]: r["reason"] for r in intake_source.parse_lines(frame([*rows, ("late", 1, header)])).collect()}
    assert [batch[k + 2] for k in range(len(lines))] == reasons
    deliveries = [rows[:20], rows[20:], [("late", 1, header), ("never", 2, good)]]
    for number, delivered in enumerate([*deliveries, deliveries[-1]]):  # the last batch is replayed
        intake_quarantine.judge_batch(frame(delivered), folders["out"], min(number, 2))
    assert rows_of(intake_quarantine.file_counts(spark, folders["out"]).collect()) == [("late", 31, 3, 1), ("never", 0, 0, 0)]
    assert intake_quarantine.quarantined_lines(spark, folders["out"]).count() == 3


def test_application_scoring_stream_matches_batch(spark, folders):
    folder = data_dir(SF)
    fitted = common.fit_split_forest(spark, folder)
    types = common.training_types(spark, folder)
    batch = models.score(fitted.model, common.prepared_new_applications(spark, folder), keep=[prepare.ID])
    staged = _cut(f"{folder}/new_applications.parquet", folders["staging"], 4, seed=2)
    _arrive(staged[:2], folders["source"])

    def run():
        stream = parquet_stream(spark, folders["source"], max_files_per_trigger=1)
        scored = application_scoring.scoring_stream(fitted.model, stream, types)
        run_available(application_scoring.start_scoring(scored, folders["out"], folders["checkpoint"]))

    run()
    _arrive(staged[2:], folders["source"])
    run()
    run()  # A restart with nothing new writes nothing twice.
    got = rows_of(spark.read.parquet(folders["out"]).collect())
    assert got == rows_of(batch.collect())


def test_prediction_counts_stream_counts_redeliveries_once(spark, folders):
    folder = data_dir(SF)
    staged = _cut(f"{folder}/model_scores.parquet", folders["staging"], 5, seed=3)
    _arrive(staged[:2], folders["source"])

    def run():
        stream = parquet_stream(spark, folders["source"], max_files_per_trigger=1)
        run_available(prediction_counts.start_counts(stream, folders["out"], folders["checkpoint"]))

    run()
    _arrive(staged[2:], folders["source"])
    run()
    got = rows_of(prediction_counts.latest_counts(spark, folders["out"]).collect())
    assert got == rows_of(monitoring.prediction_distribution(spark, folder).collect())


def test_registered_streaming_jobs(spark):
    folder = data_dir("sf0.001")
    counts = intake_quarantine.streaming_intake_quarantine(spark, folder).collect()
    lines = spark.read.parquet(f"{folder}/intake_lines.parquet").groupBy("file_name").count().collect()
    sizes = {r["file_name"]: r["count"] for r in lines}
    assert {r["file_name"] for r in counts} == set(sizes)
    for r in counts:
        assert r["good_lines"] + r["bad_lines"] + r["header_lines"] == sizes[r["file_name"]]
    good = intake.csv_intake_parse(spark, folder).count()
    assert sum(r["good_lines"] for r in counts) == good


def test_prediction_counts_with_bounded_dedupe_state(spark, folders):
    folder = data_dir(SF)
    staged = _cut(f"{folder}/model_scores.parquet", folders["staging"], 3, seed=4)
    _arrive(staged, folders["source"])
    stream = parquet_stream(spark, folders["source"], max_files_per_trigger=1)
    run_available(prediction_counts.start_counts(stream, folders["out"], folders["checkpoint"], dedupe_within="3650 days"))
    got = rows_of(prediction_counts.latest_counts(spark, folders["out"]).collect())
    assert got == rows_of(monitoring.prediction_distribution(spark, folder).collect())
