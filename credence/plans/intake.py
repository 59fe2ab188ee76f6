"""Jobs over delivered CSV files stored one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators import models, prepare, split
from credence.plans import common
from credence.session import materialize, run_folder
from credence.sources import intake
from credence.sources.tables import INTAKE_LINES, read_table


def intake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INTAKE_LINES)


def parse_and_write(spark: SparkSession, lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse once and write good and quarantined lines in a single pass.

    The parsed lines are written partitioned by quality, then read back
    as the typed table and the quarantine table.
    """
    parsed = intake.parse_lines(lines).withColumn(
        "quality", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
    )
    written = materialize(parsed, f"{folder}/parsed", partition_by=["quality"])
    good = intake.good_lines(written.where(F.col("quality") == "good").drop("quality"))
    bad = intake.bad_lines(written.where(F.col("quality") == "bad").drop("quality"))
    return good, bad


def csv_intake_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every good data line; bad lines go to a quarantine table."""
    folder = run_folder(spark, "csv_intake_parse")
    good, _ = parse_and_write(spark, intake_lines(spark, data_dir), folder)
    return good


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types inferred over all delivered files whose name says that they are labelled."""
    return intake.infer_column_types(intake_lines(spark, data_dir).where(F.col("file_name").contains("/labelled_")))


def csv_forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest job fed by delivered files: labelled files train, unlabelled are scored.

    No pins. Writes the predictions for unlabelled files next to the
    quarantine; returns confusion counts per side ('new' has a null label).
    """
    folder = run_folder(spark, "csv_forest_report")
    good, _ = parse_and_write(spark, intake_lines(spark, data_dir), folder)
    with_status = intake.labelled_files(intake_lines(spark, data_dir))
    labelled = intake.in_files(good, with_status)
    split.require_binary(prepare.project_model_columns(labelled).select(prepare.LABEL))
    labelled = prepare.prepare_rows(labelled)
    rows = materialize(
        split.random_split(labelled, seed=common.SEED, ratio=common.RATIO).drop("u"), f"{folder}/split", ["side"]
    )
    cols = common.model_columns(rows.drop("side"))
    model = models.fit_forest(common.train_side(rows), cols, num_trees=50, seed=common.SEED)
    unlabelled = prepare.project_model_columns(intake.in_files(good, with_status, "left_anti"), status=None)
    predictions = materialize(
        models.score(model, unlabelled, keep=[prepare.ID]), f"{folder}/predictions"
    )
    per_side = models.score(model, rows, keep=["side", "label"]).groupBy("side", "label", "prediction").count()
    new = predictions.groupBy("prediction").count().select(
        F.lit("new").alias("side"), F.lit(None).cast("int").alias("label"), "prediction", "count"
    )
    return per_side.unionByName(new)


def intake_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file and outcome ('good' or a quarantine reason), its data lines.

    The batch counterpart of the intake stream's per-file counts, split by
    reason so a bad delivery shows what went wrong. Computed in the same
    single parsing pass as the typed table.
    """
    parsed = intake.parse_lines(intake_lines(spark, data_dir))
    outcome = F.coalesce(F.col("reason"), F.lit("good"))
    return parsed.groupBy("file_name", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))
