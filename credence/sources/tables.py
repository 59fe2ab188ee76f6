"""Read the application tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LABELLED = "loan_applications"
UNLABELLED = "new_applications"
SCORE_LOG = "model_scores"
INTAKE_LINES = "intake_lines"
HOLDOUT_PINS = "holdout_pins"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``; scans prune columns and push filters."""
    return spark.read.parquet(table_path(data_dir, name))
