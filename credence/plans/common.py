"""Building blocks shared by the jobs: inputs, the prepared split, fitted models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.functions.columns import lossless_cast
from credence.operators import features, models, prepare, split
from credence.session import checkpoint_root, materialize, run_folder
from credence.sources.tables import HOLDOUT_PINS, LABELLED, UNLABELLED, read_table

SEED = 42
INNER_SEED = 43
RATIO = 0.8


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELLED)


def pins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOLDOUT_PINS)


def new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UNLABELLED)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prepared rows of the labelled table."""
    return prepare.prepare_rows(applications(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str, check_classes: bool = True) -> DataFrame:
    """Prepared rows with ``side``: hash split at 0.8, seed 42, pins forced to test.

    The two-class check reads only the status column of the raw table:
    de-duplication never changes which labels occur, so the check needs
    neither the shuffle nor the other columns.
    """
    apps = applications(spark, data_dir)
    if check_classes:
        split.require_binary(prepare.project_model_columns(apps).select(prepare.LABEL))
    return split.pinned_split(
        prepare.prepare_rows(apps), pins(spark, data_dir), seed=SEED, ratio=RATIO, check_classes=False
    )


def written_split(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The pinned split written once (partitioned by side) and read back.

    Without ``folder`` the jobs of one application share a written split for
    as long as its input stays the same. Model fits and reports read the written table, so the de-duplicating
    shuffle runs once and lineage is cut before the many passes of a fit.
    """
    if folder:
        return materialize(split_rows(spark, data_dir), folder, partition_by=["side"])
    key = (spark.sparkContext.applicationId, checkpoint_root(spark), data_dir, _input_state(spark, data_dir))
    if key in _WRITTEN_SPLITS:
        try:
            return spark.read.parquet(_WRITTEN_SPLITS[key])
        except AnalysisException:
            # The checkpoint folder has been cleaned since; write the split again.
            pass
    _WRITTEN_SPLITS[key] = run_folder(spark, "split")
    return materialize(split_rows(spark, data_dir), _WRITTEN_SPLITS[key], partition_by=["side"])


# Splits written by this application, by the state of their input.
_WRITTEN_SPLITS: dict[tuple, str] = {}


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Changes when a file of the labelled table or a pin does; reads no column of the table."""
    file = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = applications(spark, data_dir).select(*file).distinct()
    both = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in (files, pins(spark, data_dir))]
    return tuple(value for row in both for value in row)


def train_side(df: DataFrame) -> DataFrame:
    return df.where(F.col("side") == F.lit(split.TRAIN))


def test_side(df: DataFrame) -> DataFrame:
    return df.where(F.col("side") == F.lit(split.TEST))


def with_inner_split(df: DataFrame) -> DataFrame:
    """Add ``split``: train rows become 'train' or 'validation' by u(43) < 0.8."""
    return split.nested_split(df, seed=INNER_SEED, ratio=RATIO)


def model_columns(df: DataFrame) -> features.FeatureColumns:
    """Feature columns of a prepared table: strings and numerics minus id and label."""
    return features.feature_columns(df.schema, exclude=(prepare.ID, prepare.LABEL, "side", "split", "u"))


@dataclass
class FittedForest:
    model: PipelineModel
    split: DataFrame
    columns: features.FeatureColumns


def fit_split_forest(spark: SparkSession, data_dir: str) -> FittedForest:
    """The 50-tree forest (seed 42) fitted on the train side of the written split."""
    rows = written_split(spark, data_dir)
    cols = model_columns(rows.drop("side"))
    model = models.fit_forest(train_side(rows), cols, num_trees=50, seed=SEED)
    return FittedForest(model, rows, cols)


def training_types(spark: SparkSession, data_dir: str) -> T.StructType:
    """Schema of prepared training rows (no job runs; only the plan is analysed)."""
    return prepared(spark, data_dir).schema


def align_to_training(df: DataFrame, target: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Cast each model column of ``df`` to its training type; lossy casts fail.

    Credit_History stored as double 1.0 / 0.0 becomes '1' / '0', so it
    indexes like the training values. Columns in ``keep`` ride along.
    """
    source = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = []
    for f in target.fields:
        if f.name == prepare.LABEL or f.name not in source:
            continue
        cols.append(lossless_cast(f.name, source[f.name], f.dataType.simpleString(), f.name).alias(f.name))
    cols += [F.col(c) for c in keep or [] if c not in {f.name for f in target.fields}]
    return df.select(*cols)


def prepared_new_applications(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Every new application (duplicates kept) with training column types."""
    return align_to_training(new_applications(spark, data_dir), training_types(spark, data_dir), keep)
