"""Jobs that report on and build the feature vectors."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.vectors import sparse_entries
from credence.operators import features, prepare
from credence.plans import common


def _prepared_columns(spark: SparkSession, data_dir: str) -> features.FeatureColumns:
    return common.model_columns(common.prepared(spark, data_dir))


def categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """String columns of the prepared schema except the id."""
    return features.names_frame(spark, list(_prepared_columns(spark, data_dir).categorical))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of the prepared schema except id and label."""
    return features.names_frame(spark, list(_prepared_columns(spark, data_dir).numeric))


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots of the assembled vector: category indexes, then numerics."""
    return features.layout_frame(spark, _prepared_columns(spark, data_dir))


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's dictionary learned on the train side, plus its null bucket."""
    rows = common.split_rows(spark, data_dir)
    cols = common.model_columns(rows.drop("side"))
    return features.dictionary_report(common.train_side(rows), cols.categorical)


def _unimputed_stages(rows: DataFrame):
    cols = common.model_columns(rows.drop("side"))
    return features.fit_feature_stages(common.train_side(rows), cols, impute=False), cols


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split row's 11-slot vector (nulls as NaN), indexes fitted on train."""
    rows = common.written_split(spark, data_dir)
    stages, _ = _unimputed_stages(rows)
    return stages.transform(rows).select(prepare.ID, "side", features.FEATURES)


def feature_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexers and assembler fitted on train as one unit, applied to test."""
    rows = common.written_split(spark, data_dir)
    stages, cols = _unimputed_stages(rows)
    out = stages.transform(common.test_side(rows))
    return out.select(prepare.ID, prepare.LABEL, *cols.index_columns, features.FEATURES)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows narrowed to a text label and the feature vector."""
    rows = common.written_split(spark, data_dir)
    stages, _ = _unimputed_stages(rows)
    out = stages.transform(common.train_side(rows))
    return out.select(F.col(prepare.LABEL).cast("string").alias(prepare.LABEL), features.FEATURES)


def vector_to_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train vectors as (size, indices, values) of their non-zero slots."""
    rows = common.written_split(spark, data_dir)
    stages, _ = _unimputed_stages(rows)
    out = stages.transform(common.train_side(rows))
    entries = sparse_entries(vector_to_array(F.col(features.FEATURES)))
    return out.select(prepare.ID, entries.alias("e")).select(prepare.ID, "e.size", "e.indices", "e.values")


def encoding_audit(spark: SparkSession, data_dir: str, column: str = "Gender") -> DataFrame:
    """Where each raw value of ``column`` on the test side went after indexing."""
    rows = common.written_split(spark, data_dir)
    stages, _ = _unimputed_stages(rows)
    out = stages.transform(common.test_side(rows))
    return out.groupBy(column, column + features.INDEX_SUFFIX).count()


def vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-cardinality slots of the median-filled train vectors and their value maps."""
    rows = common.written_split(spark, data_dir)
    cols = common.model_columns(rows.drop("side"))
    train = common.train_side(rows)
    stages = features.fit_feature_stages(train, cols, impute=True)
    vectors = stages.transform(train).select(features.FEATURES)
    return features.vector_index_report(spark, features.fit_vector_indexer(vectors))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate train medians of the numeric features with exact non-null counts."""
    rows = common.split_rows(spark, data_dir)
    cols = common.model_columns(rows.drop("side"))
    return features.median_report(common.train_side(rows), cols.numeric)
