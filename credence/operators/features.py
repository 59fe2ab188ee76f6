"""Features derived from a table's schema.

Categorical columns are the string columns, numeric columns the numeric
and boolean ones; ids, labels, timestamps, dates and arrays never become
features. The feature vector holds the category indexes first, then the
numerics, each in schema order. Dictionaries are learned from training
rows only: most frequent value first, ties by value in code-point order,
with null and unseen values sharing one extra index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.operators.prepare import ID, LABEL
from credence.operators.ranking import rank_in_groups
from credence.session import materialize, run_folder

FEATURES = "features"
INDEX_SUFFIX = "Index"
FILLED_SUFFIX = "_filled"
# Trees need one bin per category plus the unknown bucket; 32 is MLlib's default.
DEFAULT_MAX_BINS = 32
# Relative error of the approximate medians used to fill numeric nulls.
MEDIAN_RELATIVE_ERROR = 0.0005


@dataclass(frozen=True)
class FeatureColumns:
    """The columns a model uses, in vector order."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def index_columns(self) -> list[str]:
        return [c + INDEX_SUFFIX for c in self.categorical]

    @property
    def filled_columns(self) -> list[str]:
        return [c + FILLED_SUFFIX for c in self.numeric]

    def layout(self) -> list[tuple[int, str, str]]:
        """(slot, name, kind) of every vector slot."""
        slots = [(c + INDEX_SUFFIX, "category") for c in self.categorical]
        slots += [(c, "numeric") for c in self.numeric]
        return [(i, name, kind) for i, (name, kind) in enumerate(slots)]


def categorical_columns(schema: T.StructType, exclude: Sequence[str] = (ID, LABEL)) -> list[str]:
    """String columns, in schema order, minus ``exclude``."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(schema: T.StructType, exclude: Sequence[str] = (ID, LABEL)) -> list[str]:
    """Numeric and boolean columns, in schema order, minus ``exclude``.

    Timestamps, dates, strings, arrays and maps never qualify, so a
    numeric id or a load time cannot leak into the features by type alone.
    """
    ok = (T.NumericType, T.BooleanType)
    return [f.name for f in schema.fields if isinstance(f.dataType, ok) and f.name not in exclude]


def feature_columns(schema: T.StructType, exclude: Sequence[str] = (ID, LABEL)) -> FeatureColumns:
    return FeatureColumns(tuple(categorical_columns(schema, exclude)), tuple(numeric_columns(schema, exclude)))


def names_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(position, name) rows for a list of chosen column names."""
    schema = "position int, name string"
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], schema)


def layout_frame(spark: SparkSession, cols: FeatureColumns) -> DataFrame:
    """(slot, name, kind) rows describing the assembled vector."""
    return spark.createDataFrame(cols.layout(), "slot int, name string, kind string")


def string_indexer(categorical: Sequence[str]) -> StringIndexer:
    """One indexer for all categorical columns: a single pass learns every dictionary."""
    return StringIndexer(
        inputCols=list(categorical),
        outputCols=[c + INDEX_SUFFIX for c in categorical],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def dictionary_report(train: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """(column, value, index, count) of every learned dictionary entry.

    Adds one row per column for null with index equal to the dictionary
    size. Computed as a Spark aggregation over (column, value) pairs, ranked
    by a distributed sort, so a dictionary may have any number of entries.
    """
    pairs = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in categorical])).alias("p")
    ).select("p.column", "p.value")
    counts = materialize(pairs.groupBy("column", "value").count(), run_folder(train.sparkSession, "dictionaries"))
    entries = counts.where(F.col("value").isNotNull())
    ranked = rank_in_groups(entries, "column", [F.col("count").desc(), F.col("value").asc()])
    ranked = ranked.select("column", "value", F.col("rank").cast("double").alias("index"), "count")
    sizes = entries.groupBy("column").agg(F.count(F.lit(1)).cast("double").alias("size"))
    nulls = (
        sizes.join(counts.where(F.col("value").isNull()).select("column", "count"), "column", "left")
        .select(
            "column",
            F.lit(None).cast("string").alias("value"),
            F.col("size").alias("index"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )
    columns = train.sparkSession.createDataFrame([(c,) for c in categorical], "column string")
    # Columns with no non-null value on train have an empty dictionary.
    empty = columns.join(sizes, "column", "left_anti").join(
        counts.where(F.col("value").isNull()).select("column", "count"), "column", "left"
    ).select(
        "column",
        F.lit(None).cast("string").alias("value"),
        F.lit(0.0).alias("index"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return ranked.unionByName(nulls).unionByName(empty)


def assembler(inputs: Sequence[str], output: str = FEATURES) -> VectorAssembler:
    """Pack columns into one vector; a null becomes NaN and the row is kept."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid="keep")


def median_imputer(numeric: Sequence[str]) -> Imputer:
    """Fill numeric nulls with approximate training medians."""
    return Imputer(
        inputCols=list(numeric),
        outputCols=[c + FILLED_SUFFIX for c in numeric],
        strategy="median",
        relativeError=MEDIAN_RELATIVE_ERROR,
    )


@dataclass(frozen=True)
class ColumnProfile:
    """What one pass over the training rows learns: usable columns, dictionaries, medians."""

    columns: FeatureColumns
    labels: tuple[tuple[str, ...], ...]
    medians: tuple[float, ...] = ()


def profile_columns(train: DataFrame, cols: FeatureColumns) -> ColumnProfile:
    """Learn every dictionary and each numeric column's median in one pass.

    Columns are stacked into (column, value) pairs, numerics reduced to
    'present' with their value carried for a mergeable quantile sketch,
    and counted with a map-side partial aggregation, so the shuffle holds
    distinct pairs only. The dictionaries reach the driver, as an indexer
    keeps them there; leave ids and free text out of ``cols``. Numeric
    columns without a non-null value are left out, as they have no median.
    """
    if not cols.categorical and not cols.numeric:
        return ColumnProfile(cols, ())
    none = F.lit(None).cast("double")
    pairs = [
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"), none.alias("x"))
        for c in cols.categorical
    ]
    pairs += [
        F.struct(
            F.lit(c).alias("column"),
            F.when(F.col(c).isNotNull(), F.lit("present")).alias("value"),
            F.col(c).cast("double").alias("x"),
        )
        for c in cols.numeric
    ]
    accuracy = int(round(1.0 / MEDIAN_RELATIVE_ERROR))
    counts = (
        train.select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.column", "p.value", "p.x")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"), F.percentile_approx("x", 0.5, accuracy).alias("median"))
        .persist()
    )
    try:
        sizes = {r["column"]: r["n"] for r in counts.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
        numeric = tuple(c for c in cols.numeric if sizes.get(c, 0) > 0)
        entries: dict[str, list[tuple[int, str]]] = {c: [] for c in cols.categorical}
        medians: dict[str, float] = {}
        for r in counts.where(F.col("column").isin(list(cols.categorical) + list(numeric))).collect():
            if r["column"] in entries:
                entries[r["column"]].append((r["count"], r["value"]))
            else:
                medians[r["column"]] = float(r["median"])
    finally:
        counts.unpersist()
    # Most frequent first; equal counts by value in code-point order.
    labels = tuple(tuple(v for _, v in sorted(entries[c], key=lambda e: (-e[0], e[1]))) for c in cols.categorical)
    return ColumnProfile(FeatureColumns(cols.categorical, numeric), labels, tuple(medians[c] for c in numeric))


def median_filler(numeric: Sequence[str], medians: Sequence[float]) -> SQLTransformer:
    """A saved-with-the-model stage that fills numeric nulls with learned medians."""
    fills = ", ".join(
        f"coalesce(CAST(`{c}` AS DOUBLE), CAST({float(m)!r} AS DOUBLE)) AS `{c}{FILLED_SUFFIX}`"
        for c, m in zip(numeric, medians)
    )
    return SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__")


def column_guard(train: DataFrame, cols: FeatureColumns) -> FeatureColumns:
    """The usable columns of ``cols`` (see ``profile_columns``)."""
    return profile_columns(train, cols).columns


def fit_feature_stages(
    train: DataFrame,
    cols: FeatureColumns,
    impute: bool = True,
    one_hot: bool = False,
    scale: bool = False,
    output: str = FEATURES,
    labels: Sequence[Sequence[str]] | None = None,
    medians: Sequence[float] | None = None,
) -> PipelineModel:
    """Fit indexers (and optionally imputer, one-hot encoder, scaler) on train.

    ``labels`` and ``medians`` are what ``profile_columns`` learned; without
    them a ``StringIndexer`` and an ``Imputer`` learn them in passes of
    their own. Without
    imputation the assembled vector keeps NaN for numeric nulls; with it,
    each null takes the column's training median. Nothing here looks at
    any row but the training rows.
    """
    stages = []
    if cols.categorical:
        if labels is None:
            stages.append(string_indexer(cols.categorical))
        else:
            # One model per column: dictionaries differ in length, and each
            # must keep its own size as its unknown index.
            for c, values in zip(cols.categorical, labels):
                stages.append(
                    StringIndexerModel.from_labels(
                        list(values), inputCol=c, outputCol=c + INDEX_SUFFIX, handleInvalid="keep"
                    )
                )
    numeric = list(cols.numeric)
    if impute and numeric:
        if medians is None:
            stages.append(median_imputer(numeric))
        else:
            stages.append(median_filler(numeric, medians))
        numeric = [c + FILLED_SUFFIX for c in numeric]
    categories = cols.index_columns
    if one_hot and categories:
        stages.append(
            OneHotEncoder(inputCols=categories, outputCols=[c + "Vec" for c in cols.categorical], dropLast=True)
        )
        categories = [c + "Vec" for c in cols.categorical]
    if scale:
        stages.append(assembler(categories + numeric, output + "_raw"))
        stages.append(StandardScaler(inputCol=output + "_raw", outputCol=output, withMean=False, withStd=True))
    else:
        stages.append(assembler(categories + numeric, output))
    return Pipeline(stages=stages).fit(train)


def index_stages(model: PipelineModel) -> PipelineModel:
    """The category indexing stages of a fitted pipeline, as a model of their own."""
    return PipelineModel(stages=[s for s in model.stages if isinstance(s, StringIndexerModel)])


def dictionary_sizes(model: PipelineModel) -> list[int]:
    """Sizes of the learned dictionaries (without the unknown bucket)."""
    return [len(labels) for stage in model.stages if isinstance(stage, StringIndexerModel) for labels in stage.labelsArray]


def fit_vector_indexer(train_vectors: DataFrame, column: str = FEATURES, max_categories: int = 32):
    """Find slots with at most ``max_categories`` values and index them.

    Value 0 keeps index 0 and other values ascend; values unseen on train
    get the next index. The input must be free of NaN.
    """
    return VectorIndexer(
        inputCol=column, outputCol=column + "_indexed", maxCategories=max_categories, handleInvalid="keep"
    ).fit(train_vectors)


def vector_index_report(spark: SparkSession, model) -> DataFrame:
    """(slot, value, index) of each categorical slot's value map."""
    rows = [
        (int(slot), float(value), float(index))
        for slot, mapping in model.categoryMaps.items()
        for value, index in mapping.items()
    ]
    return spark.createDataFrame(rows, "slot int, value double, index double")


def median_report(train: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """(column, non_null, median) of each numeric column, nulls ignored.

    One aggregation pass with a mergeable quantile sketch; the median is an
    actual value whose rank is within ``MEDIAN_RELATIVE_ERROR`` of n/2.
    Columns with no non-null value are left out.
    """
    accuracy = int(round(1.0 / MEDIAN_RELATIVE_ERROR))
    aggs = []
    for c in numeric:
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(F.col(c)).alias("non_null"),
                F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias("median"),
            )
        )
    wide = train.agg(F.array(*aggs).alias("cols"))
    return (
        wide.select(F.explode("cols").alias("c"))
        .select("c.column", "c.non_null", F.col("c.median").cast("double").alias("median"))
        .where(F.col("non_null") > 0)
    )
