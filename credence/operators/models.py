"""Training and scoring with MLlib.

A fitted model is one ``PipelineModel``: the feature stages fitted on the
training rows followed by the classifier, so it scores batch and
streaming DataFrames alike and can be saved and loaded. Fits persist their
assembled input for the length of the fit (trees and networks read it
many times) and release it afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import threshold_class
from credence.operators.features import (
    DEFAULT_MAX_BINS,
    FEATURES,
    FILLED_SUFFIX,
    FeatureColumns,
    dictionary_sizes,
    fit_feature_stages,
    profile_columns,
)
from credence.operators.network import NetworkTrainer
from credence.operators.prepare import LABEL
from credence.operators.trees import BoostedTreesTrainer, ForestTrainer

PREDICTION = "prediction"
P1 = "p1"

# Model families a search may draw from.
FAMILY_LOGISTIC = "logistic_regression"
FAMILY_FOREST = "random_forest"
FAMILY_BOOSTED = "boosted_trees"
FAMILY_NETWORK = "neural_network"
ALL_FAMILIES = (FAMILY_LOGISTIC, FAMILY_FOREST, FAMILY_BOOSTED, FAMILY_NETWORK)


def _evenly_dealt(data: DataFrame) -> DataFrame:
    """Equal partitions, a whole number per core: otherwise each of the hundreds of passes waits for a few cores.

    Rows that fit into one partition per core stay as they are.
    """
    cores = data.sparkSession.sparkContext.defaultParallelism
    partitions = data.rdd.getNumPartitions()
    return data.repartition(cores * math.ceil(partitions / cores)) if partitions > cores else data


def _fit_persisted(estimator, data: DataFrame):
    if isinstance(estimator, GBTClassifier):
        data = _evenly_dealt(data)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def tree_bins(feature_model: PipelineModel) -> int:
    """Bins enough for the largest dictionary plus its unknown bucket."""
    sizes = dictionary_sizes(feature_model)
    return max([DEFAULT_MAX_BINS] + [s + 1 for s in sizes])


def fit_features(train: DataFrame, cols: FeatureColumns, impute: bool = True, one_hot: bool = False, scale: bool = False) -> PipelineModel:
    """Profile the training rows once and fit the feature stages from that."""
    profile = profile_columns(train, cols)
    return fit_feature_stages(
        train, profile.columns, impute=impute, one_hot=one_hot, scale=scale, labels=profile.labels, medians=profile.medians
    )


def fit_classifier(
    train: DataFrame,
    cols: FeatureColumns,
    make_estimator,
    label: str = LABEL,
    impute: bool = True,
    one_hot: bool = False,
    scale: bool = False,
    feature_model: PipelineModel | None = None,
) -> PipelineModel:
    """Fit feature stages then a classifier on ``train``; return one pipeline.

    ``make_estimator(feature_model, assembled)`` builds the estimator once
    the feature stages are known (bins and input size depend on them). Stages
    fitted before can be passed in.
    """
    feature_model = feature_model or fit_features(train, cols, impute, one_hot, scale)
    assembled = feature_model.transform(train).select(F.col(label).cast("double").alias(label), FEATURES)
    estimator = make_estimator(feature_model, assembled)
    # These trainers keep the rows in a form of their own.
    model = estimator.fit(assembled) if isinstance(estimator, (NetworkTrainer, BoostedTreesTrainer, ForestTrainer)) else _fit_persisted(estimator, assembled)
    return PipelineModel(stages=list(feature_model.stages) + [model])


def forest(num_trees: int = 50, seed: int = 42, max_depth: int = 5, label: str = LABEL):
    """A random-forest builder: gini, depth 5, bins sized to the dictionaries; trained on counted bins (see ``ForestTrainer``)."""

    def make(feature_model, assembled):
        return ForestTrainer(
            RandomForestClassifier(
                labelCol=label,
                featuresCol=FEATURES,
                numTrees=num_trees,
                maxDepth=max_depth,
                maxBins=tree_bins(feature_model),
                seed=seed,
            )
        )

    return make


def boosted(max_iter: int = 50, seed: int = 42, max_depth: int = 5, label: str = LABEL):
    """A gradient-boosted-trees builder; the training runs on counted bins (see ``BoostedTreesTrainer``)."""

    def make(feature_model, assembled):
        return BoostedTreesTrainer(
            GBTClassifier(
                labelCol=label,
                featuresCol=FEATURES,
                maxIter=max_iter,
                maxDepth=max_depth,
                maxBins=tree_bins(feature_model),
                seed=seed,
            )
        )

    return make


def network(hidden: Sequence[int] = (200, 200), max_iter: int = 10, seed: int = 42, label: str = LABEL):
    """A multilayer-perceptron builder with layers [d, *hidden, 2].

    MLlib's network has no L1 penalty; ``max_iter`` counts optimiser
    steps. The training runs in NumPy (see ``NetworkTrainer``), whose matrix
    products are many times faster than the JVM's.
    """

    def make(feature_model, assembled):
        size = assembled.schema[FEATURES].metadata["ml_attr"]["num_attrs"]
        return NetworkTrainer(
            MultilayerPerceptronClassifier(
                labelCol=label,
                featuresCol=FEATURES,
                layers=[int(size), *hidden, 2],
                maxIter=max_iter,
                seed=seed,
            )
        )

    return make


def logistic(reg_param: float = 0.0, max_iter: int = 100, label: str = LABEL):
    def make(feature_model, assembled):
        return LogisticRegression(labelCol=label, featuresCol=FEATURES, regParam=reg_param, maxIter=max_iter)

    return make


def fit_forest(train: DataFrame, cols: FeatureColumns, num_trees: int = 50, seed: int = 42, max_depth: int = 5):
    """Indexers, median imputer, assembler and forest, fitted on train only."""
    return fit_classifier(train, cols, forest(num_trees, seed, max_depth))


def fit_boosted(train: DataFrame, cols: FeatureColumns, max_iter: int = 50, seed: int = 42):
    return fit_classifier(train, cols, boosted(max_iter, seed))


def fit_network(train: DataFrame, cols: FeatureColumns, hidden=(200, 200), max_iter: int = 10, seed: int = 42):
    """Categories one-hot encoded, every feature scaled, then the network."""
    return fit_classifier(train, cols, network(hidden, max_iter, seed), one_hot=True, scale=True)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Apply ``model``; add ``p1`` (probability of class 1) and ``prediction``.

    ``prediction`` is 1 exactly when p1 > 0.5. ``keep`` lists the input
    columns to carry (default: all of them).
    """
    keep = list(df.columns) if keep is None else list(keep)
    scored = model.transform(df)
    p1 = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(*[F.col(c) for c in keep], threshold_class(p1).alias(PREDICTION), p1.alias(P1))


def accuracy_by(scored: DataFrame, group: str, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """(group, rows, accuracy) where accuracy is the share of rows predicted right."""
    right = (F.col(label) == F.col(prediction)).cast("double")
    return scored.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"))


def fit_text_label_boosted(
    train: DataFrame, cols: FeatureColumns, label: str = LABEL, max_iter: int = 50, seed: int = 42
) -> tuple[PipelineModel, list[str]]:
    """Boosted trees on a text class label ('0', '1').

    The label is indexed in value order so index i is the i-th class name;
    returns the pipeline and the class names in index order.
    """
    text = train.withColumn("label_text", F.col(label).cast("string"))
    indexer = StringIndexer(inputCol="label_text", outputCol="label_index", stringOrderType="alphabetAsc").fit(text)
    indexed = indexer.transform(text)
    model = fit_classifier(indexed, cols, boosted(max_iter, seed, label="label_index"), label="label_index")
    return model, list(indexer.labels)


def detailed_prediction(model: PipelineModel, classes: Sequence[str], df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score and return the predicted class name and a class-to-probability map."""
    scored = model.transform(df)
    names = F.array(*[F.lit(c) for c in classes])
    probs = vector_to_array(F.col("probability"))
    return scored.select(
        *[F.col(c) for c in keep],
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("prediction"),
        F.struct(F.map_from_arrays(names, probs).alias("probabilities")).alias("detailed_prediction"),
    )


def model_settings(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(name, value) of every explicitly set or default parameter of the classifier."""
    clf = model.stages[-1]
    rows = [(p.name, str(v)) for p, v in sorted(clf.extractParamMap().items(), key=lambda kv: kv[0].name)]
    return spark.createDataFrame(rows, "name string, value string")


def feature_importances(spark: SparkSession, model: PipelineModel, cols: FeatureColumns) -> DataFrame:
    """(slot, name, importance) of the tree model, named by the feature layout.

    The fit leaves out numeric columns without a training value; such a slot
    has importance 0, and the others keep their own.
    """
    inputs = next(s for s in model.stages if isinstance(s, VectorAssembler)).getInputCols()
    importances = dict(zip(inputs, model.stages[-1].featureImportances.toArray().tolist()))
    sources = {name: name if kind == "category" else name + FILLED_SUFFIX for _, name, kind in cols.layout()}
    rows = [(slot, name, importances.get(sources[name], 0.0)) for slot, name, _ in cols.layout()]
    return spark.createDataFrame(rows, "slot int, name string, importance double")


@dataclass
class Candidate:
    name: str
    family: str
    build: object
    one_hot: bool = False
    scale: bool = False


def candidates(families: Sequence[str]) -> list[Candidate]:
    """The search space, in the order candidates are tried, per family."""
    grid = {
        FAMILY_LOGISTIC: [
            Candidate(f"logistic_reg{r}", FAMILY_LOGISTIC, logistic(r), one_hot=True, scale=True)
            for r in (0.0, 0.01, 0.1)
        ],
        FAMILY_FOREST: [
            Candidate(f"forest_{n}_d{d}", FAMILY_FOREST, forest(n, 42, d)) for n, d in ((50, 5), (100, 8), (20, 3))
        ],
        FAMILY_BOOSTED: [
            Candidate(f"boosted_{n}_d{d}", FAMILY_BOOSTED, boosted(n, 42, d)) for n, d in ((20, 3), (50, 5))
        ],
        FAMILY_NETWORK: [
            Candidate(f"network_{'x'.join(map(str, h))}_i{i}", FAMILY_NETWORK, network(h, i), one_hot=True, scale=True)
            for h, i in (
                ((200, 200), 10),
                ((100,), 10),
                ((50, 50), 20),
                ((200,), 20),
                ((100, 100), 30),
                ((20,), 50),
                ((200, 200), 30),
                ((50,), 100),
                ((100, 50), 50),
                ((10,), 100),
            )
        ],
    }
    chosen = [grid[f] for f in ALL_FAMILIES if f in families]
    # Interleave families so an early stop still sees each of them.
    order: list[Candidate] = []
    for i in range(max((len(g) for g in chosen), default=0)):
        order += [g[i] for g in chosen if i < len(g)]
    return order


def allowed_families(include: Sequence[str] | None = None, exclude: Sequence[str] | None = None) -> list[str]:
    """Families left after the include list (default: all) and the exclude list."""
    unknown = set(include or ()) | set(exclude or ())
    unknown -= set(ALL_FAMILIES)
    if unknown:
        raise ValueError(f"unknown model families: {sorted(unknown)}")
    base = list(include) if include else list(ALL_FAMILIES)
    return [f for f in ALL_FAMILIES if f in base and f not in set(exclude or ())]


@dataclass
class SearchResult:
    leaderboard: list[tuple[str, str, float | None]] = field(default_factory=list)
    best_name: str | None = None
    best_model: PipelineModel | None = None


def search(
    train: DataFrame,
    validation: DataFrame,
    cols: FeatureColumns,
    auc_of,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
    max_models: int = 10,
    stopping_rounds: int = 3,
) -> SearchResult:
    """Fit candidates in order until ``max_models`` or no AUC gain for ``stopping_rounds``.

    Feature stages are fitted once per encoding and shared by its candidates.

    ``auc_of(scored_validation)`` returns the validation AUC of one
    candidate. Only the leaderboard and the fitted models reach the driver.
    """
    families = allowed_families(include, exclude)
    if not families:
        raise ValueError("include and exclude leave no model family to search")
    result = SearchResult()
    best_auc = None
    since_gain = 0
    first = None
    encodings: dict[tuple[bool, bool], PipelineModel] = {}
    for cand in candidates(families)[:max_models]:
        encoding = (cand.one_hot, cand.scale)
        if encoding not in encodings:
            encodings[encoding] = fit_features(train, cols, one_hot=cand.one_hot, scale=cand.scale)
        model = fit_classifier(train, cols, cand.build, feature_model=encodings[encoding])
        first = first or (cand.name, model)
        auc = auc_of(score(model, validation))
        result.leaderboard.append((cand.name, cand.family, auc))
        if auc is not None and (best_auc is None or auc > best_auc):
            best_auc, since_gain = auc, 0
            result.best_name, result.best_model = cand.name, model
        else:
            since_gain += 1
            if since_gain >= stopping_rounds:
                break
    if result.best_model is None and first is not None:
        # No candidate had a defined AUC (validation lacks a class): keep the first.
        result.best_name, result.best_model = first
    return result
