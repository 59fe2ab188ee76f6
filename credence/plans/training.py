"""Jobs that fit, score and compare models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import class_probability
from credence.operators import evaluate, explain, features, models, prepare, split
from credence.operators.joins import skew_safe_join
from credence.plans import common
from credence.session import materialize, run_folder
from credence.sources.csv_files import read_csv_table


def _side_accuracy(scored: DataFrame) -> DataFrame:
    return models.accuracy_by(scored, "side").select("side", "rows", "accuracy")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 50-tree forest on train; accuracy on train and held-out test."""
    fitted = common.fit_split_forest(spark, data_dir)
    return _side_accuracy(models.score(fitted.model, fitted.split, keep=["side", "label"]))


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 50 rounds of boosted trees on train; accuracy on train and test."""
    rows = common.written_split(spark, data_dir)
    cols = common.model_columns(rows.drop("side"))
    model = models.fit_boosted(common.train_side(rows), cols, max_iter=50, seed=common.SEED)
    return _side_accuracy(models.score(model, rows, keep=["side", "label"]))


def score_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split row with the forest's prediction and class-1 probability."""
    fitted = common.fit_split_forest(spark, data_dir)
    return models.score(fitted.model, fitted.split)


def score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """New applications cast to training types and scored by the forest."""
    fitted = common.fit_split_forest(spark, data_dir)
    rows = common.prepared_new_applications(spark, data_dir, keep=["branch_code"])
    return models.score(fitted.model, rows, keep=[prepare.ID, "branch_code"])


def score_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every new application with the forest and write the predictions.

    Writes the predictions table and the predicted-class counts; returns
    the written predictions.
    """
    folder = run_folder(spark, "score_new_applications")
    fitted = common.fit_split_forest(spark, data_dir)
    rows = common.prepared_new_applications(spark, data_dir)
    scored = models.score(fitted.model, rows, keep=[prepare.ID])
    written = materialize(scored, f"{folder}/predictions")
    written.groupBy("prediction").count().write.parquet(f"{folder}/prediction_counts")
    return written


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every new application that the forest rejects, the form fields that weigh against it.

    Columns: id, p1, reasons (fields, heaviest first) and weights (by how much
    p1 falls when that field alone takes its typical value).
    """
    fitted = common.fit_split_forest(spark, data_dir)
    rows = common.prepared_new_applications(spark, data_dir)
    return explain.rejection_reasons(fitted.model, rows, prepare.FORM_FIELDS, keep=[prepare.ID])


def forest_train_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forest job: prepare, split, fit, and confusion counts per side.

    Side 'new' scores every new application (label null). The labelled
    sides are scored in one pass and their small confusion table is
    written; the side reports are derived from it without another pass:
    class counts overall and per side, and the error (1 - accuracy) per
    side. The test encoding audit of Gender needs only the indexer.
    """
    folder = run_folder(spark, "forest_train_report")
    fitted = common.fit_split_forest(spark, data_dir)
    labelled = models.score(fitted.model, fitted.split, keep=["side", "label"])
    confusion = materialize(labelled.groupBy("side", "label", "prediction").count(), f"{folder}/confusion")
    per_side = confusion.groupBy(F.col("side").alias("scope"), "label").agg(F.sum("count").alias("count"))
    overall = confusion.groupBy("label").agg(F.sum("count").alias("count")).select(
        F.lit("all").alias("scope"), "label", "count"
    )
    per_side.unionByName(overall).write.parquet(f"{folder}/class_distribution")
    right = F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)
    confusion.groupBy("side").agg(
        F.sum("count").alias("rows"), (F.sum(right) / F.sum("count")).alias("accuracy")
    ).withColumn("error", F.lit(1.0) - F.col("accuracy")).write.parquet(f"{folder}/error_by_side")
    indexer = features.index_stages(fitted.model)
    audit = indexer.transform(common.test_side(fitted.split).select("Gender")).groupBy("Gender", "GenderIndex").count()
    audit.write.parquet(f"{folder}/encoding_audit")
    new = models.score(fitted.model, common.prepared_new_applications(spark, data_dir), keep=[])
    new_counts = new.groupBy("prediction").count().select(
        F.lit("new").alias("side"), F.lit(None).cast("int").alias("label"), "prediction", "count"
    )
    return confusion.unionByName(new_counts)


def _inner_split(spark: SparkSession, data_dir: str):
    rows = common.with_inner_split(common.written_split(spark, data_dir))
    inner = rows.where(F.col("split") != F.lit(split.TEST))
    cols = common.model_columns(rows.drop("side", "split"))
    train = inner.where(F.col("split") == F.lit(split.TRAIN))
    validation = inner.where(F.col("split") == F.lit(split.VALIDATION))
    return inner, train, validation, cols


def gbm_detailed_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on a text label; per validation row its class and probability map."""
    _, train, validation, cols = _inner_split(spark, data_dir)
    model, classes = models.fit_text_label_boosted(train, cols, max_iter=50, seed=common.SEED)
    rows = validation.withColumn("label_text", F.col(prepare.LABEL).cast("string"))
    out = models.detailed_prediction(model, classes, rows, keep=[prepare.ID, "label_text"])
    return out.select(prepare.ID, F.col("label_text").alias("label"), "prediction", "detailed_prediction")


def boosted_probability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole boosted-tree job: per validation row, class probabilities.

    Side reports: class counts of inner train and validation, confusion
    counts on validation, and previews of each predicted class and each
    error kind.
    """
    folder = run_folder(spark, "boosted_probability_report")
    inner, train, validation, cols = _inner_split(spark, data_dir)
    inner.groupBy("split", prepare.LABEL).count().write.parquet(f"{folder}/class_counts")
    model, classes = models.fit_text_label_boosted(train, cols, max_iter=50, seed=common.SEED)
    detailed = models.detailed_prediction(model, classes, validation, keep=[prepare.ID, prepare.LABEL])
    probs = F.col(evaluate.PROBABILITIES)
    flat = detailed.select(
        prepare.ID,
        prepare.LABEL,
        F.col("prediction").cast("int").alias("prediction"),
        F.map_keys(probs).alias("keys"),
        F.map_values(probs).alias("values"),
        class_probability(probs, "0").alias("p0"),
        class_probability(probs, "1").alias("p1"),
    )
    written = materialize(flat, f"{folder}/probabilities")
    evaluate.confusion_counts(written, group=[]).write.parquet(f"{folder}/confusion_counts")
    evaluate.preview(written, 5, [prepare.ID], per="prediction").write.parquet(f"{folder}/preview_by_class")
    evaluate.preview(evaluate.misclassified(written), 5, [prepare.ID], per="kind").write.parquet(
        f"{folder}/preview_errors"
    )
    return written


def _network_scores(spark: SparkSession, data_dir: str):
    inner, train, validation, cols = _inner_split(spark, data_dir)
    model = models.fit_network(train, cols, hidden=(200, 200), max_iter=10, seed=common.SEED)
    scored = models.score(model, inner, keep=[prepare.ID, "split", prepare.LABEL])
    return model, scored, cols


def _logloss(label: str = prepare.LABEL) -> F.Column:
    p_true = F.when(F.col(label) == 1, F.col("p1")).otherwise(F.lit(1.0) - F.col("p1"))
    return F.avg(-F.log(F.greatest(p_true, F.lit(1e-15))))


def mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network 200-200 on inner train; rows, accuracy and log loss per split."""
    _, scored, _ = _network_scores(spark, data_dir)
    right = (F.col(prepare.LABEL) == F.col("prediction")).cast("double")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"), _logloss().alias("logloss")
    )


def neural_net_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deep-learning job: per inner-train and validation row, the network's scores.

    Side reports: validation metrics and the network's settings as rows.
    """
    folder = run_folder(spark, "neural_net_report")
    model, scored, _ = _network_scores(spark, data_dir)
    written = materialize(scored.select(prepare.ID, "split", prepare.LABEL, "prediction", "p1"), f"{folder}/scores")
    right = (F.col(prepare.LABEL) == F.col("prediction")).cast("double")
    written.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"), _logloss().alias("logloss")
    ).write.parquet(f"{folder}/metrics")
    models.model_settings(spark, model).write.parquet(f"{folder}/settings")
    return written


def _search(spark: SparkSession, data_dir: str, include=(models.FAMILY_NETWORK,), exclude=()):
    inner, train, validation, cols = _inner_split(spark, data_dir)
    # The search reads inner train and validation once per candidate: keep them on disk.
    folder = run_folder(spark, "model_search")
    train = materialize(train, f"{folder}/train")
    validation = materialize(validation, f"{folder}/validation")
    result = models.search(
        train, validation, cols, evaluate.auc_value, include=list(include), exclude=list(exclude), max_models=10
    )
    return result, validation


def model_search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates fitted by the search with their validation AUC and rank.

    The winner's scores of the validation rows are written aside.
    """
    result, validation = _search(spark, data_dir)
    scores = models.score(result.best_model, validation, keep=[prepare.ID, prepare.LABEL])
    scores.write.parquet(f"{run_folder(spark, 'model_search_leaderboard')}/winner_scores")
    board = spark.createDataFrame(result.leaderboard, "candidate string, family string, auc double")
    return evaluate.rank_by_auc(board, "candidate")


def model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the search's winning candidate."""
    result, validation = _search(spark, data_dir)
    scored = models.score(result.best_model, validation, keep=[prepare.ID, prepare.LABEL])
    return scored.select(prepare.ID, prepare.LABEL, F.lit(result.best_name).alias("winner"), "prediction", "p1")


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature slot of the fitted forest; settings written aside."""
    folder = run_folder(spark, "model_summary")
    fitted = common.fit_split_forest(spark, data_dir)
    models.model_settings(spark, fitted.model).write.parquet(f"{folder}/settings")
    return models.feature_importances(spark, fitted.model, fitted.columns)


def forest_branch_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the fitted forest per branch.

    A test row's branch is the smallest branch code among its id's
    labelled rows. Shows whether a branch (one holds about a tenth of all
    rows) is modelled worse than the rest. The branch lookup is a
    skew-safe join on the id; the per-branch counts combine map-side.
    """
    fitted = common.fit_split_forest(spark, data_dir)
    test = models.score(fitted.model, common.test_side(fitted.split), keep=[prepare.ID, prepare.LABEL])
    branches = common.applications(spark, data_dir).groupBy(prepare.ID).agg(F.min("branch_code").alias("branch_code"))
    rows = skew_safe_join(test, branches, prepare.ID, "inner")
    right = (F.col(prepare.LABEL) == F.col("prediction")).cast("double")
    return rows.groupBy("branch_code").agg(F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"))


def forest_from_tables(labelled: DataFrame, unlabelled: DataFrame, pins: DataFrame) -> DataFrame:
    """Train the forest on any labelled table and score an unlabelled one with the saved model.

    Rows are prepared, checked for two classes, split and pinned as in
    ``forest_train_report``. The split, the model and the predictions are
    written. Returns row counts per (side, label, prediction); 'new' rows have
    no label.
    """
    spark = labelled.sparkSession
    folder = run_folder(spark, "forest_from_tables")
    split.require_binary(prepare.project_model_columns(labelled).select(prepare.LABEL))
    rows = split.pinned_split(prepare.prepare_rows(labelled), pins, seed=common.SEED, ratio=common.RATIO, check_classes=False)
    rows = materialize(rows, f"{folder}/split", ["side"])
    cols = common.model_columns(rows.drop("side"))
    models.fit_forest(common.train_side(rows), cols, num_trees=50, seed=common.SEED).write().save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    new = common.align_to_training(unlabelled, rows.drop("side").schema)
    predictions = materialize(models.score(model, new, keep=[prepare.ID]), f"{folder}/predictions")
    sides = models.score(model, rows, keep=["side", "label"]).groupBy("side", "label", "prediction").count()
    scored = predictions.groupBy("prediction").count()
    return sides.unionByName(scored.select(F.lit("new").alias("side"), F.lit(None).cast("int").alias("label"), "prediction", "count"))


def forest_from_csv(spark: SparkSession, labelled_path: str, unlabelled_path: str, pins: DataFrame) -> DataFrame:
    """``forest_from_tables`` for CSV files with headers; column types are inferred, empty fields are null."""
    return forest_from_tables(read_csv_table(spark, labelled_path), read_csv_table(spark, unlabelled_path), pins)
