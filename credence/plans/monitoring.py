"""Jobs over the log of scores made by deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import class_probability, threshold_class, utc_month
from credence.operators import calibrate, evaluate, prepare, resample, slices
from credence.plans import common
from credence.session import materialize, run_folder
from credence.sources.tables import SCORE_LOG, read_table

SCORED_COLUMNS = ["score_id", "model_name", prepare.ID, prepare.LABEL, "prediction", "p1"]


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_LOG)


def scored(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """One row per score_id with a map and a known application, labelled."""
    return evaluate.scored_rows(score_log(spark, data_dir), common.applications(spark, data_dir), extra=extra)


def probability_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged row's class names in stored order (null map gives null)."""
    return score_log(spark, data_dir).select("score_id", F.map_keys(F.col(evaluate.PROBABILITIES)).alias("keys"))


def probability_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged row's probabilities in stored order (null map gives null)."""
    return score_log(spark, data_dir).select("score_id", F.map_values(F.col(evaluate.PROBABILITIES)).alias("values"))


def threshold_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score_id: the class-1 score and the class at threshold 0.5."""
    rows = score_log(spark, data_dir).select(
        "score_id", class_probability(F.col(evaluate.PROBABILITIES), "1").alias("score")
    )
    rows = rows.distinct()
    return rows.select("score_id", "score", threshold_class("score", 0.5).alias("predicted"))


def flatten_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows with keys, values, p0 and p1 looked up by class name."""
    rows = scored(spark, data_dir, extra=["keys", "values"])
    return rows.select("score_id", prepare.LABEL, "prediction", "keys", "values", "p0", "p1")


def filter_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows predicted as class 1 (reject), for every model."""
    rows = scored(spark, data_dir).where(F.col("prediction") == F.lit(1))
    return rows.select(*SCORED_COLUMNS)


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows a model got wrong, as false positives or false negatives."""
    return evaluate.misclassified(scored(spark, data_dir).select(*SCORED_COLUMNS))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The 20 misclassified rows with the smallest score_id, per error kind."""
    return evaluate.preview(misclassified_rows(spark, data_dir), n, ["score_id"], per="kind")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_name, label, prediction, count) over scored rows."""
    return evaluate.confusion_counts(scored(spark, data_dir))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_name, prediction, count) over unique logged scores; no label needed."""
    rows = evaluate.unique_scores(score_log(spark, data_dir)).withColumn("prediction", threshold_class("p1"))
    return evaluate.prediction_distribution(rows)


def accuracy_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_name, rows, accuracy, error) of the logged scores."""
    return evaluate.accuracy_error(scored(spark, data_dir))


def auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by exact AUC of their logged scores."""
    counts = evaluate.score_counts(scored(spark, data_dir), ["model_name"])
    rows = counts.groupBy("model_name").agg((F.sum("pos") + F.sum("neg")).cast("bigint").alias("rows"))
    aucs = rows.join(evaluate.auc_from_counts(counts, ["model_name"]), "model_name", "left")
    return evaluate.rank_by_auc(aucs, "model_name").select("model_name", "rows", "auc", "rank")


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model_name, model_version): confusion cells, accuracy and AUC.

    Cells and AUC both come from one checkpointed table of label counts
    per distinct score, so the score log is de-duplicated and joined once.
    """
    group = ["model_name", "model_version"]
    counts = evaluate.score_counts(scored(spark, data_dir), group)
    cells = evaluate.cells_from_counts(counts, group, threshold=0.5)
    cells = cells.withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("rows"))
    return cells.join(evaluate.auc_from_counts(counts, group), group, "left")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells, precision and recall per model at cut-offs 0.05..0.95."""
    return evaluate.threshold_sweep(scored(spark, data_dir))


def branch_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate of each model per branch (an id's smallest branch code)."""
    rows = scored(spark, data_dir)
    wrong = (F.col(prepare.LABEL) != F.col("prediction")).cast("int")
    return (
        rows.groupBy("model_name", "branch_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(wrong).cast("bigint").alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("rows"))
    )


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's mean class-1 probability and reject share per scoring month."""
    rows = evaluate.unique_scores(score_log(spark, data_dir))
    return rows.groupBy("model_name", utc_month("scored_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p1").alias("mean_p1"),
        F.avg(threshold_class("p1").cast("double")).alias("reject_share"),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and deciles of each model's class-1 probability."""
    rows = evaluate.unique_scores(score_log(spark, data_dir))
    return evaluate.score_quantiles(rows, [0.1, 0.25, 0.5, 0.75, 0.9])


CALIBRATION_BINS = 10


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of each model's logged probabilities.

    Scored rows fall into ten equal-width p1 bins (p1 = 1 joins the top
    bin). Per (model_name, bin): rows, the mean predicted p1 and the
    observed share of label 1. A calibrated model has the two close in
    every bin.
    """
    rows = scored(spark, data_dir)
    bins = CALIBRATION_BINS
    b = F.least(F.floor(F.col("p1") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return (
        rows.withColumn("bin", b)
        .groupBy("model_name", "bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("p1").alias("mean_p1"),
            F.avg(F.col(prepare.LABEL).cast("double")).alias("observed_share"),
        )
        .select(
            "model_name",
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("p1_low"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("p1_high"),
            "rows",
            "mean_p1",
            "observed_share",
        )
    )


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's scores as probabilities that match rejections observed in earlier months.

    Columns: score_id, model_name, month, p1, calibrated. A model's first month
    has nothing to learn from and is left out. The mean squared difference from
    the label is written per model, before and after.
    """
    folder = run_folder(spark, "calibrated_scores")
    rows = scored(spark, data_dir).withColumn("month", utc_month("scored_at"))
    calibrated = materialize(calibrate.calibrate_on_earlier(rows, "model_name", "month", "score_id"), f"{folder}/scores")
    miss = lambda c: F.avg(F.pow(F.col(c) - F.col(prepare.LABEL), F.lit(2.0)))
    calibrated.groupBy("model_name").agg(miss("p1").alias("before"), miss("calibrated").alias("after")).write.parquet(f"{folder}/squared_error")
    return calibrated.drop(prepare.LABEL)


def model_difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much one deployed model's AUC exceeds another's, with a 95% interval.

    Columns: model_a, model_b, applications, difference, low, high; one row for
    each two models, over the applications that both scored.
    """
    return resample.auc_differences(scored(spark, data_dir))


def scored_application_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged score with its application as loaded by the time of the score.

    Redelivered scores count once. Of an application's rows loaded by then the
    latest wins: by load time, then application time, then form fields. A score
    without such a row keeps nulls. Rows never meet by application, only by
    score, so an application that is scored very often stays spread out.
    """
    scores = read_table(spark, data_dir, SCORE_LOG).select("score_id", prepare.ID, "model_name", "model_version", "scored_at")
    version = F.struct("loaded_at", "applied_at", *prepare.FORM_FIELDS).alias("version")
    versions = common.applications(spark, data_dir).select(F.col(prepare.ID).alias("_id"), version).distinct()
    scores = scores.dropDuplicates(["score_id"])
    loaded = (F.col(prepare.ID) == F.col("_id")) & (F.col("version.loaded_at") <= F.col("scored_at"))
    latest = scores.join(versions, loaded, "left").groupBy(*scores.columns).agg(F.max("version").alias("v"))
    return latest.select(*scores.columns, "v.loaded_at", *[f"v.{c}" for c in prepare.FORM_FIELDS])


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of applicants, described by up to three form fields, on which a model errs clearly more often.

    Columns: model_name, fields, values, rows, errors, error_rate. An applicant's
    fields are those known when the score was made; incomes, loan amount and
    term count as quarters.
    """
    rows = scored(spark, data_dir).where(F.col("p1").isNotNull() & ~F.isnan("p1"))
    known = scored_application_snapshot(spark, data_dir).where(F.col("loaded_at").isNotNull())
    rows = rows.select("score_id", "model_name", prepare.LABEL, "prediction").join(known.select("score_id", *prepare.FORM_FIELDS), "score_id")
    rows = materialize(rows, f"{run_folder(spark, 'error_slices')}/scored")
    amounts = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term"]
    rows = slices.with_quarters(rows, amounts).withColumns({c: F.col(c).cast("string") for c in prepare.FORM_FIELDS})
    return slices.error_slices(rows, prepare.FORM_FIELDS)
