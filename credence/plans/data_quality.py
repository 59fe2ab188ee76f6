"""Jobs that profile the application tables and their drift from training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.functions.columns import encode_label, utc_month
from credence.operators import drift, features, prepare, profile
from credence.plans import common
from credence.session import materialize, row_count_at_most, run_folder
from credence.sources.tables import LABELLED, UNLABELLED

DAY_MICROS = 86_400_000_000
LATE_AFTER_DAYS = 30


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and rows per column of the labelled and unlabelled tables."""
    return profile.null_profile(common.applications(spark, data_dir), "loan_applications").unionByName(
        profile.null_profile(common.new_applications(spark, data_dir), "new_applications")
    )


def category_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each string column (not the id) and whether trees can take it."""
    apps = common.applications(spark, data_dir)
    cols = [f.name for f in apps.schema.fields if isinstance(f.dataType, T.StringType) and f.name != prepare.ID]
    return profile.cardinality_check(apps, cols)


def scoring_schema_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types of the unlabelled table against training types, with lossy counts."""
    target = common.training_types(spark, data_dir)
    return profile.type_alignment(
        common.new_applications(spark, data_dir), target, [prepare.ID] + prepare.FORM_FIELDS
    )


def _category_text(df: DataFrame, columns) -> DataFrame:
    """Categories as text; a whole double code is written as its integer digits."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in columns:
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            whole = F.col(c).try_cast("bigint")
            text = F.when(whole.cast("double") == F.col(c), whole.cast("string")).otherwise(F.col(c).cast("string"))
            out.append(text.alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return df.select(*out)


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-application category values the training dictionaries do not know."""
    rows = common.split_rows(spark, data_dir)
    cols = common.model_columns(rows.drop("side"))
    dictionary = features.dictionary_report(common.train_side(rows), cols.categorical)
    new = _category_text(common.new_applications(spark, data_dir), cols.categorical)
    return profile.unseen_values(new, dictionary, cols.categorical)


def monthly_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval share of distinct labelled rows per application month and area."""
    # Landing paths can be kilobytes long: a hash tells them apart in the shuffle.
    rows = common.applications(spark, data_dir).withColumn("source_file", F.sha2("source_file", 256)).distinct()
    approved = (encode_label(prepare.STATUS) == 0).cast("int")
    return (
        rows.groupBy(utc_month("applied_at").alias("month"), "Property_Area")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(approved).cast("bigint").alias("approved"))
        .withColumn("approval_rate", F.col("approved") / F.col("rows"))
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per application month that landed more than 30 days late."""
    rows = common.applications(spark, data_dir)
    delay = F.unix_micros("loaded_at") - F.unix_micros("applied_at")
    return rows.groupBy(utc_month("applied_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(LATE_AFTER_DAYS * DAY_MICROS)).alias("late_rows"),
        F.max(F.floor(delay / F.lit(DAY_MICROS))).cast("bigint").alias("max_delay_days"),
    )


def resubmission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with more than one distinct prepared row, with their history.

    One scan: rows collapse to distinct prepared rows with their counts and
    times first, then to ids.
    """
    rows = prepare.project_model_columns(common.applications(spark, data_dir), keep=["applied_at"])
    distinct = rows.groupBy(*[c for c in rows.columns if c != "applied_at"]).agg(
        F.count(F.lit(1)).alias("n"), F.min("applied_at").alias("first"), F.max("applied_at").alias("last")
    )
    per_id = distinct.groupBy(prepare.ID).agg(
        F.sum("n").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("first").alias("first_applied"),
        F.max("last").alias("last_applied"),
        F.sort_array(F.collect_set(prepare.LABEL)).alias("labels"),
    )
    return per_id.where(F.col("distinct_rows") >= 2)


# Spellings up to which the repaired values are sent to every task.
MAX_BROADCAST_SPELLINGS = 1_000_000
SPELLED_COLUMNS = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"]
OUTER_SPACE = r"(?U)^\s+|\s+$"


def category_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge category values that differ only in case or outer white space.

    A category takes its most frequent trimmed spelling among the labelled
    applications, else among the new ones (ties: smallest). Writes both
    repaired tables; returns (table_name, column, value, repaired, rows).
    """
    tables = {LABELLED: common.applications(spark, data_dir), UNLABELLED: common.new_applications(spark, data_dir)}
    folder = run_folder(spark, "category_spelling_repair")
    counts = None
    for name, rows in tables.items():
        pairs = profile.string_value_pairs(rows, SPELLED_COLUMNS).where("value is not null")
        part = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    trimmed = F.regexp_replace("value", OUTER_SPACE, "")
    counts = materialize(counts.withColumn("form", trimmed).withColumn("category", F.lower(trimmed)), f"{folder}/values")
    forms = counts.groupBy("column", "category", "form").agg(
        *[F.sum(F.when(F.col("table_name") == t, F.col("rows")).otherwise(0)).alias(t) for t in tables]
    )
    most = lambda t: F.min(F.when(F.col(t) > 0, F.struct((-F.col(t)).alias("n"), F.col("form"))))["form"]
    spelling = F.nullif(F.coalesce(*map(most, tables)), F.lit("")).alias("repaired")
    spellings = forms.groupBy("column", "category").agg(spelling)
    repaired = materialize(counts.join(spellings, ["column", "category"]), f"{folder}/spellings")

    known = repaired.select("column", "value", "repaired").distinct()
    few = row_count_at_most(known, MAX_BROADCAST_SPELLINGS)
    for name, rows in tables.items():
        fixed = rows
        for c in SPELLED_COLUMNS:
            own = known.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("repaired").alias("_repaired"))
            joined = fixed.join(F.broadcast(own) if few else own, F.col(c) == F.col("_value"), "left")
            fixed = joined.withColumn(c, F.col("_repaired")).drop("_value", "_repaired")
        fixed.write.parquet(f"{folder}/{name}")
    return repaired.select("table_name", "column", "value", "repaired", "rows")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each form field of a month's new applications lies from the labelled history.

    Columns: month, field, kind, rows, distance (0 for equal shares, at most
    1): total variation for categories, Kolmogorov-Smirnov for numbers. Copies
    of a row count once; rows with another id or value are different rows.
    """
    folder = run_folder(spark, "feature_drift_report")
    history = prepare.prepare_rows(common.applications(spark, data_dir), status=None)
    new = common.prepared_new_applications(spark, data_dir, keep=["received_at"])
    new = new.select(prepare.ID, *prepare.FORM_FIELDS, utc_month("received_at").alias("month")).distinct()
    history, new = materialize(history, f"{folder}/history"), materialize(new, f"{folder}/new")
    cols = features.feature_columns(history.schema)
    kinds = [
        drift.category_distances(history, new, cols.categorical, "month").withColumn("kind", F.lit("category")),
        drift.numeric_distances(history, new, cols.numeric, "month").withColumn("kind", F.lit("numeric")),
    ]
    return kinds[0].unionByName(kinds[1]).select("month", "field", "kind", "rows", "distance")
