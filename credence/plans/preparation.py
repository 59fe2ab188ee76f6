"""Jobs that read, prepare and split the labelled applications."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators import prepare, profile, split
from credence.plans import common
from credence.session import run_folder
from credence.sources.tables import LABELLED, UNLABELLED, read_table


def training_schema_printout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema of the labelled table as read: position, name, type, nullability."""
    return profile.schema_report(spark, read_table(spark, data_dir, LABELLED).schema)


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema report of any table; here the unlabelled applications."""
    return profile.schema_report(spark, read_table(spark, data_dir, UNLABELLED).schema)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row projected to id, form fields (codes as text) and label."""
    return prepare.project_model_columns(common.applications(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table without its status; a name it lacks is ignored."""
    return prepare.drop_columns(common.applications(spark, data_dir), ["Loan_Status", "Loan_Status_raw"])


def cast_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and the credit-history code as text ('1', '0' or null)."""
    apps = common.applications(spark, data_dir).select(prepare.ID, "Credit_History")
    return prepare.cast_categorical(apps, ["Credit_History"])


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, status as stored, and its 0/1 label ('Y' exactly is 0)."""
    apps = common.applications(spark, data_dir).select(prepare.ID, prepare.STATUS)
    return prepare.with_label(apps)


def fill_null_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with the pinned ids' nulls replaced by their markers."""
    return prepare.fill_null_by_key(common.prepared(spark, data_dir), common.pins(spark, data_dir))


def filter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows whose id is one of the holdout pins."""
    return prepare.filter_keys(common.applications(spark, data_dir), common.pins(spark, data_dir))


def filter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows of class 1 (not approved)."""
    return prepare.filter_class(common.prepared(spark, data_dir), 1)


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the labelled table over all columns."""
    return prepare.dedupe_rows(common.applications(spark, data_dir))


# Rows of pinned ids, prepared, with a null in the pin's column taking the
# pin's marker. Runs over two named views.
PINNED_ROWS_SQL = """
SELECT a.Loan_ID,
       CASE WHEN a.Gender IS NULL AND p.column_name = 'Gender' THEN p.marker ELSE a.Gender END AS Gender,
       a.Married, a.Dependents, a.Education, a.Self_Employed,
       a.ApplicantIncome, a.CoapplicantIncome, a.LoanAmount, a.Loan_Amount_Term,
       CAST(a.Credit_History AS STRING) AS Credit_History,
       a.Property_Area,
       CASE WHEN a.Loan_Status = 'Y' THEN 0 ELSE 1 END AS label
FROM IDENTIFIER(:applications) a
JOIN IDENTIFIER(:pins) p ON a.Loan_ID = p.Loan_ID
"""


def pinned_rows(spark: SparkSession, applications: DataFrame, pins: DataFrame) -> DataFrame:
    """Register both tables as views and run the pinned-rows SQL over them."""
    suffix = uuid.uuid4().hex[:8]
    apps_view, pins_view = f"applications_{suffix}", f"holdout_pins_{suffix}"
    applications.createOrReplaceTempView(apps_view)
    pins.createOrReplaceTempView(pins_view)
    return spark.sql(PINNED_ROWS_SQL, args={"applications": apps_view, "pins": pins_view})


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over a named view: prepared rows of pinned ids, nulls marked."""
    return pinned_rows(spark, common.applications(spark, data_dir), common.pins(spark, data_dir))


def _hash_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.random_split(common.prepared(spark, data_dir), seed=common.SEED, ratio=common.RATIO)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-test prepared rows followed by the pinned rows, duplicates kept."""
    test = _hash_sides(spark, data_dir).where(F.col("side") == split.TEST).drop("u", "side")
    return prepare.union_all(test, sql_over_view(spark, data_dir))


def except_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hash-train prepared rows that equal no pinned row."""
    train = _hash_sides(spark, data_dir).where(F.col("side") == split.TRAIN).drop("u", "side")
    return prepare.except_distinct(train, sql_over_view(spark, data_dir))


def binary_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the encoded label and of the raw status, null counted."""
    rows = prepare.with_label(common.applications(spark, data_dir))
    return split.binary_label_report(rows, [prepare.LABEL, prepare.STATUS])


def class_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minority and majority label of the prepared rows."""
    return split.class_roles(common.prepared(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with their hash u (seed 42) and side at ratio 0.8."""
    rows = split.random_split(common.prepared(spark, data_dir), seed=common.SEED, ratio=common.RATIO)
    return rows.select(prepare.ID, prepare.LABEL, "u", "side")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (label, side) counts and shares after a checked two-class split."""
    split.require_binary(prepare.project_model_columns(common.applications(spark, data_dir)).select(prepare.LABEL))
    rows = split.random_split(common.prepared(spark, data_dir), seed=common.SEED, ratio=common.RATIO).drop("u")
    return split.stratified_counts(rows)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts overall and on each side of the training split."""
    return split.class_distribution(common.split_rows(spark, data_dir))


def prepare_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, check, split with pins, and write both sides.

    Side reports written next to the split: class counts overall and per
    side. Returns the written rows.
    """
    folder = run_folder(spark, "prepare_training_split")
    rows = common.written_split(spark, data_dir, f"{folder}/split")
    split.class_distribution(rows).write.parquet(f"{folder}/class_distribution")
    return rows.select(*[c for c in rows.columns if c != "side"], "side")


def pinned_holdout(spark: SparkSession, data_dir: str, column: str = "Gender") -> DataFrame:
    """Where each pin ended: its rows per side and its test values of ``column``."""
    pins = common.pins(spark, data_dir)
    rows = prepare.filter_keys(common.split_rows(spark, data_dir), pins)
    per_id = rows.groupBy(prepare.ID).agg(
        F.count_if(F.col("side") == split.TRAIN).alias("rows_train"),
        F.count_if(F.col("side") == split.TEST).alias("rows_test"),
        F.sort_array(F.collect_set(F.when(F.col("side") == split.TEST, F.col(column)))).alias("gender_values"),
    )
    return pins.join(per_id, prepare.ID, "left").select(
        prepare.ID,
        "marker",
        F.coalesce("rows_train", F.lit(0)).cast("bigint").alias("rows_train"),
        F.coalesce("rows_test", F.lit(0)).cast("bigint").alias("rows_test"),
        F.coalesce("gender_values", F.array().cast("array<string>")).alias("gender_values"),
    )


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation (u(43) >= 0.8 of train) and test, disjoint."""
    rows = common.with_inner_split(common.split_rows(spark, data_dir))
    return rows.select(prepare.ID, prepare.LABEL, "split")


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of ids on two sides, pins outside test, and rows lost (all 0 when right)."""
    prepared = common.prepared(spark, data_dir)
    rows = common.with_inner_split(common.split_rows(spark, data_dir))
    pinned = common.pins(spark, data_dir).select(prepare.ID).distinct().withColumn("pinned", F.lit(True))
    flags = rows.groupBy(prepare.ID).agg(
        F.max(F.col("split") == split.TRAIN).alias("t"),
        F.max(F.col("split") == split.VALIDATION).alias("v"),
        F.max(F.col("split") == split.TEST).alias("s"),
    )
    flags = flags.join(pinned, prepare.ID, "left")
    id_checks = flags.agg(
        F.count_if(F.col("t") & F.col("s")).alias("train_test"),
        F.count_if(F.col("t") & F.col("v")).alias("train_validation"),
        F.count_if(F.col("v") & F.col("s")).alias("validation_test"),
        F.count_if(F.coalesce(F.col("pinned"), F.lit(False)) & (F.col("t") | F.col("v"))).alias("pinned_outside_test"),
    )
    checks = id_checks.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations")) for c in id_checks.columns]
            )
        ).alias("c")
    ).select("c.*")
    lost = (
        prepared.select(F.lit("rows_lost").alias("check"), F.lit(1).alias("d"))
        .unionByName(rows.select(F.lit("rows_lost").alias("check"), F.lit(-1).alias("d")))
        .groupBy("check")
        .agg(F.sum("d").cast("bigint").alias("violations"))
    )
    return checks.unionByName(lost)
