"""Each job against reference SQL run by DuckDB over the same tables."""

import pytest

from credence.plans import data_quality, feature_reports, intake, monitoring, oracle_sql, preparation
from tests.conftest import data_dir, duckdb_rows, rows_of

CASES = {
    "training_schema_printout": (preparation.training_schema_printout, oracle_sql.TRAINING_SCHEMA),
    "schema_report": (preparation.schema_report, oracle_sql.UNLABELLED_SCHEMA),
    "project_columns": (preparation.project_columns, oracle_sql.PROJECTED_ROWS),
    "drop_columns": (preparation.drop_columns, oracle_sql.WITHOUT_STATUS),
    "cast_categorical": (preparation.cast_categorical, oracle_sql.CREDIT_HISTORY_TEXT),
    "encode_label": (preparation.encode_label, oracle_sql.ENCODED_LABELS),
    "fill_null_by_key": (preparation.fill_null_by_key, oracle_sql.MARKED_PREPARED_ROWS),
    "filter_keys": (preparation.filter_keys, oracle_sql.PINNED_APPLICATION_ROWS),
    "filter_class": (preparation.filter_class, oracle_sql.REJECTED_PREPARED_ROWS),
    "dedupe_rows": (preparation.dedupe_rows, oracle_sql.DISTINCT_APPLICATIONS),
    "sql_over_view": (preparation.sql_over_view, oracle_sql.PINNED_ROWS),
    "union_all": (preparation.union_all, oracle_sql.HASH_TEST_PLUS_PINNED),
    "except_distinct": (preparation.except_distinct, oracle_sql.HASH_TRAIN_EXCEPT_PINNED),
    "binary_label_check": (preparation.binary_label_check, oracle_sql.LABEL_CLASS_COUNTS),
    "class_roles": (preparation.class_roles, oracle_sql.CLASS_ROLES),
    "random_split": (preparation.random_split, oracle_sql.HASH_SIDES),
    "stratified_split": (preparation.stratified_split, oracle_sql.STRATIFIED_COUNTS),
    "class_distribution": (preparation.class_distribution, oracle_sql.CLASS_DISTRIBUTION),
    "prepare_training_split": (preparation.prepare_training_split, oracle_sql.TRAINING_SPLIT),
    "pinned_holdout": (preparation.pinned_holdout, oracle_sql.PIN_PLACEMENT),
    "nested_split": (preparation.nested_split, oracle_sql.NESTED_SPLIT),
    "split_leakage_check": (preparation.split_leakage_check, oracle_sql.SPLIT_LEAKAGE),
    "probability_keys": (monitoring.probability_keys, oracle_sql.PROBABILITY_KEYS),
    "probability_values": (monitoring.probability_values, oracle_sql.PROBABILITY_VALUES),
    "threshold_prediction": (monitoring.threshold_prediction, oracle_sql.THRESHOLD_CLASSES),
    "flatten_probabilities": (monitoring.flatten_probabilities, oracle_sql.FLAT_PROBABILITIES),
    "filter_prediction": (monitoring.filter_prediction, oracle_sql.PREDICTED_REJECTS),
    "misclassified_rows": (monitoring.misclassified_rows, oracle_sql.MISCLASSIFIED),
    "preview_rows": (monitoring.preview_rows, oracle_sql.FIRST_ERRORS_PER_KIND),
    "confusion_counts": (monitoring.confusion_counts, oracle_sql.CONFUSION_COUNTS),
    "prediction_distribution": (monitoring.prediction_distribution, oracle_sql.PREDICTION_COUNTS),
    "accuracy_error": (monitoring.accuracy_error, oracle_sql.ACCURACY_ERROR),
    "auc_ranking": (monitoring.auc_ranking, oracle_sql.AUC_RANKING),
    "model_scorecard": (monitoring.model_scorecard, oracle_sql.MODEL_SCORECARD),
    "threshold_sweep": (monitoring.threshold_sweep, oracle_sql.THRESHOLD_SWEEP),
    "branch_error_rates": (monitoring.branch_error_rates, oracle_sql.BRANCH_ERROR_RATES),
    "score_drift_by_month": (monitoring.score_drift_by_month, oracle_sql.SCORE_DRIFT),
    "null_profile": (data_quality.null_profile, oracle_sql.NULL_PROFILE),
    "category_cardinality_check": (data_quality.category_cardinality_check, oracle_sql.CATEGORY_CARDINALITY),
    "scoring_schema_alignment": (data_quality.scoring_schema_alignment, oracle_sql.SCORING_TYPE_ALIGNMENT),
    "unseen_category_report": (data_quality.unseen_category_report, oracle_sql.UNSEEN_CATEGORIES),
    "monthly_approval_rates": (data_quality.monthly_approval_rates, oracle_sql.MONTHLY_APPROVAL_RATES),
    "late_arrival_report": (data_quality.late_arrival_report, oracle_sql.LATE_ARRIVALS),
    "resubmission_audit": (data_quality.resubmission_audit, oracle_sql.RESUBMISSIONS),
    "string_index": (feature_reports.string_index, oracle_sql.DICTIONARIES),
    "encoding_audit": (feature_reports.encoding_audit, oracle_sql.TEST_GENDER_ENCODING),
    "vector_to_sparse": (feature_reports.vector_to_sparse, oracle_sql.SPARSE_TRAIN_VECTORS),
    "categorical_columns": (feature_reports.categorical_columns, oracle_sql.CATEGORICAL_COLUMNS),
    "numeric_columns": (feature_reports.numeric_columns, oracle_sql.NUMERIC_COLUMNS),
    "feature_layout": (feature_reports.feature_layout, oracle_sql.FEATURE_LAYOUT),
    "csv_intake_parse": (intake.csv_intake_parse, oracle_sql.PARSED_INTAKE_LINES),
    "csv_scan_infer": (intake.csv_scan_infer, oracle_sql.INFERRED_CSV_TYPES),
    "score_calibration": (monitoring.score_calibration, oracle_sql.SCORE_CALIBRATION),
    "scored_application_snapshot": (monitoring.scored_application_snapshot, oracle_sql.SCORED_SNAPSHOTS),
    "feature_drift_report": (data_quality.feature_drift_report, oracle_sql.FEATURE_DRIFT),
    "category_spelling_repair": (data_quality.category_spelling_repair, oracle_sql.CATEGORY_SPELLINGS),
    "intake_file_report": (intake.intake_file_report, oracle_sql.INTAKE_OUTCOMES),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    result = job(spark, path)
    got = rows_of(result.collect())
    want = duckdb_rows(path, sql)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference has {len(want)}"
    assert got == want


@pytest.mark.parametrize("name", ["monthly_approval_rates", "late_arrival_report", "score_drift_by_month", "resubmission_audit", "feature_drift_report"])
def test_months_are_utc_in_any_session_zone(spark, name):
    job, sql = CASES[name]
    path = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rows_of(job(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if name == "resubmission_audit":
        # Timestamps come back as local wall-clock values; compare the months and counts only.
        got = [r[:3] + r[5:] for r in got]
        want = [r[:3] + r[5:] for r in duckdb_rows(path, sql)]
    else:
        want = duckdb_rows(path, sql)
    assert got == want
