"""Model jobs: properties that hold whatever the fitted model, on sf0.01."""

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from credence.operators import models
from credence.plans import common, feature_reports, intake, monitoring, oracle_sql, training
from tests.conftest import data_dir, duckdb_rows, normalize, rows_of

SF = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SF)


def _majority_share(rows, side="test"):
    counts = {}
    for r in rows:
        if r["side"] == side:
            counts[r["label"]] = counts.get(r["label"], 0) + r["count"]
    return max(counts.values()) / sum(counts.values())


def test_forest_report_counts_and_quality(spark, folder):
    rows = training.forest_train_report(spark, folder).collect()
    split = common.split_rows(spark, folder).groupBy("side").count().collect()
    sizes = {r["side"]: r["count"] for r in split}
    sizes["new"] = common.new_applications(spark, folder).count()
    for side, n in sizes.items():
        assert sum(r["count"] for r in rows if r["side"] == side) == n
    assert all(r["label"] is None for r in rows if r["side"] == "new")
    test = [r for r in rows if r["side"] == "test"]
    accuracy = sum(r["count"] for r in test if r["label"] == r["prediction"]) / sizes["test"]
    assert accuracy > _majority_share(rows)
    assert accuracy >= 0.85


def test_forest_learns_nothing_from_test_rows(spark, folder):
    fitted = common.fit_split_forest(spark, folder)
    from credence.operators import features

    indexers = features.index_stages(fitted.model).stages
    labels = {v for stage in indexers for labels in stage.labelsArray for v in labels}
    test_only = common.test_side(fitted.split).select("Gender").where(F.col("Gender").startswith("Unknown"))
    markers = {r[0] for r in test_only.collect()}
    assert markers and not markers & labels


def test_scored_rows_are_complete_and_consistent(spark, folder):
    scored = training.score_labelled(spark, folder)
    assert scored.count() == common.split_rows(spark, folder).count()
    bad = scored.where(
        (F.col("p1") < 0) | (F.col("p1") > 1) | (F.col("prediction") != (F.col("p1") > 0.5).cast("int"))
    )
    assert bad.count() == 0
    pins = {r["Loan_ID"] for r in common.pins(spark, folder).collect()}
    scored_pins = scored.where(F.col("Loan_ID").isin(list(pins))).collect()
    assert {r["side"] for r in scored_pins} == {"test"}


def test_new_applications_all_scored(spark, folder):
    n = common.new_applications(spark, folder).count()
    out = training.score_new_applications(spark, folder)
    assert out.count() == n
    assert out.where((F.col("prediction") != (F.col("p1") > 0.5).cast("int"))).count() == 0
    unlabelled = training.score_unlabelled(spark, folder)
    assert unlabelled.count() == n and unlabelled.columns == ["Loan_ID", "branch_code", "prediction", "p1"]


def test_random_forest_fit_beats_majority(spark, folder):
    got = {r["side"]: r for r in training.random_forest_fit(spark, folder).collect()}
    counts = common.split_rows(spark, folder).groupBy("side", "label").count().collect()
    test = [r for r in counts if r["side"] == "test"]
    majority = max(r["count"] for r in test) / sum(r["count"] for r in test)
    assert got["test"]["accuracy"] > majority
    assert got["test"]["rows"] == sum(r["count"] for r in test)


def test_boosted_trees_beat_majority(spark, folder):
    got = {r["side"]: r for r in training.gbt_fit(spark, folder).collect()}
    assert got["test"]["accuracy"] >= 0.85


def test_boosted_probabilities(spark, folder):
    report = training.boosted_probability_report(spark, folder)
    validation = common.with_inner_split(common.split_rows(spark, folder)).where(F.col("split") == "validation")
    assert report.count() == validation.count()
    rows = report.collect()
    for r in rows[:500]:
        assert abs(r["p0"] + r["p1"] - 1) < 1e-9
        assert r["prediction"] == (1 if r["p1"] > r["p0"] else 0)
        assert dict(zip(r["keys"], r["values"]))["1"] == r["p1"]
    detailed = training.gbm_detailed_prediction(spark, folder)
    assert detailed.count() == len(rows)
    one = detailed.first()
    probs = one["detailed_prediction"]["probabilities"]
    assert set(probs) == {"0", "1"} and abs(sum(probs.values()) - 1) < 1e-9
    assert one["prediction"] == max(probs, key=probs.get)


def test_network_jobs(spark, folder):
    metrics = {r["split"]: r for r in training.mlp_fit(spark, folder).collect()}
    assert set(metrics) == {"train", "validation"}
    for r in metrics.values():
        assert math.isfinite(r["accuracy"]) and math.isfinite(r["logloss"]) and r["rows"] > 0
    report = training.neural_net_report(spark, folder)
    assert report.count() == metrics["train"]["rows"] + metrics["validation"]["rows"]


def test_model_search(spark, folder):
    board = training.model_search_leaderboard(spark, folder).collect()
    assert 1 <= len(board) <= 10
    assert {r["family"] for r in board} == {models.FAMILY_NETWORK}
    assert sorted(r["rank"] for r in board) == list(range(1, len(board) + 1))
    assert len({r["candidate"] for r in board}) == len(board)
    best = min(board, key=lambda r: r["rank"])
    assert all(best["auc"] >= r["auc"] for r in board)


def test_search_stops_after_rounds_without_gain(spark, folder):
    train = common.train_side(common.written_split(spark, folder))
    cols = common.model_columns(train.drop("side"))
    calls = []

    def flat_auc(scored):
        calls.append(1)
        return 0.5

    result = models.search(train, train, cols, flat_auc, include=[models.FAMILY_LOGISTIC], max_models=10, stopping_rounds=2)
    assert len(result.leaderboard) == 3 and len(calls) == 3
    assert result.best_name == result.leaderboard[0][0]


def test_model_summary(spark, folder):
    rows = training.model_summary(spark, folder).collect()
    assert [r["slot"] for r in rows] == list(range(11))
    assert all(r["importance"] >= 0 for r in rows)
    assert abs(sum(r["importance"] for r in rows) - 1) < 1e-9


def _vectors(df, *cols):
    return df.select(*cols, vector_to_array("features").alias("features"))


def test_assembled_vectors_match_reference(spark, folder):
    want = duckdb_rows(folder, oracle_sql.ASSEMBLED_VECTORS)
    got = rows_of(_vectors(feature_reports.assemble_features(spark, folder), "Loan_ID", "side").collect())
    assert got == sorted(((r[0], r[1], r[3]) for r in want), key=repr)
    stages = rows_of(_vectors(feature_reports.feature_stages(spark, folder), "Loan_ID", "label").collect())
    assert stages == sorted(((r[0], r[2], r[3]) for r in want if r[1] == "test"), key=repr)
    frame = rows_of(_vectors(feature_reports.training_frame(spark, folder), "label").collect())
    assert frame == sorted(((str(r[2]), r[3]) for r in want if r[1] == "train"), key=repr)


def test_vector_index_slots(spark, folder):
    rows = feature_reports.vector_index(spark, folder).collect()
    assert {r["slot"] for r in rows} == {0, 1, 2, 3, 4, 5, 6, 10}
    for slot in {r["slot"] for r in rows}:
        values = sorted((r["value"], r["index"]) for r in rows if r["slot"] == slot)
        nonzero = [v for v in values if v[0] != 0.0]
        if any(v[0] == 0.0 for v in values):
            assert dict(values)[0.0] == 0.0
        assert [i for _, i in nonzero] == sorted(i for _, i in nonzero)


def test_median_ranks_within_bound(spark, folder):
    rows = {r["column"]: r for r in feature_reports.median_impute(spark, folder).collect()}
    train = common.train_side(common.split_rows(spark, folder))
    for col, r in rows.items():
        values = sorted(v[0] for v in train.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        assert r["non_null"] == n
        assert r["median"] in values
        lo = sum(1 for v in values if v < r["median"])
        hi = sum(1 for v in values if v <= r["median"])
        assert lo <= 0.5 * n + 0.001 * n and hi >= 0.5 * n - 0.001 * n


def test_score_quantiles_within_bound(spark, folder):
    rows = monitoring.approx_score_quantiles(spark, folder).collect()
    scores = monitoring.score_log(spark, folder).where(F.col("detailed_prediction").isNotNull())
    scores = scores.select("score_id", "model_name", F.col("detailed_prediction.probabilities")["1"].alias("p1")).distinct()
    by_model = {}
    for r in scores.collect():
        by_model.setdefault(r["model_name"], []).append(r["p1"])
    assert len(rows) == 5 * len(by_model)
    for r in rows:
        values = sorted(by_model[r["model_name"]])
        n = len(values)
        assert r["rows"] == n and r["value"] in values
        lo = sum(1 for v in values if v < r["value"])
        hi = sum(1 for v in values if v <= r["value"])
        assert lo <= r["q"] * n + 0.01 * n and hi >= r["q"] * n - 0.01 * n


def test_csv_forest_report(spark, folder):
    rows = training_rows = intake.csv_forest_report(spark, folder).collect()
    sides = {r["side"] for r in rows}
    assert sides == {"train", "test", "new"}
    test = [r for r in training_rows if r["side"] == "test"]
    accuracy = sum(r["count"] for r in test if r["label"] == r["prediction"]) / sum(r["count"] for r in test)
    assert accuracy > _majority_share(rows)


def test_flow_runs_on_other_column_names(spark, folder):
    """The same operators on documents and their quality labels: no column name is fixed."""
    from credence.operators import features, split

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "source", "n_chars")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = docs.join(labels, "doc_id").withColumn("doc_id", F.col("doc_id").cast("string"))
    sides = split.random_split(rows, key="doc_id", seed=42, ratio=0.8)
    cols = features.feature_columns(rows.schema, exclude=("doc_id", "quality"))
    assert cols.categorical == ("lang", "source") and cols.numeric == ("n_chars",)
    model = models.fit_classifier(
        sides.where("side = 'train'"), cols, models.forest(10, 42, label="quality"), label="quality"
    )
    scored = models.score(model, sides, keep=["doc_id", "quality"])
    assert scored.count() == rows.count()
    assert normalize(scored.agg(F.min("p1"), F.max("p1")).first()[0]) >= 0


def test_forest_branch_holdout_accuracy(spark, folder):
    got = training.forest_branch_holdout_accuracy(spark, folder).collect()
    want = dict(duckdb_rows(folder, oracle_sql.TEST_ROWS_PER_BRANCH))
    assert {r["branch_code"]: r["rows"] for r in got} == want
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in got)


def test_boosted_trees_get_equal_partitions_for_every_core(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    seen = []

    def fit(self, data):
        seen.extend(r["count"] for r in data.groupBy(F.spark_partition_id()).count().collect())

    monkeypatch.setattr(models.GBTClassifier, "fit", fit)
    models._fit_persisted(models.GBTClassifier(), spark.range(0, 8000, 1, cores + 1).where("id < 5000"))
    assert len(seen) == 2 * cores and sum(seen) == 5000 and max(seen) - min(seen) <= cores + 1
