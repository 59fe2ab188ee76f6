"""Edge cases of the operators on small rows built here."""

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from credence.functions.columns import encode_label, split_hash, threshold_class
from credence.functions.vectors import dense_from_entries, sparse_entries
from credence.operators import evaluate, features, models, prepare, profile, split
from credence.plans import common


def test_label_polarity(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("y",), (None,), (" Y",), ("N ",)], "s string")
    got = [r[0] for r in df.select(encode_label("s")).collect()]
    assert got == [0, 1, 1, 1, 1, 1]


def test_threshold_is_strict_and_null_is_zero(spark):
    df = spark.createDataFrame([(0.5,), (0.51,), (None,), (0.4999,)], "p double")
    assert [r[0] for r in df.select(threshold_class("p")).collect()] == [0, 1, 0, 0]


def test_split_hash_matches_definition(spark):
    import hashlib

    ids = ["LP00000000103", "LP1", "x"]
    df = spark.createDataFrame([(i,) for i in ids], "Loan_ID string")
    got = [r[0] for r in df.select(split_hash("Loan_ID", 42)).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in ids]
    assert got == pytest.approx(want, abs=0)


def test_null_split_key_is_an_error(spark):
    df = spark.createDataFrame([("a",), (None,)], "Loan_ID string")
    with pytest.raises(Exception, match="split key is null"):
        split.random_split(df).collect()


@pytest.mark.parametrize("ratio", [0.0, 1.0, -0.1, 1.5])
def test_ratio_must_be_inside_unit_interval(spark, ratio):
    df = spark.createDataFrame([("a", 0)], "Loan_ID string, label int")
    with pytest.raises(ValueError):
        split.random_split(df, ratio=ratio)


def test_split_ignores_partitioning(spark):
    rows = [(f"id{i}", i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "Loan_ID string, label int")
    one = split.random_split(df.coalesce(1)).select("Loan_ID", "side").collect()
    eight = split.random_split(df.repartition(8)).select("Loan_ID", "side").collect()
    assert sorted(one) == sorted(eight)


def test_equal_classes_both_survive_once(spark):
    rows = [(f"a{i}", 0) for i in range(50)] + [(f"b{i}", 1) for i in range(50)]
    df = spark.createDataFrame(rows, "Loan_ID string, label int")
    out = split.stratified_split(df)
    assert out.count() == 100
    assert out.select("Loan_ID").distinct().count() == 100
    roles = {r["label"]: r["role"] for r in split.class_roles(df).collect()}
    assert roles == {0: "minority", 1: "majority"}


@pytest.mark.parametrize(
    "labels",
    [[0, 0, 0], [0, 1, 2], [0, 1, None], []],
    ids=["one_class", "three_classes", "null_label", "no_rows"],
)
def test_two_class_requirement(spark, labels):
    df = spark.createDataFrame([(f"id{i}", v) for i, v in enumerate(labels)], "Loan_ID string, label int")
    with pytest.raises(split.LabelError):
        split.stratified_split(df)


def test_text_labels_split_normally(spark):
    df = spark.createDataFrame([(f"id{i}", "Y" if i % 3 else "N") for i in range(60)], "Loan_ID string, label string")
    assert split.stratified_split(df).count() == 60


def _pins(spark, rows):
    return spark.createDataFrame(rows, "Loan_ID string, column_name string, marker string")


def test_pins_go_to_test_once_and_only_nulls_are_marked(spark):
    # Find one id that hashes to train and one that hashes to test.
    ids = spark.createDataFrame([(f"P{i}",) for i in range(50)], "Loan_ID string")
    sides = {r["Loan_ID"]: r["side"] for r in split.random_split(ids).collect()}
    to_train = next(i for i, s in sides.items() if s == "train")
    to_test = next(i for i, s in sides.items() if s == "test")
    rows = [(to_train, None, 0), (to_test, "Male", 1), ("other", None, 0), ("other2", "Female", 1)]
    df = spark.createDataFrame(rows, "Loan_ID string, Gender string, label int")
    pins = _pins(spark, [(to_train, "Gender", "Unknown1"), (to_test, "Gender", "Unknown2"), ("missing", "Gender", "X")])
    out = {r["Loan_ID"]: r for r in split.pinned_split(df, pins).collect()}
    assert out[to_train]["side"] == "test" and out[to_train]["Gender"] == "Unknown1"
    assert out[to_test]["side"] == "test" and out[to_test]["Gender"] == "Male"
    assert out["other"]["Gender"] is None
    assert len(out) == 4


def test_conflicting_pins_are_an_error(spark):
    df = spark.createDataFrame([("a", None, 0)], "Loan_ID string, Gender string, label int")
    pins = _pins(spark, [("a", "Gender", "U1"), ("a", "Gender", "U2")])
    with pytest.raises(Exception):
        prepare.fill_null_by_key(df, pins).collect()


def test_nested_split_is_disjoint_and_nonempty(spark):
    rows = [(f"id{i}", i % 2) for i in range(2000)]
    df = split.random_split(spark.createDataFrame(rows, "Loan_ID string, label int"))
    nested = split.nested_split(df, seed=43)
    counts = {r["split"]: r["count"] for r in nested.groupBy("split").count().collect()}
    assert set(counts) == {"train", "validation", "test"}
    assert sum(counts.values()) == 2000
    assert all(v > 0 for v in counts.values())


def test_except_distinct_treats_nulls_as_equal(spark):
    a = spark.createDataFrame([(1, None), (1, None), (3, None)], "x int, y string")
    b = spark.createDataFrame([(3, None)], "x int, y string")
    assert prepare.except_distinct(a, b).collect() == [(1, None)]


def test_union_all_keeps_duplicates_by_position(spark):
    a = spark.createDataFrame([(1, "a")], "x int, y string")
    b = spark.createDataFrame([(1, "a")], "p int, q string")
    out = prepare.union_all(a, b)
    assert out.columns == ["x", "y"] and out.count() == 2


def test_drop_ignores_missing_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert prepare.drop_columns(df, ["b", "nope"]).columns == ["a"]


def test_string_index_order_ties_and_unknowns(spark):
    train = spark.createDataFrame([("b",), ("a",), ("z",), ("z",), (None,)], "c string")
    score = spark.createDataFrame([("z",), ("a",), ("b",), ("new",), (None,)], "c string")
    model = features.string_indexer(["c"]).fit(train)
    got = [r[0] for r in model.transform(score).select("cIndex").collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 3.0]
    report = {r["value"]: r["index"] for r in features.dictionary_report(train, ["c"]).collect()}
    assert report == {"z": 0.0, "a": 1.0, "b": 2.0, None: 3.0}


def test_case_and_space_variants_are_separate_values(spark):
    train = spark.createDataFrame([("Male",), ("male",), ("Male ",), ("Male",)], "c string")
    report = {r["value"]: r["index"] for r in features.dictionary_report(train, ["c"]).collect()}
    assert report["Male"] == 0.0 and len(report) == 4


def test_integer_and_double_codes_index_alike(spark):
    target = spark.createDataFrame([("a", 1)], "Loan_ID string, Credit_History int")
    target = prepare.cast_categorical(target, ["Credit_History"])
    train = spark.createDataFrame([("1",), ("0",), ("1",)], "Credit_History string")
    model = features.string_indexer(["Credit_History"]).fit(train)
    new = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("c", None)], "Loan_ID string, Credit_History double")
    aligned = common.align_to_training(new, target.schema)
    assert [r[0] for r in aligned.select("Credit_History").collect()] == ["1", "0", None]
    got = [r[0] for r in model.transform(aligned).select("Credit_HistoryIndex").collect()]
    assert got == [0.0, 1.0, 2.0]


def test_lossy_cast_is_an_error(spark):
    target = spark.createDataFrame([("a", "1")], "Loan_ID string, Credit_History string")
    new = spark.createDataFrame([("a", 1.5)], "Loan_ID string, Credit_History double")
    with pytest.raises(Exception, match="lossy cast"):
        common.align_to_training(new, target.schema).collect()


def test_feature_columns_exclude_ids_dates_and_arrays(spark):
    df = spark.sql(
        "SELECT 'x' AS Loan_ID, 1 AS label, 5L AS num_id, 'a' AS cat, 2.0 AS amount, true AS flag, "
        "current_date() AS d, current_timestamp() AS ts, CAST(current_timestamp() AS TIMESTAMP_NTZ) AS ntz, "
        "array(1, 2) AS arr"
    )
    cols = features.feature_columns(df.schema, exclude=("Loan_ID", "label", "num_id"))
    assert cols.categorical == ("cat",)
    assert cols.numeric == ("amount", "flag")


def test_assembler_keeps_null_numerics_as_nan(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", None, None)], "c string, x int, y int")
    cols = features.FeatureColumns(("c",), ("x", "y"))
    model = features.fit_feature_stages(df, cols, impute=False)
    vecs = [r[0] for r in model.transform(df).select(vector_to_array("features")).collect()]
    assert vecs[0][:2] == [0.0, 1.0] and math.isnan(vecs[0][2])
    assert math.isnan(vecs[1][1])


def test_all_null_numeric_is_left_out_of_models(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 2, None)], "c string, x int, y int")
    cols = features.column_guard(df, features.FeatureColumns(("c",), ("x", "y")))
    assert cols.numeric == ("x",)


def test_vector_to_sparse_keeps_nan(spark):
    df = spark.createDataFrame([([0.0, 2.0, float("nan"), 0.0],)], "v array<double>")
    row = df.select(sparse_entries(F.col("v")).alias("e")).select("e.*").first()
    assert row["size"] == 4 and row["indices"] == [1, 2]
    assert row["values"][0] == 2.0 and math.isnan(row["values"][1])
    back = df.select(sparse_entries(F.col("v")).alias("e")).select(
        dense_from_entries(F.col("e.size"), F.col("e.indices"), F.col("e.values"))
    ).first()[0]
    assert back[:2] == [0.0, 2.0] and math.isnan(back[2]) and back[3] == 0.0


def test_vector_indexer_maps_zero_first_and_keeps_unseen(spark):
    from pyspark.ml.linalg import Vectors

    train = spark.createDataFrame([(Vectors.dense([v]),) for v in (-1.0, 0.0, 5.0)], ["features"])
    model = features.fit_vector_indexer(train)
    assert model.categoryMaps[0] == {0.0: 0, -1.0: 1, 5.0: 2}
    score = spark.createDataFrame([(Vectors.dense([v]),) for v in (-1.0, 0.0, 5.0, 7.0)], ["features"])
    got = [r[0][0] for r in model.transform(score).select("features_indexed").collect()]
    assert got == [1.0, 0.0, 2.0, 3.0]


def test_probability_lookup_ignores_entry_order(spark):
    df = spark.sql(
        "SELECT 1L AS score_id, 'a' AS Loan_ID, 'm' AS model_name, '1' AS model_version, "
        "current_timestamp() AS scored_at, named_struct('probabilities', map('1', 0.75D, '0', 0.25D)) AS detailed_prediction"
    )
    row = evaluate.unique_scores(df).first()
    assert row["p1"] == 0.75 and row["p0"] == 0.25


def test_error_rate_on_any_split(spark):
    rows = [("train", 0, 0), ("train", 1, 1), ("test", 0, 1), ("test", 1, 0)]
    df = spark.createDataFrame(rows, "side string, label int, prediction int")
    got = {r["side"]: r["error"] for r in evaluate.accuracy_error(df, ["side"]).collect()}
    assert got == {"train": 0.0, "test": 1.0}


def test_auc_counts_ties_half_against_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = [("m", rng.choice([0, 1]), rng.choice([0.0, 0.25, 0.5, 0.5, 0.75, 1.0])) for _ in range(300)]
    rows += [("one_class", 1, 0.3), ("one_class", 1, 0.7)]
    df = spark.createDataFrame(rows, "model_name string, label int, p1 double")
    got = {r["model_name"]: r["auc"] for r in evaluate.auc(df, ["model_name"]).collect()}
    pos = [p for m, l, p in rows if m == "m" and l == 1]
    neg = [p for m, l, p in rows if m == "m" and l == 0]
    brute = sum((1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got["m"] == pytest.approx(brute, abs=1e-12)
    assert got["one_class"] is None


def test_auc_equals_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    import random

    rng = random.Random(3)
    rows = [(float(l), round(rng.random() * 0.6 + 0.4 * l, 2)) for l in (rng.choice([0, 1]) for _ in range(500))]
    df = spark.createDataFrame(rows, "label double, p1 double")
    ours = evaluate.auc_value(df.withColumn("label", F.col("label").cast("int")))
    theirs = BinaryClassificationEvaluator(rawPredictionCol="p1", labelCol="label", numBins=0).evaluate(df)
    assert ours == pytest.approx(theirs, abs=1e-9)


def test_misclassified_kinds(spark):
    rows = [(1, 0, 1), (2, 1, 0), (3, 1, 1)]
    df = spark.createDataFrame(rows, "score_id long, label int, prediction int")
    got = {r["score_id"]: r["kind"] for r in evaluate.misclassified(df).collect()}
    assert got == {1: "false_positive", 2: "false_negative"}


def test_preview_keeps_n_per_group_in_order(spark):
    rows = [(i, "a" if i % 2 else "b") for i in range(100)]
    df = spark.createDataFrame(rows, "score_id long, kind string")
    got = evaluate.preview(df, 3, ["score_id"], per="kind").collect()
    assert sorted(r["score_id"] for r in got) == [0, 1, 2, 3, 4, 5]


def test_threshold_sweep_matches_direct_counts(spark):
    rows = [("m", 1, 0.5), ("m", 0, 0.5), ("m", 1, 0.9), ("m", 0, 0.1)]
    df = spark.createDataFrame(rows, "model_name string, label int, p1 double")
    got = {r["threshold"]: r for r in evaluate.threshold_sweep(df).collect()}
    assert len(got) == 19
    at_half = got[0.5]
    assert (at_half["tp"], at_half["fp"], at_half["tn"], at_half["fn"]) == (1, 0, 2, 1)
    assert at_half["precision"] == 1.0 and at_half["recall"] == 0.5


def test_unknown_family_is_an_error():
    from credence.operators import models

    with pytest.raises(ValueError):
        models.allowed_families(include=["xgboost"])
    assert models.allowed_families(include=None, exclude=["neural_network"]) == [
        "logistic_regression",
        "random_forest",
        "boosted_trees",
    ]
    assert models.allowed_families(include=["neural_network"]) == ["neural_network"]


def test_profile_dictionaries_equal_string_indexer(spark):
    from tests.conftest import data_dir

    rows = common.train_side(common.split_rows(spark, data_dir("odd")))
    cols = common.model_columns(rows.drop("side"))
    profile = features.profile_columns(rows, cols)
    fitted = features.string_indexer(cols.categorical).fit(rows)
    assert [list(l) for l in profile.labels] == [list(l) for l in fitted.labelsArray]
    assert profile.columns == cols


def test_dictionaries_have_no_size_limit(spark):
    # Values 0..1499, value k occurring once or, below 100, twice.
    rows = spark.range(1600).select(F.format_string("v%04d", F.col("id") % 1500).alias("code"), (F.col("id") % 2).cast("int").alias("label"))
    index = {r["value"]: r["index"] for r in features.dictionary_report(rows, ["code"]).collect()}
    assert index == {**{f"v{k:04d}": float(k) for k in range(1500)}, None: 1500.0}
    new = spark.createDataFrame([("v1499",), ("v1500",), ("v1500",)], "code string")
    assert [tuple(r) for r in profile.unseen_values(new, features.dictionary_report(rows, ["code"]), ["code"]).collect()] == [("code", "v1500", 2)]
    model = models.fit_forest(rows, features.FeatureColumns(("code",), ()), num_trees=2)
    assert models.score(model, rows).count() == 1600


def test_importances_keep_their_names_when_a_column_has_no_values(spark):
    rows = spark.range(200).select(F.lit(None).cast("int").alias("empty"), F.col("id").cast("int").alias("x"), (F.col("id") > 99).cast("int").alias("label"))
    cols = features.FeatureColumns((), ("empty", "x"))
    got = {r["name"]: r["importance"] for r in models.feature_importances(spark, models.fit_forest(rows, cols, num_trees=3), cols).collect()}
    assert got == {"empty": 0.0, "x": 1.0}


def test_written_split_is_shared_until_its_input_changes(spark, tmp_path):
    import shutil

    from tests.conftest import data_dir

    for table in ("loan_applications", "holdout_pins"):
        shutil.copyfile(f"{data_dir('sf0.001')}/{table}.parquet", tmp_path / f"{table}.parquet")
    first = common.written_split(spark, str(tmp_path))
    assert common.written_split(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    pins = spark.createDataFrame([("LP00000000007", "Gender", "Other marker")], "Loan_ID string, column_name string, marker string")
    pins.toPandas().to_parquet(f"{tmp_path}/holdout_pins.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    assert common.written_split(spark, str(tmp_path)).inputFiles() != first.inputFiles()


def test_model_pipeline_indexes_equal_string_indexer(spark):
    from tests.conftest import data_dir

    rows = common.split_rows(spark, data_dir("sf0.01"))
    train = common.train_side(rows)
    cols = common.model_columns(rows.drop("side"))
    profile = features.profile_columns(train, cols)
    ours = features.fit_feature_stages(train, profile.columns, impute=False, labels=profile.labels)
    theirs = features.fit_feature_stages(train, cols, impute=False)
    a = ours.transform(rows).select("Loan_ID", *cols.index_columns)
    b = theirs.transform(rows).select("Loan_ID", *cols.index_columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert features.dictionary_sizes(ours) == [len(l) for l in profile.labels]


def test_auc_exact_when_scores_cluster(spark):
    import random

    rng = random.Random(5)
    # Made-up scores packed into a range narrower than any fixed-width bucket.
    rows = [("m", l, 0.5 + rng.randrange(0, 3000) * 1e-9 + l * 1e-7) for l in (rng.choice([0, 1]) for _ in range(4000))]
    df = spark.createDataFrame(rows, "model_name string, label int, p1 double")
    got = evaluate.auc(df, ["model_name"]).first()["auc"]
    pos = sorted(p for _, l, p in rows if l == 1)
    neg = sorted(p for _, l, p in rows if l == 0)
    import bisect

    u = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    assert got == pytest.approx(u / (len(pos) * len(neg)), abs=1e-12)
    buckets = evaluate.score_buckets(df.select(F.col("p1").alias("s")).distinct())
    largest = buckets.groupBy("b").count().agg(F.max("count")).first()[0]
    assert largest < 50


def test_profile_medians_within_rank_bound(spark):
    from tests.conftest import data_dir

    train = common.train_side(common.split_rows(spark, data_dir("sf0.01")))
    cols = common.model_columns(train.drop("side"))
    profile = features.profile_columns(train, cols)
    for c, m in zip(profile.columns.numeric, profile.medians):
        values = sorted(r[0] for r in train.select(c).where(F.col(c).isNotNull()).collect())
        n = len(values)
        assert m in values
        assert sum(v < m for v in values) <= 0.5 * n + 0.001 * n
        assert sum(v <= m for v in values) >= 0.5 * n - 0.001 * n


def test_median_filler_fills_only_nulls(spark):
    df = spark.createDataFrame([(1, None), (None, 2.5)], "a int, b double")
    out = features.median_filler(["a", "b"], [7.0, 0.25]).transform(df).collect()
    assert [(r["a_filled"], r["b_filled"]) for r in out] == [(1.0, 0.25), (7.0, 2.5)]
