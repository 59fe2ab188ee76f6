"""Results stay whole and exact when one key holds a large share of rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from credence.operators import evaluate
from credence.sources import intake


@pytest.fixture()
def skew_settings(spark):
    """Force shuffled joins and let adaptive execution split skewed partitions."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_application_id_in_score_log(spark, skew_settings):
    rng = random.Random(11)
    apps = [(f"A{i}", "Y" if i % 3 else "N", f"BR{i % 5}") for i in range(200)]
    # Made-up score log: a third of all scores belong to one application.
    scores = []
    for sid in range(6000):
        loan = "A0" if sid % 3 == 0 else f"A{rng.randrange(1, 220)}"
        p1 = rng.randrange(0, 17) / 16
        scores.append((sid, loan, f"m{sid % 2}", "1", p1))
    scores += scores[:300]  # redelivered copies
    apps_df = spark.createDataFrame(apps, "Loan_ID string, Loan_Status string, branch_code string")
    log = spark.createDataFrame(scores, "score_id long, Loan_ID string, model_name string, model_version string, p1 double")
    log = log.select(
        "score_id", "Loan_ID", "model_name", "model_version", F.current_timestamp().alias("scored_at"),
        F.struct(F.create_map(F.lit("0"), F.lit(1.0) - F.col("p1"), F.lit("1"), F.col("p1")).alias("probabilities")).alias("detailed_prediction"),
    ).repartition(16)
    got = {(r["model_name"], r["label"], r["prediction"]): r["count"] for r in evaluate.confusion_counts(evaluate.scored_rows(log, apps_df)).collect()}

    labels = {a: (0 if s == "Y" else 1) for a, s, _ in apps}
    want = Counter()
    for sid, loan, model, _, p1 in dict((s[0], s) for s in scores).values():
        if loan in labels:
            want[(model, labels[loan], 1 if p1 > 0.5 else 0)] += 1
    assert got == dict(want)


def test_hot_file_in_intake(spark, skew_settings):
    header = "Loan_ID,Gender,Married,Dependents,Education,Self_Employed,ApplicantIncome,CoapplicantIncome,LoanAmount,Loan_Amount_Term,Credit_History,Property_Area"
    good = "LP{0},Male,Yes,0,Graduate,No,{0},0,100,360,1,Urban"
    rows = []
    for f in range(30):
        # Made-up delivery: the first file holds a third of all lines.
        n = 3000 if f == 0 else 200
        rows.append((f"intake/f{f}.csv", 1, header))
        rows += [(f"intake/f{f}.csv", i + 2, good.format(i) if i % 50 else "bad,line") for i in range(n)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(16)
    intake.MAX_BROADCAST_FILES, saved = 0, intake.MAX_BROADCAST_FILES
    try:
        parsed = intake.parse_lines(df)
        got = {(r["file_name"], r["ok"]): r["n"] for r in parsed.groupBy("file_name", F.col("reason").isNull().alias("ok")).agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        intake.MAX_BROADCAST_FILES = saved
    for f in range(30):
        n = 3000 if f == 0 else 200
        bad = len(range(0, n, 50))
        assert got[(f"intake/f{f}.csv", True)] == n - bad
        assert got[(f"intake/f{f}.csv", False)] == bad


def test_hot_keys_are_bounded_and_found(spark):
    from credence.operators.joins import hot_keys, skew_safe_join

    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(6000)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "k string")
    assert hot_keys(df, "k") == ["hot"]
    assert hot_keys(df, "k", max_keys=4) == ["hot"]
    assert hot_keys(df, "k", max_keys=2) == []
    other = spark.createDataFrame([("hot", 1), ("k1", 2)], "k string, v int")
    joined = skew_safe_join(df, other, "k", "left")
    assert joined.count() == len(rows)
    assert joined.where("v = 1").count() == 3000 and joined.where("v = 2").count() == 1
    assert skew_safe_join(df, other, "k", "inner").count() == 3001
