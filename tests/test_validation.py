"""Explanations, back-tests and cross-validation on small tables made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from credence.operators import drift, explain, features, models, prepare
from credence.operators.ranking import running_totals

FIELDS = ["Gender", "Area", "Income", "Amount"]
SCHEMA = "Loan_ID string, Gender string, Area string, Income int, Amount int, label int"


def made_up_rows(n, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        area, income = rnd.choice(["City", "City", "Rural", None]), rnd.choice([None, 1000, 2000, 3000, 9000])
        label = int((area == "Rural") + ((income or 2000) < 2000) + (rnd.random() < 0.1) > 0)
        rows.append((f"L{i}", rnd.choice(["F", "M", None]), area, income, rnd.randint(1, 9) * 10, label))
    return rows


@pytest.fixture(scope="module")
def forest(spark):
    train = spark.createDataFrame(made_up_rows(600), SCHEMA)
    return models.fit_forest(train, features.feature_columns(train.schema), num_trees=10)


def test_reasons_equal_scoring_every_substitution_alone(spark, forest):
    rows = spark.createDataFrame(made_up_rows(80, seed=2) + [("L0", "F", "Rural", None, 10, 1)] * 3, SCHEMA).drop("label")
    medians = spark.createDataFrame(made_up_rows(600), SCHEMA).agg(*[F.percentile_approx(c, 0.5, 2000) for c in ("Income", "Amount")]).first()
    counts = spark.createDataFrame(made_up_rows(600), SCHEMA)
    common = [counts.where(f"{c} is not null").groupBy(c).count().orderBy(F.desc("count"), c).first()[0] for c in ("Gender", "Area")]
    typical = dict(zip(FIELDS, [*common, *medians]))
    wanted = []
    scored = models.score(forest, rows).where("prediction = 1").collect()
    kept = [F.col(c).alias(f"k_{c}") for c in rows.columns]
    after = {c: {} for c in FIELDS}
    for c in FIELDS:
        changed = rows.select("*", *kept).withColumn(c, F.lit(typical[c]).cast(rows.schema[c].dataType))
        for r in models.score(forest, changed).collect():
            after[c][tuple(r[f"k_{x}"] for x in rows.columns)] = r["p1"]
    for r in scored:
        falls = [(r["p1"] - after[c][tuple(r[x] for x in rows.columns)], -i, c) for i, c in enumerate(FIELDS)]
        falls = sorted((f for f in falls if f[0] > 0), reverse=True)
        wanted.append((r["Loan_ID"], r["p1"], [f[2] for f in falls], [f[0] for f in falls]))
    got = explain.rejection_reasons(forest, rows, FIELDS, ["Loan_ID"]).collect()
    assert sorted(map(tuple, got)) == sorted(wanted)
    assert any(r["reasons"] for r in got)


def test_no_rejections_no_reasons(spark, forest):
    rows = spark.createDataFrame([], SCHEMA).drop("label")
    assert explain.rejection_reasons(forest, rows, FIELDS, ["Loan_ID"]).collect() == []


def applications(spark, folder, rows):
    """A labelled table of made-up applications (id, area, status, date)."""
    schema = (
        "Loan_ID string, Gender string, Married string, Dependents string, Education string, Self_Employed string, ApplicantIncome int, "
        "CoapplicantIncome int, LoanAmount int, Loan_Amount_Term int, Credit_History int, Property_Area string, Loan_Status string, "
        "applied_at timestamp, branch_code string"
    )
    full = [(i, "M", None, "0", "Graduate", "No", 1000 + n * 37 % 100, 0, 100, 360, 1, area, status, when, "B") for n, (i, area, status, when) in enumerate(rows)]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/loan_applications.parquet")
    return str(folder)


def quarterly_rows(quarters, per_quarter=60):
    rnd, rows = random.Random(4), []
    for q in range(quarters):
        start = datetime(2024 + q // 4, 1 + 3 * (q % 4), 1)
        for k in range(per_quarter):
            area = rnd.choice(["City", "Rural"])
            rows.append((f"L{q}-{k}", area, "Y" if (area == "City") != (rnd.random() < 0.1) else "N", start + timedelta(days=rnd.randint(0, 85))))
    return rows


def test_running_totals_over_many_ranges(spark):
    rnd = random.Random(2)
    rows = sorted({(rnd.choice("abb"), rnd.random()): rnd.randint(0, 9) for _ in range(3000)}.items())
    got = running_totals(spark.createDataFrame([(g, x, n) for (g, x), n in rows], "g string, x double, n long"), ["g"], "x", "n", "t")
    sums, wanted = {}, []
    for (g, x), n in rows:
        sums[g] = sums.get(g, 0) + n
        wanted.append((g, x, n, sums[g]))
    assert sorted(map(tuple, got.collect())) == wanted


def test_equal_shares_have_distance_zero_and_disjoint_ones_one(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), (None, None), ("b", 7)] * 3, "c string, x int")
    new = spark.createDataFrame([("a", 1, "m"), ("a", 1, "m"), (None, None, "m"), ("b", 7, "m"), ("z", 9, "n")], "c string, x int, month string")
    for distances, field in ((drift.category_distances, "c"), (drift.numeric_distances, "x")):
        got = {r["month"]: (r["rows"], r["distance"]) for r in distances(old, new, [field], "month").collect()}
        assert got == {"m": (4, 0.0), "n": (1, 1.0)}
