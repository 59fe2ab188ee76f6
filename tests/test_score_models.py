"""Calibration and model comparison against plain versions, on scores made up for the tests."""

import random

import numpy as np
import pytest

from credence.operators import calibrate, resample

SCHEMA = "score_id long, Loan_ID string, model_name string, month string, p1 double, label int"


def made_up_scores(n, models="ab", digits=2, seed=3):
    rnd, rows = random.Random(seed), []
    for i in range(n):
        person = rnd.randint(0, n // 3)
        label = int(random.Random(person).random() < 0.4)
        model = rnd.choice(models)
        p1 = min(1.0, max(0.0, round(rnd.gauss(0.35 + (0.3 if model == "a" else 0.15) * label, 0.2), digits)))
        rows.append((i, f"L{person}", model, f"2024-{rnd.randint(1, 5):02d}", p1, label))
    return rows + [(n, "L1", "a", "2024-01", None, 1), (n + 1, "L1", "b", "2024-02", float("nan"), 1)]


def plain_auc(scores, labels, weights):
    """Pairs of a positive and a negative row, one by one."""
    pos, neg = labels == 1, labels == 0
    wins = (scores[pos][:, None] > scores[neg]) + 0.5 * (scores[pos][:, None] == scores[neg])
    return weights[pos] @ wins @ weights[neg] / (weights[pos].sum() * weights[neg].sum())


def test_auc_differences_match_a_plain_bootstrap(spark):
    rows = made_up_scores(500, models="abc") + [(900 + k, "L2", "a", "2024-01", 0.5, 0) for k in range(60)] + [(990, "only", "a", "2024-01", 0.9, 0)]
    got = {(r["model_a"], r["model_b"]): r for r in resample.auc_differences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    rng = np.random.default_rng(1)
    for (a, b), row in got.items():
        by_model = {m: [(r[1], r[4], r[5]) for r in rows if r[2] == m and r[4] is not None and r[4] == r[4]] for m in (a, b)}
        shared = sorted({r[0] for r in by_model[a]} & {r[0] for r in by_model[b]})
        place = {name: k for k, name in enumerate(shared)}
        arrays = [np.array([(place[i], p, y) for i, p, y in by_model[m] if i in place]).T for m in (a, b)]

        def difference(drawn):
            one, two = (plain_auc(p, y, drawn[i.astype(int)].astype(float)) for i, p, y in arrays)
            return one - two

        assert row["applications"] == len(shared)
        assert row["difference"] == pytest.approx(difference(np.ones(len(shared))), abs=1e-12)
        redrawn = [difference(np.bincount(rng.integers(0, len(shared), len(shared)), minlength=len(shared))) for _ in range(2000)]
        low, high = np.percentile(redrawn, [2.5, 97.5])
        assert abs(row["low"] - low) < 0.15 * (high - low) and abs(row["high"] - high) < 0.15 * (high - low)


def test_redraws_repeat_and_average_one():
    hashes = np.random.default_rng(2).integers(0, 1 << 62, 4000)
    weights = resample.redraw_weights(hashes, 50)
    assert (weights == resample.redraw_weights(hashes, 50)).all()
    assert weights.mean() == pytest.approx(1, abs=0.01) and weights.var() == pytest.approx(1, abs=0.02)


def test_models_without_shared_applications_have_no_difference(spark):
    rows = [(1, "x", "a", "m", 0.1, 0), (2, "y", "b", "m", 0.1, 1)]
    assert resample.auc_differences(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert resample.auc_differences(spark.createDataFrame([], SCHEMA)).count() == 0


def least_squares_rising(scores, labels):
    """The rising function by its definition: the largest of all means that begin at or below, of the smallest that end at or above."""
    distinct = sorted(set(scores))
    n = [sum(s == x for s in scores) for x in distinct]
    ones = [sum(y for s, y in zip(scores, labels) if s == x) for x in distinct]
    return distinct, [max(min(sum(ones[i : j + 1]) / sum(n[i : j + 1]) for j in range(k, len(distinct))) for i in range(k + 1)) for k in range(len(distinct))]


@pytest.mark.parametrize("rows_per_task", [1_000_000, 20])
def test_calibration_is_the_best_rising_function_of_earlier_months(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(calibrate, "ROWS_PER_TASK", rows_per_task)
    rows = made_up_scores(400)
    got = {r["score_id"]: r for r in calibrate.calibrate_on_earlier(spark.createDataFrame(rows, SCHEMA), "model_name", "month", "score_id").collect()}
    usable = [r for r in rows if r[4] is not None and r[4] == r[4]]
    assert set(got) == {r[0] for r in usable if r[3] > "2024-01"}
    for model in "ab":
        for month in ("2024-02", "2024-05"):
            earlier = [r for r in usable if r[2] == model and r[3] < month]
            curve = least_squares_rising([r[4] for r in earlier], [r[5] for r in earlier])
            for r in usable:
                if (r[2], r[3]) == (model, month):
                    assert got[r[0]]["calibrated"] == pytest.approx(np.interp(r[4], *curve), abs=1e-12)


def test_a_single_month_has_nothing_to_learn_from(spark):
    rows = [(1, "x", "a", "m", 0.1, 0)]
    assert calibrate.calibrate_on_earlier(spark.createDataFrame(rows, SCHEMA), "model_name", "month", "score_id").count() == 0
