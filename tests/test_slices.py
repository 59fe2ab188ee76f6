"""Error slices against the count of every combination of values, on scores made up for the tests."""

import random
from collections import Counter
from itertools import combinations
from math import sqrt

from credence.operators import slices

FIELDS = ["a", "b", "c", "d"]
SCHEMA = "model_name string, label int, prediction int, a string, b string, c string, d string"


def made_up_rows(n):
    rnd, rows = random.Random(5), []
    for _ in range(n):
        a, b, c, d = (rnd.choice(v) for v in (["x", "y", None], ["x", ""], ["1", "2", "3", "4"], ["u"] * 60 + ["rare", None]))
        model = rnd.choice(["one", "two"])
        chance = 0.1 + 0.3 * (a is None) + 0.4 * (model == "one" and b == "x" and c == "2") + 0.2 * (a == "x" and b == "" and c == "3")
        label = rnd.randint(0, 1)
        rows.append((model, label, label ^ (rnd.random() < chance), a, b, c, d))
    return rows


def every_slice(rows):
    n, errors = Counter(), Counter()
    for model, label, prediction, *values in rows:
        for size in range(4):
            for places in combinations(range(len(values)), size):
                key = (model, places, tuple(values[i] for i in places))
                n[key] += 1
                errors[key] += label != prediction
    found = set()
    for (model, places, values), rows_in in n.items():
        if places and 100 * rows_in >= n[model, (), ()]:
            subsets = [s for size in range(len(places)) for s in combinations(range(len(places)), size)]
            around = [(model, tuple(places[i] for i in s), tuple(values[i] for i in s)) for s in subsets]
            r, e = max(errors[k] / n[k] for k in around), errors[model, places, values]
            if e > r * rows_in + 3 * sqrt(r * (1 - r) * rows_in):
                found.add((model, tuple(FIELDS[i] for i in places), values, rows_in, e))
    return found


def test_slices_equal_full_enumeration(spark):
    rows = made_up_rows(4000)
    got = slices.error_slices(spark.createDataFrame(rows, SCHEMA), FIELDS).collect()
    assert all(r["error_rate"] == r["errors"] / r["rows"] for r in got)
    got = [(r["model_name"], tuple(r["fields"]), tuple(r["values"]), r["rows"], r["errors"]) for r in got]
    want = every_slice(rows)
    assert len(got) == len(set(got)) and set(got) == want
    assert {len(g[1]) for g in got} == {1, 2, 3} and any(None in g[2] for g in got)


def test_no_rows_have_no_slices(spark):
    assert slices.error_slices(spark.createDataFrame([], SCHEMA), FIELDS).count() == 0


def test_quarters_follow_the_share_of_smaller_values(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.choice([None, 0, 0, 0, 1, 5, 7, rnd.randint(0, 99)]), None) for i in range(300)]
    got = slices.with_quarters(spark.createDataFrame(rows, "id int, v int, empty int"), ["v", "empty"]).collect()
    values = [v for _, v, _ in rows if v is not None]
    for i, quarter, empty in got:
        v = rows[i][1]
        assert empty is None and quarter == (None if v is None else str(1 + 4 * sum(w < v for w in values) // len(values)))
