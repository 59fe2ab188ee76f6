"""Streams of scores and decisions, stopped and started again, against plain versions on rows made up for the tests."""

import datetime
import random
from collections import defaultdict
from math import sqrt

import pytest

from credence.streaming import outcome_join, score_alarm
from credence.streaming.sources import run_available

SCORES = "score_id long, Loan_ID string, model_name string, model_version string, scored_at timestamp, detailed_prediction struct<probabilities: map<string, double>>"
DECISIONS = "Loan_ID string, Loan_Status string, loaded_at timestamp"
START = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def score(i, loan, model, at, p1):
    return (i, loan, model, "v1", START + datetime.timedelta(seconds=at), p1 if p1 is None else ({"0": 1 - p1, "1": p1},))


def arrive_in_parts(spark, folder, tables, parts, start):
    """Add each table's next rows to its folder, run the stream to its end, and start it again for the next ones."""
    progress = []
    for k in range(parts):
        streams = []
        for name, (rows, schema) in tables.items():
            now = rows[len(rows) * k // parts : len(rows) * (k + 1) // parts]
            spark.createDataFrame(now, schema).coalesce(2).write.mode("append").parquet(f"{folder}/{name}")
            streams.append(spark.readStream.schema(schema).parquet(f"{folder}/{name}"))
        query = run_available(start(*streams))
        progress.append(query.lastProgress)
    return progress


@pytest.mark.parametrize("parts", [1, 4])
def test_scores_meet_the_decisions_of_the_next_days(spark, tmp_path, parts):
    rnd, day = random.Random(parts), 86400
    scores = [score(i, f"L{rnd.randint(0, 40)}", "m", rnd.randint(0, 400) * day, rnd.choice([None, 0.2, 0.5, 0.9])) for i in range(400)]
    scores += rnd.sample(scores, 50)
    decisions = [(f"L{rnd.randint(0, 45)}", rnd.choice(["Y", "N", None]), START + datetime.timedelta(days=rnd.randint(0, 500))) for _ in range(300)]
    decisions += rnd.sample(decisions, 50)
    scores.sort(key=lambda r: r[4])
    decisions.sort(key=lambda r: r[2])
    want = {
        (s[0], s[1], s[4], loaded, int(status != "Y"), s[5][0]["1"], int(s[5][0]["1"] > 0.5))
        for s in scores if s[5]
        for loan, status, loaded in decisions
        if loan == s[1] and s[4] <= loaded <= s[4] + datetime.timedelta(days=90)
    }
    out, checkpoint = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    progress = arrive_in_parts(
        spark, tmp_path, {"scores": (scores, SCORES), "decisions": (decisions, DECISIONS)}, parts,
        lambda s, d: outcome_join.start_outcomes(s, d, out, checkpoint),
    )
    columns = ["score_id", "Loan_ID", "scored_at", "loaded_at", "label", "p1", "prediction"]
    got = [tuple(v.astimezone(datetime.timezone.utc) if isinstance(v, datetime.datetime) else v for v in r) for r in spark.read.parquet(out).select(*columns).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    held = sum(operator["numRowsTotal"] for operator in progress[-1]["stateOperators"])
    assert held < 0.5 * (len(scores) + len(decisions))


def plain_alarms(scores):
    """The chart by its definition, day by day."""
    days = defaultdict(lambda: [0, 0])
    for _, _, model, _, at, p in set((*s[:5], s[5] and s[5][0]["1"]) for s in scores):
        if p is not None:
            days[model, at.date()][0] += 1
            days[model, at.date()][1] += p > 0.5
    last, found = max(s[4].date() for s in scores), set()
    for model in {m for m, _ in days}:
        seen, up, down = [], 0.0, 0.0
        for day in sorted(d for m, d in days if m == model and d < last):
            n, k = days[model, day]
            if len(seen) < 90:
                seen.append((n, k))
                continue
            b = sum(k for _, k in seen) / sum(n for n, _ in seen)
            z = (k - b * n) / sqrt(b * (1 - b) * n) if 0 < b < 1 else 0
            up, down = max(0, up + z - 0.5), max(0, down - z - 0.5)
            if up > 10 or down > 10:
                found.add((model, day, "up" if up > 10 else "down", b, k / n))
                seen, up, down = [], 0.0, 0.0
    return found


@pytest.mark.parametrize("parts", [1, 3])
def test_a_lasting_shift_raises_one_alarm(spark, tmp_path, parts):
    rnd, scores = random.Random(8), []
    for i in range(9000):
        day = rnd.randint(0, 299)
        model = rnd.choice(["steady", "faulty", "always"])
        chance = {"steady": 0.3, "faulty": 0.3 if day < 150 else 0.7, "always": 1.0}[model]
        p1 = None if rnd.random() < 0.05 else 0.9 if rnd.random() < chance else 0.1
        scores.append(score(i, "L", model, day * 86400 + rnd.randint(0, 86399), p1))
    scores += rnd.sample(scores, 500)
    scores.sort(key=lambda r: r[4])
    out, checkpoint = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    arrive_in_parts(spark, tmp_path, {"scores": (scores, SCORES)}, parts, lambda s: score_alarm.start_alarms(s, out, checkpoint, "1 second"))
    got = [tuple(r) for r in spark.read.schema(score_alarm.ALARMS).parquet(out).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_alarms(scores)
    assert [(g[0], g[2]) for g in got] == [("faulty", "up")]
