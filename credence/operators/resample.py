"""Compare the AUC of two models by redrawing applications.

Each redraw gives every application a Poisson weight with mean one, taken from
a hash of its id, so all redraws are made in one pass over the rows, both models
of a pair see the same applications, and repeated runs agree. Rows are
sorted by score into ranges. A task adds up one range for all redraws; the sums
of the ranges, not their rows, are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.operators import evaluate
from credence.operators.joins import skew_safe_join
from credence.operators.prepare import ID, LABEL
from credence.session import materialize, run_folder

REDRAWS = 1000
ROWS_AT_ONCE = 1024
# Chances that a Poisson number with mean one is at most 0, 1, 2, ...
POISSON = np.cumsum(np.exp(-1.0) / np.cumprod([1, *range(1, 15)]))
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def redraw_weights(hashes: np.ndarray, redraws: int) -> np.ndarray:
    """How often each redraw (one column each) draws the ids with these 64-bit hashes."""
    x = hashes.astype(np.uint64)[:, None] + GOLDEN * np.arange(1, redraws + 1, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    chance = (x ^ (x >> np.uint64(31))) * 2.0**-64
    return np.searchsorted(POISSON, chance.ravel(), side="right").reshape(chance.shape).astype(np.float64)


def shared_applications(scored: DataFrame) -> DataFrame:
    """(id, model_a, model_b): every pair of models that scored the id, in the order of their names."""
    names = scored.groupBy(ID).agg(F.sort_array(F.collect_set("model_name")).alias("names")).where(F.size("names") > 1)
    later = lambda a, i: F.transform(F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("model_a"), b.alias("model_b")))
    return names.select(ID, F.explode(F.flatten(F.transform("names", later))).alias("pair")).select(ID, "pair.*")


def _range_sums(rows: DataFrame, redraws: int) -> DataFrame:
    """(model_a, model_b, model_name, part, redraw, u, pos, neg) per score range of each model of a pair.

    ``u`` counts the range's own pairs of a positive and a lower negative row, equal scores half.
    """
    keys = ["model_a", "model_b", "model_name"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished():
            below = sums[2] - tie[1]
            u = sums[0] + tie[0] * (below + tie[1] / 2)
            columns = [pa.array([k] * redraws) for k in current]
            columns += [pa.array(np.full(redraws, part, dtype=np.int32)), pa.array(np.arange(redraws, dtype=np.int32))]
            return pa.RecordBatch.from_arrays(columns + [pa.array(x) for x in (u, sums[1], sums[2])], [*keys, "part", "redraw", "u", "pos", "neg"])

        current, score, part = None, None, 0
        for batch in batches:
            names = list(zip(*(batch.column(k).to_pylist() for k in keys)))
            scores, positive = batch.column("p1").to_numpy(), batch.column(LABEL).to_numpy() == 1
            hashes, parts = batch.column("h").to_numpy(), batch.column("part").to_numpy()
            changes = np.flatnonzero(np.array([i == 0 or names[i] != names[i - 1] for i in range(len(names))]))
            for start, end in zip(changes, [*changes[1:], len(names)]):
                if names[start] != current:
                    if current is not None:
                        yield finished()
                    current, part, score = names[start], int(parts[start]), None
                    sums, tie = np.zeros((3, redraws)), np.zeros((2, redraws))
                for at in range(start, end, ROWS_AT_ONCE):
                    here = slice(at, min(end, at + ROWS_AT_ONCE))
                    weights = redraw_weights(hashes[here], redraws)
                    firsts = np.flatnonzero(np.diff(scores[here], prepend=np.nan) != 0)
                    pos = np.add.reduceat(weights * positive[here, None], firsts)
                    neg = np.add.reduceat(weights * ~positive[here, None], firsts)
                    if scores[at] == score:
                        pos[0] += tie[0]
                        neg[0] += tie[1]
                        sums[1:] -= tie
                    elif score is not None:
                        sums[0] += tie[0] * (sums[2] - tie[1] / 2)
                    # The last score may go on in the next rows, so it is counted later.
                    before = sums[2] + np.cumsum(neg, axis=0) - neg
                    sums[0] += (pos[:-1] * (before[:-1] + neg[:-1] / 2)).sum(axis=0)
                    sums[1:] += (pos.sum(axis=0), neg.sum(axis=0))
                    score, tie = scores[here][-1], np.array((pos[-1], neg[-1]))
        if current is not None:
            yield finished()

    ranged = rows.repartitionByRange(*keys, "p1").sortWithinPartitions(*keys, "p1").withColumn("part", F.spark_partition_id())
    schema = "model_a string, model_b string, model_name string, part int, redraw int, u double, pos double, neg double"
    return ranged.select(*keys, "p1", LABEL, F.xxhash64(ID).alias("h"), "part").mapInArrow(add_up, schema)


def auc_differences(scored: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """(model_a, model_b, applications, difference, low, high) for each two models of ``scored``.

    Only ids scored by both models count, each with all its rows. ``difference``
    is model_a's AUC minus model_b's; ``low`` and ``high`` hold 95% of the
    differences that redrawn applications give. Pairs whose shared ids lack a
    label are left out, and so are redraws that do.
    """
    folder = run_folder(scored.sparkSession, "auc-differences")
    scored = scored.where(F.col("p1").isNotNull() & ~F.isnan("p1")).select(ID, "model_name", LABEL, F.col("p1").cast("double"))
    scored = materialize(scored, f"{folder}/scored")
    pairs = materialize(shared_applications(scored), f"{folder}/pairs")
    per_id = pairs.groupBy(ID).agg(F.collect_list(F.struct("model_a", "model_b")).alias("pairs"))
    rows = skew_safe_join(scored, per_id, ID).withColumn("pair", F.explode("pairs")).select(ID, "model_name", LABEL, "p1", "pair.*")
    rows = materialize(rows.where("model_name in (model_a, model_b)"), f"{folder}/rows")

    pair, model = ["model_a", "model_b"], ["model_a", "model_b", "model_name"]
    signed = F.when(F.col("model_name") == F.col("model_a"), F.col("auc")).otherwise(-F.col("auc"))
    exact = evaluate.auc(rows, model).groupBy(*pair).agg(F.sum(signed).alias("difference"), F.count("auc").alias("n")).where("n = 2")
    lower = Window.partitionBy(*model, "redraw").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = materialize(_range_sums(rows, redraws), f"{folder}/range-sums").withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0.0)))
    sums = sums.groupBy(*model, "redraw").agg(F.sum(F.col("u") + F.col("pos") * F.col("below")).alias("u"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    redrawn = sums.where("pos > 0 and neg > 0").withColumn("auc", F.col("u") / (F.col("pos") * F.col("neg")))
    redrawn = redrawn.groupBy(*pair, "redraw").agg(F.sum(signed).alias("d"), F.count("auc").alias("n")).where("n = 2")
    ends = redrawn.groupBy(*pair).agg(F.percentile("d", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    shared = pairs.groupBy(*pair).agg(F.count(F.lit(1)).alias("applications"))
    out = shared.join(exact, pair).join(ends, pair)
    return out.select(*pair, "applications", "difference", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
