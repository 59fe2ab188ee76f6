"""Turn scores into probabilities by isotonic regression on earlier periods.

The curve of a period is fitted to all earlier rows. Rows collapse to counts
per distinct score, which a distributed sort cuts into ranges. Each task pools
its range, and only the pooled blocks of a curve meet in one task: their means
are different fractions, so n rows leave at most about n^(2/3) blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.operators.prepare import LABEL
from credence.session import materialize, run_folder

# Rows of one curve that a task holds at once.
ROWS_PER_TASK = 1_000_000


def pool(low: Sequence[float], high: Sequence[float], rows: Sequence[float], ones: Sequence[float]) -> list[tuple]:
    """Merge neighbouring blocks (in score order) until their share of ones rises from each to the next."""
    done: list[tuple] = []
    for block in zip(low, high, rows, ones):
        while done and done[-1][3] * block[2] >= block[3] * done[-1][2]:
            last = done.pop()
            block = (last[0], block[1], last[2] + block[2], last[3] + block[3])
        done.append(block)
    return done


def _pooled(batch: pa.Table | pa.RecordBatch) -> pa.Table:
    blocks = pool(*(batch.column(c).to_pylist() for c in ("low", "high", "rows", "ones")))
    return pa.table([pa.array(list(x), pa.float64()) for x in zip(*blocks)], names=["low", "high", "rows", "ones"])


def isotonic_curves(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., scores, values): each curve's corners, from counts (keys..., score, rows, ones)."""
    keys = list(keys)
    blocks = "low double, high double, rows double, ones double"
    key_types = ", ".join(f"{k} {counts.schema[k].dataType.simpleString()}" for k in keys)

    def pool_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = list(zip(*(batch.column(k).to_pylist() for k in keys)))
            cuts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
            for start, end in zip(cuts, [*cuts[1:], len(names)]):
                pooled = _pooled(batch.slice(start, end - start))
                for k, value in zip(reversed(keys), reversed(names[start])):
                    pooled = pooled.add_column(0, k, pa.array([value] * len(pooled), batch.schema.field(k).type))
                yield from pooled.to_batches()

    def join_ranges(key: tuple, table: pa.Table) -> pa.Table:
        pooled = _pooled(table.sort_by("low"))
        means = np.divide(pooled["ones"].to_numpy(), pooled["rows"].to_numpy())
        corners = np.column_stack((pooled["low"].to_numpy(), pooled["high"].to_numpy())).ravel()
        row = {k: [v.as_py()] for k, v in zip(keys, key)} | {"scores": [corners.tolist()], "curve": [np.repeat(means, 2).tolist()]}
        return pa.table(row)

    ranged = counts.select(*keys, F.col("score").alias("low"), F.col("score").alias("high"), F.col("rows").cast("double"), F.col("ones").cast("double"))
    ranged = ranged.repartitionByRange(*keys, "low").sortWithinPartitions(*keys, "low")
    pooled = ranged.mapInArrow(pool_ranges, f"{key_types}, {blocks}")
    return pooled.groupBy(*keys).applyInArrow(join_ranges, f"{key_types}, scores array<double>, curve array<double>")


def calibrate_on_earlier(scored: DataFrame, group: str, period: str, row_id: str, score: str = "p1") -> DataFrame:
    """(row_id, group, period, score, label, calibrated) of all rows but those of each group's first period.

    ``calibrated`` is the value at the row's score of the curve fitted to the
    group's earlier periods: of all functions that never fall, the one with the
    least squared error from the label, a straight line between neighbouring
    scores and level beyond the outermost. Rows without a score are left out.
    """
    folder = run_folder(scored.sparkSession, "calibration")
    scored = scored.where(F.col(score).isNotNull() & ~F.isnan(score)).select(row_id, group, period, F.col(score).cast("double"), LABEL)
    scored = materialize(scored, f"{folder}/scored")
    counts = scored.groupBy(group, period, F.col(score).alias("score")).agg(F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("ones"))
    sizes = scored.groupBy(group, period).agg(F.count(F.lit(1)).alias("n"))
    later = sizes.select(F.col(group).alias("_group"), F.col(period).alias("_period"))
    earlier = counts.join(F.broadcast(later), (F.col(group) == F.col("_group")) & (F.col(period) < F.col("_period")))
    earlier = earlier.groupBy(group, F.col("_period").alias(period), "score").agg(F.sum("rows").alias("rows"), F.sum("ones").alias("ones"))
    curves = materialize(isotonic_curves(earlier, [group, period]), f"{folder}/curves")

    # Large periods are dealt to several tasks, each with a copy of the curve.
    shares = F.ceil(F.col("n") / ROWS_PER_TASK).cast("int").alias("shares")
    curves = curves.join(sizes, [group, period]).select(group, period, "scores", "curve", shares)
    rows = scored.join(F.broadcast(curves.select(group, period, "shares")), [group, period])
    rows = rows.withColumn("share", F.pmod(F.xxhash64(row_id), F.col("shares")).cast("int")).drop("shares")
    curves = curves.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    kept = [row_id, group, period, score, LABEL]

    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        values = np.interp(left[score].to_numpy(), right["scores"][0].values.to_numpy(), right["curve"][0].values.to_numpy())
        return left.select(kept).append_column("calibrated", pa.array(values))

    types = ", ".join(f"{c} {scored.schema[c].dataType.simpleString()}" for c in kept)
    each = [group, period, "share"]
    return rows.groupBy(*each).cogroup(curves.groupBy(*each)).applyInArrow(look_up, f"{types}, calibrated double")
