"""Say which fields of a row speak for its predicted class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.operators import models

REASONS = "reasons"
WEIGHTS = "weights"


def typical_categories(model: PipelineModel) -> dict[str, str | None]:
    """Each category column's most frequent training value; null if it had none."""
    stages = [s for s in model.stages if isinstance(s, StringIndexerModel)]
    return {s.getInputCol(): next(iter(s.labelsArray[0]), None) for s in stages}


def rejection_reasons(model: PipelineModel, rows: DataFrame, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep``, p1, reasons and weights of every row that ``model`` predicts as class 1.

    A field's weight is by how much p1 falls when that field alone takes its
    typical value. ``reasons`` lists the fields of positive weight, largest
    first, equal ones in the order of ``fields``.

    Rejected rows are scored once more, all substitutions in one pass: each
    row is followed by a copy per field that is not typical already. Copies
    stay next to their row, so they are put together before they are shuffled,
    and the shuffle carries one record per rejected row. A null stands in for
    a typical number, since the model fills nulls with the training median.
    """
    typical = typical_categories(model)
    carried = list(dict.fromkeys([*keep, *fields]))
    rejected = models.score(model, rows, keep=carried).where(F.col(models.PREDICTION) == 1)
    rejected = rejected.select(F.monotonically_increasing_id().alias("_row"), F.struct(*keep).alias("_kept"), models.P1, *fields)

    def copy(place: int, changed: str | None = None):
        values = [F.lit(typical.get(c)).cast(rows.schema[c].dataType).alias(c) if c == changed else F.col(c) for c in fields]
        return F.struct(F.lit(place).alias("_field"), *values)

    copies = [copy(-1)]
    for i, c in enumerate(fields):
        copies.append(F.when(~F.col(c).eqNullSafe(F.lit(typical.get(c))), copy(i, c)))
    varied = rejected.select("_row", "_kept", F.col(models.P1).alias("_p1"), F.explode(F.array_compact(F.array(*copies))).alias("_c"))
    scored = models.score(model, varied.select("_row", "_kept", "_p1", "_c.*"), keep=["_row", "_kept", "_p1", "_field"])
    weight = F.col("_p1") - F.col(models.P1)
    weights = [F.max(F.when(F.col("_field") == i, weight)).alias(f"_w{i}") for i in range(len(fields))]
    per_row = scored.groupBy("_row").agg(F.first("_kept").alias("_kept"), F.first("_p1").alias(models.P1), *weights)
    entries = [F.struct((-F.col(f"_w{i}")).alias("w"), F.lit(i).alias("i"), F.lit(c).alias("name")) for i, c in enumerate(fields)]
    against = F.array_sort(F.filter(F.array(*entries), lambda e: e["w"] < 0))
    return per_row.withColumn("_against", against).select(
        "_kept.*",
        models.P1,
        F.transform("_against", lambda e: e["name"]).alias(REASONS),
        F.transform("_against", lambda e: -e["w"]).alias(WEIGHTS),
    )
