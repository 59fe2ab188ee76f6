"""Find the groups of rows, described by a few field values, on which a model errs more often."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.operators.prepare import LABEL
from credence.operators.ranking import running_totals
from credence.session import materialize, run_folder

SLICE = ["model_name", "fields", "values"]


def with_quarters(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace each numeric field by its quarter, '1' to '4'; null stays null.

    With a rows below a value and c rows that have one, the quarter is 1 plus the
    whole part of 4a/c, so equal values never part. Only three cuts per field
    reach the driver.
    """
    numbers = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in fields])
    counts = df.select(F.explode(numbers).alias("p")).where(F.col("p.value").isNotNull())
    counts = counts.groupBy("p.field", "p.value").agg(F.count(F.lit(1)).alias("n"))
    sums = running_totals(counts, ["field"], "value", "n", "reached")
    sums = sums.join(counts.groupBy("field").agg(F.sum("n").alias("all")), "field")
    cut = lambda k: F.min(F.when(F.col("reached") * 4 >= F.col("all") * k, F.col("value")))
    cuts = {row["field"]: row["cuts"] for row in sums.groupBy("field").agg(F.array(cut(1), cut(2), cut(3)).alias("cuts")).collect()}

    def quarter(c: str) -> Column:
        above = [(F.col(c) > F.lit(value)).cast("int") for value in cuts.get(c, [])]
        return sum(above, F.lit(1)).cast("string")

    return df.withColumns({c: F.when(F.col(c).isNotNull(), quarter(c)) for c in fields})


def error_slices(scored: DataFrame, fields: Sequence[str], depth: int = 3, min_share: float = 0.01, deviations: float = 3.0) -> DataFrame:
    """(model_name, fields, values, rows, errors, error_rate): slices on which a model errs clearly more often.

    ``scored`` has model_name, label, prediction and the text columns ``fields``;
    null is a value. A slice fixes one to ``depth`` fields. It is returned if it
    holds at least ``min_share`` of its model's rows and its errors exceed, by
    ``deviations`` standard deviations, what the highest error rate among the
    slices around it predicts. Those are the slices that fix fewer of the same
    fields, the whole model included.

    Rows are first counted per combination of all field values. Larger slices
    grow only out of slices with enough rows, since a part never has more rows
    than the whole.
    """
    folder = run_folder(scored.sparkSession, "error_slices")
    wrong = F.sum((F.col(LABEL) != F.col("prediction")).cast("long"))
    profiles = scored.groupBy("model_name", *fields).agg(F.count(F.lit(1)).alias("rows"), wrong.alias("errors"))
    profiles = profiles.select("model_name", F.array(*fields).alias("profile"), "rows", "errors")
    profiles = materialize(profiles, f"{folder}/profiles")

    sums = [F.sum(c).alias(c) for c in ("rows", "errors")]
    nothing = [F.array().cast("array<int>").alias("fields"), F.array().cast("array<string>").alias("values")]
    models = profiles.groupBy("model_name").agg(*sums).select("model_name", *nothing, "rows", "errors")
    sizes = models.select("model_name", F.col("rows").alias("_all"))
    grown, found = profiles.select("*", *nothing), models
    for level in range(1, depth + 1):
        last = F.coalesce(F.try_element_at("fields", F.lit(-1)), F.lit(-1))
        grown = grown.select("*", last.alias("_last"), F.posexplode("profile").alias("_at", "_value")).where("_at > _last")
        grown = grown.select(
            "model_name", "profile", "rows", "errors",
            F.concat("fields", F.array("_at")).alias("fields"), F.concat("values", F.array("_value")).alias("values"),
        )
        large = grown.groupBy(*SLICE).agg(*sums).join(sizes, "model_name").where(F.col("rows") / F.col("_all") >= min_share).drop("_all")
        large = materialize(large, f"{folder}/level={level}").select(*models.columns)
        found = found.unionByName(large)
        grown = grown.join(large.select(*SLICE), SLICE, "left_semi")

    # Every proper subset of a slice's fields, as the bits of a number.
    subsets = found.where(F.size("fields") > 0).withColumn("_subset", F.explode(F.expr("sequence(0, shiftleft(1, size(fields)) - 2)")))
    kept = lambda c: F.filter(c, lambda _, i: F.getbit("_subset", i) == 1)
    subsets = subsets.select("model_name", F.struct("fields", "values", "rows", "errors").alias("slice"), kept("fields").alias("fields"), kept("values").alias("values"))
    around = found.select(*SLICE, (F.col("errors") / F.col("rows")).alias("_rate"))
    judged = subsets.join(around, SLICE).groupBy("model_name", "slice").agg(F.max("_rate").alias("r")).select("model_name", "slice.*", "r")
    expected = F.col("r") * F.col("rows") + F.lit(deviations) * F.sqrt(F.col("r") * (1 - F.col("r")) * F.col("rows"))
    names = F.array(*[F.lit(c) for c in fields])
    return judged.where(F.col("errors") > expected).select(
        "model_name",
        F.transform("fields", lambda i: F.get(names, i)).alias("fields"),
        "values", "rows", "errors",
        (F.col("errors") / F.col("rows")).alias("error_rate"),
    )
