"""Evaluation of scores: confusion cells, accuracy, AUC, thresholds.

Scores come either from a model fitted here or from the log of deployed
models, whose rows carry a ``struct<probabilities: map<string, double>>``.
All metrics are Spark aggregations: partial aggregation runs map-side and
only per-group counters are shuffled. AUC is computed exactly from
per-score counts, never from pairs of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.columns import class_probability, encode_label, threshold_class
from credence.operators.joins import hot_keys, skew_safe_join
from credence.operators.prepare import ID, LABEL, STATUS
from credence.session import checkpoint_root

PROBABILITIES = "detailed_prediction.probabilities"
# Score buckets for the exact AUC: each bucket's distinct scores are ranked
# in one window, and the bucket totals (at most this many per group) in another.
AUC_BUCKETS = 1024


def probability_columns(scores: DataFrame) -> DataFrame:
    """Add keys, values (stored order) and p0, p1 (looked up by class name)."""
    probs = F.col(PROBABILITIES)
    return scores.select(
        "*",
        F.map_keys(probs).alias("keys"),
        F.map_values(probs).alias("values"),
        class_probability(probs, "0").alias("p0"),
        class_probability(probs, "1").alias("p1"),
    )


SCORE_COLUMNS = ["score_id", ID, "model_name", "model_version", "scored_at", "p0", "p1"]


def unique_scores(scores: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per score_id with a probability map.

    The log promises that rows sharing a score_id are whole-row copies
    (redeliveries), so a ``distinct`` over the projected columns keeps
    exactly one row per score_id. The projection happens first, so only
    the needed columns are shuffled, and the distinct is a hash
    aggregation that collapses copies map-side. ``extra`` adds columns
    such as ``keys`` and ``values``.
    """
    flat = probability_columns(scores.where(F.col("detailed_prediction").isNotNull()))
    return flat.select(*SCORE_COLUMNS, *extra).distinct()


def application_facts(applications: DataFrame, key: str = ID, status: str = STATUS) -> DataFrame:
    """Per id: its label (largest over its rows) and branch (smallest code).

    Partial aggregation collapses an id's rows map-side, so even an id
    holding a large share of rows shuffles one record per task.
    """
    return applications.groupBy(F.col(key)).agg(
        F.max(encode_label(status)).alias(LABEL), F.min(F.col("branch_code")).alias("branch_code")
    )


def scored_rows(scores: DataFrame, applications: DataFrame, key: str = ID, extra: Sequence[str] = ()) -> DataFrame:
    """Logged scores with a known label: one row per score_id whose id applied.

    Columns: score_id, id, model_name, model_version, scored_at, p0, p1,
    ``extra``, label, branch_code and prediction (1 when p1 > 0.5). The id
    join is skew-safe: ids scored very often (found by a per-id count over
    the log) join through a broadcast of their few application facts.
    """
    facts = application_facts(applications, key)
    hot = hot_keys(scores, key)
    joined = skew_safe_join(unique_scores(scores, extra), facts, key, "inner", hot=hot)
    return joined.withColumn("prediction", threshold_class("p1"))


def confusion_counts(scored: DataFrame, group: Sequence[str] = ("model_name",)) -> DataFrame:
    """(group..., label, prediction, count); empty cells are absent."""
    return scored.groupBy(*group, LABEL, "prediction").count()


def prediction_distribution(scored: DataFrame, group: Sequence[str] = ("model_name",)) -> DataFrame:
    return scored.groupBy(*group, "prediction").count()


def accuracy_error(scored: DataFrame, group: Sequence[str] = ("model_name",)) -> DataFrame:
    """(group..., rows, accuracy, error) with error = 1 - accuracy."""
    right = (F.col(LABEL) == F.col("prediction")).cast("double")
    return (
        scored.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"))
        .withColumn("error", F.lit(1.0) - F.col("accuracy"))
    )


def confusion_cells(label: Column, prediction: Column) -> list[Column]:
    """tp, fp, tn, fn as sums over rows."""

    def cell(lv, pv):
        return F.sum(F.when((label == lv) & (prediction == pv), 1).otherwise(0)).cast("bigint")

    return [
        cell(1, 1).alias("tp"),
        cell(0, 1).alias("fp"),
        cell(0, 0).alias("tn"),
        cell(1, 0).alias("fn"),
    ]


def score_buckets(per_score: DataFrame, score: str = "s", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Add ``b``: equal-depth buckets of the distinct scores, in score order.

    Boundaries are approximate quantiles of the distinct scores (at most
    ``buckets`` values reach the driver), so each bucket holds about
    1 / ``buckets`` of them however the scores cluster; the bucketizer
    finds a score's bucket by binary search.
    """
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = per_score.agg(F.percentile_approx(F.col(score), probabilities, 10 * buckets)).first()[0] or []
    # Without any score one cut still makes valid buckets.
    splits = [float("-inf")] + (sorted({float(c) for c in cuts if c is not None}) or [0.0]) + [float("inf")]
    return Bucketizer(splits=splits, inputCol=score, outputCol="b").transform(per_score)


def score_counts(scored: DataFrame, group: Sequence[str], score: str = "p1", label: str = LABEL) -> DataFrame:
    """(group..., s, pos, neg): label counts per distinct score, checkpointed.

    The table is small (one row per distinct score and group) and feeds
    several metrics, so it is checkpointed to the session's checkpoint
    folder and the scores upstream are computed once. A null or NaN score
    stays as its own row without a rank; null predicts class 0 and NaN, which
    Spark orders above all numbers, class 1.
    """
    s = F.col(score).cast("double")
    counts = scored.where(F.col(label).isin(0, 1)).groupBy(*group, s.alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("double").alias("neg"),
    )
    checkpoint_root(scored.sparkSession)
    return counts.checkpoint(eager=True)


def cells_from_counts(counts: DataFrame, group: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """(group..., rows, tp, fp, tn, fn) at a strict threshold from score counts."""
    above = F.coalesce(F.col("s") > F.lit(float(threshold)), F.lit(False))
    return counts.groupBy(*group).agg(
        (F.sum("pos") + F.sum("neg")).cast("bigint").alias("rows"),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(~above, F.col("neg")).otherwise(0)).cast("bigint").alias("tn"),
        F.sum(F.when(~above, F.col("pos")).otherwise(0)).cast("bigint").alias("fn"),
    )


def auc_from_counts(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Exact AUC per group from score counts (see ``auc``)."""
    group = list(group)
    per_score = score_buckets(counts.where(F.col("s").isNotNull() & ~F.isnan("s")))
    within = Window.partitionBy(*group, "b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("neg_below_in_b", F.coalesce(F.sum("neg").over(within), F.lit(0.0)))
    buckets = per_score.groupBy(*group, "b").agg(F.sum("neg").alias("b_neg"))
    lower = Window.partitionBy(*group).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("neg_below_b", F.coalesce(F.sum("b_neg").over(lower), F.lit(0.0))).drop("b_neg")
    terms = per_score.join(buckets, on=[*group, "b"]).select(
        *group,
        "pos",
        "neg",
        (F.col("pos") * (F.col("neg_below_b") + F.col("neg_below_in_b") + F.lit(0.5) * F.col("neg"))).alias("u"),
    )
    totals = terms.groupBy(*group).agg(F.sum("u").alias("u"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return totals.select(
        *group,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("u") / (F.col("P") * F.col("N"))).alias("auc"),
    )


def auc(scored: DataFrame, group: Sequence[str], score: str = "p1", label: str = LABEL) -> DataFrame:
    """Exact area under the ROC curve per group, ties counted half.

    AUC = sum over positive rows of (negatives with a lower score + half
    the negatives with an equal score) / (positives * negatives). Rows are
    first collapsed to one count pair per distinct score, and the distinct
    scores are cut into equal-depth, score-ordered buckets. A window over
    each (group, bucket) counts negatives below each score inside it, and
    a window over the bucket totals (at most ``AUC_BUCKETS`` rows per
    group) adds the negatives of all lower buckets. No pairs of rows are
    formed. Null when a group lacks either class.
    """
    return auc_from_counts(score_counts(scored, group, score, label), group)


def auc_value(scored: DataFrame, score: str = "p1", label: str = LABEL) -> float | None:
    """AUC of a whole scored table as a Python float (one row reaches the driver)."""
    row = auc(scored.withColumn("_all", F.lit(1)), ["_all"], score, label).first()
    return None if row is None else row["auc"]


def rank_by_auc(aucs: DataFrame, name: str) -> DataFrame:
    """Add rank: 1 for the highest auc, equal auc ranked by name ascending.

    The input has one row per candidate, so one window over it is small.
    """
    order = Window.orderBy(F.col("auc").desc_nulls_last(), F.col(name).asc())
    return aucs.withColumn("rank", F.row_number().over(order).cast("int"))


def thresholds(count: int = 19, step_denominator: int = 20) -> list[float]:
    """Cut-offs k / step_denominator for k = 1..count: 0.05, 0.10, ..., 0.95."""
    return [k / step_denominator for k in range(1, count + 1)]


def threshold_sweep(scored: DataFrame, group: Sequence[str] = ("model_name",), cutoffs: Sequence[float] | None = None) -> DataFrame:
    """Confusion cells, precision and recall per group at each cut-off.

    Rows are collapsed to counts per distinct score first; only that
    table is expanded by the cut-offs.
    """
    group = list(group)
    cutoffs = list(cutoffs or thresholds())
    per_score = scored.groupBy(*group, "p1").agg(
        F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(LABEL) == 0, 1).otherwise(0)).alias("neg"),
    )
    expanded = per_score.select(*group, "p1", "pos", "neg", F.explode(F.array(*[F.lit(float(t)) for t in cutoffs])).alias("threshold"))
    above = F.col("p1") > F.col("threshold")
    cells = expanded.groupBy(*group, "threshold").agg(
        F.sum(F.when(above, F.col("pos")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(~above | F.col("p1").isNull(), F.col("neg")).otherwise(0)).cast("bigint").alias("tn"),
        F.sum(F.when(~above | F.col("p1").isNull(), F.col("pos")).otherwise(0)).cast("bigint").alias("fn"),
    )
    return cells.select(
        *group,
        "threshold",
        "tp",
        "fp",
        "tn",
        "fn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )


def misclassified(scored: DataFrame) -> DataFrame:
    """Rows whose label differs from the prediction, with their error kind."""
    kind = F.when((F.col(LABEL) == 0) & (F.col("prediction") == 1), F.lit("false_positive")).otherwise(
        F.lit("false_negative")
    )
    return scored.where(F.col(LABEL) != F.col("prediction")).withColumn("kind", kind)


def preview(df: DataFrame, n: int, order: Sequence[str], per: str | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (per value of ``per`` if given).

    Without ``per`` this plans as a top-k (TakeOrderedAndProject); with it,
    a rank window keeps n rows per group.
    """
    if per is None:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(per).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def score_quantiles(scored: DataFrame, probabilities: Sequence[float], group: str = "model_name", accuracy: int = 10000) -> DataFrame:
    """(group, q, rows, value): approximate quantiles of p1 from a mergeable sketch."""
    qs = [float(q) for q in probabilities]
    agg = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx(F.col("p1"), qs, accuracy).alias("values")
    )
    return agg.select(
        group,
        F.posexplode("values").alias("i", "value"),
        "rows",
    ).select(group, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "rows", "value")
