"""Grade the toxicity of texts by cumulative-link ordinal regression.

For ordered grades g0 < g1 < ..., the model states the chance that a text's
grade lies above each threshold as a logistic function of one weighted sum of
its words plus that threshold's own constant. The weights are shared by all
thresholds: each labelled row enters the fit once per threshold, as "above"
or "not above". The expected severity is the mean grade under these chances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.text import plain_words
from credence.session import materialize, run_folder

# Labelled rows used for the fit; more labels are thinned by a hash of their id.
MAX_LABELLED_ROWS = 20_000
# A word becomes a feature when this many labelled texts have it and their mean grade is so
# many standard errors from that of all texts. Of 100,000 words without a meaning hardly one is.
MIN_TEXTS = 5
MIN_DEVIATION = 5.0
# L1 penalties, of which held-out labels choose one.
PENALTIES = [1e-4, 1e-3, 1e-2]
MAX_GRADES = 100
# With the grades 0 and 1, texts from here on count as toxic.
TOXIC_SEVERITY = 0.5


@dataclass
class SeverityModel:
    """Word weights and the thresholds' constants.

    ``regression`` is None when only one grade was seen or no word tells grades
    apart; every text then has the severity ``usual``.
    """

    usual: float
    grades: list[float]
    vocabulary: CountVectorizerModel | None
    regression: LogisticRegressionModel | None
    shifts: list[float]

    def with_severity(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """All rows and columns of ``docs`` plus ``severity``, the expected grade.

        Null and empty texts have no words and get the severity of an empty
        text. A column
        that is already called ``severity`` is replaced.
        """
        if self.regression is None:
            return docs.withColumn("severity", F.lit(self.usual))
        columns = [c for c in docs.columns if c != "severity"]
        # The row travels as one value, so its column names cannot clash with those of the model.
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), plain_words(F.col(text_col)).alias("_words"))
        no_shift = F.array(*[F.lit(0.0)] * len(self.shifts))
        rows = _with_features(self.vocabulary.transform(rows).withColumn("_shift", no_shift))
        scored = self.regression.transform(rows).withColumn("_margin", vector_to_array("_margins")[1])
        above = [
            F.lit(float(step)) / (1 + F.exp(-(F.col("_margin") + F.lit(float(shift)))))
            for step, shift in zip(np.diff(self.grades), self.shifts)
        ]
        return scored.select("_row", (F.lit(float(self.grades[0])) + sum(above)).alias("severity")).select("_row.*", "severity")


def _with_features(rows: DataFrame) -> DataFrame:
    """Join the word counts and the threshold's indicator to one sparse vector."""
    rows = rows.withColumn("_shift_vector", array_to_vector("_shift"))
    return VectorAssembler(inputCols=["_bag", "_shift_vector"], outputCol="_features").transform(rows)


def _telling_words(sample: DataFrame, usual: float, spread: float) -> list[str]:
    """Words whose texts differ clearly in their mean grade from all texts; the sample bounds their number."""
    texts = sample.select(F.explode(F.array_distinct("_words")).alias("word"), "_grade").groupBy("word")
    words = texts.agg(F.count(F.lit(1)).alias("n"), F.avg("_grade").alias("mean")).where(F.col("n") >= MIN_TEXTS)
    deviation = F.abs(F.col("mean") - usual) * F.sqrt("n") / spread
    return [r["word"] for r in words.where(deviation >= MIN_DEVIATION).orderBy("word").collect()]


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = MAX_LABELLED_ROWS,
) -> SeverityModel:
    """Fit the model on the documents that ``labels`` grades.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of
    their id. Null grades and labels without a document are ignored. Any
    number of ordered numeric grades up to 100 works.
    """
    labels = labels.where(F.col(grade_col).isNotNull()).select(id_col, F.col(grade_col).cast("double").alias("_grade"))
    n = labels.count()
    share = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(min(1.0, max_rows / max(n, 1)) * (1 << 30))
    texts = docs.select(F.col(id_col), plain_words(F.col(text_col)).alias("_words"))
    sample = materialize(texts.join(labels.where(share), id_col), run_folder(docs.sparkSession, "graded-texts"))
    found = [r[0] for r in sample.select("_grade").distinct().limit(MAX_GRADES + 1).collect()]
    if len(found) > MAX_GRADES:
        raise ValueError(f"{grade_col} has more than {MAX_GRADES} grades; it must hold ordered classes")
    grades = sorted(found)
    usual, spread = sample.agg(F.avg("_grade"), F.stddev_pop("_grade")).first()
    telling = _telling_words(sample, usual, spread) if len(grades) > 1 else []
    if not telling:
        return SeverityModel(usual or 0.0, grades, None, None, [])

    vocabulary = CountVectorizerModel.from_vocabulary(telling, inputCol="_words", outputCol="_bag", binary=True)
    thresholds = grades[:-1]
    one_per_threshold = F.explode(F.array(*[F.lit(g) for g in thresholds]))
    rows = vocabulary.transform(sample).withColumn("_threshold", one_per_threshold)
    rows = rows.withColumn("_shift", F.array(*[(F.col("_threshold") == g).cast("double") for g in thresholds]))
    rows = _with_features(rows).withColumn("_above", (F.col("_grade") > F.col("_threshold")).cast("double"))
    regression = LogisticRegression(
        featuresCol="_features", labelCol="_above", rawPredictionCol="_margins", probabilityCol="_chances", predictionCol="_guess",
        elasticNetParam=1.0, maxIter=60,
    )
    loss = MulticlassClassificationEvaluator(labelCol="_above", predictionCol="_guess", probabilityCol="_chances", metricName="logLoss")
    grid = ParamGridBuilder().addGrid(regression.regParam, PENALTIES).build()
    search = TrainValidationSplit(estimator=regression, estimatorParamMaps=grid, evaluator=loss, trainRatio=0.8, seed=7)
    regression = search.fit(rows.select("_features", "_above")).bestModel
    shifts = regression.coefficients.toArray()[-len(thresholds):]
    # A higher threshold can never be likelier to be passed than a lower one.
    return SeverityModel(usual, grades, vocabulary, regression, np.minimum.accumulate(shifts).tolist())
