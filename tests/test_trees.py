import re

from pyspark.sql import functions as F

from credence.operators import models
from credence.operators.trees import drawn_share
from credence.plans import common
from tests.conftest import data_dir


def test_first_boosted_trees_equal_those_of_mllib(spark):
    rows = common.prepared(spark, data_dir("sf0.01")).where("crc32(Loan_ID) % 2 = 0").persist()
    cols = common.model_columns(rows)
    stages = models.fit_features(rows, cols)

    def mllib(feature_model, assembled):
        return models.boosted(3)(feature_model, assembled).settings

    ours, theirs = (models.fit_classifier(rows, cols, make, feature_model=stages) for make in (models.boosted(3), mllib))
    assert ours.stages[-1].treeWeights == theirs.stages[-1].treeWeights
    printed = [re.sub(r"(?<=Predict: )\S+", lambda p: f"{float(p[0]):.9f}", m.stages[-1].toDebugString).split("\n")[1:] for m in (ours, theirs)]
    assert printed[0] == printed[1]
    settings = [{p.name: v for p, v in m.stages[-1].extractParamMap().items()} for m in (ours, theirs)]
    assert settings[0] == settings[1]
    both = models.score(theirs, models.score(ours, rows).select(*rows.columns, F.col("p1").alias("ours")))
    assert both.agg(F.max(F.abs(F.col("p1") - F.col("ours")))).first()[0] < 1e-9
    rows.unpersist()


def test_a_forest_of_one_tree_equals_that_of_mllib_and_more_trees_draw_rows(spark):
    rows = common.prepared(spark, data_dir("sf0.01")).where("crc32(Loan_ID) % 2 = 0").persist()
    cols = common.model_columns(rows)
    stages = models.fit_features(rows, cols)

    def every_row_once(feature_model, assembled):
        trainer = models.forest(1)(feature_model, assembled)
        trainer.settings.setBootstrap(False)
        return trainer

    ours, theirs = (models.fit_classifier(rows, cols, m, feature_model=stages) for m in (every_row_once, lambda *a: every_row_once(*a).settings))
    assert ours.stages[-1].toDebugString.split("\n")[1:] == theirs.stages[-1].toDebugString.split("\n")[1:]
    both = models.score(theirs, models.score(ours, rows).select(*rows.columns, F.col("p1").alias("ours")))
    assert both.agg(F.max(F.abs(F.col("p1") - F.col("ours")))).first()[0] < 1e-9
    several = models.fit_classifier(rows, cols, models.forest(20), feature_model=stages).stages[-1]
    drawn = [tree._call_java("rootNode").impurityStats().count() for tree in several.trees]
    n = rows.count()
    assert len(set(drawn)) > 10 and all(abs(d - n) < 6 * n**0.5 for d in drawn)
    rows.unpersist()


def test_poisson_draws_have_the_wanted_mean():
    for rate in (0.3, 1.0):
        share = drawn_share(rate)
        assert len(share) == 65536 and abs(share.mean() - rate) < 1e-3 and abs(share.var() - rate) < 1e-3
