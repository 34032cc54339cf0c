"""The tsunami-flag classifier is measured by its held-out ranking quality."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tremor.plans.loads import tsunami_flag_classifier


def test_held_out_auc(spark):
    scored = tsunami_flag_classifier(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).cache()
    test = scored.where("split = 'test'")
    assert test.count() > 100 and scored.where("split = 'train'").count() > test.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(test)
    assert auc > 0.85
