"""Learned models over staged events: the tsunami-flag classifier.

Features are built with built-in expressions; training and scoring are MLlib
pipelines, so both run distributed. Events are split into training and
held-out sets by a hash of their id, which is stable across runs and
partitionings; every event is scored and labelled with its split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.functions.geo import unit_xyz
from tremor.functions.text import region_name
from tremor.session import shared_dir

#: Share of events held out for evaluation, in twentieths.
HOLDOUT_TWENTIETHS = 4


#: Numeric features of an event.
_NUMBERS = ["mag", "mag_missing", "depth", "depth_missing", "loc_missing", "x", "y", "z"]


def _features(staged: DataFrame, *extra: str) -> DataFrame:
    x, y, z = unit_xyz(F.coalesce("latitude", F.lit(0.0)), F.coalesce("longitude", F.lit(0.0)), 1.0)
    return staged.select(
        "earthquake_id",
        F.col("has_tsunami_warning").cast("double").alias("label"),
        F.coalesce("magnitude", F.lit(0.0)).alias("mag"),
        F.col("magnitude").isNull().cast("double").alias("mag_missing"),
        F.coalesce("depth_km", F.lit(0.0)).alias("depth"),
        F.col("depth_km").isNull().cast("double").alias("depth_missing"),
        F.col("latitude").isNull().cast("double").alias("loc_missing"),
        x.alias("x"), y.alias("y"), z.alias("z"),
        F.coalesce(F.lower(F.trim("event_type")), F.lit("unknown")).alias("kind"),
        F.when(F.pmod(F.xxhash64("earthquake_id"), F.lit(20)) < HOLDOUT_TWENTIETHS, F.lit("test"))
        .otherwise(F.lit("train")).alias("split"),
        *extra,
    )


def tsunami_flag_classifier(staged: DataFrame, max_iter: int = 100, reg: float = 0.01) -> DataFrame:
    """Train a logistic-regression classifier of the tsunami flag and score every labelled event.

    Positives are rare, so training rows are weighted to balance the classes.
    Returns ``earthquake_id, split, label, probability, prediction``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Every pipeline stage fits with its own pass, and scoring makes one more: materialise
    # the feature rows once in the shared folder instead of recomputing staging each time.
    shared_dir(staged.sparkSession)
    rows = _features(staged).where(F.col("label").isNotNull() & F.col("earthquake_id").isNotNull()).checkpoint()
    train = rows.where(F.col("split") == "train")
    counts = train.agg(F.count_if(F.col("label") == 1.0).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, n = int(counts["pos"] or 0), int(counts["n"] or 0)
    w_pos = (n - pos) / pos if pos else 1.0
    weighted = train.withColumn("w", F.when(F.col("label") == 1.0, F.lit(w_pos)).otherwise(F.lit(1.0)))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="kind", outputCol="kind_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["kind_ix"], outputCols=["kind_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*_NUMBERS, "kind_vec"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                           maxIter=max_iter, regParam=reg),
    ])
    model = pipeline.fit(weighted)
    scored = model.transform(rows)
    return scored.select(
        "earthquake_id", "split", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def tsunami_flag_scores(events: DataFrame, others: DataFrame, max_iter: int = 100, reg: float = 0.01) -> DataFrame:
    """Probability of the tsunami flag for each staged event of ``events``, learned from ``others``.

    A logistic regression on magnitude, depth, position, region name and event type; missing
    values have indicators of their own. Flags of ``events`` are never read by the model.
    Without any labelled row in ``others`` every probability is 0.5. Returns ``id,
    has_tsunami_warning, tsunami_probability``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    def features(staged: DataFrame) -> DataFrame:
        region = F.coalesce(region_name(F.col("location_description")), F.lit(""))
        return _features(staged.withColumn("region", region), "region")

    shared_dir(events.sparkSession)
    train = features(others).where(F.col("label").isNotNull()).checkpoint()
    scored = features(events)
    if train.isEmpty():
        probability = F.lit(0.5)
    else:
        model = Pipeline(stages=[
            FeatureHasher(inputCols=["kind", "region"], outputCol="names", numFeatures=1024),
            VectorAssembler(inputCols=[*_NUMBERS, "names"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
        ]).fit(train)
        scored = model.transform(scored)
        probability = vector_to_array("probability")[1]
    return scored.select(F.col("earthquake_id").alias("id"), (F.col("label") == 1.0).alias("has_tsunami_warning"),
                         probability.alias("tsunami_probability"))


def held_out_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and AUC-free counts per split, from scored rows."""
    tp = F.count_if((F.col("label") == 1) & (F.col("prediction") == 1))
    fp = F.count_if((F.col("label") == 0) & (F.col("prediction") == 1))
    fn = F.count_if((F.col("label") == 1) & (F.col("prediction") == 0))
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
    )
