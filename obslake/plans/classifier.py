"""A next-observation rain classifier trained on gold with Spark MLlib.

Features are the observation's own measures and hour; ``rain_next_hour`` (the label's source), the place
and the date are never features. Rows with a missing or NaN feature are left out. Training and scoring are
distributed MLlib stages (a vector assembler and logistic regression), and the fitted model is stored so
scoring jobs load it instead of refitting. Gradient-boosted trees were tried and scored no better on
held-out days.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.plans.layers import known_gold_layers
from obslake.plans.reports import latest_observation_report
from obslake.session import run_folder
from obslake.weather import CLASSIFIER_FEATURES, RAIN

# Test rows start on this event date; everything before it is training data.
TEST_FROM = dt.date(2024, 11, 4)


def with_complete_features(df: DataFrame) -> DataFrame:
    """Rows whose features are all present and numbers (no null, no NaN)."""
    ok = F.lit(True)
    for c in CLASSIFIER_FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.filter(ok)


def labelled(gold: DataFrame) -> DataFrame:
    return with_complete_features(gold).withColumn("label", (F.col("rain_label") == RAIN).cast("double"))


def feature_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100)
    return Pipeline(stages=[assembler, model])


def fit_and_store(train: DataFrame, path: str) -> PipelineModel:
    """Fit the pipeline on ``train`` (a gold table with known labels), store it at ``path`` and load it
    back; the loaded model carries no training summary, only what scoring needs."""
    feature_pipeline().fit(labelled(train)).write().overwrite().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``p_rain``, the predicted probability that the next observation has rain."""
    scored = model.transform(with_complete_features(rows))
    return scored.withColumn("p_rain", vector_to_array(F.col("probability")).getItem(1))


def area_under_roc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_rain", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("label", (F.col("rain_label") == RAIN).cast("double")))


def rain_classifier_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on gold rows (with a known next observation) dated before the test period, store the model,
    and score every test row."""
    root = run_folder(spark, "classifier")
    gold = known_gold_layers(spark, tables_dir, root)[1]
    model = fit_and_store(gold.filter(F.col("date") < F.lit(TEST_FROM)), os.path.join(root, "model"))
    test = gold.filter(F.col("date") >= F.lit(TEST_FROM))
    return score(model, test).select("place_id", "timestamp", "rain_label", "p_rain")


def rain_classifier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all gold rows with a known next observation, store the model, and score each place's latest
    observation whose features are all present."""
    root = run_folder(spark, "classifier")
    silver, gold = known_gold_layers(spark, tables_dir, root)
    model = fit_and_store(gold, os.path.join(root, "model"))
    latest = latest_observation_report(silver)
    return score(model, latest).select("place_id", "timestamp", "p_rain")
