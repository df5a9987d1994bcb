"""A binary classifier over mixed columns, trained and scored with Spark ML.

Categorical text is cleaned and one-hot encoded (unseen values get their own
slot), numbers are imputed with the training median plus a missing-value
indicator, booleans become 0/1 with an indicator, and a regularised logistic
regression is fitted. Every stage is a distributed Spark ML estimator, so the
same pipeline trains on a sample or on the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.mapping import col


@dataclass(frozen=True)
class Features:
    categorical: Sequence[str]
    numeric: Sequence[str]
    boolean: Sequence[str]


def prepare(df: DataFrame, features: Features, label: str | None) -> DataFrame:
    """Model-ready columns: cleaned categories, doubles, 0/1 booleans and missing indicators."""
    cols = [col(c) for c in df.columns]
    for c in features.categorical:
        cols.append(F.coalesce(F.lower(F.trim(col(c))), F.lit("<missing>")).alias(f"_cat_{c}"))
    for c in features.numeric:
        cols.append(col(c).cast("double").alias(f"_num_{c}"))
        cols.append(col(c).isNull().cast("double").alias(f"_nul_{c}"))
    for c in features.boolean:
        cols.append(F.coalesce(col(c).cast("double"), F.lit(0.0)).alias(f"_bool_{c}"))
        cols.append(col(c).isNull().cast("double").alias(f"_nul_{c}"))
    if label is not None:
        cols.append(col(label).cast("double").alias("_label"))
    return df.select(*cols)


def classifier_pipeline(features: Features, reg: float = 0.01) -> Pipeline:
    cats = list(features.categorical)
    nums = list(features.numeric)
    indexers = [StringIndexer(inputCol=f"_cat_{c}", outputCol=f"_idx_{c}", handleInvalid="keep")
                for c in cats]
    onehot = OneHotEncoder(inputCols=[f"_idx_{c}" for c in cats],
                           outputCols=[f"_vec_{c}" for c in cats], handleInvalid="keep")
    imputer = Imputer(inputCols=[f"_num_{c}" for c in nums],
                      outputCols=[f"_imp_{c}" for c in nums], strategy="median")
    dense = VectorAssembler(
        inputCols=[f"_imp_{c}" for c in nums] + [f"_bool_{c}" for c in features.boolean]
        + [f"_nul_{c}" for c in list(nums) + list(features.boolean)],
        outputCol="_dense", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_dense", outputCol="_scaled", withMean=True, withStd=True)
    assemble = VectorAssembler(inputCols=[f"_vec_{c}" for c in cats] + ["_scaled"],
                               outputCol="_features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=100, regParam=reg,
                            elasticNetParam=0.0, probabilityCol="_probability",
                            rawPredictionCol="_raw", predictionCol="_prediction")
    return Pipeline(stages=[*indexers, onehot, imputer, dense, scaler, assemble, lr])


def train(df: DataFrame, features: Features, label: str) -> PipelineModel:
    """Fit the classifier on rows of ``df`` with a non-NULL ``label``."""
    rows = prepare(df.where(col(label).isNotNull()), features, label)
    return classifier_pipeline(features).fit(rows)


def score(model: PipelineModel, df: DataFrame, features: Features, label: str | None) -> DataFrame:
    """``df`` plus ``score``: the predicted probability of the positive class, in [0, 1]."""
    scored = model.transform(prepare(df, features, label))
    return scored.withColumn("score", vector_to_array("_probability").getItem(1))


def area_under_roc(scored: DataFrame, label: str) -> float:
    """Area under the ROC curve of ``score`` against a boolean ``label`` (rows with a label)."""
    rows = scored.where(col(label).isNotNull()).select(
        F.col("score").alias("_s"), col(label).cast("double").alias("_y"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(rows)
