"""Churn classifiers with Spark ML.

Encoders are fitted inside the pipeline on training rows only; categories first seen at
scoring time go to one extra slot (``handleInvalid="keep"``). Training input is persisted
while the estimators make their passes over it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.features import CATEGORICAL, FEATURES

ALGORITHMS = ("tree", "forest", "logistic")


def feature_pipeline(features=FEATURES, categorical=()) -> list:
    """Stages building the 'features' vector: [first numeric, one-hot categoricals...,
    remaining numerics] when categoricals are given, else the numerics in order."""
    stages = []
    inputs = list(features)
    if categorical:
        # Spark ML names one-hot slots after the category text and rejects an empty name, so
        # values get a constant prefix (null stays null; the order of values is unchanged)
        tagged = [f"{c}_tag" for c in categorical]
        stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(
            f"concat('v:', `{c}`) AS `{t}`" for c, t in zip(categorical, tagged)) + " FROM __THIS__"))
        idx = [f"{c}_idx" for c in categorical]
        vec = [f"{c}_ohe" for c in categorical]
        stages.append(StringIndexer(inputCols=tagged, outputCols=idx,
                                    stringOrderType="frequencyDesc", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True,
                                    handleInvalid="keep"))
        inputs = [features[0], *vec, *features[1:]]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages


def classifier(algorithm: str, label: str = "label", seed: int = 7):
    if algorithm == "tree":
        return DecisionTreeClassifier(labelCol=label, featuresCol="features", maxDepth=5, seed=seed)
    if algorithm == "forest":
        return RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=10,
                                      maxDepth=5, seed=seed)
    if algorithm == "logistic":
        return LogisticRegression(labelCol=label, featuresCol="features", regParam=0.0,
                                  standardization=True, threshold=0.5, maxIter=100)
    raise ValueError(f"algorithm must be one of {ALGORITHMS}")


def fit_classifier(train: DataFrame, algorithm: str, features=FEATURES, categorical=(),
                   label: str = "label", seed: int = 7) -> PipelineModel:
    """Fit encoders and the classifier on ``train``. The classifiers keep their own compact copy
    of the assembled rows while they iterate, so ``train`` itself is read only a few times."""
    return Pipeline(stages=[*feature_pipeline(features, categorical), classifier(algorithm, label, seed)]).fit(train)


def score(model: PipelineModel, df: DataFrame, keep=("row_id",), label: str = "label",
          kind: str = "probability") -> DataFrame:
    """(keep..., score, label): the probability of class 1, or with ``kind='prediction'``
    the hard prediction (1.0 when that probability exceeds 0.5)."""
    out = model.transform(df)
    p1 = vector_to_array("probability")[1]
    value = p1.alias("score") if kind == "probability" else \
        F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction")
    return out.select(*keep, value, F.col(label).cast("double").alias("label"))


__all__ = ["ALGORITHMS", "CATEGORICAL", "fit_classifier", "score", "feature_pipeline"]
