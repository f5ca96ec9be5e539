"""Boosted-tree ICU classifiers on three labs: training, storage, scoring and evaluation.

Models are MLlib pipelines (``VectorAssembler`` then ``GBTClassifier`` with
log loss), trained as Spark jobs and stored with MLlib's own writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.sinks import current_run, store_run

FEATURES = ("WBC", "Hemoglobin", "Creatinine")

# Training presets: the notebook's holdout model, the library-default model the
# notebook retrains with, and the warehouse model (at most 50 boosting rounds).
HOLDOUT_PRESET = {"max_iter": 100, "max_depth": 3, "step_size": 0.1}
DEFAULT_PRESET = {"max_iter": 100, "max_depth": 6, "step_size": 0.3}
WAREHOUSE_PRESET = {"max_iter": 50, "max_depth": 6, "step_size": 0.3}


def train_classifier(df: DataFrame, label: str, features: Sequence[str] = FEATURES, *,
                     max_iter: int = 100, max_depth: int = 3, step_size: float = 0.1,
                     seed: int = 42) -> PipelineModel:
    """Fit binary boosted trees (log loss) on the feature columns; the label may be int or bool."""
    data = df.select(*features, F.col(label).cast("double").alias("_label")).persist()
    try:
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=list(features), outputCol="_features"),
            GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=max_iter,
                          maxDepth=max_depth, stepSize=step_size, seed=seed, lossType="logistic"),
        ])
        return pipeline.fit(data)
    finally:
        data.unpersist()


def replace_model(model: PipelineModel, path: str) -> PipelineModel:
    """Store the model as the current one at ``path`` and load it back."""
    return PipelineModel.load(store_run(SparkSession.active(), path, model.write().save))


def stored_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The current model at ``path``, or None before the first one is stored."""
    folder = current_run(spark, path)
    return PipelineModel.load(folder) if folder else None


def predict_probability(model: PipelineModel, df: DataFrame, out: str = "probability_1") -> DataFrame:
    """Add the probability of the positive class; other columns pass through."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability").getItem(1)).drop(
        "_features", "rawPrediction", "probability", "prediction")


def single_class(df: DataFrame, label: str) -> int | None:
    """The only label value present, or None when both classes occur."""
    row = df.agg(F.min(label).cast("int").alias("lo"), F.max(label).cast("int").alias("hi")).first()
    return row["lo"] if row["lo"] is not None and row["lo"] == row["hi"] else None


def correct(label: str, probability: str, at: float = 0.5) -> Column:
    """1.0 when the predicted class (probability >= at) equals the label, else 0.0."""
    return ((F.col(probability) >= F.lit(at)).cast("int") == F.col(label).cast("int")).cast("double")


def accuracy(df: DataFrame, label: str, probability: str, at: float = 0.5) -> DataFrame:
    """Share of rows whose predicted class equals the label, and the row count."""
    return df.agg(F.avg(correct(label, probability, at)).alias("accuracy"),
                  F.count(F.lit(1)).alias("test_rows"))


def evaluate_classifier(df: DataFrame, label: str, probability: str, at: float = 0.5,
                        eps: float = 1e-15) -> DataFrame:
    """One row of precision, recall, accuracy, F1, log loss and ROC AUC.

    Counts and log loss are one aggregate; ROC AUC comes from MLlib's exact
    (unbinned) evaluator, a distributed sort of the scores. Metrics with an
    empty denominator are null.
    """
    y = F.col(label).cast("double")
    p = F.col(probability)
    pred = p >= F.lit(at)
    pos = y == F.lit(1.0)
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    counts = df.agg(
        F.count_if(pos & pred).alias("tp"), F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(~pos & ~pred).alias("tn"),
        F.avg(-(y * F.log(clipped) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - clipped))).alias("log_loss"),
    )
    auc = None
    labelled = df.select(y.alias("_y"), F.array(F.lit(1.0) - p, p).alias("_raw"))
    classes = labelled.agg(F.count_distinct("_y")).first()[0]
    if classes == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="_rv", labelCol="_y", numBins=0) \
            .evaluate(labelled.select("_y", array_to_vector("_raw").alias("_rv")))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.try_divide(tp, F.nullif(tp + fp, F.lit(0.0)))
    recall = F.try_divide(tp, F.nullif(tp + fn, F.lit(0.0)))
    return counts.select(
        precision.alias("precision"), recall.alias("recall"),
        F.try_divide(tp + tn, F.nullif(tp + fp + fn + tn, F.lit(0.0))).alias("accuracy"),
        F.try_divide(F.lit(2.0) * precision * recall, F.nullif(precision + recall, F.lit(0.0))).alias("f1_score"),
        "log_loss", F.lit(auc).cast("double").alias("roc_auc"))


def confusion_matrix(labels: DataFrame, scores: DataFrame, *, key: str = "patient_id",
                     label: str = "icu_admit", probability: str = "xgb_pred_prob",
                     at: float = 0.5) -> DataFrame:
    """Counts of true and false positives and negatives over labelled, scored rows.

    A null probability counts only in ``total_eval``.
    """
    joined = labels.where(F.col(label).isNotNull()).join(scores, key, "inner")
    y = F.col(label).cast("int")
    p = F.col(probability)
    return joined.agg(
        F.count(F.lit(1)).alias("total_eval"),
        F.count_if((y == 1) & (p >= at)).alias("true_positives"),
        F.count_if((y == 1) & (p < at)).alias("false_negatives"),
        F.count_if((y == 0) & (p >= at)).alias("false_positives"),
        F.count_if((y == 0) & (p < at)).alias("true_negatives"),
    )


def predict_class(model: PipelineModel, df: DataFrame, out: str = "predicted", at: float = 0.5) -> DataFrame:
    """Hard 0/1 prediction: 1 when the positive-class probability is at least ``at``."""
    scored = predict_probability(model, df, out="_p")
    return scored.withColumn(out, (F.col("_p") >= F.lit(at)).cast("int")).drop("_p")
