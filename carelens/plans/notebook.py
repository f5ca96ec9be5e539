"""The record-export flow: features to training rows, holdout accuracy and ICU probabilities."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators import labels, models

LABS = models.FEATURES


def holdout_training_frame(features: DataFrame) -> DataFrame:
    """Median-filled labs (a lab missing everywhere becomes 0) and the effective label."""
    filled = features.select("patient_id", "icu_admit",
                             *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in LABS])
    return labels.effective_label(filled).select("patient_id", *LABS, "label", "label_source")


def holdout_split(features: DataFrame, *, seed: int = 42) -> DataFrame:
    """Which feature rows form the 20% test part."""
    return labels.holdout_split(features.select("patient_id"), seed=seed)


def holdout_accuracy(features: DataFrame, *, seed: int = 42) -> DataFrame:
    """Train the depth-3 preset on the 80% part and report accuracy on the other 20%."""
    frame = labels.holdout_split(holdout_training_frame(features), seed=seed).persist()
    train = frame.where(~F.col("in_test"))
    test = frame.where(F.col("in_test"))
    model = models.train_classifier(train, "label", seed=seed, **models.HOLDOUT_PRESET)
    scored = models.predict_probability(model, test, out="_p")
    return scored.agg(
        F.avg(models.correct("label", "_p")).alias("accuracy"),
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.first("label_source").alias("label_source"))


def real_label_frame(features: DataFrame) -> DataFrame:
    """Filled labs and the real label with null read as 0 (never the demonstration label)."""
    return features.select("patient_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in LABS],
                           F.coalesce(F.col("icu_admit"), F.lit(0)).cast("int").alias("label"))


def train_probability_model(features: DataFrame, *, seed: int = 42) -> tuple[PipelineModel, int | None, DataFrame]:
    """Fit the default preset on a seeded 80% of patients.

    Returns the model, the only class present in the training part (None
    when both occur) and the full scoring frame.
    """
    frame = real_label_frame(features)
    split = labels.holdout_split(frame, seed=seed)
    train = split.where(~F.col("in_test"))
    model = models.train_classifier(train, "label", seed=seed, **models.DEFAULT_PRESET)
    return model, models.single_class(train, "label"), frame


def score(model: PipelineModel, only_class: int | None, frame: DataFrame, out: str) -> DataFrame:
    """Positive-class probability per patient; a one-class training part gives that class."""
    if only_class is not None:
        return frame.select("patient_id", F.lit(float(only_class)).alias(out))
    return models.predict_probability(model, frame, out=out).select("patient_id", out)
