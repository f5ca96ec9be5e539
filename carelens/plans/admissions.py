"""Hospital admissions with what was known before they began, and forecasts of intensive care."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import icu_flag, lab_value
from carelens.operators import models
from carelens.operators.asof import latest_before
from carelens.operators.selection import medians, values_at
from carelens.sources.sinks import materialize

LABS = models.FEATURES


def admissions(encounters: DataFrame, *more: str) -> DataFrame:
    """One row per hospital admission, with ``more`` of its columns; of lines with one encounter id the first in file order counts."""
    first = encounters.groupBy("Id").agg(
        F.min_by(F.struct("PATIENT", "START", "ENCOUNTERCLASS", "DESCRIPTION", *more), "seq").alias("first")).select("Id", "first.*")
    first = first.where(F.col("PATIENT").isNotNull() & (F.lower("ENCOUNTERCLASS") == "inpatient"))
    return first.select(F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("patient_id"), F.col("START").alias("start"),
                        icu_flag(first).alias("icu_admit"), *more)


def admission_training_frame(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Each admission with the patient's latest labs before it began, never later ones, and whether it was intensive care.

    A lab without an earlier value stays null. Creatinine is in mg/dL.
    """
    value = lab_value()
    readings = observations.where(F.col("DESCRIPTION").isin(*LABS) & value.isNotNull()).select(
        F.col("PATIENT").alias("patient_id"), F.col("DATE").alias("start"), "seq",
        *[F.when(F.col("DESCRIPTION") == lab, value).alias(lab) for lab in LABS])
    found = latest_before(admissions(encounters), readings, LABS, key="patient_id", at="start", order="seq")
    return found.select("encounter_id", "patient_id", "start", *LABS, "icu_admit")


def split_by_time(frame: DataFrame, *, test: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """The earlier admissions, and the ``ceil(test * n)`` with the latest start (of equal starts, the larger ids)."""
    started = F.unix_micros("start")
    size = math.ceil(round(test * frame.count(), 9))
    if not size:
        return frame, frame.limit(0)
    cut = int(values_at(frame.select(started.alias("at")), ["at"], lambda n: [n - size])["at"][0])
    later = frame.where(started > cut)
    at_cut = frame.where(started == cut).orderBy(F.desc("encounter_id")).limit(size - later.count())
    ids = materialize(at_cut.select("encounter_id"))
    is_cut = started == cut
    return (frame.where(started < cut).unionByName(frame.where(is_cut).join(ids, "encounter_id", "left_anti")),
            later.unionByName(frame.where(is_cut).join(ids, "encounter_id", "left_semi")))


def admission_icu_forecast(frame: DataFrame, *, test: float = 0.2, preset: dict | None = None) -> DataFrame:
    """Learn from earlier admissions and forecast intensive care for the later ones.

    Everything learned comes from the earlier part, the medians that fill missing labs
    included. If that part knows one outcome only, that is the forecast; if it is empty, there is none.
    """
    frame = materialize(frame)
    train, later = split_by_time(frame, test=test)
    fill = {lab: value or 0.0 for lab, value in medians(train, LABS).items()}
    train, later = materialize(train.fillna(fill)), later.fillna(fill)
    only = models.single_class(train, "icu_admit")
    if only is not None or train.isEmpty():
        scored = later.withColumn("icu_prob", F.lit(only).cast("double"))
    else:
        model = models.train_classifier(train, "icu_admit", **(preset or models.HOLDOUT_PRESET))
        scored = models.predict_probability(model, later, out="icu_prob")
    return scored.select("encounter_id", "patient_id", "start", "icu_admit", "icu_prob")
