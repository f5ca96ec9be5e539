"""Hospital stays: admissions of one patient that overlap or touch, joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import lab_value
from carelens.plans.admissions import admissions
from carelens.sources.sinks import materialize

PEAK_LABS = ("WBC", "Creatinine")


def _joined(spans: DataFrame, *keys: str) -> DataFrame:
    """Join spans with equal ``keys`` that overlap or touch, directly or through others."""
    in_order = Window.partitionBy(*keys).orderBy("stay_start", "stay_end")
    before = F.max("stay_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before >= F.col("stay_start"), 0).otherwise(1)
    numbered = spans.withColumn("begins", begins).withColumn("stay", F.sum("begins").over(in_order))
    return numbered.groupBy("patient_id", *[k for k in keys if k != "patient_id"], "stay").agg(
        F.min("stay_start").alias("stay_start"), F.max("stay_end").alias("stay_end"),
        F.sum("admissions").alias("admissions"), F.min("icu_start").alias("icu_start")).drop("stay")


def _months(start: str, end: str):
    """Numbers of the calendar months from ``start`` to ``end``."""
    first, last = (F.year(c) * 12 + F.month(c) for c in (start, end))
    return F.sequence(first, last)


def hospital_stays(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """One row per stay: when, of how many admissions, first intensive care, the stay before, peak WBC and creatinine (mg/dL).

    An admission without an end, or with one before its start, lasts an instant. Admissions are joined within each month
    first, and readings meet stays by month, so a patient with very many lines is spread over several tasks.
    """
    start = F.col("start")
    spans = admissions(encounters, "STOP").where(start.isNotNull()).select(
        "patient_id", start.alias("stay_start"), F.greatest(start, "STOP").alias("stay_end"), F.lit(1).alias("admissions"),
        F.when(F.col("icu_admit") == 1, start).alias("icu_start"), F.trunc("start", "month").alias("month"))
    stays = _joined(_joined(spans, "patient_id", "month"), "patient_id")
    earlier = F.lag("stay_end").over(Window.partitionBy("patient_id").orderBy("stay_start"))
    stays = materialize(stays.withColumn("previous_end", earlier))
    value = lab_value()
    readings = observations.where(F.col("DESCRIPTION").isin(*PEAK_LABS) & value.isNotNull()).select(
        F.col("PATIENT").alias("patient_id"), "DATE", F.explode(_months("DATE", "DATE")).alias("month"),
        *[F.when(F.col("DESCRIPTION") == lab, value).alias(lab) for lab in PEAK_LABS])
    by_month = stays.select("patient_id", "stay_start", "stay_end", F.explode(_months("stay_start", "stay_end")).alias("month"))
    peaks = (by_month.join(readings, ["patient_id", "month"]).where(F.col("DATE").between(F.col("stay_start"), F.col("stay_end")))
             .groupBy("patient_id", "stay_start").agg(*[F.max(lab).alias(f"{lab}_max") for lab in PEAK_LABS]))
    return stays.join(peaks, ["patient_id", "stay_start"], "left").select(
        "patient_id", "stay_start", "stay_end", "admissions", "icu_start", "previous_end", *[f"{lab}_max" for lab in PEAK_LABS])
