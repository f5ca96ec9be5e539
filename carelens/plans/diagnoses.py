"""Combinations of diagnoses that many patients share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.sources.sinks import materialize


def diagnosis_patterns(conditions: DataFrame, labels: DataFrame, *, percent: int = 1, at_least: int = 10) -> DataFrame:
    """Every set of codes held in full by ``percent`` of the patients and by ``at_least`` of them.

    ``labels`` holds ``patient_id, icu_admit``; a patient without a row there had no intensive care. Patients with the same
    codes are counted together, and sets grow by one code a pass, only from those that were common enough.
    """
    icu = labels.where("icu_admit = 1").select("patient_id", F.lit(1).alias("icu"))
    held = conditions.where("PATIENT is not null").select(F.col("PATIENT").alias("patient_id"), F.col("CODE").alias("code"))
    held = materialize(held.distinct().join(icu, "patient_id", "left").fillna(0, "icu"))
    total = held.groupBy("patient_id").agg(F.max("icu").alias("icu")).agg(
        F.count("*").alias("patients"), F.coalesce(F.sum("icu"), F.lit(0)).alias("icu")).first()
    enough = (F.col("patients") >= at_least) & (100 * F.col("patients") >= percent * total["patients"])
    held = held.where("code is not null")
    common = held.groupBy("code").agg(F.count("*").alias("patients")).where(enough).select("code")
    same = held.join(common, "code", "left_semi").groupBy("patient_id").agg(
        F.array_sort(F.collect_list("code")).alias("all"), F.max("icu").alias("icu"))
    grown = same.groupBy("all").agg(F.count("*").alias("n"), F.sum("icu").alias("icu")).select(
        F.col("all").alias("left"), "n", "icu", F.array().cast("array<string>").alias("codes"))
    found = []
    while True:
        # ``left`` holds the codes that come after the set's last one, so each set is reached in one way.
        grown = grown.select("n", "icu", "codes", "left", F.posexplode("left").alias("at", "code")).select(
            "n", "icu", F.array_append("codes", F.col("code")).alias("codes"),
            F.slice("left", F.col("at") + 2, F.size("left")).alias("left"))
        counts = materialize(grown.groupBy("codes").agg(F.sum("n").alias("patients"), F.sum("icu").alias("icu_patients")).where(enough))
        found.append(counts)
        if counts.isEmpty():
            break
        grown = materialize(grown.where(F.size("left") > 0).join(counts.select("codes"), "codes", "left_semi"))
    share = F.col("icu_patients") / F.col("patients")
    overall = total["icu"] / total["patients"] if total["icu"] else None
    return reduce(DataFrame.union, found).select("codes", "patients", "icu_patients", share.alias("icu_share"),
                                                 (share / F.lit(overall).cast("double")).alias("lift"))
