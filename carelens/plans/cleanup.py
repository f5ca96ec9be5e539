"""Cleaning the raw event tables: repeated lines, misspelt patient references, lines of nobody."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import strip_space

# What a cleaned line counts as; the first that applies.
STATUSES = ("repeated", "orphan", "repaired", "kept")


def _plain(reference: str) -> Column:
    return F.lower(strip_space(reference))


def patient_references(references: DataFrame, patients: DataFrame) -> DataFrame:
    """The patient that each distinct ``PATIENT`` text means, as ``PATIENT, patient_id``.

    A text means the patient with exactly this ``Id``, else the only one whose id differs
    in case and edge white space alone. A text that fits nobody, or several, has no row.
    """
    ids = patients.select("Id").where("Id is not null").distinct()
    alone = ids.groupBy(_plain("Id").alias("plain")).agg(F.min("Id").alias("only"), F.count("*").alias("n")).where("n = 1")
    texts = references.select("PATIENT").where("PATIENT is not null").distinct()
    found = texts.join(ids, texts["PATIENT"] == ids["Id"], "left").join(alone, _plain("PATIENT") == F.col("plain"), "left")
    return found.select("PATIENT", F.coalesce("Id", "only").alias("patient_id")).where("patient_id is not null")


def clean_events(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient that each line belongs to as ``patient_id``, and a ``status``, to an event table.

    ``repeated``: an earlier line (by ``seq``) says the same about the same patient, in every column;
    ``orphan``: the line belongs to no patient; ``repaired``: its reference was misspelt; else ``kept``.

    References are looked up once for each distinct text. Lines then meet the short list of those found, which
    Spark broadcasts or, for a patient with very many lines, splits over tasks (adaptive skew joins).
    """
    rows = events.join(patient_references(events, patients), "PATIENT", "left")
    same = [c for c in events.columns if c not in ("seq", "PATIENT")]
    # Ranks of equal lines start at 1 for all with the smallest seq.
    place = F.rank().over(Window.partitionBy(*same, F.coalesce("patient_id", "PATIENT")).orderBy("seq"))
    status = (F.when(F.col("_place") > 1, "repeated").when(F.col("patient_id").isNull(), "orphan")
              .when(F.col("patient_id") != F.col("PATIENT"), "repaired").otherwise("kept"))
    return rows.withColumn("_place", place).select(*events.columns, "patient_id", status.alias("status"))


def cleaned(rows: DataFrame) -> DataFrame:
    """The lines worth keeping, in the table's own columns, with repaired references."""
    keep = rows.where(F.col("status").isin("kept", "repaired")).withColumn("PATIENT", F.col("patient_id"))
    return keep.drop("patient_id", "status")


def set_aside(rows: DataFrame) -> DataFrame:
    """The repeated and orphan lines, unchanged, with their status."""
    return rows.where(F.col("status").isin("repeated", "orphan")).drop("patient_id")
