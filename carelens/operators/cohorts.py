"""Neighbour analytics: labs of similar patients, pair scores, risk alerts, profiles.

All functions take a neighbour relation ``(patient_id, rank, neighbor_id,
distance)`` from ``knn.knn_join`` and the uploaded features table, and reduce
it with joins and grouped aggregates keyed by the query patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import pair_risk, safe_double, threshold_flag
from carelens.operators.components import connected_components
from carelens.sources.sinks import materialize

LABS = ("WBC", "Hemoglobin", "Creatinine")

ALERT_SUMMARY = "Neighbor evidence supports elevated risk"


def parsed_features(features: DataFrame, id_col: str = "patient_id") -> DataFrame:
    """Uploaded features with each lab read as a finite decimal, else null."""
    cols = [F.col(id_col).alias("patient_id")]
    cols += [safe_double(F.col(lab)).alias(lab) if lab in features.columns
             else F.lit(None).cast("double").alias(lab) for lab in LABS]
    if "icu_admit" in features.columns:
        cols.append(F.col("icu_admit").cast("int").alias("icu_admit"))
    return features.select(*cols)


def lab_maxima(labs: DataFrame) -> tuple[Column, Column]:
    """Table-wide maximum creatinine and WBC, as one scalar subquery."""
    both = labs.select(F.struct(F.max("Creatinine").alias("c"), F.max("WBC").alias("w"))).scalar()
    return both.getField("c"), both.getField("w")


def with_neighbor_labs(neighbors: DataFrame, labs: DataFrame) -> DataFrame:
    """Attach each neighbour's parsed labs; a neighbour without features gets nulls."""
    right = labs.select(F.col("patient_id").alias("neighbor_id"),
                        *[F.col(lab).alias(f"n_{lab}") for lab in LABS])
    return neighbors.join(right, "neighbor_id", "left")


def pair_scores(neighbors: DataFrame, labs: DataFrame) -> DataFrame:
    """Each (query, neighbour) pair's share of the neighbour-based risk."""
    max_c, max_w = lab_maxima(labs)
    joined = with_neighbor_labs(neighbors, labs)
    return joined.select(
        "patient_id", "rank", "neighbor_id",
        pair_risk("n_Creatinine", "n_WBC", "distance", max_c, max_w).alias("component"))


def alert_scores(neighbors: DataFrame, labs: DataFrame, *, at: float = 0.5,
                 summary: str = ALERT_SUMMARY, as_of: Column | None = None) -> DataFrame:
    """Mean pair score per query patient, flagged at ``at`` (inclusive), with a run time."""
    scored = (pair_scores(neighbors, labs).groupBy("patient_id")
              .agg(F.avg("component").alias("heuristic_risk_score")))
    return scored.select(
        "patient_id",
        threshold_flag("heuristic_risk_score", at).alias("icu_flag"),
        F.col("heuristic_risk_score").alias("icu_risk_score"),
        "heuristic_risk_score",
        F.lit(summary).alias("summary"),
        (as_of if as_of is not None else F.current_timestamp()).alias("ts"),
    )


def top_alerts(alerts: DataFrame, limit: int | None = 500) -> DataFrame:
    """The ``limit`` highest scores, highest first (ties by id); all rows, in no order, without a limit."""
    if limit is None:
        return alerts
    return alerts.orderBy(F.desc_nulls_last("icu_risk_score"), "patient_id").limit(limit)


def neighbor_lab_means(neighbors: DataFrame, labs: DataFrame) -> DataFrame:
    """Mean neighbour labs (nulls skipped) and the number of neighbour rows, per query."""
    joined = with_neighbor_labs(neighbors, labs)
    return joined.groupBy("patient_id").agg(
        F.avg("n_WBC").alias("neighbor_WBC_avg"),
        F.avg("n_Hemoglobin").alias("neighbor_Hb_avg"),
        F.avg("n_Creatinine").alias("neighbor_Creatinine_avg"),
        F.count(F.lit(1)).alias("neighbor_count"),
    )


def neighbor_id_lists(neighbors: DataFrame) -> DataFrame:
    """Neighbour ids per query in rank order (at most k per query, so bounded)."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "neighbor_id")))
    return neighbors.groupBy("patient_id").agg(
        F.transform(ranked, lambda s: s.getField("neighbor_id")).alias("neighbor_ids"))


def distance_summary(neighbors: DataFrame, parts: int = 5) -> DataFrame:
    """Count, minimum, ``parts``-quantile boundaries and maximum of each query's distances.

    Boundary i (1 .. parts-1) is the distance of ascending rank
    ``ceil(i * m / parts)`` among the query's m neighbours; the first
    boundary is the minimum and the last the maximum.
    """
    grouped = neighbors.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("neighbors_considered"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        F.array_sort(F.collect_list("distance")).alias("_d"),
    )
    m = F.col("neighbors_considered")
    inner = [F.element_at("_d", F.ceil(F.lit(i) * m / F.lit(parts)).cast("int"))
             for i in range(1, parts)]
    bounds = F.array(F.col("min_distance"), *inner, F.col("max_distance"))
    return grouped.select("patient_id", "neighbors_considered", "min_distance",
                          bounds.alias("quintile_distances"), "max_distance")


def cluster_counts(neighbors: DataFrame) -> DataFrame:
    """Distinct neighbour patients and closest distance per anchor, largest count first."""
    return (neighbors.groupBy(F.col("patient_id").alias("anchor_id"))
            .agg(F.count_distinct("neighbor_id").alias("neighbor_count"),
                 F.min("distance").alias("closest"))
            .orderBy(F.desc("neighbor_count"), "anchor_id"))


def connected_cohorts(neighbors: DataFrame, patients: DataFrame, labs: DataFrame) -> DataFrame:
    """The cohort of each of ``patients`` (distinct ids) and what its members have in common.

    Patients are linked when either is a neighbour of the other; a cohort is everyone reached by links, named after
    its smallest id. Means leave out members without a value.
    """
    groups = connected_components(neighbors, "patient_id", "neighbor_id")
    members = materialize(patients.join(groups, patients["patient_id"] == groups["node"], "left").select(
        "patient_id", F.coalesce("component", "patient_id").alias("cohort_id")))
    shared = members.join(labs, "patient_id", "left").groupBy("cohort_id").agg(
        F.count("*").alias("cohort_size"), F.avg("WBC").alias("cohort_WBC_avg"), F.avg("Hemoglobin").alias("cohort_Hb_avg"),
        F.avg("Creatinine").alias("cohort_Creatinine_avg"), F.avg("icu_admit").alias("cohort_icu_share"))
    return members.join(shared, "cohort_id").select("patient_id", *shared.columns)


ATTRIBUTES = ("GENDER", "RACE", "ETHNICITY")


def alert_evaluation(alerts: DataFrame, labels: DataFrame, patients: DataFrame) -> DataFrame:
    """How alerts agree with the real label, over all patients and for each value of some attributes, in one pass.

    A missing attribute or patient counts as ``unknown``. A null flag, or a label other than 0 and 1, counts only in ``total_eval``.
    """
    known = patients.groupBy(F.col("Id").alias("patient_id")).agg(*[F.min(a).alias(a) for a in ATTRIBUTES])
    real = labels.where("icu_admit is not null").select("patient_id", "icu_admit")
    rows = alerts.select("patient_id", "icu_flag").join(real, "patient_id").join(known, "patient_id", "left")
    values = [F.struct(F.lit(a).alias("attribute"), F.coalesce(F.col(a), F.lit("unknown")).alias("value")) for a in ATTRIBUTES]
    everyone = F.struct(F.lit("all").alias("attribute"), F.lit("all").alias("value"))
    # Counted per value and outcome before the shuffle; one row of nobody keeps the first line even without patients.
    rows = rows.select(F.inline(F.array(everyone, *values)), "icu_admit", "icu_flag", F.lit(1).alias("n"))
    nobody = rows.sparkSession.createDataFrame([("all", "all", None, None, 0)], rows.schema)
    hit, real_case = F.col("icu_flag"), F.col("icu_admit")
    counts = rows.union(nobody).groupBy("attribute", "value").agg(
        F.sum("n").alias("total_eval"), F.count_if((real_case == 1) & hit).alias("true_positives"),
        F.count_if((real_case == 1) & ~hit).alias("false_negatives"), F.count_if((real_case == 0) & hit).alias("false_positives"),
        F.count_if((real_case == 0) & ~hit).alias("true_negatives"))
    return counts.select("*", F.expr("try_divide(true_positives, true_positives + false_positives)").alias("precision"),
                         F.expr("try_divide(true_positives, true_positives + false_negatives)").alias("recall"))
