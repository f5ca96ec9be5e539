"""Vector search, neighbour reports, alerts and the warehouse model's training rows.

Each function takes the uploaded ``patient_embeddings`` and
``patient_features`` tables as DataFrames and returns a DataFrame; the jobs
in ``carelens.jobs`` read and store them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import seeded_hash
from carelens.operators import cohorts
from carelens.operators.knn import knn_join
from carelens.operators.vectors import valid_vectors


def smallest_ids(vectors: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` smallest distinct patient ids (all of them when ``n`` is None)."""
    ids = vectors.select("patient_id").distinct()
    return ids.orderBy("patient_id").limit(n) if n is not None else ids


def seeded_pick(vectors: DataFrame, seed: int = 42, n: int = 1) -> DataFrame:
    """A repeatable random choice of ``n`` distinct patient ids."""
    ids = vectors.select("patient_id").distinct()
    return ids.orderBy(seeded_hash("patient_id", seed), "patient_id").limit(n)


def rows_for(vectors: DataFrame, ids: DataFrame) -> DataFrame:
    return vectors.join(ids, "patient_id", "left_semi")


def _notes(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy(F.col("patient_id").alias("neighbor_id")).agg(
        F.min("note").alias("combined_text"))


def similar_patients(embeddings: DataFrame, features: DataFrame, *, k: int = 10,
                     probe: DataFrame | None = None) -> DataFrame:
    """The ``k`` vectors nearest one probe patient, their labs and the group's lab means.

    The probe defaults to the smallest patient id with a usable vector; it is
    one of its own neighbours. ``neighbor_count`` counts the returned rows.
    """
    valid = valid_vectors(embeddings)
    probe_ids = probe if probe is not None else smallest_ids(valid, 1)
    nbrs = knn_join(rows_for(valid, probe_ids), valid, k)
    labs = cohorts.parsed_features(features)
    means = cohorts.neighbor_lab_means(nbrs, labs)
    own = labs.select(F.col("patient_id").alias("neighbor_id"), *cohorts.LABS)
    near = nbrs.select(F.col("neighbor_id").alias("patient_id")).distinct()
    rows = (nbrs.join(own, "neighbor_id", "left")
            .join(_notes(rows_for(valid, near)), "neighbor_id", "left")
            .join(means, "patient_id"))
    return rows.select(
        F.col("neighbor_id").alias("patient_id"), "combined_text", *cohorts.LABS,
        "neighbor_WBC_avg", "neighbor_Hb_avg", "neighbor_Creatinine_avg",
        "neighbor_count", "distance", "rank",
    ).orderBy("distance", "rank").drop("rank")


def distance_profile(embeddings: DataFrame, *, k: int = 100, seed: int = 42) -> DataFrame:
    """Count, minimum, quintiles and maximum of the distances around a random patient."""
    valid = valid_vectors(embeddings)
    nbrs = knn_join(rows_for(valid, seeded_pick(valid, seed)), valid, k)
    return cohorts.distance_summary(nbrs).withColumnRenamed("patient_id", "probe_id")


def distance_profile_all(embeddings: DataFrame, *, k: int = 100) -> DataFrame:
    """The same profile for every patient with a usable vector."""
    valid = valid_vectors(embeddings)
    return cohorts.distance_summary(knn_join(valid, valid, k))


def high_creatinine_anchors(valid: DataFrame, features: DataFrame, above: float,
                            anchors: int | None) -> DataFrame:
    labs = cohorts.parsed_features(features).where(F.col("Creatinine") > F.lit(above))
    ids = valid.select("patient_id").distinct().join(labs.select("patient_id"), "patient_id", "left_semi")
    return ids.orderBy("patient_id").limit(anchors) if anchors is not None else ids


def rare_pattern_clusters(embeddings: DataFrame, features: DataFrame, *, above: float = 2.0,
                          anchors: int | None = 5, k: int = 50) -> DataFrame:
    """Distinct neighbours and closest distance around high-creatinine patients."""
    valid = valid_vectors(embeddings)
    picked = high_creatinine_anchors(valid, features, above, anchors)
    return cohorts.cluster_counts(knn_join(rows_for(valid, picked), valid, k))


def neighbors(embeddings: DataFrame, *, k: int = 10, sample: int | None = None,
              exclude_self: bool = False) -> DataFrame:
    """Nearest usable vectors of every (or the ``sample`` smallest) patient id."""
    valid = valid_vectors(embeddings)
    queries = valid if sample is None else rows_for(valid, smallest_ids(valid, sample))
    return knn_join(queries, valid, k, exclude_self=exclude_self)


def patient_alerts(embeddings: DataFrame, features: DataFrame, *, sample: int | None = 200,
                   k: int = 10, at: float = 0.5, limit: int | None = 500,
                   as_of: Column | None = None, exclude_self: bool = False) -> DataFrame:
    """Neighbour-based ICU risk for the ``sample`` smallest ids (everyone when None)."""
    nbrs = neighbors(embeddings, k=k, sample=sample, exclude_self=exclude_self)
    labs = cohorts.parsed_features(features)
    alerts = cohorts.alert_scores(nbrs, labs, at=at, as_of=as_of)
    return cohorts.top_alerts(alerts, limit)


def filled_labs(features: DataFrame) -> DataFrame:
    """Parsed labs, else the table mean of that lab, else 0.0, plus the raw values."""
    labs = cohorts.parsed_features(features)
    means = labs.select(F.struct(*[F.avg(c).alias(c) for c in cohorts.LABS])).scalar()
    return labs.select(
        "patient_id", "icu_admit",
        *[F.coalesce(F.col(c), means.getField(c), F.lit(0.0)).alias(c) for c in cohorts.LABS],
        *[F.col(c).alias(f"raw_{c}") for c in cohorts.LABS],
    )


def training_frame(features: DataFrame, alerts: DataFrame, *, at: float = 0.5,
                   creatinine: float = 2.0, wbc: float = 12.0) -> DataFrame:
    """Mean-filled labs and a label cascading from the real label, alert, creatinine, WBC.

    The real label takes part only when the table holds at least two
    distinct labels; each term is skipped while it is null.
    """
    filled = filled_labs(features)
    distinct = features.where(F.col("icu_admit").isNotNull()).select(
        F.count_distinct("icu_admit")).scalar()
    scores = alerts.select("patient_id", F.col("heuristic_risk_score").alias("_s"))
    joined = filled.join(scores, "patient_id", "left")
    label = F.coalesce(
        F.when(distinct >= F.lit(2), F.col("icu_admit") != F.lit(0)),
        F.col("_s") >= F.lit(at),
        F.col("raw_Creatinine") > F.lit(creatinine),
        F.col("raw_WBC") > F.lit(wbc),
        F.lit(False),
    )
    return joined.select("patient_id", *cohorts.LABS, label.alias("label_bool"))
