"""Plan shapes that keep the jobs fit for very large, skewed tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from carelens import jobs
from carelens.plans import features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lab_pivot_combines_before_the_shuffle_and_prunes_columns(spark, data_root):
    plan = _plan(jobs.lab_pivot_raw(spark, str(data_root / "sf0.001")))
    assert "partial_min_by" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["DESCRIPTION", "PATIENT", "VALUE", "seq"]


def test_first_five_texts_limit_runs_map_side(spark, data_root):
    plan = _plan(jobs.encounter_rollup(spark, str(data_root / "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_orphan_counts_aggregate_before_joining(spark, data_root):
    plan = _plan(jobs.orphan_references(spark, str(data_root / "sf0.001")))
    assert "partial_count" in plan


def test_no_cartesian_or_nested_loop_joins(spark, data_root):
    folder = str(data_root / "sf0.001")
    for name in ("patient_alerts", "similar_patients", "training_frame", "patient_feature_build",
                 "neighbor_lab_means", "rare_pattern_clusters"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name


def test_hot_patient_with_a_third_of_the_lines(spark):
    # Made-up lab and encounter lines: one patient holds a third of them.
    hot = [(i, "hot", "WBC" if i % 2 else "Creatinine", str(5 + i % 7)) for i in range(3000)]
    cold = [(3000 + i, f"p{i}", "WBC", str(i % 20)) for i in range(6000)]
    obs = spark.createDataFrame(hot + cold, "seq long, PATIENT string, DESCRIPTION string, VALUE string")
    out = {r.patient_id: r for r in features.lab_pivot_raw(obs.repartition(8)).collect()}
    assert out["hot"].WBC == 6.0 and out["hot"].Creatinine == 5.0
    assert len(out) == 6001
    enc = spark.createDataFrame([(i, "hot" if i < 3000 else f"p{i}", "inpatient", f"d{i}", None) for i in range(9000)],
                                "seq long, PATIENT string, ENCOUNTERCLASS string, DESCRIPTION string, REASONDESCRIPTION string")
    notes = features.encounter_rollup(enc.repartition(8)).where(F.col("patient_id") == "hot").first()
    assert notes.note == "d0  d1  d2  d3  d4 "
