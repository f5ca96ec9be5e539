"""Cohorts of connected patients, alerts against real labels, and named tables."""

from __future__ import annotations

import random

import pytest

from carelens import jobs
from carelens.operators.cohorts import alert_evaluation, connected_cohorts
from carelens.sources import sinks


def test_cohorts_equal_following_every_link(spark):
    rnd = random.Random(5)
    ids = [f"p{i:02}" for i in range(60)]
    links = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(35)] + [("p00", i) for i in ids[50:55]]
    labs = {i: (rnd.choice([None, float(rnd.randrange(9))]), rnd.choice([None, 0, 1])) for i in ids[:50]}
    cohort = {i: {i} for i in ids}
    for a, b in links:
        merged = cohort[a] | cohort[b]
        for i in merged:
            cohort[i] = merged
    found = connected_cohorts(
        spark.createDataFrame(links, "patient_id string, neighbor_id string"), spark.createDataFrame([(i,) for i in ids], "patient_id string"),
        spark.createDataFrame([(i, x, None, x, y) for i, (x, y) in labs.items()],
                              "patient_id string, WBC double, Hemoglobin double, Creatinine double, icu_admit int")).collect()
    assert len(found) == len(ids)
    for r in found:
        own = cohort[r.patient_id]
        wbc, icu = ([v for v in column if v is not None] for column in zip(*[labs.get(i, (None, None)) for i in own], strict=True))
        assert (r.cohort_id, r.cohort_size, r.cohort_Hb_avg) == (min(own), len(own), None)
        assert r.cohort_WBC_avg == (pytest.approx(sum(wbc) / len(wbc)) if wbc else None)
        assert r.cohort_icu_share == (pytest.approx(sum(icu) / len(icu)) if icu else None)


def test_neighbours_share_a_cohort(spark, data_root):
    folder = str(data_root / "sf0.01")
    cohort = {r.patient_id: r[1:] for r in jobs.patient_cohorts(spark, folder).collect()}
    links = jobs.neighbors_within_distance(spark, folder).collect()
    assert links and all(cohort[r.patient_id] == cohort[r.neighbor_id] for r in links)
    assert sum(size for _, size in {r[:2] for r in cohort.values()}) == len(cohort)


def test_evaluation_without_patients_has_its_first_row(spark):
    alerts = spark.createDataFrame([("a", None), ("b", True)], "patient_id string, icu_flag boolean")
    labels = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0)], "patient_id string, icu_admit int")
    patients = spark.createDataFrame([("b", "F", None, "x")] * 2, "Id string, GENDER string, RACE string, ETHNICITY string")
    got = {(r.attribute, r.value): r[2:] for r in alert_evaluation(alerts, labels, patients).collect()}
    assert got["all", "all"] == (2, 1, 0, 0, 0, 1.0, 1.0) and got["RACE", "unknown"] == got["all", "all"]
    assert got["GENDER", "unknown"] == (1, 0, 0, 0, 0, None, None) and got["GENDER", "F"][:2] == (1, 1)
    none = alert_evaluation(alerts.limit(0), labels, patients).collect()
    assert [tuple(r) for r in none] == [("all", "all", 0, 0, 0, 0, 0, None, None)]


def test_named_tables_can_be_replaced_and_read_back(spark, store):
    first = sinks.replace_named_table(spark.range(3), "made_up_numbers", f"{store}/numbers")
    assert first.count() == 3
    sinks.replace_named_table(spark.range(5).selectExpr("id as other"), "made_up_numbers", f"{store}/numbers")
    assert spark.table("made_up_numbers").columns == ["other"] and spark.table("made_up_numbers").count() == 5
    spark.range(1).createOrReplaceTempView("made_up_view")
    with pytest.raises(ValueError, match="other code"):
        sinks.replace_named_table(spark.range(3), "made_up_view", f"{store}/view")
    spark.sql("DROP TABLE made_up_numbers")


def test_risk_table_joins_every_patient(spark, data_root, store, monkeypatch):
    monkeypatch.setitem(jobs.models.WAREHOUSE_PRESET, "max_iter", 3)
    folder = str(data_root / "sf0.001")
    for _ in range(2):
        found = jobs.patient_risk_table(spark, folder, name="made_up_risk", store=store)
    rows = {r.patient_id: r for r in spark.table("made_up_risk").collect()}
    features = {r.patient_id: r for r in spark.read.parquet(f"{folder}/patient_features.parquet").collect()}
    vectors = {r.patient_id for r in spark.read.parquet(f"{folder}/patient_embeddings.parquet").collect()}
    assert found.count() == len(rows) and set(rows) == set(features) | vectors
    assert all((r.xgb_pred_prob is not None) == (p in features) for p, r in rows.items())
    assert {p for p, r in rows.items() if r.heuristic_risk_score is not None} == {
        r.patient_id for r in spark.table("made_up_risk_alerts").collect()}
    for part in ("", "_vectors", "_alerts", "_predictions"):
        spark.sql(f"DROP TABLE made_up_risk{part}")
