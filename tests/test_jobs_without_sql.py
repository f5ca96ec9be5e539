"""Jobs whose output depends on a trainer, an encoder or a backend, checked by their laws."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens import jobs
from carelens.operators import generation, models


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def _patients(spark, small):
    return jobs.patient_feature_build(spark, small).count()


def test_holdout_split_and_accuracy(spark, small, store):
    n = _patients(spark, small)
    split = jobs.holdout_split(spark, small)
    assert split.count() == n and split.where("in_test").count() == math.ceil(0.2 * n)
    acc = jobs.holdout_accuracy(spark, small).first()
    assert 0.0 <= acc.accuracy <= 1.0 and acc.test_rows == math.ceil(0.2 * n)
    assert acc.label_source in ("icu_admit", "icu_admit_demo")


def test_probabilities_store_and_reload(spark, small, store):
    probs = jobs.icu_probabilities(spark, small, store=store).collect()
    assert len(probs) == _patients(spark, small)
    assert all(0.0 <= r.icu_pred_prob <= 1.0 for r in probs)
    reload = jobs.model_store_reload(spark, small, store=store)
    assert reload.where(F.col("prob_before") != F.col("prob_after")).count() == 0


def test_warehouse_model_report_predictions_and_confusion(spark, small, store):
    report = jobs.model_report(spark, small, store=store).first()
    for name in ("precision", "recall", "accuracy", "f1_score", "roc_auc"):
        value = getattr(report, name)
        assert value is None or 0.0 <= value <= 1.0
    assert report.log_loss >= 0.0
    preds = jobs.model_predictions(spark, small, store=store)
    feats = spark.read.parquet(f"{small}/patient_features.parquet")
    assert preds.count() == feats.count()
    assert preds.where((F.col("xgb_pred_prob") < 0) | (F.col("xgb_pred_prob") > 1)).count() == 0
    cm = jobs.confusion_matrix(spark, small, store=store).first()
    assert cm.true_positives + cm.false_negatives + cm.false_positives + cm.true_negatives == cm.total_eval


def test_distance_profile_is_repeatable_and_consistent(spark, small):
    a = jobs.distance_profile(spark, small).first()
    b = jobs.distance_profile(spark, small).first()
    assert a == b
    q = a.quintile_distances
    assert len(q) == 6 and q == sorted(q) and q[0] == a.min_distance and q[-1] == a.max_distance
    assert a.min_distance == pytest.approx(0.0, abs=1e-9)
    every = {r.patient_id: r for r in jobs.distance_profile_all(spark, small).collect()}
    assert every[a.probe_id].quintile_distances == q


def test_approximate_neighbours_recall(spark, small):
    exact = Counter((r.patient_id, r.neighbor_id) for r in jobs.all_patient_knn(spark, small).collect())
    approx = jobs.approximate_neighbors(spark, small).collect()
    got = Counter((r.patient_id, r.neighbor_id) for r in approx)
    assert sum((exact & got).values()) / sum(exact.values()) >= 0.9
    per_query = Counter(r.patient_id for r in approx)
    assert min(per_query.values()) == min(10, max(per_query.values()))


def test_note_embedding_and_export(spark, small, store):
    emb = {r.patient_id: np.array(r.embedding) for r in jobs.note_embedding(spark, small).collect()}
    assert all(v.shape == (384,) for v in emb.values())
    out = jobs.patient_embeddings_export(spark, small, store=store)
    built = {r.patient_id: r for r in jobs.patient_feature_build(spark, small, store=store).collect()}
    rows = out.collect()
    assert {r.patient_id for r in rows} == set(built)
    positives = sum(r.icu_admit or 0 for r in built.values())
    for r in rows:
        b = built[r.patient_id]
        assert r.note == b.combined_text
        expected = (int((b.WBC or 0) > 12 or (b.Creatinine or 0) > 2) if positives == 0 else (b.icu_admit or 0))
        assert r.icu_admit == expected


def test_generation_jobs_parse_replies(spark, small, store):
    flags = jobs.generate_icu_bool(spark, small, store=store)
    assert flags.where("prompt IS NOT NULL AND status <> 'ok'").count() == 0
    scores = jobs.generate_risk_score(spark, small, store=store)
    assert scores.where("prompt IS NOT NULL AND ai_icu_risk_score IS NULL").count() == 0
    assessed = jobs.generated_assessment(spark, small, store=store)
    assert assessed.count() == 10


def test_assessment_keeps_one_row_per_neighbour_of_a_patient_stored_twice(spark, small, tmp_path):
    emb = spark.read.parquet(f"{small}/patient_embeddings.parquet")
    emb.union(emb).write.parquet(str(tmp_path / "patient_embeddings.parquet"))
    spark.read.parquet(f"{small}/patient_features.parquet").write.parquet(str(tmp_path / "patient_features.parquet"))
    assert jobs.generated_assessment(spark, str(tmp_path), store=str(tmp_path / "store")).count() == 10


def test_whole_runs_report_every_step(spark, small, store, monkeypatch):
    for preset in (models.HOLDOUT_PRESET, models.DEFAULT_PRESET, models.WAREHOUSE_PRESET):
        monkeypatch.setitem(preset, "max_iter", 2)
    for run in (jobs.notebook_run, jobs.warehouse_script_run):
        steps = {r.name: r.output_rows for r in run(spark, small, store=store).collect()}
        assert all(steps.values()), steps
        assert steps.get("holdout_accuracy", 1) == steps.get("confusion_matrix", 1) == 1


def test_generate_marks_unparsed_replies(spark):
    class Odd:
        # Made-up replies that a model might give.
        def generate(self, prompts, params):
            return ["Yes, definitely" if "a" in p else None for p in prompts]

    df = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None)], "patient_id string, prompt string")
    out = generation.generate(df, "prompt", Odd, {"temperature": 0.0})
    parsed = out.select("patient_id", generation.status(generation.as_bool()).alias("s"))
    assert {r.patient_id: r.s for r in parsed.collect()} == {"1": "unparsed", "2": "no_reply", "3": "no_reply"}
