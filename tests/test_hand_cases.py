"""Small hand-computed cases for the feature build, kNN scores, labels and prompts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carelens.operators import cohorts, generation, labels, models
from carelens.operators.knn import knn_join
from carelens.operators.vectors import quarantine
from carelens.plans import features

ENC = "seq long, PATIENT string, ENCOUNTERCLASS string, DESCRIPTION string, REASONDESCRIPTION string"
OBS = "seq long, PATIENT string, DESCRIPTION string, VALUE string"
COND = "seq long, PATIENT string, CODE string, DESCRIPTION string"


@pytest.fixture()
def records(spark):
    # Made-up patient records for the test.
    patients = spark.createDataFrame([("p1",), ("p2",), ("p3",), ("p4",), ("p1",)], "Id string")
    encounters = spark.createDataFrame([
        (1, "p1", "Inpatient", "Admission to ICU", "Sepsis"),
        (2, "p1", "ambulatory", "Checkup", None),
        (3, "p2", "emergency", "ICU consult", None),
        (4, "p3", "inpatient", "Ventricular repair", None),
    ], ENC)
    observations = spark.createDataFrame([
        (1, "p1", "WBC", "pending"), (2, "p1", "WBC", "14"), (3, "p1", "WBC", "5"),
        (4, "p2", "WBC", "6"), (5, "p2", "Creatinine", "2.5"), (6, "p3", "wbc", "99"),
        (7, "p1", "Creatinine", "1.5"),
    ], OBS)
    conditions = spark.createDataFrame([(1, "p1", "101", "Sepsis"), (2, "p4", "202", "Asthma")], COND)
    return patients, encounters, observations, conditions


def test_feature_build_matches_hand_computation(spark, records):
    out = {r.patient_id: r for r in features.patient_feature_build(*records).collect()}
    assert set(out) == {"p1", "p2", "p3", "p4"}
    p1, p2, p3, p4 = (out[p] for p in ("p1", "p2", "p3", "p4"))
    assert (p1.icu_admit, p1.WBC, p1.Hemoglobin, p1.Creatinine) == (1, 14.0, None, 1.5)
    assert p1.combined_text == "Admission to ICU Sepsis Checkup . 101 Sepsis"
    assert (p2.icu_admit, p2.WBC, p2.Creatinine, p2.combined_text) == (0, 6.0, 2.5, "ICU consult ")
    assert (p3.icu_admit, p3.WBC, p3.Creatinine, p3.combined_text) == (1, 10.0, 2.0, "Ventricular repair ")
    assert (p4.icu_admit, p4.WBC, p4.Creatinine, p4.combined_text) == (None, 10.0, 2.0, "202 Asthma")


def test_feature_build_is_unchanged_by_repartitioning(spark, records):
    base = sorted(features.patient_feature_build(*records).collect())
    shuffled = [df.repartition(3) for df in records]
    assert sorted(features.patient_feature_build(*shuffled).collect()) == base


def test_alert_scores_match_hand_computation(spark, records):
    feats = features.patient_feature_build(*records)
    vecs = spark.createDataFrame([("p1", [1.0, 0.0]), ("p2", [0.6, 0.8]), ("p3", [0.0, 1.0]),
                                  ("p4", [-1.0, 0.0])], "patient_id string, embedding array<double>")
    nbrs = knn_join(vecs, vecs, 2)
    got = {r.patient_id: [x.neighbor_id for x in sorted(nbrs.where(F.col("patient_id") == r.patient_id)
                                                        .collect(), key=lambda x: x.rank)]
           for r in vecs.collect()}
    assert got == {"p1": ["p1", "p2"], "p2": ["p2", "p3"], "p3": ["p3", "p2"], "p4": ["p4", "p3"]}
    scores = {r.patient_id: r.heuristic_risk_score
              for r in cohorts.alert_scores(nbrs, cohorts.parsed_features(feats)).collect()}
    expected = {"p1": 0.771429, "p2": 0.790476, "p3": 0.790476, "p4": 0.671429}
    for p, v in expected.items():
        assert scores[p] == pytest.approx(v, abs=1e-6)


def test_first_five_encounters_make_the_note_but_all_count_for_the_label(spark):
    rows = [(i, "p", "Inpatient" if i == 6 else "ambulatory", f"visit {i}" if i < 6 else "ICU stay", None)
            for i in range(1, 7)]
    out = features.encounter_rollup(spark.createDataFrame(rows, ENC)).first()
    assert out.note == "visit 1  visit 2  visit 3  visit 4  visit 5 "
    assert out.icu_admit == 1


def test_encounters_without_text_columns_read_no_description(spark):
    enc = spark.createDataFrame([(1, "p", "inpatient")], "seq long, PATIENT string, ENCOUNTERCLASS string")
    assert features.encounter_rollup(enc).first().note == "No description"


def test_blank_note_and_no_conditions_give_empty_combined_text(spark):
    patients = spark.createDataFrame([("p",)], "Id string")
    enc = spark.createDataFrame([(1, "p", "home", " \t", None)], ENC)
    obs = spark.createDataFrame([(1, "p", "WBC", "7")], OBS)
    row = features.patient_feature_build(patients, enc, obs, None).first()
    assert row.combined_text == "" and row.conditions_text == ""


def test_missing_key_column_fails_for_encounters(spark):
    enc = spark.createDataFrame([(1, "x")], "seq long, DESCRIPTION string")
    with pytest.raises(features.MissingKeyError):
        features.encounter_rollup(enc)


def test_value_parsing_rejects_junk(spark):
    # Made-up lab texts covering the accepted and rejected spellings.
    values = [" 9.8 ", "1e3", ".5", "-2.", "NaN", "inf", "12,4", "1_0", "1d", "<0.5", "", None, "pending"]
    obs = spark.createDataFrame([(i, "p", "numeric", v) for i, v in enumerate(values)],
                                "seq long, PATIENT string, TYPE string, VALUE string")
    got = [r.value_num for r in features.observation_value_parse(obs).orderBy("seq").collect()]
    assert got == [9.8, 1000.0, 0.5, -2.0] + [None] * 9


def test_demo_label_when_no_positive_label(spark):
    df = spark.createDataFrame([("a", 0, 12.0, 2.0), ("b", None, 15.0, 1.0), ("c", 0, 1.0, 2.5)],
                               "patient_id string, icu_admit int, WBC double, Creatinine double")
    out = {r.patient_id: (r.label, r.label_source) for r in labels.effective_label(df).collect()}
    assert out == {"a": (0, "icu_admit_demo"), "b": (1, "icu_admit_demo"), "c": (1, "icu_admit_demo")}


def test_zero_maximum_makes_scores_null(spark):
    labs = spark.createDataFrame([("a", 5.0, None, 0.0)], "patient_id string, WBC double, Hemoglobin double, Creatinine double")
    nbrs = spark.createDataFrame([("a", 1, "a", 0.0)], "patient_id string, rank int, neighbor_id string, distance double")
    row = cohorts.alert_scores(nbrs, labs).first()
    assert row.heuristic_risk_score is None and row.icu_flag is None


def test_neighbour_without_features_counts_and_scores_zero_labs(spark):
    labs = spark.createDataFrame([("a", 10.0, 12.0, 2.0)], "patient_id string, WBC double, Hemoglobin double, Creatinine double")
    nbrs = spark.createDataFrame([("a", 1, "a", 0.0), ("a", 2, "zz", 0.5)],
                                 "patient_id string, rank int, neighbor_id string, distance double")
    means = cohorts.neighbor_lab_means(nbrs, labs).first()
    assert means.neighbor_count == 2 and means.neighbor_WBC_avg == 10.0
    score = cohorts.alert_scores(nbrs, labs).first().heuristic_risk_score
    assert score == pytest.approx(((1 + 1 + 1) / 3 + (0 + 0 + 0.5) / 3) / 2)


def test_knn_with_k_above_table_size_and_duplicate_vectors(spark):
    vecs = spark.createDataFrame([("b", [1.0, 0.0]), ("a", [1.0, 0.0]), ("a", [1.0, 0.0]), ("c", [0.0, 1.0])],
                                 "patient_id string, embedding array<double>")
    rows = sorted(knn_join(vecs.where("patient_id = 'b'"), vecs, 10).collect(), key=lambda r: r.rank)
    assert [r.neighbor_id for r in rows] == ["a", "a", "b", "c"]
    assert [round(r.distance, 12) for r in rows] == [0.0, 0.0, 0.0, 1.0]


def test_quarantine_reasons(spark):
    dims = 4
    rows = [("n", None), ("e", []), ("s", [1.0, 2.0]), ("x", [1.0, float("nan"), 0.0, 0.0]),
            ("i", [float("inf"), 0.0, 0.0, 0.0]), ("z", [0.0] * dims), ("ok", [3.0, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "patient_id string, embedding array<double>")
    got = {r.patient_id: (r.reason, r.n_dims) for r in quarantine(df, dims=dims).collect()}
    assert got == {"n": ("null", None), "e": ("length", 0), "s": ("length", 2),
                   "x": ("nonfinite", 4), "i": ("nonfinite", 4), "z": ("zero", 4)}


def test_null_lab_makes_prompt_null(spark):
    notes = spark.createDataFrame([("a", "note"), ("b", "note")], "patient_id string, note string")
    labs = spark.createDataFrame([("a", "1", None, "2")], "patient_id string, WBC string, Hemoglobin string, Creatinine string")
    out = {r.patient_id: r for r in generation.assessment_prompts(notes, labs).collect()}
    assert out["a"].prompt_bool is None and out["a"].prompt_double.endswith("WBC=1, Creatinine=2")
    assert out["b"].prompt_text is None


def test_confusion_counts_with_a_null_probability(spark):
    labels_df = spark.createDataFrame([("a", 1), ("b", 0), ("c", 1), ("d", None)], "patient_id string, icu_admit int")
    scores = spark.createDataFrame([("a", 0.5), ("b", 0.7), ("c", None), ("d", 0.9)], "patient_id string, xgb_pred_prob double")
    row = models.confusion_matrix(labels_df, scores).first()
    assert tuple(row) == (3, 1, 0, 1, 0)


def test_metrics_on_fixed_scores(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.4), (0, 0.6), (0, 0.1)], "y int, p double")
    row = models.evaluate_classifier(df, "y", "p").first()
    assert (row.precision, row.recall, row.accuracy, row.f1_score) == (0.5, 0.5, 0.5, 0.5)
    expected_loss = -(math.log(0.9) + math.log(0.4) + math.log(0.4) + math.log(0.9)) / 4
    assert row.log_loss == pytest.approx(expected_loss)
    assert row.roc_auc == pytest.approx(0.75)


def test_lab_spellings_are_exact_unless_mapped(spark):
    # Made-up lab lines in several spellings.
    obs = spark.createDataFrame([(1, "p", "wbc", "9"), (2, "p", "WBC ", "8"), (3, "p", "WBC", "7"),
                                 (4, "p", "HGB", "13")], OBS)
    exact = features.lab_pivot_raw(obs).first()
    assert (exact.WBC, exact.Hemoglobin) == (7.0, None)
    mapped = features.lab_pivot_raw(obs, {"WBC": ["WBC", "wbc"], "Hemoglobin": ["Hemoglobin", "HGB"]}).first()
    assert (mapped.WBC, mapped.Hemoglobin) == (9.0, 13.0)
