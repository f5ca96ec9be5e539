"""Diagnosis patterns, calibrated scores and alerts from raw records, against plain Python. All rows are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from carelens import jobs
from carelens.operators.calibration import calibrated
from carelens.plans.diagnoses import diagnosis_patterns
from carelens.sources.sinks import current_run


def test_patterns_equal_trying_every_combination(spark):
    rnd = random.Random(3)
    held = {f"p{i}": {c for c in "ABCDEFé" if rnd.random() < 0.35} for i in range(150)}
    rows = [(p, c) for p, codes in held.items() for c in [*codes, None]] * 2 + [(None, "A")]
    icu = {p for p in held if rnd.random() < 0.3}
    labels = spark.createDataFrame([(p, int(p in icu)) for p in held if p != "p7"] + [("other", 1)], "patient_id string, icu_admit int")
    got = diagnosis_patterns(spark.createDataFrame(rows, "PATIENT string, CODE string"), labels, percent=8).collect()
    icu -= {"p7"}
    want = {}
    for size in range(1, 8):
        for codes in combinations("ABCDEFé", size):
            holders = {p for p, own in held.items() if own >= set(codes)}
            if len(holders) >= 12:
                want[codes] = (len(holders), len(holders & icu))
    assert {tuple(r.codes): (r.patients, r.icu_patients) for r in got} == want and len(got) == len(want) > 20
    assert all(r.lift == pytest.approx(r.icu_patients / r.patients / (len(icu) / len(held))) for r in got)


def test_no_patterns_without_rows(spark):
    nothing = spark.createDataFrame([], "PATIENT string, CODE string")
    assert diagnosis_patterns(nothing, spark.createDataFrame([], "patient_id string, icu_admit int")).count() == 0


def least_squares_curve(points):
    """Highest of the lowest means: the definition of the isotonic fit, for sorted (score, label) pairs."""
    ats = sorted({s for s, _ in points})
    sums = np.array([[sum(1 for s, _ in points if s == a), sum(y for s, y in points if s == a)] for a in ats])

    def mean(i, j):
        n, hits = sums[i:j + 1].sum(axis=0)
        return hits / n

    return ats, [max(min(mean(i, j) for j in range(at, len(ats))) for i in range(at + 1)) for at in range(len(ats))]


def test_calibrated_scores_equal_the_least_squares_curve(spark):
    rnd = random.Random(5)
    scores = [(f"p{i}", rnd.randrange(1, 60) / 64) for i in range(120)] + [("none", None), ("low", -1.0), ("high", 5.0)]
    labels = {p: int(rnd.random() < s) for p, s in scores[:80]}
    frame = spark.createDataFrame(scores, "patient_id string, score double").repartition(3)
    known = spark.createDataFrame(list(labels.items()), "patient_id string, label int")
    names = {"key": "patient_id", "score": "score", "label": "label", "out": "p"}
    got = {r.patient_id: r.p for r in calibrated(frame, known, **names).collect()}
    ats, values = least_squares_curve([(s, labels[p]) for p, s in scores if p in labels])
    assert got.keys() == {p for p, _ in scores} and got["none"] is None
    assert all(got[p] == pytest.approx(np.interp(s, ats, values)) for p, s in scores if s is not None)
    assert np.mean([got[p] for p in labels]) == pytest.approx(np.mean(list(labels.values())))
    assert {r.p for r in calibrated(frame, known.limit(0), **names).collect()} == {None}


def letter_counts():
    """A small text encoder: how often each character occurs, in 384 numbers."""
    def load():
        return lambda texts: np.array([[str(t).count(chr(i)) for i in range(384)] for t in texts], np.float32)

    return load


@pytest.mark.parametrize("encoder", [None, letter_counts()], ids=["hashing", "letters"])
def test_raw_records_give_alerts_for_every_patient(spark, data_root, store, encoder):
    folder = str(data_root / "sf0.001")
    alerts = jobs.records_to_alerts(spark, folder, store=store, encoder=encoder)
    patients = spark.read.parquet(f"{folder}/patients.parquet").select("Id").distinct()
    rows = alerts.collect()
    assert sorted(r.patient_id for r in rows) == sorted(r.Id for r in patients.collect())
    assert len({r.ts for r in rows}) == 1 and any(r.icu_risk_score is not None for r in rows)
    assert all(r.icu_flag == (None if r.icu_risk_score is None else r.icu_risk_score >= 0.5) for r in rows)
    notes = spark.read.parquet(current_run(spark, f"{store}/patient_note_vectors"))
    texts = {r.patient_id: r.note for r in notes.collect()}
    by_text = {}
    for r in rows:
        by_text.setdefault(texts[r.patient_id], []).append(r.icu_risk_score)
    assert all(s == [None] * len(s) or max(s) - min(s) < 1e-9 for s in by_text.values())
