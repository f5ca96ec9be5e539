"""As-of joins, exact selection and forecasts that learn from the past alone."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.operators.asof import latest_before
from carelens.operators.selection import medians, values_at
from carelens.plans.admissions import admission_icu_forecast, split_by_time

START = datetime(2020, 1, 1, tzinfo=UTC)


def made_up_histories():
    """Events and readings; patient a has most of both, and many share one time."""
    rnd = random.Random(1)
    times = [START + timedelta(hours=rnd.randrange(0, 24 * 60, 6)) for _ in range(60)]
    events = [(i, rnd.choice("aaaab"), rnd.choice(times)) for i in range(150)] + [(900, "c", times[0]), (901, None, times[0]), (902, "a", None)]
    readings = [(rnd.choice(["a", "a", "a", "b", None]), rnd.choice([*times, None]), i, rnd.choice([None, float(i)]),
                 float(i) if i % 50 == 0 else None) for i in range(400)]
    return events, readings


def test_latest_before_equals_looking_at_every_reading(spark):
    events, readings = made_up_histories()
    left = spark.createDataFrame(events, "id long, who string, at timestamp")
    right = spark.createDataFrame(readings, "who string, at timestamp, line long, x double, rare double")
    got = {r.id: (r.x, r.rare) for r in latest_before(left, right, ["x", "rare"], key="who", at="at", order="line").collect()}
    assert len(got) == len(events)
    for event, who, at in events:
        for place in (0, 1):
            known = [(when, line, values[place]) for reader, when, line, *values in readings
                     if who and at and reader == who and when and when < at and values[place] is not None]
            assert got[event][place] == (max(known)[2] if known else None)


def test_one_patients_history_is_spread_over_tasks(spark):
    events, readings = made_up_histories()
    left = spark.createDataFrame(events, "id long, who string, at timestamp").where("who = 'a' and at is not null")
    right = spark.createDataFrame(readings, "who string, at timestamp, line long, x double, rare double")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = latest_before(left, right, ["x"], key="who", at="at", order="line")
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert max(per_task) < left.count() / 2


@pytest.mark.parametrize("most", [100, 50_000])
def test_exact_medians_of_many_values(spark, most):
    rng = np.random.default_rng(2)
    columns = [rng.normal(size=5000), np.round(rng.exponential(size=5000), 2), np.repeat([1.0, 2.0], 2500), np.full(5000, np.nan)]
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns, strict=True)][:4999]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    names = ["a", "b", "c", "d"]
    found = values_at(df, names, lambda n: [n // 3, n // 3 + 1], most=most)
    for name, column in zip(names[:3], columns, strict=False):
        values = np.sort(column[:4999])
        assert found[name] == values[4999 // 3:][:2].tolist()
    assert found["d"] == []
    assert medians(df, names) == {**{n: float(np.median(c[:4999])) for n, c in zip(names[:3], columns, strict=False)}, "d": None}


def frame_of(spark, count):
    rnd = random.Random(3)
    rows = [(f"e{i:03}", "p", START + timedelta(days=rnd.randrange(count // 4 + 1)), rnd.choice([None, i % 7 + 1.0]), None,
             float(i % 5), int(i % 5 > 2)) for i in range(count)]
    return rows, spark.createDataFrame(
        rows, "encounter_id string, patient_id string, start timestamp, WBC double, Hemoglobin double, Creatinine double, icu_admit int")


@pytest.mark.parametrize("count", [0, 1, 83])
def test_split_takes_the_latest_admissions(spark, count):
    rows, frame = frame_of(spark, count)
    train, test = split_by_time(frame)
    latest = sorted(rows, key=lambda r: (r[2], r[0]))[count - -(-count // 5):] if count else []
    assert {r.encounter_id for r in test.collect()} == {r[0] for r in latest}
    assert train.count() + test.count() == count


def test_outcomes_of_the_test_part_change_no_forecast(spark):
    rows, frame = frame_of(spark, 83)
    preset = {"max_iter": 3, "max_depth": 2}
    first = {r.encounter_id: r for r in admission_icu_forecast(frame, preset=preset).collect()}
    other = frame.withColumn("icu_admit", F.when(F.col("encounter_id").isin(list(first)), 1 - F.col("icu_admit")).otherwise(F.col("icu_admit")))
    second = {r.encounter_id: r for r in admission_icu_forecast(other, preset=preset).collect()}
    assert len(first) == 17 and {e: r.icu_prob for e, r in first.items()} == {e: r.icu_prob for e, r in second.items()}
    assert all(r.icu_admit == 1 - second[e].icu_admit and 0 <= r.icu_prob <= 1 for e, r in first.items())
    assert {r.icu_prob for r in admission_icu_forecast(frame.withColumn("icu_admit", F.lit(1))).collect()} == {1.0}
    assert [r.icu_prob for r in admission_icu_forecast(frame.limit(1)).collect()] == [None]
