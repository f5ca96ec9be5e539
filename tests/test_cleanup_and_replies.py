"""Cleaning event tables, and questions to a language model whose calls fail."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from carelens import jobs
from carelens.operators.replies import answer, ask
from carelens.plans.cleanup import clean_events, cleaned, set_aside


def test_each_line_gets_the_first_status_that_applies(spark):
    # Made-up patients: two ids differ in case alone.
    patients = spark.createDataFrame([("Ab",), ("Ab",), ("cd",), ("CD",), ("x y",)], "Id string")
    lines = [(1, "Ab", "v", 1.0), (2, " ab\t", "v", 1.0), (3, "AB", "w", None), (4, "Cd", "v", 1.0), (5, "cd", "v", 1.0),
             (6, None, "v", None), (7, None, "v", None), (8, "gone", None, float("nan")), (9, "gone", None, float("nan")),
             (10, "Ab", "w", None), (11, "xy", "v", 1.0), (12, "Ab", None, 1.0)]
    events = spark.createDataFrame(lines, "seq long, PATIENT string, CODE string, n double")
    rows = clean_events(events, patients)
    assert {r.seq: (r.patient_id, r.status) for r in rows.collect()} == {
        1: ("Ab", "kept"), 2: ("Ab", "repeated"), 3: ("Ab", "repaired"), 4: (None, "orphan"), 5: ("cd", "kept"),
        6: (None, "orphan"), 7: (None, "repeated"), 8: (None, "orphan"), 9: (None, "repeated"), 10: ("Ab", "repeated"),
        11: (None, "orphan"), 12: ("Ab", "kept")}
    assert {r.seq: r.PATIENT for r in set_aside(rows).collect()}[2] == " ab\t"
    assert {r.status for r in clean_events(cleaned(rows), patients).collect()} == {"kept"}


def test_a_second_cleaning_finds_nothing(spark, data_root, store, tmp_path):
    folder = data_root / "sf0.001"
    first = jobs.record_cleanup(spark, str(folder), store=store).groupBy("status").count().collect()
    assert {r.status for r in first} == {"repeated", "orphan", "repaired", "kept"}
    shutil.copy(folder / "patients.parquet", tmp_path)
    for name in ("encounters", "observations", "conditions"):
        jobs.sinks.stored_table(spark, f"{store}/cleaned_{name}").write.parquet(str(tmp_path / f"{name}.parquet"))
    again = jobs.record_cleanup(spark, str(tmp_path), store=f"{store}-2").groupBy("status").count().collect()
    assert [(r.status, r["count"]) for r in again] == [("kept", sum(r["count"] for r in first if r.status in ("kept", "repaired")))]


def backend_that_logs(folder, fails):
    """A made-up model that notes each prompt it gets and fails as told."""
    def make():
        class Client:
            def generate(self, prompts, params):
                for prompt in prompts:
                    with open(f"{folder}/{prompt}", "a") as log:
                        log.write("x")
                if any(fails(prompt, len(open(f"{folder}/{prompt}").read())) for prompt in prompts):
                    raise ConnectionError("busy")
                return [None if prompt == "p9" else f"{prompt}?" for prompt in prompts]
        return Client()
    return make


def test_failed_calls_cost_no_other_reply_and_are_asked_again(spark, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    rows = [(i, f"p{i}", '{"temperature": 0}') for i in range(40)] + [(40, None, "{}"), (41, "p1", '{"temperature": 0}')]
    questions = spark.createDataFrame(rows, "id long, prompt string, params string")

    def run(fails):
        found = answer(questions, backend_that_logs(str(log), fails), str(tmp_path / "replies"), attempts=2, wait=0, batch=4, task_prompts=8)
        return {r.id: (r.reply, r.error) for r in found.collect()}

    first = run(lambda prompt, calls: prompt == "p3" or (prompt == "p5" and calls == 1))
    assert first[3] == (None, "ConnectionError: busy") and first[9] == (None, "no reply") and first[40] == (None, None)
    assert all(first[i] == (f"p{i}?", None) for i in range(40) if i not in (3, 9)) and first[41] == first[1]
    before = {p.name: p.read_text() for p in log.iterdir()}
    second = run(lambda prompt, calls: False)
    assert second == {**first, 3: ("p3?", None)}
    assert {p.name for p in log.iterdir() if p.read_text() != before[p.name]} == {"p3", "p9"}


def test_replies_of_finished_tasks_survive_a_stopped_run(spark, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    questions = spark.range(64).select("id", F.concat(F.lit("q"), "id").alias("prompt"), F.lit("{}").alias("params"))

    working = backend_that_logs(str(log), lambda *_: False)

    def dying():
        import os
        import time
        time.sleep(1 if os.path.exists(f"{log}/started") else 0)
        open(f"{log}/started", "w").close()
        client = working()
        good = client.generate

        def generate(prompts, params):
            if "q7" in prompts:
                time.sleep(6)
                raise SystemExit("made-up crash of the whole task")
            return good(prompts, params)
        client.generate = generate
        return client

    path = str(tmp_path / "replies")
    with pytest.raises(Exception, match="crash|exit|Exit|abort"):
        answer(questions, dying, path, task_prompts=4).collect()
    asked = {p.name for p in log.iterdir()} - {"started"}
    assert len(asked) >= 30 and "q7" not in asked
    before = {p.name: p.read_text() for p in log.iterdir()}
    found = answer(questions, working, path, task_prompts=4).collect()
    assert all(r.reply == f"{r.prompt}?" for r in found)
    repeated = [name for name in asked if (log / name).read_text() != before[name]]
    assert len(repeated) < len(asked) / 2


def test_a_call_with_too_few_replies_is_repeated():
    class Short:
        def generate(self, prompts, params):
            return [p.upper() for p in prompts][:1]

    assert ask(Short(), ["a", "b"], {}, 2, 0) == [("A", None), ("B", None)]


def test_replies_of_every_patient(spark, data_root, store):
    found = jobs.assessment_replies(spark, str(data_root / "sf0.001"), store=store)
    patients = spark.read.parquet(str(data_root / "sf0.001" / "patient_embeddings.parquet")).select("patient_id").distinct().count()
    assert found.dtypes == [("patient_id", "string"), ("question", "string"), ("prompted", "boolean"), ("reply", "string"), ("error", "string")]
    rows = found.collect()
    assert len(rows) == len({(r.patient_id, r.question) for r in rows}) == 3 * patients
    assert all((r.reply is not None) == r.prompted and r.error is None for r in rows)
