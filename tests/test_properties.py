"""Properties: kNN against brute force, split laws, model laws, round trips and plan shapes."""

from __future__ import annotations

import math
import tracemalloc
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelens import jobs
from carelens.operators import labels, models
from carelens.operators import knn
from carelens.operators.knn import _smallest, knn_join
from carelens.operators.rollups import first_n_text, impute_median
from carelens.sources import sinks
from carelens.sources.tables import EMBEDDINGS_SCHEMA, jsonl_scan


def _brute(ids, mat, k, exclude_self):
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    dist = np.clip(1 - unit @ unit.T, 0, 2)
    out = {}
    for q in sorted(set(ids)):
        i = ids.index(q)
        cand = [j for j in range(len(ids)) if not (exclude_self and ids[j] == q)]
        cand.sort(key=lambda j: (round(dist[i, j], 12), ids[j]))
        out[q] = [(ids[j], dist[i, j]) for j in cand[:k]]
    return out


@pytest.mark.parametrize("exclude_self", [False, True])
@pytest.mark.parametrize("paths", [{}, {"block_rows": 7, "broadcast_rows": 3}])
def test_knn_equals_brute_force(spark, exclude_self, paths):
    rng = np.random.default_rng(7)
    mat = rng.normal(size=(40, 5))
    mat[5] = mat[4]          # two patients with one vector
    mat[9] = mat[3] * 3.0    # a scaled copy
    ids = [f"p{i:02d}" for i in range(40)] + ["p01", "p01"]
    mat = np.vstack([mat, mat[1], mat[1]])  # a patient stored three times
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, mat)],
                               "patient_id string, embedding array<double>").repartition(4)
    got = {}
    for r in knn_join(df, df, 6, exclude_self=exclude_self, **paths).collect():
        got.setdefault(r.patient_id, []).append((r.rank, r.neighbor_id, r.distance))
    want = _brute(ids, mat, 6, exclude_self)
    assert set(got) == set(want)
    for q, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[1] for r in rows] == [n for n, _ in want[q]]
        assert all(abs(r[2] - d) < 1e-9 for r, (_, d) in zip(rows, want[q]))


def test_search_skips_cells_out_of_reach(spark, monkeypatch):
    # Made-up patients in 12 close groups; two groups point the same way, and one patient lies between groups.
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16))
    centres[1] = centres[0]
    mat = np.repeat(centres, 20, axis=0) + rng.normal(scale=0.02, size=(240, 16))
    mat[7] = centres[0] + centres[5]
    ids = [f"p{i:03d}" for i in range(240)]
    df = spark.createDataFrame(list(zip(ids, mat.tolist())), "patient_id string, embedding array<double>")
    searched = []
    own = knn._search_cells

    def counted(queries, base, *rest):
        searched.append(queries.select("_id", "_cell").distinct().count())
        return own(queries, base, *rest)

    monkeypatch.setattr(knn, "_search_cells", counted)
    found = knn_join(df, df, 5, block_rows=10, broadcast_rows=3).collect()
    assert {(r.patient_id, r.rank, r.neighbor_id) for r in found} == {
        (q, rank, n) for q, rows in _brute(ids, mat, 5, False).items() for rank, (n, _) in enumerate(rows, 1)}
    assert searched[0] == 240 and searched[1] < 240 * 23 / 3


def test_search_of_all_writes_no_more_for_more_cells(spark, monkeypatch):
    # Made-up vectors without groups, so that every query visits every cell.
    rng = np.random.default_rng(9)
    mat = rng.normal(size=(400, 64))
    ids = [f"p{i:03d}" for i in range(400)]
    df = spark.createDataFrame(list(zip(ids, mat.tolist())), "patient_id string, embedding array<double>")
    stored, visits = [], []
    own, search = knn.materialize, knn._search_cells

    def measured(df):
        out = own(df)
        stored.append(sum(len(v) * 8 for row in out.select(*[c for c in out.columns if c == "_vec"]).collect() for v in row)
                      + sum(len(v) for row in out.select(*[c for c in out.columns if c == "block"]).collect() for v in row))
        return out

    def counted(queries, *rest):
        visits.append(queries.agg(F.sum(F.size("_cell"))).first()[0])
        return search(queries, *rest)

    monkeypatch.setattr(knn, "materialize", measured)
    monkeypatch.setattr(knn, "_search_cells", counted)
    found = knn_join(df, df, 3, block_rows=20, broadcast_rows=3).collect()
    assert {(r.patient_id, r.rank, r.neighbor_id) for r in found} == {
        (q, rank, n) for q, rows in _brute(ids, mat, 3, False).items() for rank, (n, _) in enumerate(rows, 1)}
    assert visits == [400, 400 * 19]
    assert sum(stored) < 8 * mat.nbytes


def test_search_of_all_stores_vectors_three_times(spark, monkeypatch):
    # Made-up vectors: once as base and once for each of the two searches.
    mat = np.random.default_rng(10).normal(size=(300, 512))
    df = spark.createDataFrame([(f"p{i:03d}", v) for i, v in enumerate(mat.tolist())], "patient_id string, embedding array<double>")
    stored, own = [], knn.materialize

    def measured(df):
        out = own(df)
        for column, size in (("block", F.length("block")), ("_vec", F.size("_vec") * 8)):
            if column in out.columns:
                stored.append(out.agg(F.sum(size)).first()[0])
        return out

    monkeypatch.setattr(knn, "materialize", measured)
    knn_join(df, df, 3, block_rows=50, broadcast_rows=3)
    assert 3 * mat.nbytes <= sum(stored) < 3.5 * mat.nbytes


def test_search_visits_few_cells_of_close_groups(spark, monkeypatch):
    # Made-up patients in 12 close groups.
    rng = np.random.default_rng(8)
    mat = np.repeat(rng.normal(size=(12, 16)), 20, axis=0) + rng.normal(scale=0.02, size=(240, 16))
    df = spark.createDataFrame([(f"p{i:03d}", v) for i, v in enumerate(mat.tolist())], "patient_id string, embedding array<double>")
    visits, search = [], knn._search_cells

    def counted(queries, *rest):
        visits.append(queries.agg(F.sum(F.size("_cell"))).first()[0])
        return search(queries, *rest)

    monkeypatch.setattr(knn, "_search_cells", counted)
    knn_join(df, df, 5, block_rows=10, broadcast_rows=3)
    assert visits[0] == 240 and visits[1] < 240 * 23 / 3


def test_a_row_far_from_its_centre_does_not_open_the_cell():
    # Made-up cell: 500 rows close to its centre and one far away from it, next to the queries.
    rng = np.random.default_rng(3)
    centres = np.eye(2, 16)
    mat = np.vstack([centres[0] + rng.normal(scale=0.02, size=(500, 16)), [0.5, 1.0, *[0.0] * 14]])
    angles = np.arccos(mat[:, 0] / np.linalg.norm(mat, axis=1))
    asking = pa.table({"_id": [f"q{i}" for i in range(50)], "_vec": (centres[1] + rng.normal(scale=0.02, size=(50, 16))).tolist(),
                       "_home": pa.array([1] * 50, pa.int32()), "_reach": [0.2] * 50})
    seekers = knn._Seekers(asking, centres, 3, False, True)
    wanted = seekers._wanted(np.zeros(501, np.int32), angles)
    assert [np.flatnonzero(w).tolist() for w in wanted] == [[500]]


def test_a_scan_needs_no_more_memory_for_larger_batches():
    rng = np.random.default_rng(4)
    mat = rng.normal(size=(10_000, 384))
    batch = pa.RecordBatch.from_pydict({"_id": [f"p{i:05d}" for i in range(10_000)], "_vec": pa.FixedSizeListArray.from_arrays(
        pa.array(mat.ravel()), 384).cast(pa.list_(pa.float64())), "_copies": [1] * 10_000})
    unit = mat[:200] / np.linalg.norm(mat[:200], axis=1, keepdims=True)
    tracemalloc.start()
    found = pa.Table.from_batches(knn._scan(iter([batch]), np.array(batch["_id"].to_pylist()[:200]), unit, 1, False))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["patient_id"].to_pylist() == found["neighbor_id"].to_pylist() and len(found) == 200
    assert peak < mat.nbytes


def test_a_block_of_equal_vectors_yields_k_candidates_a_query():
    key = np.array([[0.5] * 8, [0.1, 0.5, 0.5, 0.2, 0.5, 0.9, 0.5, 0.5]])
    rows, cols = _smallest(key, 3)
    assert rows.tolist() == [0, 0, 0, 1, 1, 1] and cols.tolist() == [0, 1, 2, 0, 1, 3]


def test_stored_tables_survive_later_and_simultaneous_runs(spark, tmp_path):
    path = str(tmp_path / "t")
    assert sinks.current_run(spark, path) is None
    first = sinks.replace_table(spark.range(3), path)
    with ThreadPoolExecutor(4) as pool:
        later = list(pool.map(lambda n: sinks.replace_table(spark.range(n), path).count(), [5, 6, 7, 8]))
    assert first.count() == 3 and later == [5, 6, 7, 8]
    assert sinks.stored_table(spark, path).count() in later


def test_holdout_split_is_exact_and_repeatable(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(1003)], "patient_id string")
    a = labels.holdout_split(df, seed=42)
    b = labels.holdout_split(df.repartition(7), seed=42)
    test_a = {r.patient_id for r in a.where("in_test").collect()}
    assert len(test_a) == math.ceil(0.2 * 1003)
    assert test_a == {r.patient_id for r in b.where("in_test").collect()}
    assert a.count() == 1003
    other = {r.patient_id for r in labels.holdout_split(df, seed=7).where("in_test").collect()}
    assert other != test_a


def test_median_fill_is_idempotent(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    once = impute_median(df, ["x"])
    assert sorted(r.x for r in once.collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]
    assert sorted(impute_median(once, ["x"]).collect()) == sorted(once.collect())


def test_first_n_text_plans_a_map_side_limit(spark):
    df = spark.createDataFrame([(i, "p", f"t{i}") for i in range(20)], "seq long, k string, t string")
    plan = first_n_text(df, "k", "t", "seq", n=5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert first_n_text(df, "k", "t", "seq", n=5).first().text == "t0 t1 t2 t3 t4"


def test_relational_jobs_run_no_python(spark, data_root):
    folder = str(data_root / "sf0.001")
    for name in ("patient_feature_build", "orphan_references", "training_frame", "feature_lab_stats"):
        df = getattr(jobs, name)(spark, folder)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_trained_model_probabilities_and_reload(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(float(w), float(h), float(c), int(w > 12 or c > 2))
            for w, h, c in zip(rng.uniform(3, 20, 300), rng.uniform(8, 17, 300), rng.uniform(0.5, 3.5, 300))]
    df = spark.createDataFrame(rows, "WBC double, Hemoglobin double, Creatinine double, label int")
    model = models.train_classifier(df, "label", max_iter=10, max_depth=3, step_size=0.3)
    loaded = models.replace_model(model, str(tmp_path / "m"))
    a = models.predict_probability(model, df, out="p").select("p").collect()
    b = models.predict_probability(loaded, df, out="p").select("p").collect()
    assert a == b
    assert all(0.0 <= r.p <= 1.0 for r in a)
    acc = models.accuracy(models.predict_probability(model, df, out="p"), "label", "p").first().accuracy
    assert acc > 0.95


def test_jsonl_round_trip_keeps_nulls_and_text(spark, tmp_path):
    # Made-up notes with quotes, tabs, newlines and accents.
    rows = [("a", 'say "hi"\tthen\nleave é', 1, [0.1, 2.5]), ("b", None, None, []), ("c", "x", 0, None)]
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    sinks.embeddings_jsonl_sink(df, str(tmp_path / "j"))
    assert sorted(jsonl_scan(spark, str(tmp_path / "j")).collect()) == sorted(df.collect())


def test_alerts_csv_round_trip(spark, data_root, store):
    folder = str(data_root / "sf0.001")
    back = jobs.alerts_export(spark, folder, store=store)
    stored = sinks.stored_table(spark, f"{store}/patient_alerts")
    assert sorted(back.collect()) == sorted(stored.collect())
    assert back.select(F.countDistinct("ts")).first()[0] == 1
