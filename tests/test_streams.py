"""Streaming jobs: out-of-order arrival in several files, a stop and a resume.

The landing folder is built by the test from a sample table: its lines are
split into three files, the one with the latest lines landing first.
"""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from carelens import jobs
from carelens.plans import reference_sql
from compare import assert_same_rows, duck


def _land(src: Path, dst: Path, table: str, part: int, parts: int = 3) -> None:
    data = pq.read_table(src / f"{table}.parquet")
    order = pc.sort_indices(data, sort_keys=[("seq", "descending")])
    data = data.take(order)
    size = -(-data.num_rows // parts)
    chunk = data.slice(part * size, size)
    name = f"{table}.parquet" if part == 0 else f"{table}-{part}.parquet"
    pq.write_table(chunk, dst / name)


def _copy(src: Path, dst: Path, *tables: str) -> None:
    for t in tables:
        shutil.copy(src / f"{t}.parquet", dst / f"{t}.parquet")


def test_validation_stream_quarantines_every_bad_row(spark, data_root, tmp_path):
    src = data_root / "sf0.01"
    landing = tmp_path / "landing"
    landing.mkdir()
    data = pq.read_table(src / "patient_embeddings.parquet")
    half = data.num_rows // 2
    pq.write_table(data.slice(half), landing / "patient_embeddings.parquet")
    store = str(tmp_path / "store")
    jobs.embedding_stream_validation(spark, str(landing), store=store)
    pq.write_table(data.slice(0, half), landing / "patient_embeddings-1.parquet")
    out = jobs.embedding_stream_validation(spark, str(landing), store=store)
    assert_same_rows(out, duck(src), reference_sql.sql_for("embedding_validation"))


def test_streamed_encounter_state_counts_a_hot_patient(spark, tmp_path):
    from carelens.sources.tables import ENCOUNTERS_SCHEMA
    from carelens.streaming import jobs as streams
    from carelens.plans import features

    # Made-up encounter lines: one patient holds a third of them, split over two files.
    rows = [(i, f"e{i}", None, None, "hot" if i % 3 == 0 else f"p{i % 50}", None,
             "inpatient" if i == 2997 else "ambulatory", None, "ICU stay" if i == 2997 else f"visit {i}",
             None, None, None, None, None) for i in range(3000)]
    df = spark.createDataFrame(rows, ENCOUNTERS_SCHEMA)
    landing = tmp_path / "landing"
    df.where("seq >= 1500").coalesce(1).write.parquet(str(tmp_path / "a"))
    df.where("seq < 1500").coalesce(1).write.parquet(str(tmp_path / "b"))
    landing.mkdir()
    for name, src in (("encounters.parquet", "a"), ("encounters-1.parquet", "b")):
        part = next((tmp_path / src).glob("part-*.parquet"))
        shutil.copy(part, landing / name)
    state = streams._stream_encounter_state(spark, str(landing), str(tmp_path / "store")).current()
    got = {r.patient_id: r for r in state.collect()}
    batch = {r.patient_id: r for r in features.encounter_rollup(df).collect()}
    counts = {r.PATIENT: r["count"] for r in df.groupBy("PATIENT").count().collect()}
    assert set(got) == set(batch)
    for p, r in got.items():
        assert (r.note, r.icu_admit, r.encounter_rows) == (batch[p].note, batch[p].icu_admit, counts[p])
    assert got["hot"].encounter_rows == 1000 and got["hot"].icu_admit == 1
