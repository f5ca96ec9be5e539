"""Sources (CSV in file order, optional tables) and scalar column functions."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.functions.columns import cosine_distance, join_nonblank, record_json, safe_double
from carelens.operators.knn import knn_join
from carelens.plans import features
from carelens.sources.sinks import csv_read, csv_sink
from carelens.sources.tables import csv_scan, optional_source, read_stream, table_profile


def test_csv_scan_keeps_file_order_for_first_rows(spark, tmp_path):
    # Made-up encounter lines; the first five in file order make the note.
    lines = ["PATIENT,ENCOUNTERCLASS,DESCRIPTION"] + [f'p,ambulatory,"visit {i}, routine"' for i in range(8)]
    (tmp_path / "encounters.csv").write_text("\n".join(lines) + "\n")
    enc = csv_scan(spark, str(tmp_path / "encounters.csv"))
    assert enc.count() == 8
    note = features.encounter_rollup(enc.repartition(4)).first().note
    assert note == " ".join(f"visit {i}, routine" for i in range(5))


# Made up for these tests: texts that a careless reader or writer of CSV changes.
HARD_TEXTS = [None, "", " ", "  edge  ", "two\r\nlines", "a\rb", "\n", "\\", "end\\", '\\"', '"', '""', "a,b", "\ttab\t", "\u00a0x",
              "#x", "x\x00y", "é😀", "null", "NULL", "\\n", "'"]


def test_csv_files_lose_nothing(spark, tmp_path):
    rows = [(str(i), text, HARD_TEXTS[-i]) for i, text in enumerate(HARD_TEXTS)]
    table = spark.createDataFrame(rows, "Id string, DESCRIPTION string, `odd.name` string")
    csv_sink(table.repartition(3), str(tmp_path / "t.csv"), rows_per_file=4)
    assert len(list((tmp_path / "t.csv").glob("*.csv"))) >= 6
    back = csv_scan(spark, str(tmp_path / "t.csv")).drop("seq")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_csv_files_in_order_and_with_types(spark, tmp_path):
    # Made-up lines. Part 10 comes after part 9, and a quoted line break doesn't split a record.
    for part in range(12):
        name = f"observations-{part}.csv" if part else "observations.csv"
        (tmp_path / name).write_text(f'PATIENT,DESCRIPTION,VALUE,DATE\np,WBC,"{part}\n",2020-01-{part + 1:02}T00:00:00Z\np,,,soon\n')
    found = optional_source(spark, str(tmp_path), "observations")
    rows = found.repartition(5).orderBy("seq").collect()
    assert [r.VALUE for r in rows] == [v for part in range(12) for v in (f"{part}\n", None)]
    assert rows[2].DATE.day == 2 and rows[3].DATE is None
    numbered = tmp_path / "numbered"
    numbered.mkdir()
    (numbered / "Conditions.csv").write_text("seq,PATIENT,CODE\n10,p,b\n9,p,a\n")
    own = optional_source(spark, str(numbered), "conditions")
    assert own.columns == ["seq", "PATIENT", "CODE"] and [r.CODE for r in own.orderBy("seq").collect()] == ["a", "b"]


def test_optional_source_tries_names_and_treats_empty_as_absent(spark, tmp_path):
    (tmp_path / "Conditions.csv").write_text("PATIENT,CODE,DESCRIPTION\np,1,Asthma\n")
    (tmp_path / "patients.csv").write_text("Id\n")
    assert optional_source(spark, str(tmp_path), "conditions").count() == 1
    assert optional_source(spark, str(tmp_path), "patients") is None
    assert optional_source(spark, str(tmp_path), "observations") is None


def test_table_profile_reports_absent_tables(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    rows = {r.table_name: r for r in table_profile({"t": df, "gone": None}).collect()}
    assert (rows["t"].row_count, rows["t"].column_count, rows["t"].column_names, rows["t"].present) == (1, 2, "x,y", True)
    assert rows["gone"].present is False


def test_cosine_distance_column_matches_numpy(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 6))
    df = spark.createDataFrame([(a.tolist(), b.tolist()), (a.tolist(), (a * 2).tolist()), ([0.0] * 6, a.tolist())],
                               "a array<double>, b array<double>")
    got = [r.d for r in df.select(cosine_distance("a", "b").alias("d")).collect()]
    assert got[0] == pytest.approx(1 - a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))
    assert got[1] == pytest.approx(0.0, abs=1e-12) and got[2] is None


def test_record_json_writes_nulls_and_arrays(spark):
    df = spark.createDataFrame([("a", None, [1.5, 2.0])], "patient_id string, note string, embedding array<double>")
    text = df.select(record_json("patient_id", "note", "embedding").alias("j")).first().j
    assert json.loads(text) == {"patient_id": "a", "note": None, "embedding": [1.5, 2.0]}


def test_join_nonblank_and_safe_double(spark):
    df = spark.createDataFrame([("a", "b"), ("  ", "c"), (None, None), (" x ", "\t")], "n string, c string")
    assert [r.t for r in df.select(join_nonblank("n", "c").alias("t")).collect()] == ["a. b", "c", "", " x "]
    vals = spark.createDataFrame([("1e400",), ("+3.5e-1",), (" 7 ",)], "v string")
    assert [r.x for r in vals.select(safe_double("v").alias("x")).collect()] == [None, 0.35, 7.0]


def test_predict_class(spark):
    from carelens.operators import models
    rows = [(float(i), 1.0, 1.0, int(i > 10)) for i in range(20)]
    df = spark.createDataFrame(rows, "WBC double, Hemoglobin double, Creatinine double, label int")
    model = models.train_classifier(df, "label", max_iter=5, max_depth=2)
    out = models.predict_class(model, df).select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert out == 1.0


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    from carelens.__main__ import main
    out = tmp_path / "out"
    assert main(["lab_rollup", str(data_root / "sf0.001"), "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(
        str(data_root / "sf0.001" / "observations.parquet")).where("PATIENT IS NOT NULL").select("PATIENT").distinct().count()


def test_safe_double_agrees_with_the_rule_on_random_text(spark):
    import math
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    rule = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    texts = []

    @settings(max_examples=300, derandomize=True)
    @given(st.text(alphabet="0123456789+-.eE ,_dxNaIinf\t", max_size=10))
    def collect(t):
        texts.append(t)

    collect()

    def expected(t):
        s = t.strip()
        if not rule.fullmatch(s):
            return None
        v = float(s)
        return v if math.isfinite(v) else None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", safe_double("v").alias("x")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected(t), t


def test_search_without_queries_has_the_usual_columns(spark):
    base = spark.createDataFrame([("a", [1.0, 0.0])], "patient_id string, embedding array<float>")
    none = knn_join(base.where("false"), base, 3)
    assert none.count() == 0 and none.dtypes == knn_join(base.limit(1), base, 3).dtypes


def test_csv_sink_keeps_white_space(spark, tmp_path):
    path = str(tmp_path / "notes")
    csv_sink(spark.createDataFrame([(" ICU consult ",)], "note string"), path)
    assert csv_read(spark, path, "note string").first().note == " ICU consult "


def test_stream_reads_a_table_that_is_a_folder(spark, tmp_path):
    rows = spark.range(30).repartition(3)
    rows.write.parquet(str(tmp_path / "events.parquet"))
    out = str(tmp_path / "out")
    query = (read_stream(spark, str(tmp_path), "events", rows.schema).writeStream.trigger(availableNow=True)
             .option("checkpointLocation", str(tmp_path / "progress")).format("parquet").start(out))
    query.awaitTermination()
    assert spark.read.parquet(out).count() == 30
