"""Streaming versions of the roll-ups, validation and alerting.

Raw lines arrive as Parquet files in a landing folder. Each job reads them
with a fixed schema, keeps per-patient state in Structured Streaming (a
streaming aggregate where Spark has one, ``applyInPandasWithState`` for the
bounded "first five texts" state) and upserts changed patients into a keyed
log (see ``state.KeyedLog``). Running a job again resumes from its
checkpoint; the current table is returned.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from carelens.functions.columns import icu_flag, row_text, safe_double
from carelens.operators import cohorts
from carelens.operators.knn import knn_join
from carelens.operators.vectors import quarantine, valid_vectors, vectorize
from carelens.plans import features
from carelens.sources.tables import STREAM_SCHEMAS, read_stream, read_table
from carelens.operators.rollups import first_valid, impute_median
from carelens.streaming.state import BATCH_COL, KeyedLog, job_folder, run_until_caught_up

LABS = features.LABS


def _schema(spark: SparkSession, source_dir: str, name: str) -> T.StructType:
    """The declared schema of a streamed table (never inferred)."""
    return STREAM_SCHEMAS[name]


def _shape(spark: SparkSession, name: str):
    """An empty frame with the declared columns, for resolving text columns by name."""
    return spark.createDataFrame([], STREAM_SCHEMAS[name])


def _partition_first_texts(n: int):
    """Per input partition: each patient's ``n`` smallest-seq lines, its line count and ICU flag.

    A stateless map-side reduction before the state shuffle, so a patient
    with a large share of a micro-batch sends at most ``n`` lines per task.
    The count and flag ride on the first kept line (``_n``, ``icu_flag``).
    """

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, counts, flags = [], [], []
        for pdf in batches:
            if len(pdf) == 0:
                continue
            g = pdf.groupby("patient_id", sort=False)
            counts.append(g.size())
            flags.append(g["icu_flag"].max())
            kept.append(pdf.sort_values(["patient_id", "seq"]).groupby("patient_id", sort=False).head(n))
        if not kept:
            return
        top = (pd.concat(kept).sort_values(["patient_id", "seq"])
               .groupby("patient_id", sort=False).head(n).reset_index(drop=True))
        total = pd.concat(counts).groupby(level=0).sum()
        flag = pd.concat(flags).groupby(level=0).max()
        first = ~top["patient_id"].duplicated()
        top["_n"] = np.where(first, top["patient_id"].map(total), 0).astype("int64")
        top["icu_flag"] = top["patient_id"].map(flag).astype("int32")
        yield top[["patient_id", "seq", "text", "icu_flag", "_n"]]

    return reduce


_LINE_SCHEMA = "patient_id string, seq bigint, text string, icu_flag int, _n bigint"


def _first_texts(n: int, out: str, with_flag: bool):
    """State function keeping a patient's ``n`` smallest-seq texts (and any-ICU flag, row count)."""

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            seqs, texts, flag, rows = state.get
            seqs, texts = list(seqs), list(texts)
        else:
            seqs, texts, flag, rows = [], [], 0, 0
        for pdf in batches:
            rows += int(pdf["_n"].sum())
            if with_flag and len(pdf):
                flag = max(flag, int(pdf["icu_flag"].max()))
            s = np.concatenate([np.asarray(seqs, dtype=np.int64), pdf["seq"].to_numpy(np.int64)])
            t = np.concatenate([np.asarray(texts, dtype=object), pdf["text"].to_numpy(object)])
            s, first = np.unique(s, return_index=True)
            seqs, texts = s[:n].tolist(), t[first[:n]].tolist()
        state.update((seqs, texts, flag, rows))
        row = {"patient_id": [key[0]], out: [" ".join(texts)]}
        if with_flag:
            row["icu_admit"] = [flag]
            row["encounter_rows"] = [rows]
        yield pd.DataFrame(row)

    return update


_TEXT_STATE = "seqs array<bigint>, texts array<string>, flag int, rows bigint"


def _encounter_lines(stream: DataFrame, schema_df: DataFrame) -> DataFrame:
    return stream.where(F.col("PATIENT").isNotNull()).select(
        F.col("PATIENT").alias("patient_id"), "seq",
        row_text(schema_df, features.ENCOUNTER_TEXT, features.NO_DESCRIPTION).alias("text"),
        icu_flag(schema_df).alias("icu_flag"))


def _condition_lines(stream: DataFrame, schema_df: DataFrame) -> DataFrame:
    return stream.where(F.col("PATIENT").isNotNull()).select(
        F.col("PATIENT").alias("patient_id"), "seq",
        row_text(schema_df, features.CONDITION_TEXT, "").alias("text"), F.lit(0).alias("icu_flag"))


def _first_labs(stream: DataFrame) -> DataFrame:
    lines = stream.where(F.col("PATIENT").isNotNull()).select(
        F.col("PATIENT").alias("patient_id"), "DESCRIPTION", "seq", safe_double("VALUE").alias("_v"))
    return lines.groupBy("patient_id").agg(
        *[first_valid("DESCRIPTION", lab, F.col("_v"), "seq").alias(lab) for lab in LABS])


def _upsert_into(log: KeyedLog):
    def on_batch(changed: DataFrame, batch_id: int) -> None:
        log.write(changed, batch_id)
    return on_batch


def _stream_encounter_state(spark, source_dir, folder) -> KeyedLog:
    shape = _shape(spark, "encounters")
    stream = read_stream(spark, source_dir, "encounters", shape.schema)
    lines = _encounter_lines(stream, shape).mapInPandas(_partition_first_texts(5), _LINE_SCHEMA)
    rolled = lines.groupBy("patient_id").applyInPandasWithState(
        _first_texts(5, "note", with_flag=True),
        "patient_id string, note string, icu_admit int, encounter_rows bigint",
        _TEXT_STATE, "Update", GroupStateTimeout.NoTimeout)
    log = KeyedLog(spark, os.path.join(folder, "encounter_state"), "patient_id")
    run_until_caught_up(rolled, _upsert_into(log), os.path.join(folder, "_checkpoints", "encounters"))
    return log


def _stream_condition_state(spark, source_dir, folder) -> KeyedLog:
    shape = _shape(spark, "conditions")
    stream = read_stream(spark, source_dir, "conditions", shape.schema)
    lines = _condition_lines(stream, shape).mapInPandas(_partition_first_texts(5), _LINE_SCHEMA)
    rolled = lines.groupBy("patient_id").applyInPandasWithState(
        _first_texts(5, "conditions_text", with_flag=False),
        "patient_id string, conditions_text string", _TEXT_STATE, "Update", GroupStateTimeout.NoTimeout)
    log = KeyedLog(spark, os.path.join(folder, "condition_state"), "patient_id")
    run_until_caught_up(rolled, _upsert_into(log), os.path.join(folder, "_checkpoints", "conditions"))
    return log


def _stream_lab_state(spark, source_dir, folder) -> KeyedLog:
    stream = read_stream(spark, source_dir, "observations", _schema(spark, source_dir, "observations"))
    log = KeyedLog(spark, os.path.join(folder, "lab_state"), "patient_id")
    run_until_caught_up(_first_labs(stream), _upsert_into(log), os.path.join(folder, "_checkpoints", "observations"))
    return log


def observation_stream_labs(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """First valid WBC, hemoglobin and creatinine per patient, kept current as lines stream in."""
    folder = job_folder(store, "observation_stream_labs", source_dir)
    return _stream_lab_state(spark, source_dir, folder).current()


def encounter_stream_labels(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Encounter row count and any-ICU label per patient, kept current as lines stream in."""
    folder = job_folder(store, "encounter_stream_labels", source_dir)
    stream = read_stream(spark, source_dir, "encounters", _schema(spark, source_dir, "encounters"))
    counts = (stream.where(F.col("PATIENT").isNotNull())
              .select(F.col("PATIENT").alias("patient_id"), icu_flag(_shape(spark, "encounters")).alias("f"))
              .groupBy("patient_id")
              .agg(F.count(F.lit(1)).alias("encounter_rows"), F.max("f").cast("int").alias("icu_admit")))
    log = KeyedLog(spark, os.path.join(folder, "labels"), "patient_id")
    run_until_caught_up(counts, _upsert_into(log), os.path.join(folder, "_checkpoints", "encounters"))
    return log.current()


def condition_stream_text(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Condition summary (first five diagnoses by seq) per patient as lines stream in."""
    folder = job_folder(store, "condition_stream_text", source_dir)
    return _stream_condition_state(spark, source_dir, folder).current()


def embedding_stream_validation(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Validate arriving embeddings: good rows to the vector table, bad rows to quarantine."""
    folder = job_folder(store, "embedding_stream_validation", source_dir)
    stream = read_stream(spark, source_dir, "patient_embeddings",
                         _schema(spark, source_dir, "patient_embeddings"))
    vectors_path = os.path.join(folder, "vectors")
    quarantine_path = os.path.join(folder, "quarantine")

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        part = f"{BATCH_COL}={int(batch_id)}"
        vectorize(valid_vectors(rows)).write.mode("overwrite").parquet(os.path.join(vectors_path, part))
        quarantine(rows).write.mode("overwrite").parquet(os.path.join(quarantine_path, part))

    run_until_caught_up(stream, on_batch, os.path.join(folder, "_checkpoints", "embeddings"),
                        output_mode="append")
    return spark.read.parquet(quarantine_path).drop(BATCH_COL)


def embedding_stream_alerts(spark: SparkSession, source_dir: str, store: str, *,
                            k: int = 10, at: float = 0.5) -> DataFrame:
    """Score each arriving patient vector against the stored vector table and upsert its alert."""
    folder = job_folder(store, "embedding_stream_alerts", source_dir)
    stream = read_stream(spark, source_dir, "patient_embeddings", _schema(spark, source_dir, "patient_embeddings"))
    log = KeyedLog(spark, os.path.join(folder, "alerts"), "patient_id")
    quarantine_path = os.path.join(folder, "quarantine")

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        quarantine(rows).write.mode("overwrite").parquet(
            os.path.join(quarantine_path, f"{BATCH_COL}={int(batch_id)}"))
        base = valid_vectors(read_table(spark, source_dir, "patient_embeddings"))
        labs = cohorts.parsed_features(read_table(spark, source_dir, "patient_features"))
        queries = valid_vectors(rows)
        nbrs = knn_join(queries, base, k)
        log.write(cohorts.alert_scores(nbrs, labs, at=at), batch_id)

    run_until_caught_up(stream, on_batch, os.path.join(folder, "_checkpoints", "embeddings"),
                        output_mode="append")
    return log.current()


def patient_features_stream_refresh(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Keep per-patient features current from three streams, then refresh and upsert the table."""
    folder = job_folder(store, "patient_features_stream_refresh", source_dir)
    enc = _stream_encounter_state(spark, source_dir, folder).current()
    cond = _stream_condition_state(spark, source_dir, folder).current()
    labs = _stream_lab_state(spark, source_dir, folder).current()
    roster = features.roster(read_table(spark, source_dir, "patients"), None, None)
    fresh = features.assemble_features(
        roster,
        enc.select("patient_id", "note", "icu_admit") if enc is not None else None,
        cond,
        impute_median(labs, LABS) if labs is not None else None)
    table = KeyedLog(spark, os.path.join(folder, "patient_features"), "patient_id")
    stored = table.current()
    changed = fresh if stored is None else fresh.exceptAll(stored.select(*fresh.columns))
    changed = changed.checkpoint(eager=True)
    batch = 0 if stored is None else _next_batch(spark, table)
    if stored is None or not changed.isEmpty():
        table.write(changed, batch)
    return table.current()


def _next_batch(spark: SparkSession, table: KeyedLog) -> int:
    return spark.read.parquet(table.path).agg(F.max(BATCH_COL)).first()[0] + 1
