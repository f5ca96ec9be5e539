"""Runnable jobs: each reads the tables it needs from a source folder and returns a DataFrame.

Every job takes ``(spark, source_dir)`` plus keyword options. Jobs that
replace a stored table write it under the store folder (see
``sources.sinks.store_root``) and return the stored rows as read back.
"""

from __future__ import annotations

import json
import os
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import icu_word_flag, lab_value, strip_space
from carelens.operators import ann, calibration, cohorts, embedding, generation, labels, models, replies
from carelens.operators.vectors import quarantine, valid_vectors, vectorize
from carelens.plans import admissions, cleanup, diagnoses, features, notebook, stays
from carelens.plans import warehouse as wh
from carelens.sources import sinks
from carelens.sources.tables import (EMBEDDINGS_SCHEMA, RAW_TABLES, WAREHOUSE_TABLES, jsonl_scan,
                                     optional_source, read_table)
from carelens.sources.tables import table_profile as tables_profile
from carelens.streaming import jobs as streams
from carelens.streaming.state import job_folder

ALERT_COLUMNS = ("patient_id string, icu_flag boolean, icu_risk_score double, "
                 "heuristic_risk_score double, summary string, ts timestamp")


def _store(spark: SparkSession, name: str, store: str | None) -> str:
    return os.path.join(sinks.store_root(spark, store), name)


def _uploads(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, source_dir, "patient_embeddings"),
            read_table(spark, source_dir, "patient_features"))


# ---------------------------------------------------------------- vector table

def vectorize_embeddings(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Store the uploaded embeddings as (patient_id, note, embedding as doubles)."""
    emb = read_table(spark, source_dir, "patient_embeddings")
    return sinks.replace_table(vectorize(emb), _store(spark, "patient_embeddings_vectorized", store))


def embedding_validation(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Quarantine vectors unusable for cosine search; keep the rest as the search table."""
    emb = read_table(spark, source_dir, "patient_embeddings")
    sinks.replace_table(vectorize(valid_vectors(emb)), _store(spark, "patient_vectors", store))
    return sinks.replace_table(quarantine(emb), _store(spark, "embedding_quarantine", store))


def embeddings_jsonl_roundtrip(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Write the embeddings as JSON lines (nulls kept) and load them back with a fixed schema."""
    emb = read_table(spark, source_dir, "patient_embeddings")
    out = emb.select("patient_id", "note", "icu_admit",
                     F.col("embedding").cast("array<double>").alias("embedding"))
    folder = sinks.store_run(spark, _store(spark, "patient_embeddings_jsonl", store),
                             partial(sinks.embeddings_jsonl_sink, out))
    return jsonl_scan(spark, folder, EMBEDDINGS_SCHEMA)


# ---------------------------------------------------------------- searches

def similar_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest vectors of the smallest patient id, with labs and group lab means."""
    emb, feat = _uploads(spark, source_dir)
    return wh.similar_patients(emb, feat)


def distance_profile(spark: SparkSession, source_dir: str, *, seed: int = 42) -> DataFrame:
    """Distance count, minimum, quintiles and maximum around a seeded random patient."""
    return wh.distance_profile(read_table(spark, source_dir, "patient_embeddings"), seed=seed)


def distance_profile_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100-neighbour distance profile of every patient with a usable vector."""
    return wh.distance_profile_all(read_table(spark, source_dir, "patient_embeddings"))


def rare_pattern_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbourhoods of up to five high-creatinine patients."""
    emb, feat = _uploads(spark, source_dir)
    return wh.rare_pattern_clusters(emb, feat)


def rare_pattern_clusters_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbourhoods of every high-creatinine patient."""
    emb, feat = _uploads(spark, source_dir)
    return wh.rare_pattern_clusters(emb, feat, anchors=None)


def all_patient_knn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest vectors of every patient, itself included."""
    return wh.neighbors(read_table(spark, source_dir, "patient_embeddings"), k=10)


def all_patient_knn_excluding_self(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest other patients of every patient."""
    return wh.neighbors(read_table(spark, source_dir, "patient_embeddings"), k=10, exclude_self=True)


def neighbors_within_distance(spark: SparkSession, source_dir: str, *,
                              max_distance: float = 0.4) -> DataFrame:
    """Up to ten nearest other patients within a cosine distance, unfiltered ranks kept."""
    nbrs = all_patient_knn_excluding_self(spark, source_dir)
    return nbrs.where(F.col("distance") <= F.lit(max_distance))


def patient_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohorts of patients connected by near neighbours, with their size, mean labs and share of ICU admissions."""
    emb, feat = _uploads(spark, source_dir)
    patients = valid_vectors(emb).select("patient_id").distinct()
    return cohorts.connected_cohorts(neighbors_within_distance(spark, source_dir), patients, cohorts.parsed_features(feat))


def neighbor_id_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of every patient's ten nearest vectors, nearest first."""
    return cohorts.neighbor_id_lists(all_patient_knn(spark, source_dir))


def neighbor_lab_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean labs of every patient's ten nearest vectors and the neighbour count."""
    feat = read_table(spark, source_dir, "patient_features")
    return cohorts.neighbor_lab_means(all_patient_knn(spark, source_dir), cohorts.parsed_features(feat))


def neighbor_pair_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient-neighbour pair's share of the neighbour-based risk score."""
    feat = read_table(spark, source_dir, "patient_features")
    return cohorts.pair_scores(all_patient_knn(spark, source_dir), cohorts.parsed_features(feat))


# ---------------------------------------------------------------- alerts

def patient_alerts(spark: SparkSession, source_dir: str, *, at: float = 0.5,
                   store: str | None = None) -> DataFrame:
    """Score 200 patients from their neighbours and replace the stored alerts table."""
    emb, feat = _uploads(spark, source_dir)
    alerts = wh.patient_alerts(emb, feat, at=at)
    return sinks.replace_table(alerts, _store(spark, "patient_alerts", store))


def all_patient_alerts(spark: SparkSession, source_dir: str, *, at: float = 0.5,
                       store: str | None = None) -> DataFrame:
    """Score every patient with a usable vector and replace the stored alerts table."""
    emb, feat = _uploads(spark, source_dir)
    alerts = wh.patient_alerts(emb, feat, sample=None, limit=None, at=at)
    return sinks.replace_table(alerts, _store(spark, "patient_alerts", store))


def alert_evaluation(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Compare everyone's alerts with the real label, overall and by gender, race and ethnicity."""
    alerts = all_patient_alerts(spark, source_dir, store=store)
    return cohorts.alert_evaluation(alerts, read_table(spark, source_dir, "patient_features"), read_table(spark, source_dir, "patients"))


def patient_alerts_excluding_self(spark: SparkSession, source_dir: str, *, at: float = 0.5,
                                  store: str | None = None) -> DataFrame:
    """Score every patient from other patients only, so that its own labs are no evidence."""
    emb, feat = _uploads(spark, source_dir)
    alerts = wh.patient_alerts(emb, feat, sample=None, limit=None, at=at, exclude_self=True)
    return sinks.replace_table(alerts, _store(spark, "patient_alerts_excluding_self", store))


def calibrated_alert_risk(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Everyone's neighbour-based score and the probability of intensive care that patients with such scores had."""
    alerts = all_patient_alerts(spark, source_dir, store=store).select("patient_id", "heuristic_risk_score")
    real = read_table(spark, source_dir, "patient_features").where("icu_admit in (0, 1)").select("patient_id", "icu_admit")
    return calibration.calibrated(alerts, real, key="patient_id", score="heuristic_risk_score", label="icu_admit", out="icu_prob")


def records_to_alerts(spark: SparkSession, source_dir: str, *, at: float = 0.5, store: str | None = None,
                      encoder: embedding.EncoderFactory | None = None) -> DataFrame:
    """Go from the raw record tables to alerts for every listed patient, and replace the stored alerts table.

    Features and the vectors of each patient's text are stored on the way. A patient whose text gives no usable
    vector has a row with null scores.
    """
    built = patient_feature_build(spark, source_dir, store=store)
    notes = built.select("patient_id", F.col("combined_text").alias("note"))
    vectors = sinks.replace_table(embedding.embed_text(notes, "note", encoder=encoder), _store(spark, "patient_note_vectors", store))
    scores = wh.patient_alerts(vectors, built, sample=None, limit=None, at=at).drop("summary", "ts")
    alerts = built.select("patient_id").join(scores, "patient_id", "left").select(
        "*", F.lit(cohorts.ALERT_SUMMARY).alias("summary"), F.current_timestamp().alias("ts"))
    return sinks.replace_table(alerts, _store(spark, "patient_alerts", store))


def alerts_export(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Export the whole alerts table as headed CSV shards and read the export back."""
    alerts = patient_alerts(spark, source_dir, store=store)
    folder = sinks.store_run(spark, _store(spark, "patient_alerts_export", store),
                             partial(sinks.alerts_export, alerts))
    return sinks.csv_read(spark, folder, ALERT_COLUMNS)


# ---------------------------------------------------------------- warehouse model inputs

def feature_lab_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Table-wide lab counts, means, maxima and label counts of the uploaded features."""
    feat = read_table(spark, source_dir, "patient_features")
    labs = cohorts.parsed_features(feat)
    aggs = []
    for lab, short in (("WBC", "wbc"), ("Hemoglobin", "hgb"), ("Creatinine", "cre")):
        aggs += [F.count(lab).alias(f"{short}_count"), F.avg(lab).alias(f"{short}_mean"),
                 F.max(lab).alias(f"{short}_max")]
    aggs += [F.count_distinct("icu_admit").alias("label_distinct"),
             F.coalesce(F.sum("icu_admit"), F.lit(0)).cast("long").alias("label_positive")]
    return labs.agg(*aggs)


def training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean-filled labs and the cascading boolean label the warehouse model trains on."""
    emb, feat = _uploads(spark, source_dir)
    return wh.training_frame(feat, wh.patient_alerts(emb, feat))


# ---------------------------------------------------------------- record tables

def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame | None]:
    return {name: optional_source(spark, source_dir, name) for name in RAW_TABLES}


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns and column names of every input table and whether it counts as present."""
    names = RAW_TABLES + WAREHOUSE_TABLES
    return tables_profile({n: _first_or_none(spark, source_dir, n) for n in names})


def _first_or_none(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    try:
        return read_table(spark, source_dir, name)
    except AnalysisException:
        return None


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event rows whose patient reference is null or names no listed patient."""
    events = {n: read_table(spark, source_dir, n) for n in ("encounters", "observations", "conditions")}
    return features.orphan_references(read_table(spark, source_dir, "patients"), events)


def record_cleanup(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Clean the event tables and report what became of each line.

    The cleaned tables are stored as ``cleaned_<table>``, repeated and orphan lines as ``quarantined_<table>``.
    """
    patients = read_table(spark, source_dir, "patients")
    parts = []
    for name in ("encounters", "observations", "conditions"):
        rows = sinks.materialize(cleanup.clean_events(read_table(spark, source_dir, name), patients))
        sinks.replace_table(cleanup.cleaned(rows), _store(spark, f"cleaned_{name}", store))
        sinks.replace_table(cleanup.set_aside(rows), _store(spark, f"quarantined_{name}", store))
        parts.append(rows.select(F.lit(name).alias("table_name"), "seq", "patient_id", "status"))
    return reduce(DataFrame.unionByName, parts)


def encounter_row_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each encounter line's note text and ICU flag."""
    return features.encounter_rows(read_table(spark, source_dir, "encounters"))


def encounter_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: note from the first five encounters and the ICU-admission label."""
    return features.encounter_rollup(read_table(spark, source_dir, "encounters"))


def encounter_rollup_icu_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``encounter_rollup``, with a label that looks for intensive care as words of their own."""
    return features.encounter_rollup(read_table(spark, source_dir, "encounters"), flag=icu_word_flag())


def condition_row_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each condition line's summary text."""
    return features.condition_rows(read_table(spark, source_dir, "conditions"))


def condition_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: the text of the first five diagnoses."""
    return features.condition_rollup(read_table(spark, source_dir, "conditions"))


def lab_pivot_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per observed patient: first valid WBC, hemoglobin and creatinine, unfilled."""
    return features.lab_pivot_raw(read_table(spark, source_dir, "observations"))


def lab_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact lab medians over observed patients."""
    return features.lab_medians(lab_pivot_raw(spark, source_dir))


def lab_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per observed patient: first valid labs, gaps filled with the median."""
    return features.lab_rollup(read_table(spark, source_dir, "observations"))


def lab_rollup_unit_normalised(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``lab_rollup``, with all creatinine in mg/dL, so that mixed units don't distort medians and scores."""
    return features.lab_rollup(read_table(spark, source_dir, "observations"), value=lab_value())


def lab_rollup_spelling_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``lab_rollup``, with labs found under all names in use, whatever their case and edge spaces."""
    obs = read_table(spark, source_dir, "observations").withColumn("DESCRIPTION", F.lower(strip_space("DESCRIPTION")))
    return features.lab_rollup(obs, spellings=features.LAB_NAMES)


def admission_training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hospital admission with the latest labs before it began and whether it was intensive care."""
    return admissions.admission_training_frame(read_table(spark, source_dir, "encounters"),
                                               read_table(spark, source_dir, "observations"))


def admission_icu_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the earlier 80% of admissions and forecast intensive care for the later ones."""
    return admissions.admission_icu_forecast(admission_training_frame(spark, source_dir))


def hospital_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping hospital admissions joined into stays, with first intensive care, peak labs and the stay before."""
    return stays.hospital_stays(read_table(spark, source_dir, "encounters"), read_table(spark, source_dir, "observations"))


def diagnosis_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combinations of diagnoses that at least 1% of patients share, and how often their holders needed intensive care."""
    return diagnoses.diagnosis_patterns(read_table(spark, source_dir, "conditions"), encounter_rollup(spark, source_dir))


def observation_value_parse(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Parse every observation value; store numeric-typed rows that do not parse."""
    obs = read_table(spark, source_dir, "observations")
    sinks.replace_table(obs.where(features.unparsed_number()), _store(spark, "observation_quarantine", store))
    return features.observation_value_parse(obs)


def _build(spark: SparkSession, tables: dict[str, DataFrame | None], store: str | None) -> DataFrame:
    built = features.patient_feature_build(tables["patients"], tables["encounters"],
                                           tables["observations"], tables["conditions"])
    return sinks.replace_table(built, _store(spark, "patient_features_built", store))


def patient_feature_build(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """One feature row per listed patient from the four raw tables; replaces the stored table."""
    return _build(spark, _raw(spark, source_dir), store)


def patient_feature_build_without_roster(spark: SparkSession, source_dir: str, *,
                                         store: str | None = None) -> DataFrame:
    """Features when no patients table exists: patients come from encounters and observations."""
    tables = _raw(spark, source_dir)
    tables["patients"] = None
    return _build(spark, tables, store)


def patient_feature_build_no_conditions(spark: SparkSession, source_dir: str, *,
                                        store: str | None = None) -> DataFrame:
    """Features when the conditions source is absent."""
    tables = _raw(spark, source_dir)
    tables["conditions"] = None
    return _build(spark, tables, store)


def patient_features_upsert(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Merge rebuilt features into the uploaded features by patient id; unmatched old rows stay."""
    tables = _raw(spark, source_dir)
    rebuilt = features.patient_feature_build(tables["patients"], tables["encounters"],
                                             tables["observations"], tables["conditions"])
    old = cohorts.parsed_features(read_table(spark, source_dir, "patient_features"))
    merged = features.upsert_features(old, rebuilt)
    return sinks.replace_table(merged, _store(spark, "patient_features", store))


# ---------------------------------------------------------------- notebook models

def _built_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Built features, checkpointed once: the model jobs run many actions over them."""
    tables = _raw(spark, source_dir)
    built = features.patient_feature_build(tables["patients"], tables["encounters"],
                                           tables["observations"], tables["conditions"])
    sinks.checkpoint_root(spark)
    return built.checkpoint(eager=True)


def holdout_split(spark: SparkSession, source_dir: str, *, seed: int = 42) -> DataFrame:
    """Seeded, unstratified 80/20 split of the built patient features."""
    return notebook.holdout_split(_built_features(spark, source_dir), seed=seed).select(
        "patient_id", "in_test")


def holdout_training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median-filled labs and the effective label with its source."""
    return notebook.holdout_training_frame(_built_features(spark, source_dir))


def holdout_accuracy(spark: SparkSession, source_dir: str, *, seed: int = 42) -> DataFrame:
    """Accuracy of the depth-3 boosted trees on a seeded 20% holdout."""
    return notebook.holdout_accuracy(_built_features(spark, source_dir), seed=seed)


def icu_probabilities(spark: SparkSession, source_dir: str, *, seed: int = 42,
                      store: str | None = None) -> DataFrame:
    """Train the default preset on 80% with the real label; score and export every patient."""
    return _export_probabilities(_built_features(spark, source_dir), seed, store)


def _export_probabilities(built: DataFrame, seed: int, store: str | None) -> DataFrame:
    spark = built.sparkSession
    model, only, frame = notebook.train_probability_model(built, seed=seed)
    probs = notebook.score(model, only, frame, "icu_pred_prob")
    folder = sinks.store_run(spark, _store(spark, "icu_pred_prob_csv", store),
                             partial(sinks.probabilities_csv_sink, probs))
    return sinks.csv_read(spark, folder, "patient_id string, icu_pred_prob double")


def model_store_reload(spark: SparkSession, source_dir: str, *, seed: int = 42,
                       store: str | None = None) -> DataFrame:
    """Score every patient with the trained model and with its stored-and-loaded copy."""
    model, only, frame = notebook.train_probability_model(_built_features(spark, source_dir), seed=seed)
    loaded = models.replace_model(model, _store(spark, "models/icu_probability", store))
    before = notebook.score(model, only, frame, "prob_before")
    after = notebook.score(loaded, only, frame, "prob_after")
    return before.join(after, "patient_id")


# ---------------------------------------------------------------- warehouse model

def _warehouse_model_path(spark: SparkSession, source_dir: str, store: str | None) -> str:
    """Each source folder has a warehouse model of its own."""
    return job_folder(_store(spark, "models", store), "icu_warehouse", source_dir)


def _train_warehouse_model(spark: SparkSession, source_dir: str, store: str | None,
                           alerts: DataFrame | None = None) -> tuple[PipelineModel, DataFrame]:
    """Train on the features and their alerts and store the model; also returns the training rows."""
    emb, feat = _uploads(spark, source_dir)
    frame = sinks.materialize(wh.training_frame(feat, wh.patient_alerts(emb, feat) if alerts is None else alerts))
    model = models.train_classifier(frame, "label_bool", **models.WAREHOUSE_PRESET)
    return models.replace_model(model, _warehouse_model_path(spark, source_dir, store)), frame


def _report(model: PipelineModel, frame: DataFrame) -> DataFrame:
    scored = sinks.materialize(models.predict_probability(model, frame, out="_p").select("label_bool", "_p"))
    return models.evaluate_classifier(scored, "label_bool", "_p")


def model_report(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Train the warehouse classifier, store it, and evaluate it on its training rows."""
    return _report(*_train_warehouse_model(spark, source_dir, store))


def model_predictions(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Score every uploaded features row with the stored warehouse model; replace the predictions table.

    The model is the one that ``model_report`` stored for this source folder;
    one is trained and stored first where there is none yet.
    """
    model = models.stored_model(spark, _warehouse_model_path(spark, source_dir, store))
    if model is None:
        model, _ = _train_warehouse_model(spark, source_dir, store)
    filled = wh.filled_labs(read_table(spark, source_dir, "patient_features"))
    preds = models.predict_probability(model, filled, out="xgb_pred_prob").select("patient_id", "xgb_pred_prob")
    return sinks.replace_table(preds, _store(spark, "patient_xgb_preds", store))


def confusion_matrix(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Confusion counts of the stored predictions against the real label at 0.5."""
    preds = model_predictions(spark, source_dir, store=store)
    feat = read_table(spark, source_dir, "patient_features")
    return models.confusion_matrix(feat, preds)


def patient_risk_table(spark: SparkSession, source_dir: str, *, name: str = "patient_risk", store: str | None = None) -> DataFrame:
    """Publish labs, label, neighbour-based risk and model probability of every patient as a named table.

    The vectors, alerts and predictions behind it become the tables ``<name>_vectors``, ``<name>_alerts`` and
    ``<name>_predictions``.
    """
    emb, feat = _uploads(spark, source_dir)

    def publish(df: DataFrame, part: str = "") -> DataFrame:
        return sinks.replace_named_table(df, name + part, _store(spark, f"named/{name}{part}", store))

    publish(vectorize(valid_vectors(emb)), "_vectors")
    alerts = publish(all_patient_alerts(spark, source_dir, store=store), "_alerts")
    predictions = publish(model_predictions(spark, source_dir, store=store), "_predictions")
    ids = emb.select("patient_id").union(feat.select("patient_id")).distinct()
    risk = (ids.join(cohorts.parsed_features(feat), "patient_id", "left")
            .join(alerts.select("patient_id", "heuristic_risk_score", "icu_flag"), "patient_id", "left")
            .join(predictions, "patient_id", "left"))
    return publish(risk.select("patient_id", *cohorts.LABS, "icu_admit", "heuristic_risk_score", "icu_flag", "xgb_pred_prob"))


# ---------------------------------------------------------------- embeddings and exports

def note_embedding(spark: SparkSession, source_dir: str, *,
                   encoder: embedding.EncoderFactory | None = None) -> DataFrame:
    """Embed each stored patient note (one row per distinct embeddings row)."""
    notes = read_table(spark, source_dir, "patient_embeddings").select("patient_id", "note").distinct()
    return embedding.embed_text(notes, "note", encoder=encoder).select("patient_id", "embedding")


def patient_embeddings_export(spark: SparkSession, source_dir: str, *, store: str | None = None,
                              encoder: embedding.EncoderFactory | None = None) -> DataFrame:
    """Embed each patient's combined text; export JSON lines and the headed features file."""
    return _export_embeddings(_built_features(spark, source_dir), store, encoder)


def _export_embeddings(built: DataFrame, store: str | None,
                       encoder: embedding.EncoderFactory | None = None) -> DataFrame:
    spark = built.sparkSession
    labelled = labels.effective_label(built)
    embedded = sinks.materialize(embedding.embed_text(labelled, "combined_text", encoder=encoder))
    jsonl = embedded.select("patient_id", F.col("combined_text").alias("note"),
                            F.col("label").alias("icu_admit"), "embedding")
    folder = sinks.store_run(spark, _store(spark, "patient_embeddings_export_jsonl", store),
                             partial(sinks.embeddings_jsonl_sink, jsonl))
    # The demonstration label has a column only where it stands in for the real one.
    real = embedded.where(F.col("label_source") == F.lit(labels.DEMO_SOURCE)).isEmpty()
    table = embedded.select(*features.FEATURE_COLUMNS, *([] if real else [F.col("label").alias("icu_admit_demo")]),
                            "label_source", "embedding")
    sinks.store_run(spark, _store(spark, "patient_risk_features_csv", store), partial(sinks.features_csv_sink, table))
    return jsonl_scan(spark, folder, EMBEDDINGS_SCHEMA)


# ---------------------------------------------------------------- language-model columns

def assessment_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three assessment prompts per embedded patient from its note and raw lab text."""
    emb, feat = _uploads(spark, source_dir)
    return generation.assessment_prompts(emb.select("patient_id", "note").distinct(), feat)


def _generated(spark: SparkSession, source_dir: str, prompt: str, params: dict, parse, out: str,
               backend, store: str | None) -> DataFrame:
    prompts = assessment_prompts(spark, source_dir).select("patient_id", F.col(prompt).alias("prompt"))
    replies = generation.generate(prompts, "prompt", backend, params)
    value = parse("reply")
    result = replies.select("patient_id", "prompt", value.alias(out), generation.status(value).alias("status"))
    return sinks.replace_table(result, _store(spark, f"generated_{out}", store))


def generate_icu_bool(spark: SparkSession, source_dir: str, *, backend=generation.lab_rule_backend,
                      store: str | None = None) -> DataFrame:
    """Yes/no ICU answer per patient at temperature 0, kept as a boolean."""
    return _generated(spark, source_dir, "prompt_bool", generation.BOOL_PARAMS, generation.as_bool,
                      "needs_icu_bool", backend, store)


def generate_risk_score(spark: SparkSession, source_dir: str, *, backend=generation.lab_rule_backend,
                        store: str | None = None) -> DataFrame:
    """0-1 ICU risk per patient at temperature 0, kept as an unclamped double."""
    return _generated(spark, source_dir, "prompt_double", generation.DOUBLE_PARAMS, generation.as_double,
                      "ai_icu_risk_score", backend, store)


def generate_clinical_summary(spark: SparkSession, source_dir: str, *, backend=generation.lab_rule_backend,
                              store: str | None = None) -> DataFrame:
    """Summary and next steps per patient (temperature 0.2, at most 256 tokens)."""
    return _generated(spark, source_dir, "prompt_text", generation.TEXT_PARAMS, F.col,
                      "clinical_summary", backend, store)


def assessment_replies(spark: SparkSession, source_dir: str, *, backend=generation.lab_rule_backend,
                       store: str | None = None) -> DataFrame:
    """All three questions for every embedded patient; finished replies are kept and never asked for again."""
    emb, feat = _uploads(spark, source_dir)
    prompts = generation.assessment_prompts(emb.groupBy("patient_id").agg(F.min("note").alias("note")), feat)
    asked = F.array(*[F.struct(F.lit(question).alias("question"), F.lit(json.dumps(params)).alias("params"), F.col(prompt).alias("prompt"))
                      for question, prompt, params in generation.QUESTIONS])
    questions = sinks.materialize(prompts.select("patient_id", F.inline(asked)))
    found = replies.answer(questions, backend, _store(spark, "assessment_replies", store))
    return found.select("patient_id", "question", F.col("prompt").isNotNull().alias("prompted"), "reply", "error")


def generated_assessment(spark: SparkSession, source_dir: str, *, seed: int = 42,
                         backend=generation.lab_rule_backend, store: str | None = None) -> DataFrame:
    """Ten nearest neighbours of a random patient with three generated columns each."""
    emb, feat = _uploads(spark, source_dir)
    valid = valid_vectors(emb)
    probe = wh.seeded_pick(valid, seed)
    near = wh.similar_patients(emb, feat, probe=probe).drop("neighbor_count")
    # A patient stored twice may be two of the neighbours, so each row carries its own prompts.
    rows = generation.assessment_prompts(near, feat, note_col="combined_text", keep=near.columns)
    for prompt, params, parse, out in (
            ("prompt_bool", generation.BOOL_PARAMS, generation.as_bool, "needs_icu_bool"),
            ("prompt_double", generation.DOUBLE_PARAMS, generation.as_double, "ai_icu_risk_score"),
            ("prompt_text", generation.TEXT_PARAMS, F.col, "clinical_summary")):
        rows = generation.generate(rows, prompt, backend, params).withColumn(out, parse("reply")).drop("reply")
    result = rows.select(
        "patient_id", "combined_text", "WBC", "Hemoglobin", "Creatinine", "neighbor_WBC_avg",
        "neighbor_Hb_avg", "neighbor_Creatinine_avg", "needs_icu_bool", "ai_icu_risk_score",
        "clinical_summary", "distance")
    return sinks.replace_table(result, _store(spark, "generated_assessment", store)).orderBy("distance")


# ---------------------------------------------------------------- streams

def _stream_store(spark: SparkSession, store: str | None) -> str:
    return os.path.join(sinks.store_root(spark, store), "streams")


def observation_stream_labs(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """First valid labs per patient maintained from an observation stream."""
    return streams.observation_stream_labs(spark, source_dir, _stream_store(spark, store))


def encounter_stream_labels(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Encounter counts and ICU labels per patient maintained from an encounter stream."""
    return streams.encounter_stream_labels(spark, source_dir, _stream_store(spark, store))


def condition_stream_text(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Condition summaries per patient maintained from a condition stream."""
    return streams.condition_stream_text(spark, source_dir, _stream_store(spark, store))


def embedding_stream_validation(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Quarantine of arriving embeddings; good rows go to the streamed vector table."""
    return streams.embedding_stream_validation(spark, source_dir, _stream_store(spark, store))


def embedding_stream_alerts(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """Alerts for arriving patient vectors, scored against the full vector table."""
    return streams.embedding_stream_alerts(spark, source_dir, _stream_store(spark, store))


def patient_features_stream_refresh(spark: SparkSession, source_dir: str, *,
                                    store: str | None = None) -> DataFrame:
    """Patient features kept current from encounter, observation and condition streams."""
    return streams.patient_features_stream_refresh(spark, source_dir, _stream_store(spark, store))


def approximate_neighbors(spark: SparkSession, source_dir: str, *, probes: int = 4) -> DataFrame:
    """About ten near vectors per patient from an inverted-file search over k-means cells."""
    valid = valid_vectors(read_table(spark, source_dir, "patient_embeddings"))
    return ann.approximate_knn(valid, 10, probes=probes)


# ---------------------------------------------------------------- whole runs

def _summary(spark: SparkSession, steps: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per step: its name, the rows it produced and a short note."""
    parts = [df.agg(F.count(F.lit(1)).alias("output_rows")).select(
        F.lit(i + 1).alias("step"), F.lit(name).alias("name"), "output_rows", F.lit(note).alias("note"))
        for i, (name, df, note) in enumerate(steps)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def notebook_run(spark: SparkSession, source_dir: str, *, seed: int = 42,
                 store: str | None = None) -> DataFrame:
    """The whole record-export job: features, holdout accuracy, embeddings, exports, probabilities."""
    built = patient_feature_build(spark, source_dir, store=store)
    holdout = sinks.materialize(notebook.holdout_accuracy(built, seed=seed))
    accuracy = holdout.first()
    exported = _export_embeddings(built, store)
    probs = _export_probabilities(built, seed, store)
    return _summary(spark, [
        ("patient_feature_build", built, "stored patient features"),
        ("holdout_accuracy", holdout,
         f"accuracy={accuracy['accuracy']} test_rows={accuracy['test_rows']} label={accuracy['label_source']}"),
        ("patient_embeddings_export", exported, "JSON lines and features file written"),
        ("icu_probabilities", probs, "probability CSV written"),
    ])


def warehouse_script_run(spark: SparkSession, source_dir: str, *, store: str | None = None) -> DataFrame:
    """The whole warehouse script in order, from the vector table to the confusion counts."""
    vectors = vectorize_embeddings(spark, source_dir, store=store)
    similar = similar_patients(spark, source_dir)
    profile = distance_profile(spark, source_dir)
    rare = rare_pattern_clusters(spark, source_dir)
    alerts = patient_alerts(spark, source_dir, store=store)
    report = sinks.materialize(_report(*_train_warehouse_model(spark, source_dir, store, alerts)))
    preds = model_predictions(spark, source_dir, store=store)
    matrix = sinks.materialize(models.confusion_matrix(read_table(spark, source_dir, "patient_features"), preds))
    confusion, metrics = matrix.first(), report.first()
    return _summary(spark, [
        ("vectorize_embeddings", vectors, "stored vector table"),
        ("similar_patients", similar, "ten nearest vectors of one probe"),
        ("distance_profile", profile, "distance quintiles around a random probe"),
        ("rare_pattern_clusters", rare, "high-creatinine neighbourhoods"),
        ("patient_alerts", alerts, "stored alerts table"),
        ("model_report", report, " ".join(f"{k}={metrics[k]}" for k in metrics.asDict())),
        ("model_predictions", preds, "stored predictions table"),
        ("confusion_matrix", matrix, " ".join(f"{k}={confusion[k]}" for k in confusion.asDict())),
    ])
