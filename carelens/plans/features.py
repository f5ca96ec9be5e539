"""Per-patient features from the raw record tables.

encounters   -> note (first five rows' text) and ICU-admission label
conditions   -> conditions_text (first five diagnoses)
observations -> first valid WBC, hemoglobin and creatinine, median-filled
patients     -> the patient list; all of the above are left-joined onto it

Patient keys are matched exactly: case and spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import icu_flag, join_nonblank, row_text, safe_double
from carelens.operators import rollups
from carelens.operators.selection import medians
from carelens.sources.sinks import materialize
from carelens.sources.tables import EVENT_KEY_CANDIDATES, ROSTER_KEY_CANDIDATES, resolve_key

LABS = ("WBC", "Hemoglobin", "Creatinine")

# Column-name fragments that pick the text columns of each table.
ENCOUNTER_TEXT = ("DESCRIPTION", "REASON")
CONDITION_TEXT = ("DESCRIPTION", "CODE")
# Text of an encounter row when the table has no text column.
NO_DESCRIPTION = "No description"

FEATURE_COLUMNS = ("patient_id", "note", "icu_admit", "conditions_text", *LABS, "combined_text")


class MissingKeyError(ValueError):
    """An event table that must name patients has no recognisable key column."""


def _event_key(df: DataFrame, table: str, required: bool) -> str | None:
    key = resolve_key(df, EVENT_KEY_CANDIDATES)
    if key is None and required:
        raise MissingKeyError(f"cannot find a patient key in {table}")
    return key


def encounter_rows(encounters: DataFrame, order: str = "seq", flag: Column | None = None) -> DataFrame:
    """Each encounter line with its note text and ICU flag (``icu_flag`` by default), before any roll-up."""
    key = _event_key(encounters, "encounters", required=True)
    return encounters.select(
        F.col(order).alias("seq"), F.col(key).alias("patient_id"),
        row_text(encounters, ENCOUNTER_TEXT, NO_DESCRIPTION).alias("row_text"),
        (icu_flag(encounters) if flag is None else flag).alias("icu_flag"))


def encounter_rollup(encounters: DataFrame, n: int = 5, flag: Column | None = None) -> DataFrame:
    """Per patient: the first ``n`` encounter texts in file order and any-ICU label."""
    rows = encounter_rows(encounters, flag=flag)
    notes = rollups.first_n_text(rows, "patient_id", "row_text", "seq", n=n, out="note")
    labels = rollups.any_positive(rows, "patient_id", "icu_flag", out="icu_admit")
    return notes.join(labels, "patient_id").select("patient_id", "note", F.col("icu_admit").cast("int"))


def condition_rows(conditions: DataFrame, order: str = "seq") -> DataFrame | None:
    """Each condition line with the text it adds to the summary; None without a key."""
    key = _event_key(conditions, "conditions", required=False)
    if key is None:
        return None
    return conditions.select(F.col(order).alias("seq"), F.col(key).alias("patient_id"),
                             row_text(conditions, CONDITION_TEXT, "").alias("cond_text"))


def condition_rollup(conditions: DataFrame, n: int = 5) -> DataFrame | None:
    """Per patient: the first ``n`` diagnosis texts in file order, space-joined."""
    rows = condition_rows(conditions)
    if rows is None:
        return None
    return rollups.first_n_text(rows, "patient_id", "cond_text", "seq", n=n, out="conditions_text")


# Names under which labs are recorded, in lower case and without edge spaces.
LAB_NAMES = {
    "WBC": ["wbc", "white blood cell count"],
    "Hemoglobin": ["hemoglobin", "hgb", "hemoglobin (blood)"],
    "Creatinine": ["creatinine", "creatinine, serum"],
}


def lab_pivot_raw(observations: DataFrame, spellings: dict[str, list[str]] | None = None,
                  value: Column | None = None) -> DataFrame:
    """Per observed patient, the first parseable value of each lab, gaps left null.

    Labs match their exact names; ``spellings`` may list other accepted names per lab.
    ``value`` reads a line's number.
    """
    key = _event_key(observations, "observations", required=True)
    wide = rollups.pivot_labs(observations, key, LABS, spellings=spellings, value=value)
    return wide.withColumnRenamed(key, "patient_id") if key != "patient_id" else wide


def lab_medians(pivot: DataFrame) -> DataFrame:
    """Exact median of each lab over observed patients (each patient counted once), as one row."""
    found = medians(materialize(pivot), LABS)
    return pivot.sparkSession.createDataFrame([tuple(found[c] for c in LABS)], ", ".join(f"{c}_median double" for c in LABS))


def lab_rollup(observations: DataFrame, spellings: dict[str, list[str]] | None = None,
               value: Column | None = None) -> DataFrame:
    """First valid labs per observed patient, gaps filled with the observed-patient median."""
    return rollups.impute_median(lab_pivot_raw(observations, spellings, value), LABS)


def roster(patients: DataFrame | None, encounters: DataFrame | None,
           observations: DataFrame | None) -> DataFrame:
    """Distinct patient ids: from the patients table, else from encounters and observations."""
    if patients is not None:
        key = resolve_key(patients, ROSTER_KEY_CANDIDATES) or patients.columns[0]
        return patients.select(F.col(key).alias("patient_id")).distinct()
    parts = []
    for df, table in ((encounters, "encounters"), (observations, "observations")):
        if df is not None:
            key = _event_key(df, table, required=True)
            parts.append(df.select(F.col(key).alias("patient_id")).where(F.col("patient_id").isNotNull()))
    if not parts:
        raise ValueError("no patients, encounters or observations to list patients from")
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    return ids.distinct()


def assemble_features(roster_ids: DataFrame, notes: DataFrame | None, conditions_text: DataFrame | None,
                      labs: DataFrame | None) -> DataFrame:
    """Left-join per-patient roll-ups onto the patient list and finish the feature row.

    ``notes`` holds (patient_id, note, icu_admit), ``conditions_text``
    (patient_id, conditions_text) and ``labs`` the observed-patient labs,
    already median-filled. ``None`` marks an absent source. Labs are filled
    again with the median over the listed patients, before the texts join.
    """
    if labs is not None:
        df = rollups.impute_median(roster_ids.join(labs.select("patient_id", *LABS), "patient_id", "left"), LABS)
    else:
        df = roster_ids.withColumns({c: F.lit(None).cast("double") for c in LABS})
    if notes is not None:
        df = df.join(notes, "patient_id", "left")
    else:
        df = df.withColumns({"note": F.lit(None).cast("string"), "icu_admit": F.lit(None).cast("int")})
    if conditions_text is not None:
        df = df.join(conditions_text, "patient_id", "left")
    else:
        df = df.withColumn("conditions_text", F.lit(""))
    return df.select(
        "patient_id", "note", "icu_admit", "conditions_text", *LABS,
        join_nonblank("note", "conditions_text").alias("combined_text"))


def patient_feature_build(patients: DataFrame | None, encounters: DataFrame | None,
                          observations: DataFrame | None, conditions: DataFrame | None) -> DataFrame:
    """One wide row per listed patient: note, label, condition text, labs, combined text.

    Absent sources (``None``) give null notes, labels and labs and an empty
    condition text. Labs are median-filled twice: over observed patients,
    then over the listed patients.
    """
    return assemble_features(
        roster(patients, encounters, observations),
        encounter_rollup(encounters) if encounters is not None else None,
        condition_rollup(conditions) if conditions is not None else None,
        lab_rollup(observations) if observations is not None else None)


def orphan_references(patients: DataFrame, events: dict[str, DataFrame]) -> DataFrame:
    """Per event table: rows, null references, unknown references and distinct unknown ids.

    Each table is first reduced to one count per distinct reference (a
    partial aggregate), so a heavily referenced patient costs one row in the
    join with the patient list.
    """
    known = patients.select(F.col(resolve_key(patients, ROSTER_KEY_CANDIDATES) or patients.columns[0])
                            .alias("_ref")).distinct().withColumn("_known", F.lit(True))
    out = None
    for name, df in events.items():
        key = _event_key(df, name, required=True)
        per_ref = df.groupBy(F.col(key).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        joined = per_ref.join(known, "_ref", "left")
        unknown = F.col("_ref").isNotNull() & F.col("_known").isNull()
        part = joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_patient"),
            F.coalesce(F.sum(F.when(unknown, F.col("_n"))), F.lit(0)).cast("long").alias("unknown_patient"),
            F.count(F.when(unknown, F.lit(1))).cast("long").alias("unknown_distinct"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def unparsed_number() -> Column:
    """Whether an observation line is typed as numeric but its value is no finite number."""
    return F.coalesce((F.col("TYPE") == F.lit("numeric")) & safe_double("VALUE").isNull(), F.lit(False))


def observation_value_parse(observations: DataFrame) -> DataFrame:
    """Every observation's value as a finite double where it is one, and a quarantine flag."""
    v = safe_double("VALUE")
    return observations.select(
        "seq", v.alias("value_num"), v.isNotNull().alias("parsed"), unparsed_number().alias("quarantined"))


def upsert_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rebuilt rows replace matching old rows by patient id; other old rows are kept.

    A full outer join on the key; running it again on its own output with
    the same rebuilt rows changes nothing.
    """
    cols = (*LABS, "icu_admit")
    n = new.select("patient_id", *[F.col(c).alias(f"new_{c}") for c in cols],
                   F.lit(True).alias("_new"))
    o = old.select("patient_id", *[F.col(c).alias(f"old_{c}") for c in cols])
    j = o.join(n, "patient_id", "full")
    pick = {c: F.when(F.col("_new"), F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")) for c in cols}
    return j.select(
        "patient_id", *[pick[c].alias(c) for c in LABS], pick["icu_admit"].cast("int").alias("icu_admit"),
        F.when(F.col("_new"), F.lit("rebuilt")).otherwise(F.lit("kept")).alias("source"))
