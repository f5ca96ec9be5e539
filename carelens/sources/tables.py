"""Reading the raw record tables and the uploaded warehouse tables.

Tables are looked up by name inside a source folder; a table is one file or
folder, or several that were delivered one after another. Parquet is the
native format. CSV exports of the record system carry their line order in a
``seq`` column, or get one from the files, because "first" in this domain
means first in the export.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = ("patients", "encounters", "observations", "conditions")
WAREHOUSE_TABLES = ("patient_embeddings", "patient_features")

# Declared schemas of the record-system exports and the uploaded vector table, used for
# CSV files, which hold only text, and for streams, which never infer a schema.
PATIENTS_SCHEMA = T.StructType([
    T.StructField("Id", T.StringType()), T.StructField("BIRTHDATE", T.DateType()),
    T.StructField("DEATHDATE", T.DateType()), T.StructField("HEALTHCARE_EXPENSES", T.DoubleType()),
    T.StructField("HEALTHCARE_COVERAGE", T.DoubleType()),
])
ENCOUNTERS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("Id", T.StringType()),
    T.StructField("START", T.TimestampType()), T.StructField("STOP", T.TimestampType()),
    T.StructField("PATIENT", T.StringType()), T.StructField("ORGANIZATION", T.StringType()),
    T.StructField("ENCOUNTERCLASS", T.StringType()), T.StructField("CODE", T.StringType()),
    T.StructField("DESCRIPTION", T.StringType()), T.StructField("BASE_ENCOUNTER_COST", T.DoubleType()),
    T.StructField("TOTAL_CLAIM_COST", T.DoubleType()), T.StructField("PAYER_COVERAGE", T.DoubleType()),
    T.StructField("REASONCODE", T.StringType()), T.StructField("REASONDESCRIPTION", T.StringType()),
])
OBSERVATIONS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("DATE", T.TimestampType()),
    T.StructField("PATIENT", T.StringType()), T.StructField("ENCOUNTER", T.StringType()),
    T.StructField("CATEGORY", T.StringType()), T.StructField("CODE", T.StringType()),
    T.StructField("DESCRIPTION", T.StringType()), T.StructField("VALUE", T.StringType()),
    T.StructField("UNITS", T.StringType()), T.StructField("TYPE", T.StringType()),
])
CONDITIONS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("START", T.DateType()),
    T.StructField("STOP", T.DateType()), T.StructField("PATIENT", T.StringType()),
    T.StructField("ENCOUNTER", T.StringType()), T.StructField("CODE", T.StringType()),
    T.StructField("DESCRIPTION", T.StringType()),
])
UPLOADED_EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()), T.StructField("note", T.StringType()),
    T.StructField("icu_admit", T.IntegerType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
])
RECORD_SCHEMAS = {"patients": PATIENTS_SCHEMA, "encounters": ENCOUNTERS_SCHEMA,
                  "observations": OBSERVATIONS_SCHEMA, "conditions": CONDITIONS_SCHEMA}
STREAM_SCHEMAS = {"encounters": ENCOUNTERS_SCHEMA, "observations": OBSERVATIONS_SCHEMA,
                  "conditions": CONDITIONS_SCHEMA, "patient_embeddings": UPLOADED_EMBEDDINGS_SCHEMA}

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("icu_admit", T.IntegerType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])


def table_path(source_dir: str, name: str, ext: str = "parquet") -> str:
    """Every part of a table: ``<name>.<ext>`` and later deliveries ``<name>-<anything>.<ext>``."""
    return os.path.join(source_dir, f"{name}{{,-*}}.{ext}")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def _line_order() -> Column:
    """Where a line stands in its export: file, place of the split in it, row of the split.

    Numbers in file names count as numbers, so that part 10 follows part 9, and the file without one comes first.
    """
    path = F.regexp_replace(F.col("_metadata.file_path"), r"\.csv(?=/|$)", " ")
    parts = F.regexp_extract_all(path, F.lit("[0-9]+|[^0-9]+"), F.lit(0))
    name = F.array_join(F.transform(parts, lambda p: F.when(p.rlike("^[0-9]"), F.lpad(p, 40, "0")).otherwise(p)), "")
    return F.struct(name.alias("file"), F.col("_metadata.file_block_start").alias("offset"),
                    F.monotonically_increasing_id().alias("row"))


def csv_scan(spark: SparkSession, path: str, *, schema: T.StructType | None = None, order_col: str = "seq",
             multiline: bool = True) -> DataFrame:
    """Read a headed CSV export without losing anything, with its line order in ``order_col``.

    An empty field is null, a quoted empty field is empty text; line breaks,
    quotes and edge spaces inside quotes are kept. Columns that ``schema``
    names get their types there (null where a text doesn't fit), others stay
    text. An ``order_col`` in the files holds whole numbers and is kept;
    without one, lines are ordered as they stand in the files, taken straight
    from the scan, so later "first N" steps need no global sort.

    ``multiline=False`` lets several tasks share one large file, if no field
    holds a line break. Otherwise each file is one task, so deliver large
    tables in several files.
    """
    # Any text may occur in the data, so the text that stands for null while parsing is new each time.
    df = (spark.read.option("header", True).option("escape", '"').option("nullValue", uuid.uuid4().hex)
          .option("emptyValue", "").option("multiLine", multiline).csv(path))
    types = {f.name: f.dataType for f in schema or []} | {order_col: T.LongType()}
    columns = [F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in df.columns]
    return df.select(*columns, *([] if order_col in df.columns else [_line_order().alias(order_col)]))


def _first_existing(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    for candidate in (name.lower(), name.capitalize()):
        for ext in ("parquet", "csv"):
            path = table_path(source_dir, candidate, ext)
            try:
                return spark.read.parquet(path) if ext == "parquet" else csv_scan(spark, path, schema=RECORD_SCHEMAS.get(name.lower()))
            except AnalysisException as err:
                if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                    raise
    return None


def optional_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """Load a record table if it exists and has rows, else ``None``.

    The lower-case file name is tried before the capitalised one, and Parquet
    before CSV. A header-only or empty table counts as absent.
    """
    df = _first_existing(spark, source_dir, name)
    if df is None or df.isEmpty():
        return None
    return df


def jsonl_scan(spark: SparkSession, path: str,
               schema: T.StructType = EMBEDDINGS_SCHEMA) -> DataFrame:
    """Read JSON lines with a declared schema (no inference)."""
    return spark.read.schema(schema).json(path)


def table_profile(tables: dict[str, DataFrame | None]) -> DataFrame:
    """Rows, columns and column names of each input, and whether it counts as present.

    Each count is its own aggregate, so Parquet answers it from footers.
    Absent tables report zero rows and no columns.
    """
    parts = []
    spark = next(df for df in tables.values() if df is not None).sparkSession
    for name, df in tables.items():
        if df is None:
            parts.append(spark.createDataFrame(
                [(name, 0, 0, "", False)],
                "table_name string, row_count bigint, column_count int, column_names string, present boolean"))
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
            (F.col("row_count") > 0).alias("present"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_stream(spark: SparkSession, source_dir: str, name: str, schema: T.StructType,
                *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a named table in a landing folder as a file stream with a fixed schema.

    Files and table folders that ``table_path`` covers and that land in the folder
    later are picked up by later micro-batches; progress is tracked by the query's checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(source_dir, name))


def resolve_key(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """First candidate column present in the table (case-sensitive), else None."""
    for c in candidates:
        if c in df.columns:
            return c
    return None


# Candidate key columns, tried in this order.
EVENT_KEY_CANDIDATES = ("PATIENT", "patient", "patient_id", "Id", "id")
ROSTER_KEY_CANDIDATES = ("ID", "Id", "id", "patient_id", "PATIENT")
