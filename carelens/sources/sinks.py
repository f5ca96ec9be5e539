"""Writing results: replaced tables, CSV and JSON-lines exports, model storage paths.

A *store* is a folder on shared storage that holds the tables a job replaces
on each run (alerts, vector table, predictions...). Jobs take it as an
argument; when none is given they use the ``spark.carelens.store.dir`` setting or,
failing that, the session's warehouse folder, so every executor can reach it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Full-precision timestamps in text exports (Spark's default keeps milliseconds only).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def store_root(spark: SparkSession, store: str | None = None) -> str:
    """Folder holding replaced tables: the argument, the setting, or the warehouse."""
    if store:
        return store
    conf = spark.conf.get("spark.carelens.store.dir", None)
    if conf:
        return conf
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "carelens")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path


def store_run(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder under ``path``, then make it the current one; returns that folder.

    Nothing is overwritten, so jobs that store the same name at the same time
    both succeed and frames over earlier runs stay readable. A run that fails
    never becomes current. Old runs stay until their owner removes them.
    """
    run = f"run={datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/files/{run}"
    write(folder)
    spark.range(0, 1, 1, 1).write.parquet(f"{path}/complete/{run}")
    return folder


def current_run(spark: SparkSession, path: str) -> str | None:
    """Folder of the last complete run stored under ``path``, or None."""
    try:
        runs = spark.read.schema("id long, run string").parquet(f"{path}/complete")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    last = runs.agg(F.max("run")).first()[0]
    return f"{path}/files/run={last}" if last else None


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table that ``replace_table`` stored at ``path``."""
    folder = current_run(spark, path)
    if not folder:
        raise FileNotFoundError(f"no complete table is stored at {path}")
    return spark.read.parquet(folder)


def replace_table(df: DataFrame, path: str, *, name: str | None = None) -> DataFrame:
    """Create or replace the table stored at ``path`` and return it as read back.

    Reading back cuts the lineage: later steps and repeated actions see the
    stored rows (with one run time, one set of model scores...) instead of
    recomputing them. ``name`` also registers it as a temporary view.
    """
    out = df.sparkSession.read.parquet(store_run(df.sparkSession, path, df.write.parquet))
    if name:
        out.createOrReplaceTempView(name)
    return out


def replace_named_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create or replace the catalog table ``name`` and return it as read back by that name.

    The rows are stored under ``path`` like those of ``replace_table``, and the name then points to them, so
    readers never see half a table and no file is deleted. A table of that name that owns its files is left alone.
    """
    spark = df.sparkSession
    folder = store_run(spark, path, df.write.parquet)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table or view that other code made")
        # The files of an external table outlive it.
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source="parquet")
    return spark.table(name)


def csv_sink(df: DataFrame, path: str, *, rows_per_file: int = 1_000_000) -> None:
    """Overwrite headed CSV shards at ``path``; nulls become empty fields, empty texts quoted empty ones.

    A file with line breaks inside fields is read by one task, so no file gets more than ``rows_per_file`` rows.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("maxRecordsPerFile", rows_per_file)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def csv_read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("timestampFormat", TIMESTAMP_FORMAT).option("multiLine", True).csv(path))


def features_csv_sink(df: DataFrame, path: str, vector_col: str = "embedding") -> None:
    """Write the whole patient table with a header; the vector becomes list text."""
    if vector_col in df.columns:
        df = df.withColumn(vector_col, F.to_json(F.col(vector_col)))
    csv_sink(df, path)


def embeddings_jsonl_sink(df: DataFrame, path: str) -> None:
    """One JSON object per row, null fields written out rather than dropped."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def probabilities_csv_sink(df: DataFrame, path: str,
                           cols: tuple[str, ...] = ("patient_id", "icu_pred_prob")) -> None:
    """Write the id and probability columns as a headed CSV."""
    csv_sink(df.select(*cols), path)


def alerts_export(df: DataFrame, path: str) -> None:
    """Replace every CSV shard under ``path`` with the whole alerts table."""
    csv_sink(df, path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several uses (a statistic and the rows it fills).

    The rows go to the shared checkpoint folder, which also cuts the lineage,
    so a lost executor costs no recomputation of earlier steps.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
