"""Stored streaming results and the micro-batch runner.

Results of streaming jobs are *keyed logs*: every micro-batch writes the
rows it changed into its own ``batch_id=<n>`` partition, replacing that
partition if the batch is replayed after a failure, so each batch lands
exactly once. The current table is the newest row per key, one grouped
aggregate over the log. Progress (source offsets and operator state) lives
in the query's checkpoint folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens import ship_to_executors

BATCH_COL = "batch_id"


def job_folder(root: str, job: str, source_dir: str) -> str:
    """A folder per (job, source): results and checkpoints of one stream live together."""
    source = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(root, f"{job}-{tag}")


class KeyedLog:
    """Append-only change log with a newest-row-per-key view."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] | str):
        self.spark = spark
        self.path = path
        self.key = [key] if isinstance(key, str) else list(key)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn(BATCH_COL, F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL).parquet(self.path))

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def current(self) -> DataFrame | None:
        """Newest row per key across all batches, or None before the first batch."""
        if not self.exists():
            return None
        log = self.spark.read.parquet(self.path)
        cols = [c for c in log.columns if c not in self.key and c != BATCH_COL]
        newest = log.groupBy(*self.key).agg(F.max_by(F.struct(*cols), F.col(BATCH_COL)).alias("_row"))
        return newest.select(*self.key, *[F.col("_row").getField(c).alias(c) for c in cols])


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                        checkpoint: str, *, output_mode: str = "update") -> None:
    """Process everything available now in micro-batches, then stop.

    Re-running with the same checkpoint resumes after the last committed
    batch; new files in the source folder are picked up, old ones are not
    read again.
    """
    ship_to_executors(stream.sparkSession)
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
