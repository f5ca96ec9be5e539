"""Small helpers shared by the text operators: words, word hashes and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import carelens

_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """UTF-8 words between runs of space, tab, line feed, vertical tab, form feed and return."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One stable 64-bit hash per word."""
    if not words:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Order-sensitive 64-bit hashes of every ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for shift in range(width if n > 0 else 0):
        out = (out ^ hashes[shift:shift + n]) * _MIX
        out ^= out >> np.uint64(29)
    return out


class Memo(dict):
    """Bytes computed once per distinct word; forgets all when it holds ``most`` words."""

    def __init__(self, compute: Callable[[bytes], bytes], most: int = 500_000):
        self.compute, self.most = compute, most

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        self[word] = out = self.compute(word)
        return out

    def joined(self, words: list[bytes]) -> bytes:
        return b"".join(map(self.__getitem__, words))


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table of a few numbers a row for broadcasting when it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def map_batches(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable in the tasks."""
    carelens.ship_to_executors(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, columns: list[str], schema: str,
             row: Callable[..., tuple | None], chunk: int = 256) -> DataFrame:
    """Apply ``row(*values)`` to each row inside tasks; ``None`` drops the row.

    Results leave in Arrow batches of ``chunk`` rows, so a task never holds the
    output of more than a few hundred documents.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                part = batch.slice(start, chunk)
                rows = [out for values in zip(*(c.to_pylist() for c in part.columns), strict=True)
                        if (out := row(*values)) is not None]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, type=field.type)
                         for values, field in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    return map_batches(df.select(*columns), run, schema)


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a hash of ``id`` so that every run agrees.

    The smallest hashes win. A label's size tells below which hash about four times
    ``per_label`` rows lie, so only those are ranked, however common the label is.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("id"), "id")
    sizes = rows.groupBy(label).agg(F.count("*").alias("size"))
    share = F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5
    rows = rows.join(F.broadcast(sizes), label).where(share * F.col("size") <= 4 * per_label).drop("size")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label).drop("rank")
