"""Exact cosine k-nearest-neighbour joins.

``knn_join(queries, base, k)`` returns, for every query id, its ``k`` nearest
base rows by cosine distance ``1 - a.b / (|a| |b|)`` clamped to [0, 2], as
rows of ``(patient_id, rank, neighbor_id, distance)``. Ties are broken by
neighbour id; distances that agree to 12 decimals count as tied. Identical
base rows (same id and vector) fill as many ranks as there are copies.

Plan
----
* A bounded query set (checked against ``broadcast_rows``) is broadcast to
  every base partition, which is scanned once in Arrow batches where it
  lies, without a shuffle; each task keeps its own top-k per query.
* Any other query set is searched cell by cell. Identical base rows are first
  collapsed, with a copy count, by a partial aggregation, so a patient stored a
  million times costs one row. Base rows and queries go to the nearest of about
  n / ``block_rows`` centres, which are base rows themselves. Each query searches
  its own cell first. The distance of its k-th neighbour there, and the radius of
  every other cell, tell which cells can't hold a nearer row; those are skipped,
  so close groups of patients cost little more than themselves.
* Inside a cell in reach, a row is passed over when its angle to the centre and the queries' angles differ too
  much for it to be near enough, so a few rows far from their centre don't open the whole cell.
* Both sides are stored once, in blocks of neighbouring cells. A cross join lets blocks meet
  where they are stored, so vectors are not copied for each meeting and the disk
  in use grows with the rows, not with their pairs. A task keeps its queries' best
  rows so far, which also tell what a single-precision product can rule out.
* Per-task candidates are merged by a row-number filter per query, which
  Spark plans as a partial and final ``WindowGroupLimit``.

Inputs must hold valid vectors of one length (see ``vectors.valid_vectors``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens import ship_to_executors
from carelens.sources.sinks import materialize

KNN_SCHEMA = "patient_id string, rank int, neighbor_id string, distance double"

_CANDIDATES = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("neighbor_id", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("_dkey", T.DoubleType()),
    T.StructField("_copies", T.LongType()),
])
_ARROW_CANDIDATES = pa.schema([
    ("patient_id", pa.string()), ("neighbor_id", pa.string()), ("distance", pa.float64()),
    ("_dkey", pa.float64()), ("_copies", pa.int64()),
])

# Query rows scored against one base chunk at a time; bounds the distance matrix.
_QUERY_CHUNK = 1024
# Base rows that a scan for a few queries holds as doubles at a time.
_SCAN_ROWS = 2048
# Rows a query, on average and besides twice k, whose distances are worth computing one by one.
_FEW = 32
_MOST_CENTRES = 1024
# Queries that share a choice of rows.
_ALIKE = 128
# Neighbouring cells are stored together, so many to a block on average.
_CELLS_A_BLOCK = 8


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Arrow list column of equal-length numeric lists to a float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return np.zeros((0, 0))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if flat.size % n:
        raise ValueError("vectors of unequal length in a kNN input")
    return flat.reshape(n, flat.size // n)


def _unit(m: np.ndarray) -> np.ndarray:
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _strings(column) -> np.ndarray:
    return np.asarray(column.to_pylist(), dtype=str)


def _select_topk(qi: np.ndarray, bid: np.ndarray, key: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best candidates per query, ordered by (key, neighbour id)."""
    if qi.size == 0:
        return qi
    order = np.lexsort((bid, key, qi))
    qs = qi[order]
    pos = np.arange(qs.size)
    starts = np.where(np.r_[True, qs[1:] != qs[:-1]], pos, 0)
    rank = pos - np.maximum.accumulate(starts)
    return order[rank < k]


def _smallest(key: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` smallest values of each row; of equal values the first columns win.

    So a block of many identical vectors yields ``k`` candidates a query, not all of its rows.
    """
    k = min(k, key.shape[1])
    bound = np.partition(key, k - 1, axis=1)[:, k - 1:k]
    near = key <= bound
    crowded = np.flatnonzero(near.sum(axis=1) > k)
    if crowded.size:
        tied = key[crowded] == bound[crowded]
        room = k - (near[crowded] & ~tied).sum(axis=1, keepdims=True)
        near[crowded] &= ~tied | (tied.cumsum(axis=1, dtype=np.int32) <= room)
    return np.nonzero(near)


def _within(q_unit: np.ndarray, b_unit: np.ndarray, b_single: np.ndarray, picked: np.ndarray,
            bound: np.ndarray, k: int) -> tuple[np.ndarray, ...] | None:
    """Queries, ``picked`` base rows and distances of all pairs no farther apart than each query's ``bound``; None if they are many.

    Single precision (``b_single``) finds them, with room for its error; double precision decides.
    """
    room = (q_unit.shape[1] + 4) * np.finfo(np.float32).eps
    near = q_unit.astype(np.float32) @ b_single[picked].T >= (1.0 - bound - room).astype(np.float32)[:, None]
    if np.count_nonzero(near) > (_FEW + 2 * k) * len(q_unit):
        return None
    qi, bi = np.nonzero(near)
    bi = picked[bi]
    dist = np.empty(len(qi))
    for s in range(0, len(qi), 1 << 13):
        part = slice(s, s + (1 << 13))
        dist[part] = 1.0 - np.einsum("ij,ij->i", q_unit[qi[part]], b_unit[bi[part]], dtype=np.float64)
    np.clip(dist, 0.0, 2.0, out=dist)
    keep = np.round(dist, 12) <= bound[qi]
    return qi[keep], bi[keep], dist[keep]


def _block_candidates(q_ids: np.ndarray, q_unit: np.ndarray, b_ids: np.ndarray,
                      b_unit: np.ndarray, b_copies: np.ndarray, k: int,
                      exclude_self: bool) -> tuple[np.ndarray, ...]:
    """Top-k base rows of one block for every query, as flat candidate arrays."""
    nb = b_ids.size
    if nb == 0 or q_ids.size == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(0), np.zeros(0)
    by_id = np.argsort(b_ids, kind="stable")
    b_ids, b_unit = b_ids[by_id], b_unit[by_id]
    same: dict[str, list[int]] = {}
    if exclude_self:
        for j, b in enumerate(b_ids):
            same.setdefault(b, []).append(j)
    parts_q, parts_b, parts_d, parts_k = [], [], [], []
    for s in range(0, q_ids.size, _QUERY_CHUNK):
        dist = 1.0 - q_unit[s:s + _QUERY_CHUNK] @ b_unit.T
        np.clip(dist, 0.0, 2.0, out=dist)
        key = np.round(dist, 12)
        if same:
            for i, q in enumerate(q_ids[s:s + _QUERY_CHUNK]):
                hit = same.get(q)
                if hit:
                    key[i, hit] = np.inf
        qi, bi = _smallest(key, k)
        kv = key[qi, bi]
        finite = np.isfinite(kv)
        qi, bi, kv = qi[finite], bi[finite], kv[finite]
        parts_q.append(qi + s)
        parts_b.append(bi)
        parts_d.append(dist[qi, bi])
        parts_k.append(kv)
    qi = np.concatenate(parts_q)
    bi = np.concatenate(parts_b)
    dv = np.concatenate(parts_d)
    kv = np.concatenate(parts_k)
    keep = _select_topk(qi, b_ids[bi], kv, k)
    return qi[keep], by_id[bi[keep]], dv[keep], kv[keep]


def _candidate_table(q_ids, b_ids, b_copies, qi, bi, dv, kv) -> pa.Table:
    return pa.table({
        "patient_id": pa.array(q_ids[qi], pa.string()),
        "neighbor_id": pa.array(b_ids[bi], pa.string()),
        "distance": pa.array(dv, pa.float64()),
        "_dkey": pa.array(kv, pa.float64()),
        "_copies": pa.array(b_copies[bi], pa.int64()),
    }, schema=_ARROW_CANDIDATES)


def _collapse_base(base: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Identical rows become one row with a copy count (partial aggregation first)."""
    return (base.groupBy(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vec"))
            .agg(F.count(F.lit(1)).alias("_copies")))


def _distinct_queries(queries: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return queries.groupBy(F.col(id_col).alias("_id")).agg(F.min(vector_col).alias("_vec"))


def _finish(candidates: DataFrame, k: int) -> DataFrame:
    """Expand copies, keep the k best per query by (distance, neighbour id), materialise.

    The result is written once to the session's checkpoint folder, so reports
    that use the neighbour relation several times never repeat the search.
    """
    expanded = candidates.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.least(F.col("_copies"), F.lit(k)))))
    w = Window.partitionBy("patient_id").orderBy("_dkey", "neighbor_id")
    return materialize(expanded.withColumn("rank", F.row_number().over(w))
                       .where(F.col("rank") <= k)
                       .select("patient_id", F.col("rank").cast("int"), "neighbor_id", "distance"))


def _scan(batches: Iterator[pa.RecordBatch], ids: np.ndarray, unit: np.ndarray, k: int, exclude_self: bool) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows of all ``batches`` for each query; memory doesn't grow with the batches."""
    best = None
    for batch in (b.slice(at, _SCAN_ROWS) for b in batches for at in range(0, b.num_rows, _SCAN_ROWS)):
        b_ids = _strings(batch.column("_id"))
        b_unit = _unit(_matrix(batch.column("_vec")))
        copies = batch.column("_copies").to_numpy(zero_copy_only=False)
        qi, bi, dv, kv = _block_candidates(ids, unit, b_ids, b_unit, copies, k, exclude_self)
        found = (qi, b_ids[bi], kv, dv, copies[bi])
        if best is not None:
            # Only k candidates a query outlive a slice.
            found = tuple(np.concatenate(pair) for pair in zip(best, found, strict=True))
        keep = _select_topk(*found[:3], k)
        best = tuple(values[keep] for values in found)
    if best is not None:
        qi, near, kv, dv, copies = best
        yield from _candidate_table(ids, near, copies, qi, np.arange(len(near)), dv, kv).to_batches()


def _broadcast_search(rows: list, base: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    spark = base.sparkSession
    ship_to_executors(spark)
    q_ids = np.asarray([r[0] for r in rows], dtype=str)
    q_unit = _unit(np.asarray([r[1] for r in rows], dtype=np.float64))
    shared = spark.sparkContext.broadcast((q_ids, q_unit))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _scan(batches, *shared.value, k, exclude_self)

    candidates = base.select("_id", "_vec", "_copies").mapInArrow(search, _CANDIDATES)
    return _finish(candidates, k)


def cells_in_reach(to_centres: np.ndarray, reach: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Which cells (columns) may hold a row within each query's distance ``reach``.

    Angles obey the triangle inequality: a row is at least as far from the query as
    the cell's centre is, less the cell's radius. Rounding is allowed for.
    """
    least = np.maximum(to_centres - radii, 0.0)
    return 1.0 - np.cos(least) <= reach[:, None] + 1e-6


def _angles(vectors: pa.Array, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_unit(_matrix(vectors)) @ centres.T, -1.0, 1.0))


def _in_cells(df: DataFrame, centres) -> DataFrame:
    """Add each row's nearest centre and the angle to it."""
    schema = T.StructType([*df.schema.fields, T.StructField("_home", T.IntegerType()), T.StructField("_angle", T.DoubleType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                angles = _angles(batch.column("_vec"), centres.value)
                cell = angles.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(angles[np.arange(len(cell)), cell])], schema.names)

    return df.mapInArrow(assign, schema)


def _in_blocks(df: DataFrame, rows: int, block_rows: int) -> DataFrame:
    """Store ``df``, of ``rows`` rows, in blocks of neighbours: an Arrow stream each, and the cells in its ``_cell`` lists.

    ``reach`` has the largest ``_angle`` to each centre in ``homes``, the home cells of the block's rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        for at in range(0, table.num_rows, block_rows):
            part, out = table.slice(at, block_rows), pa.BufferOutputStream()
            cells = np.unique(part["_cell"].combine_chunks().flatten())
            homes, first = np.unique(part["_home"].to_numpy(), return_index=True)
            reach = np.maximum.reduceat(part["_angle"].to_numpy(), first)
            part = part.drop_columns("_cell")
            with pa.ipc.new_stream(out, part.schema) as stream:
                stream.write_table(part)
            yield pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()]), pa.array([cells], pa.list_(pa.int32())),
                                              pa.array([homes], pa.list_(pa.int32())), pa.array([reach], pa.list_(pa.float64()))],
                                             ["block", "cells", "homes", "reach"])

    # By the hash of their ids, the rows of a crowded cell fill several partitions.
    spread = df.repartitionByRange(max(1, math.ceil(rows / block_rows)), "_home", F.xxhash64("_id")).sortWithinPartitions("_home", "_angle")
    return materialize(spread.mapInArrow(pack, "block binary, cells array<int>, homes array<int>, reach array<double>"))


class _Seekers:
    """A block of queries and the best rows that they have met so far, at home or (``abroad``) in all other cells."""

    def __init__(self, rows: pa.Table, centres: np.ndarray, k: int, exclude_self: bool, abroad: bool):
        self.k, self.exclude_self, self.abroad = k, exclude_self, abroad
        self.ids, self.unit = _strings(rows["_id"]), _unit(_matrix(rows["_vec"]))
        self.bound = rows["_reach"].to_numpy().copy()
        home = rows["_home"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(home)) + 1), len(home)]
        # Queries of one home cell, as far from its centre, search together: they need much the same rows.
        self.parts = [(home[start], slice(at, min(at + _ALIKE, end))) for start, end in pairwise(cuts) for at in range(start, end, _ALIKE)]
        self.angles = [np.arccos(np.clip(self.unit[part] @ centres.T, -1.0, 1.0)).astype(np.float32) for _, part in self.parts] if abroad else []
        self.best = (np.zeros(0, np.int64), np.zeros(0, str), np.zeros(0), np.zeros(0), np.zeros(0, np.int64))

    def _wanted(self, homes: np.ndarray, angles: np.ndarray) -> list[np.ndarray]:
        """For each part, which rows may be near enough, by their home cells and the angles to its centres.

        Two vectors are at least as far apart as their angles to a centre differ. Rounding is allowed for.
        """
        if not self.abroad:
            return [homes == home for home, _ in self.parts]
        cells, at = np.unique(homes, return_inverse=True)
        wanted = []
        for (home, part), to_centres in zip(self.parts, self.angles, strict=True):
            reach = np.arccos(np.clip(1.0 - self.bound[part], -1.0, 1.0))[:, None] + 1e-5
            least, most = (to_centres[:, cells] - reach).min(axis=0), (to_centres[:, cells] + reach).max(axis=0)
            wanted.append((homes != home) & (angles >= least[at]) & (angles <= most[at]))
        return wanted

    def meet(self, rows: pa.Table) -> None:
        wanted = self._wanted(rows["_home"].to_numpy(), rows["_angle"].to_numpy())
        used = np.logical_or.reduce(wanted)
        if not used.any():
            return
        rows = rows.filter(pa.array(used))
        ids, unit, copies = _strings(rows["_id"]), _unit(_matrix(rows["_vec"])), rows["_copies"].to_numpy()
        single, found = unit.astype(np.float32), [self.best]
        for (_, part), want in zip(self.parts, wanted, strict=True):
            near = np.flatnonzero(want[used])
            if not len(near):
                continue
            few = _within(self.unit[part], unit, single, near, self.bound[part], self.k) if self.abroad else None
            if few is None:
                qi, bi, dv, kv = _block_candidates(self.ids[part], self.unit[part], ids[near], unit[near], copies[near], self.k, self.exclude_self)
                bi = near[bi]
            else:
                qi, bi, dv = few
                if self.exclude_self:
                    other = self.ids[part][qi] != ids[bi]
                    qi, bi, dv = qi[other], bi[other], dv[other]
                kv = np.round(dv, 12)
            found.append((qi + part.start, ids[bi], kv, dv, copies[bi]))
        if not sum(len(part[0]) for part in found[1:]):
            return
        self.best = tuple(np.concatenate(values) for values in zip(*found, strict=True))
        # Each query's k-th distance so far is its new bound.
        at, _, key, *_ = self.best
        order = np.lexsort((key, at))
        last = order[self.k - 1:]
        kth = last[at[last] == at[order[:len(last)]]]
        np.minimum.at(self.bound, at[kth], key[kth])
        self._keep(key <= self.bound[at])
        if len(self.best[0]) > 2 * self.k * len(self.ids):  # many rows are tied
            self._keep(_select_topk(*self.best[:3], self.k))

    def _keep(self, which: np.ndarray) -> None:
        self.best = tuple(values[which] for values in self.best)

    def result(self) -> pa.Table:
        self._keep(_select_topk(*self.best[:3], self.k))
        at, near, key, dist, copies = self.best
        return _candidate_table(self.ids, near, copies, at, np.arange(len(near)), dist, key)


def _rows_in(blocks: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows that ``_in_blocks`` stored, with the columns of ``schema``."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                yield from pa.ipc.open_stream(block.as_buffer()).read_all().select(schema.names).to_batches(_QUERY_CHUNK)

    return blocks.select("block").mapInArrow(unpack, schema)


def _search_cells(queries: DataFrame, base: DataFrame, centres, k: int, exclude_self: bool, block_rows: int, abroad: bool,
                  rows: int) -> tuple[DataFrame, DataFrame]:
    """The best rows in the cells that each query lists in ``_cell``: its own one, or others if ``abroad``.

    Yields ``k`` rows from each task that a query takes part in. Blocks of queries meet the stored blocks of ``base``
    in a cross join, which reads both where they are. ``rows`` is about the number of queries. The second table has the
    stored blocks of queries.
    """
    stored = _in_blocks(queries, rows, block_rows)
    blocks = stored.select(F.col("block").alias("queries"), F.col("cells").alias("wanted"))
    # One task reads all of the base for its queries, unless that leaves cores idle.
    idle = math.ceil(3 * base.sparkSession.sparkContext.defaultParallelism / max(1, math.ceil(rows / block_rows)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seekers: dict[str, _Seekers] = {}
        for batch in batches:
            for block, asking in zip(batch.column("block"), batch.column("queries"), strict=True):
                asking = pa.ipc.open_stream(asking.as_buffer()).read_all()
                first = asking["_id"][0].as_py()
                if first not in seekers:
                    seekers[first] = _Seekers(asking, centres.value, k, exclude_self, abroad)
                seekers[first].meet(pa.ipc.open_stream(block.as_buffer()).read_all())
        for some in seekers.values():
            yield from some.result().to_batches(max_chunksize=1 << 16)

    met = base.coalesce(idle).hint("shuffle_replicate_nl").join(blocks, F.arrays_overlap("cells", "wanted"))
    return met.select("block", "queries").mapInArrow(search, _CANDIDATES), stored


def _chain(centres: np.ndarray) -> np.ndarray:
    """Centres in an order in which each is followed by the nearest one left, so that near cells have near numbers."""
    alike, order = centres @ centres.T, [0]
    for _ in range(len(centres) - 1):
        alike[:, order[-1]] = -np.inf
        order.append(int(alike[order[-1]].argmax()))
    return centres[order]


def _cell_search(queries: DataFrame, base: DataFrame, k: int, exclude_self: bool, block_rows: int) -> DataFrame:
    """Exact search of any number of queries that skips cells too far away to hold a neighbour."""
    spark = base.sparkSession
    ship_to_executors(spark)
    # Hashes count the different rows and choose the centres, so no vector is stored for that.
    key = F.xxhash64("_id", "_vec").alias("key")
    keys = materialize(base.select(key).distinct())
    rows = keys.count()
    count = min(_MOST_CENTRES, max(1, math.ceil(rows / block_rows)))
    chosen = [r["key"] for r in keys.orderBy("key").limit(count).collect()]
    if not chosen:
        return spark.createDataFrame([], KNN_SCHEMA)
    picked = sorted(base.select(key, "_vec").where(F.col("key").isin(chosen)).groupBy("key").agg(F.min("_vec").alias("_vec")).collect())
    centres = spark.sparkContext.broadcast(_chain(_unit(np.array([r["_vec"] for r in picked], np.float64))))
    own_cell = F.array("_home").alias("_cell")
    block_rows *= _CELLS_A_BLOCK
    base = _in_blocks(_in_cells(_collapse_base(base, "_id", "_vec"), centres).select("*", own_cell), rows, block_rows)
    asked = queries.count()
    queries = _in_cells(queries, centres)

    radii = np.full(len(picked), -np.inf)
    for row in base.select("homes", "reach").collect():
        np.maximum.at(radii, row["homes"], row["reach"])

    first, stored = _search_cells(queries.select("*", own_cell, F.lit(np.inf).alias("_reach")), base, centres, k, exclude_self, block_rows, False, asked)
    first = materialize(first)
    order = Window.partitionBy("patient_id").orderBy("_dkey")
    # With k rows found at home, only cells that could hold a nearer one are worth a visit.
    reach = (first.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == k)
             .select(F.col("patient_id").alias("_id"), F.col("_dkey").alias("_reach")))
    asking = _rows_in(stored, queries.schema).join(reach, "_id", "left").select(*queries.columns, F.coalesce("_reach", F.lit(2.0)).alias("_reach"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _QUERY_CHUNK):
                part = batch.slice(start, _QUERY_CHUNK)
                near = cells_in_reach(_angles(part.column("_vec"), centres.value), part.column("_reach").to_numpy(), radii)
                near[np.arange(len(near)), part.column("_home").to_numpy()] = False
                ends = np.r_[0, near.sum(axis=1).cumsum()].astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(near)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, cells], [*part.schema.names, "_cell"])

    asking = asking.mapInArrow(visit, T.StructType([*asking.schema.fields, T.StructField("_cell", T.ArrayType(T.IntegerType()))]))
    others, _ = _search_cells(asking.where(F.size("_cell") > 0), base, centres, k, exclude_self, block_rows, True, asked)
    return _finish(first.union(others), k)


def knn_join(queries: DataFrame, base: DataFrame, k: int, *, id_col: str = "patient_id",
             vector_col: str = "embedding", exclude_self: bool = False,
             block_rows: int = 1024, broadcast_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest base rows of every distinct query id, by exact cosine distance.

    ``exclude_self`` drops base rows carrying the query's own id (all its
    copies). Returns ``patient_id, rank, neighbor_id, distance``; a query
    gets fewer than ``k`` rows only when fewer base rows qualify.
    """
    # Size check: at most broadcast_rows + 1 query rows ever reach the driver.
    picked = queries.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vec"))
    head = picked.limit(broadcast_rows + 1).collect()
    if len(head) > broadcast_rows:
        q = _distinct_queries(queries, id_col, vector_col)
        head = q.limit(broadcast_rows + 1).collect()
    else:
        q = None
        first: dict = {}
        for r in sorted(head, key=lambda r: (r[0], list(r[1]))):
            first.setdefault(r[0], r)
        head = list(first.values())
    if not head:
        return base.sparkSession.createDataFrame(
            [], "patient_id string, rank int, neighbor_id string, distance double")
    if len(head) <= broadcast_rows:
        # The base is scanned where it lies; repeated rows simply yield repeated candidates.
        raw = base.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vec"),
                          F.lit(1).cast("long").alias("_copies"))
        return _broadcast_search(head, raw, k, exclude_self)
    q = q if q is not None else _distinct_queries(queries, id_col, vector_col)
    return _cell_search(q, base.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vec")), k, exclude_self, block_rows)


def knn_self_join(vectors: DataFrame, k: int, **kwargs) -> DataFrame:
    """Every distinct id of ``vectors`` searched against all of its rows."""
    return knn_join(vectors, vectors, k, **kwargs)
