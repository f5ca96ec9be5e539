"""Near-duplicate vectors by counting collisions of one-dimensional projections."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.near_documents import smallest_linked
from carelens.llm.words import map_batches
from carelens.operators.components import connected_components
from carelens.sources.sinks import materialize

TABLES = 12
_AXES = 16  # a cell is the pair of strongest axes among two sets of this many random ones
_PROJECTIONS = 24
_WINDOW = 1.5  # half the window, in standard deviations of the distance of a pair at the limit
BLOCK = 512
_VERIFIED = 8192  # pairs whose cosine is computed at a time


def _random_axes(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).normal(size=(dimensions, count))


def cells(units: np.ndarray) -> np.ndarray:
    """One cell per table for each unit vector; near vectors share most of them."""
    along = (units @ _random_axes(units.shape[1], TABLES * 2 * _AXES, 1)).reshape(-1, TABLES, 2, _AXES)
    best = np.abs(along).argmax(axis=3)
    sign = np.take_along_axis(along, best[..., None], 3)[..., 0] > 0
    part = best + _AXES * sign
    return ((units.shape[1] * 2 * _AXES + part[..., 0]) * 2 * _AXES + part[..., 1]).astype(np.int32)


def least_collisions(recall: float = 0.999) -> int:
    """The highest count that a pair at the similarity limit reaches with this probability."""
    hit, left = math.erf(_WINDOW / math.sqrt(2)), 1.0
    for count in range(_PROJECTIONS + 1):
        left -= math.comb(_PROJECTIONS, count) * hit ** count * (1 - hit) ** (_PROJECTIONS - count)
        if left < recall:
            return count
    return _PROJECTIONS


def collisions(points: np.ndarray, reach: float) -> np.ndarray:
    """For each pair of rows, in how many columns the second lies in the window around the first."""
    count, rows = np.zeros((len(points), len(points)), np.int16), np.arange(len(points))
    for column in points.T:
        order = np.argsort(column)
        ranked = column[order]
        edges = np.zeros((len(points), len(points) + 1), np.int8)
        edges[rows, np.searchsorted(ranked, column - reach)] += 1
        edges[rows, np.searchsorted(ranked, column + reach, "right")] -= 1
        count[:, order] += np.cumsum(edges[:, :-1], axis=1, dtype=np.int8)
    return count


def _links(units: np.ndarray, cell: np.ndarray, table: int, block: np.ndarray, least: float) -> np.ndarray:
    """Linked pairs that no earlier table and no other pair of blocks reports."""
    reach = _WINDOW * math.sqrt(2 - 2 * least)
    near = collisions(units @ _random_axes(units.shape[1], _PROJECTIONS, 2), reach) >= least_collisions()
    near |= near.T
    if block.min() < block.max():
        near &= block[:, None] != block
    one, other = np.nonzero(np.triu(near, 1))
    linked = np.zeros(near.shape, bool)
    for start in range(0, len(one), _VERIFIED):
        i, j = one[start:start + _VERIFIED], other[start:start + _VERIFIED]
        sure = np.einsum("ij,ij->i", units[i], units[j]) >= least
        linked[i[sure], j[sure]] = linked[j[sure], i[sure]] = True
    if linked.any():
        for earlier in range(table):
            linked &= cell[:, earlier][:, None] != cell[:, earlier]
    return linked


def near_vector_groups(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                       least: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more and group what links connect.

    Returns ``id_col, n_links, component_id, kept`` for every row. Vectors that
    are null, empty, zero or hold null or non-finite numbers link with nothing, as do
    vectors of different lengths and rows without an id. Rows that repeat an id and its vector count once.

    Identical vectors are merged first. Random axes then put near vectors into
    shared cells of several tables; within a cell, pairs that collide in enough
    sorted projections are verified in double precision, so no reported link is wrong and
    about one in a thousand at the limit is missed. A crowded cell is split
    into blocks, each pair of which is a unit of work: a group of near copies costs the square of
    its number of different vectors, in bounded tasks.
    """
    kind = np.float32 if vectors.schema[vector_col].dataType.elementType.simpleString() == "float" else np.float64
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list] = {}
            for row, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.array(vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else [], kind)
                if len(values) and np.isfinite(values).all() and values.any():
                    found.setdefault(len(values), []).append((row, values))
            for group in found.values():
                raw = np.array([v for _, v in group])
                unit = _units(raw)
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array([i for i, _ in group], pa.int64()), "vector": [v.tobytes() for v in raw],
                    "content": [hashlib.blake2b(u.tobytes(), digest_size=16).digest() for u in unit],
                    "cells": pa.array(list(cells(unit)), pa.list_(pa.int32()))})

    valid = materialize(map_batches(rows.where("id is not null"), prepare,
                                    "id long, vector binary, content binary, cells array<int>").dropDuplicates(["id", "content"]))
    classes = valid.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = materialize(valid.join(classes, (valid["content"] == classes["content"]) & (F.col("id") == F.col("first")))
                         .select("id", "vector", "cells", "copies"))
    placed = firsts.select("*", F.posexplode("cells").alias("table", "cell"))
    sizes = placed.groupBy("table", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(sizes, ["table", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    placed = placed.withColumn("pair", F.array(F.least("block", "other"), F.greatest("block", "other")))
    # Many cells hold a few vectors; a bundle of them is one group of rows for Python.
    bundles = max(1, firsts.count() * TABLES // 8192)
    placed = placed.withColumn("bundle", F.pmod(F.xxhash64("table", "cell", "pair"), F.lit(bundles)))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = [(np.zeros(0, np.int64),) * 3]
        keys = [group["table"], group["cell"], group["pair"].map(tuple)]
        for (table, *_), part in group.groupby(keys, sort=False):
            if len(part) > 1:
                ids = part["id"].to_numpy()
                part = part.iloc[np.argsort(ids)]
                ids = np.sort(ids)
                units = _units(np.array([np.frombuffer(v, kind) for v in part["vector"]]))
                linked = _links(units, np.array(part["cells"].tolist()), table, part["block"].to_numpy(), least)
                some = linked.any(axis=1)
                if some.any():
                    out.append((ids[some], (linked @ part["copies"].to_numpy())[some], ids[smallest_linked(linked)][some]))
        ids, links, lowest = (np.concatenate(part) for part in zip(*out, strict=True))
        return pd.DataFrame({"id": ids, "links": links, "lowest": lowest})

    found = materialize(placed.select("bundle", "table", "cell", "pair", "block", "id", "vector", "cells", "copies")
                        .groupBy("bundle").applyInPandas(compare, "id long, links long, lowest long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "lowest")
    classes = (classes.join(links, F.col("first") == F.col("id"), "left").drop("id")
               .join(groups, F.col("first") == F.col("node"), "left")
               .select("content", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first").alias("component")))
    known = valid.join(classes, "content").groupBy(F.col("id").alias("known")).agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    component = F.coalesce("component", "id")
    return rows.select("id").join(known, F.col("id") == F.col("known"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _units(raw: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, safe for very large and very small numbers."""
    raw = raw.astype(np.float64)
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)
