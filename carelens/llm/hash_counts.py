"""Which hashed items may occur more than once in a corpus, from one sparse sketch per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelens.llm.words import map_batches

SLICE = 1 << 16
_SCHEMA = "slice int, at binary, n binary"
_SEEDS = (0, 1)


def _slots(hashes: np.ndarray, slots: int) -> list[np.ndarray]:
    """One slot in each row of the count-min sketch."""
    hashes = hashes.view(np.uint64)
    return [((hashes >> np.uint64(32 * seed)) % np.uint64(slots)).astype(np.uint32) + np.uint32(seed * slots) for seed in _SEEDS]


def _packed(held: list[np.ndarray]) -> pa.RecordBatch:
    """The slots in use and their counts up to 2, one row for each slice of the sketch."""
    slots, counts = np.unique(np.concatenate(held), return_counts=True)
    counts, low = np.minimum(counts, 2).astype(np.uint8), slots.astype(np.uint16)
    slices, starts = np.unique(slots >> np.uint32(16), return_index=True)
    ends = [*starts[1:], len(slots)]
    return _batch([(int(i), low[start:end].tobytes(), counts[start:end].tobytes())
                   for i, start, end in zip(slices, starts, ends, strict=True)])


def repeated_items(df: DataFrame, hashes_of: Callable[..., np.ndarray], *, slots: int = 1 << 27,
                   buffer: int = 1 << 20) -> np.ndarray:
    """Bitmap for ``may_repeat`` over the 64-bit hashes that ``hashes_of(*values)`` names for each row of ``df``.

    A count-min sketch of two rows of ``slots`` counters that never undercounts: an item that was named
    twice is always found, one named once is found only if both its slots are shared. A task sends a
    sparse sketch for every ``buffer`` slots it met. Sketches are added up as they arrive, so merging needs
    a byte for each slot, however many tasks there were.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for values in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True):
                    held += _slots(hashes_of(*values), slots)
                    size += 2 * len(held[-1])
                    if size >= buffer:
                        yield _packed(held)
                        held, size = [], 0
        if size:
            yield _packed(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                piece, at, n = (c[row].as_py() for c in batch.columns)
                total, at = totals.setdefault(piece, np.zeros(SLICE, np.uint8)), np.frombuffer(at, np.uint16)
                total[at] = np.minimum(total[at] + np.frombuffer(n, np.uint8), 2)
        for piece, total in totals.items():
            yield _batch([(piece, np.packbits(total > 1).tobytes(), b"")])

    found = map_batches(map_batches(df, sketch, _SCHEMA).repartition(64, "slice"), merge, _SCHEMA)
    bitmap = np.zeros(len(_SEEDS) * slots // 8, np.uint8)
    for piece, bits, _ in found.collect():
        bitmap[piece * SLICE // 8:(piece + 1) * SLICE // 8] = np.frombuffer(bits, np.uint8)
    return bitmap


def may_repeat(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may have been named more than once."""
    often = np.ones(len(hashes), bool)
    for at in _slots(hashes, 4 * len(bitmap)):
        often &= (bitmap[at >> np.uint32(3)] >> (np.uint32(7) - (at & np.uint32(7))).astype(np.uint8)) & 1 > 0
    return often


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    slices, at, counts = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(at), pa.array(counts)], ["slice", "at", "n"])
