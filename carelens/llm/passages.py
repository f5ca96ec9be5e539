"""Removing passages that an earlier document already holds."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.hash_counts import may_repeat, repeated_items
from carelens.llm.words import Memo, hash_runs, map_rows, split_words

_HASHES = Memo(xxhash.xxh64_digest)


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, by joining runs of 1, 2, 4, ... values."""
    count, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size:][:count])


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(_HASHES.joined(words), np.uint64)


def window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """The anchor of every window of ``width`` words: the smallest hash of its half-length runs.

    Equal windows have equal anchors, and neighbouring windows mostly share one,
    so counting anchors costs a fraction of counting windows.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    half = (width + 1) // 2
    return _minima(hash_runs(hashes, half), width - half + 1)


def _anchor_runs(text: str | None, width: int) -> np.ndarray:
    """The anchors of a text's windows, once for each run of windows that share one."""
    anchors = window_anchors(word_hashes(split_words(text)), width)
    return anchors[np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))]


def covered(starts: np.ndarray, width: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window that begins at one of ``starts``."""
    edges = np.zeros(count + width + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges)[:count] > 0


def remove_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 13,
                             slots: int = 1 << 27) -> DataFrame:
    """Remove each word inside a window of ``width`` words that also starts in a document with a smaller id.

    Returns ``id_col, n_words, n_removed, kept`` for every row; ``kept`` is the
    remaining words joined by single spaces. A null text has no words. Rows that share an
    id count as one document; a row without an id keeps all its words and
    removes none elsewhere. Windows are judged on the input, by 64-bit hashes.

    A count-min sketch of two rows of ``slots`` counters picks the windows that
    may be repeated; only those are grouped exactly. The sketch never
    underestimates, so its size affects cost, not results: 2^27 slots (a 32 MB
    bitmap in each task) filter well up to some hundred million anchors.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = docs.where("id is not null")
    shared = docs.sparkSession.sparkContext.broadcast(
        repeated_items(known.select("text"), lambda text: _anchor_runs(text, width), slots=slots))

    def candidates(words):
        """Where the windows begin that the sketch takes for repeated, and their hashes."""
        found = word_hashes(words)
        at = np.flatnonzero(may_repeat(shared.value, window_anchors(found, width)))
        return at, (hash_runs(found, width)[at] if len(at) else np.zeros(0, np.uint64)).view(np.int64)

    def hashes(doc, text):
        at, windows = candidates(split_words(text))
        return (doc, np.unique(windows)) if len(at) else None

    found = map_rows(known, ["id", "text"], f"id {kind}, h array<long>", hashes, 64)
    firsts = found.select("id", F.explode("h").alias("h")).groupBy("h").agg(F.min("id").alias("id"))
    own = firsts.groupBy("id").agg(F.collect_list("h").alias("own"))

    def strip(doc, text, own):
        words = split_words(text)
        gone = np.zeros(len(words), bool)
        if doc is not None:
            at, windows = candidates(words)
            first_here = np.isin(windows, np.array(own or [], np.int64))
            gone = covered(at[~first_here], width, len(words))
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        return doc, len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass")

    return map_rows(docs.join(own, "id", "left"), ["id", "text", "own"],
                    f"`{id_col}` {kind}, n_words long, n_removed long, kept string", strip, 64)
