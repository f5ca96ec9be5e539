"""A convolutional text classifier for toxic documents, trained and applied on Spark with NumPy inside tasks."""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.language_id import LanguageModel
from carelens.llm.words import Memo, broadcast_if_small, map_batches, map_rows
from carelens.sources.sinks import materialize

BUCKETS = 1 << 17
WIDTHS = (1, 2, 3)
DIMENSIONS = 12
FILTERS = 8  # of each width
# Numbers of a model that travel in one row.
SLICE = 1 << 16
TOXIC_AT = 0.7
_NO_MARKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _word_rows(word: bytes) -> bytes:
    """Rows for the word and for how it begins, so that unseen endings of a known stem are recognised."""
    return struct.pack("3i", zlib.crc32(word) % BUCKETS, zlib.crc32(word[:4], 1) % BUCKETS,
                       zlib.crc32(word[:5], 2) % BUCKETS)


_ROWS = Memo(_word_rows)


def word_buckets(text: str | None) -> np.ndarray:
    """Three rows of the embedding table for each word; marks and case are ignored."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_NO_MARKS).split()
    return np.frombuffer(_ROWS.joined(words), np.int32).reshape(-1, 3).T


@dataclass
class ToxicityModel:
    """Embeddings, filters of several widths with max pooling, and a threshold for each language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def pool(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word vectors, each filter's largest answer over the text, and where it starts."""
        words = self.embedding[buckets].sum(axis=0)
        short = max(WIDTHS) - len(words)
        if short > 0:
            words = np.vstack([words, np.zeros((short, words.shape[1]), np.float32)])
        most, where = [], []
        for width, own in zip(WIDTHS, self.filters, strict=True):
            answers = sum(words[i:len(words) - width + 1 + i] @ own[i] for i in range(width))
            at = answers.argmax(axis=0)
            where.append(at)
            most.append(answers[at, np.arange(len(at))])
        return words, np.concatenate(most) + self.bias, np.concatenate(where)

    def raw(self, buckets: np.ndarray) -> float:
        pooled = np.maximum(self.pool(buckets)[1], 0)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.out + self.offset, -30, 30))))

    def calibrated(self, raw: float, language: str) -> float:
        """Move the language's own threshold to 0.7 and keep the order of scores."""
        cut = self.thresholds.get(language, self.thresholds.get("", TOXIC_AT))
        return TOXIC_AT * raw / cut if raw < cut else TOXIC_AT + (1 - TOXIC_AT) * (raw - cut) / (1 - cut)


def _opened(state: np.ndarray) -> tuple[ToxicityModel, list[np.ndarray]]:
    """A model in training, and for its embedding, filters, bias and answers the sums of squared steps, all as parts of ``state``."""
    filters = [(width, DIMENSIONS, FILTERS) for width in WIDTHS]
    ends = [(FILTERS * len(WIDTHS),)] * 2
    shapes = [(BUCKETS, DIMENSIONS), *filters, *ends, (), (BUCKETS,), *filters, *ends]
    cuts = np.cumsum([math.prod(shape) for shape in shapes])
    parts = [part.reshape(shape) for part, shape in zip(np.split(state, cuts[:-1]), shapes, strict=True)]
    n = len(WIDTHS)
    return ToxicityModel(parts[0], parts[1:n + 1], *parts[n + 1:n + 4]), parts[n + 4:]


def untrained(seed: int = 7) -> np.ndarray:
    rng = np.random.default_rng(seed)
    filters = DIMENSIONS * FILTERS * sum(WIDTHS)
    ends = FILTERS * len(WIDTHS)
    parts = [rng.normal(0, 0.05, BUCKETS * DIMENSIONS), rng.normal(0, 0.5, filters), np.full(ends, 0.1), rng.normal(0, 0.3, ends),
             np.zeros(1), np.full(BUCKETS, 1e-2), np.full(filters + 2 * ends, 1e-1)]
    return np.concatenate(parts).astype(np.float32)


def train(state: np.ndarray, examples: Iterable[tuple[np.ndarray, int, float]], *, rate: float = 0.1) -> None:
    """Move the model in ``state`` by AdaGrad on the cross-entropy of examples: word buckets, label and weight."""
    model, seen = _opened(state)
    seen_filters, (seen_bias, seen_out) = seen[1:-2], seen[-2:]
    for buckets, label, weight in examples:
        words, pooled, where = model.pool(buckets)
        active = np.maximum(pooled, 0)
        chance = 1 / (1 + np.exp(-np.clip(active @ model.out + model.offset, -30, 30)))
        error = float(weight * (chance - label))
        if abs(error) < 1e-3:
            continue
        back = error * model.out * (pooled > 0)
        step = error * active
        seen_out += step ** 2
        model.out -= rate * step / np.sqrt(seen_out)
        model.offset -= rate * 0.1 * error
        for i, (width, own) in enumerate(zip(WIDTHS, model.filters, strict=True)):
            part = slice(i * FILTERS, (i + 1) * FILTERS)
            for j in range(width):
                at = where[part] + j
                change = words[at].T * back[part]
                pull = own[j].T * back[part][:, None]
                seen_filters[i][j] += change ** 2
                own[j] -= rate * change / np.sqrt(seen_filters[i][j])
                real = at < buckets.shape[1]
                for rows in buckets[:, at[real]]:
                    np.add.at(seen[0], rows, (pull[real] ** 2).mean(axis=1))
                    np.add.at(model.embedding, rows, -rate * pull[real] / np.sqrt(seen[0][rows])[:, None])
        seen_bias += back ** 2
        model.bias -= rate * back / np.sqrt(seen_bias)


def _train_together(examples: DataFrame, state: np.ndarray, weights: dict[int, float]) -> np.ndarray:
    """``state`` after one pass over all ``examples``, a label and a text each.

    Each task trains a copy on its own rows. Every number of the model then moves by the mean of the
    tasks that changed it, so that a word known to one task only is learned as well as a common one.
    """
    shared = examples.sparkSession.sparkContext.broadcast(state)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value.copy()
        train(own, ((word_buckets(text.as_py()), label.as_py(), weights[label.as_py()])
                    for batch in batches for label, text in zip(*batch.columns, strict=True)))
        own -= shared.value
        for at in range(0, len(own), SLICE):
            if own[at:at + SLICE].any():
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([own[at:at + SLICE].tobytes()])], ["at", "change"])

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, change in zip(*batch.columns, strict=True):
                change = np.frombuffer(change.as_buffer(), np.float32)
                total = sums.setdefault(at.as_py(), np.zeros((2, len(change)), np.float32))
                total += change, change != 0
        for at, (total, tasks) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([(total / np.maximum(tasks, 1)).tobytes()])], ["at", "change"])

    schema = "at int, change binary"
    state = state.copy()
    for at, change in map_batches(map_batches(examples, learn, schema).repartition("at"), mean, schema).collect():
        state[at:at + SLICE] += np.frombuffer(change, np.float32)
    shared.unpersist()
    return state


def best_threshold(bands: list[tuple[int, float, float, int, int]]) -> float:
    """The middle of the gap between bands of scores at which the F1 measure is highest.

    A row has the band's number, its lowest and highest score, its texts and its toxic texts; bands may repeat.
    """
    merged: dict[int, tuple] = {}
    for band, low, high, texts, toxic in bands:
        old = merged.get(band, (low, high, 0, 0))
        merged[band] = min(low, old[0]), max(high, old[1]), texts + old[2], toxic + old[3]
    low, high, texts, toxic = np.array([merged[band] for band in sorted(merged, reverse=True)]).T
    f1 = 2 * np.cumsum(toxic) / (np.cumsum(texts) + toxic.sum())
    at = int(f1.argmax())
    below = high[at + 1] if at + 1 < len(high) else 0.0
    return float(np.clip((low[at] + below) / 2, 0.05, 0.95))


def learn_toxicity(docs: DataFrame, labels: DataFrame, languages: LanguageModel, *, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", task_rows: int = 20_000) -> ToxicityModel:
    """Learn from every labelled document: four fifths train the model, the others set the thresholds.

    About ``task_rows`` documents train in one task; more documents take more tasks, which agree on one model after
    each pass over them all. There are 3 to 8 passes, more over few documents. Rarer labels weigh as much as common ones. Rows without an id, text or 0/1 label teach
    nothing. A language with fewer than ten toxic documents to set its threshold by shares the common one.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    marks = marks.where("id is not null and label in (0, 1)").distinct()
    tasks = max(1, math.ceil(marks.count() / task_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # In the order of a hash, so that each task gets a mixture and every run agrees.
    rows = rows.join(broadcast_if_small(marks), "id").select("label", "text", F.xxhash64("id", "text").alias("mixed"))
    rows = materialize(rows.repartition(tasks, "mixed").sortWithinPartitions("mixed", "label"))
    spare = F.pmod(F.shiftright("mixed", 32), F.lit(5)) == 4

    counts = dict(map(tuple, rows.where(~spare).groupBy("label").count().collect()))
    weights = {label: sum(counts.values()) / 2 / n for label, n in counts.items()}
    state = untrained()
    for _ in range(min(8, max(3, math.ceil(30_000 / sum(counts.values())))) if counts else 0):
        state = _train_together(rows.where(~spare).select("label", "text").coalesce(tasks), state, weights)
    model, _ = _opened(state)
    model = replace(model, offset=float(model.offset))

    shared = docs.sparkSession.sparkContext.broadcast((model, languages))

    def score(label, text):
        known, tongue = shared.value
        return tongue.predict(text)[0], label, known.raw(word_buckets(text))

    scored = map_rows(rows.where(spare), ["label", "text"], "language string, label int, score double", score)
    bands = scored.groupBy("language", F.floor(F.col("score") * 1000).alias("band")).agg(
        F.min("score"), F.max("score"), F.count("*"), F.sum("label")).collect()
    for language in ["", *sorted({r["language"] for r in bands})]:
        own = [tuple(r)[1:] for r in bands if language in ("", r["language"])]
        if sum(toxic for *_, toxic in own) >= (10 if language else 1):
            model.thresholds[language] = best_threshold(own)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, languages: LanguageModel, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Return ``id_col, score, predicted`` for every row; ``predicted`` is 1 from a score of 0.7.

    Null and empty texts get the score of a text without words. The language
    that selects the threshold is predicted from the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, languages))
    kind = docs.schema[id_col].dataType.simpleString()

    def score(doc, text):
        known, tongue = shared.value
        value = known.calibrated(known.raw(word_buckets(text)), tongue.predict(text)[0])
        return doc, value, int(value >= TOXIC_AT)

    return map_rows(docs, [id_col, text_col], f"`{id_col}` {kind}, score double, predicted int", score)
