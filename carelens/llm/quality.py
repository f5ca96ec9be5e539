"""Document quality from a factorisation machine over words, structure and metadata."""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.words import Memo, broadcast_if_small, labelled_sample, map_rows
from carelens.sources.sinks import materialize

BUCKETS = 1 << 16
GOOD_AT = 0.7
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_NO_MARKS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace())
_NUMBERS = Memo(lambda word: (zlib.crc32(word) % BUCKETS).to_bytes(4, "little"))


def structure(raw: bytes, words: list[bytes], numbers: np.ndarray) -> dict[str, float]:
    """How a text is built, as sizes (on a log scale) and shares from 0 to 1."""
    count, size = max(len(words), 1), max(len(raw), 1)
    lines = raw.split(b"\n")
    marks = raw.translate(None, _NO_MARKS)
    return {
        "words": math.log2(1 + len(words)) / 16,
        "line length": math.log2(1 + len(words) / len(lines)) / 16,
        "word length": min(sum(map(len, words)) / count, 32) / 32,
        "different words": len(set(words)) / count,
        "different lines": len(set(lines)) / len(lines),
        "words like the one before": float((numbers[1:] == numbers[:-1]).sum()) / count,
        "capitals": (len(raw) - len(raw.translate(None, _CAPITALS))) / size,
        "digits": (len(raw) - len(raw.translate(None, _DIGITS))) / size,
        "marks": len(marks) / size,
        "kinds of marks": min(len(set(marks)), 64) / 64,
    }


def features(text: str | None, metadata: tuple = ()) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and their values: words share a length of 1, every other feature counts a half."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    numbers = np.frombuffer(_NUMBERS.joined(words), np.int32)
    found, counts = np.unique(numbers, return_counts=True)
    values = 1 + np.log(counts)
    values /= max(np.linalg.norm(values), 1e-12)
    # Square roots keep small shares apart, where most texts differ.
    more = [f"{name}\0{round(20 * math.sqrt(share))}" for name, share in structure(raw, words, numbers).items()]
    for at, value in enumerate(metadata):
        if isinstance(value, (int, float)) and math.isfinite(value):
            value = f"{value < 0}{round(2 * math.log2(1 + abs(value)))}"
        more.append(f"{at}\0metadata\0{value}")
    extra = [BUCKETS + zlib.crc32(name.encode("utf-8", "surrogatepass")) % BUCKETS for name in more]
    return (np.concatenate([found, extra]).astype(np.int32),
            np.concatenate([values, np.full(len(extra), 0.5)]).astype(np.float32))


@dataclass
class QualityModel:
    """A weight and a short vector for each feature; two features interact by the product of their vectors."""

    offset: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()
    threshold: float = GOOD_AT

    def raw(self, found: np.ndarray, values: np.ndarray) -> float:
        """All pairs at once: half of the squared sum less the sum of squares, in time linear in the features."""
        scaled = self.factors[found] * values[:, None]
        total = scaled.sum(axis=0)
        answer = self.offset + self.weights[found] @ values + 0.5 * float(total @ total - (scaled ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(answer, -30, 30))))

    def score(self, text: str | None, metadata: tuple = ()) -> float:
        """From 0 to 1, with the learned threshold moved to 0.7."""
        raw, cut = self.raw(*features(text, metadata)), self.threshold
        return GOOD_AT * raw / cut if raw < cut else GOOD_AT + (1 - GOOD_AT) * (raw - cut) / (1 - cut)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, *, dimensions: int = 8, epochs: int = 10,
          rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> QualityModel:
    """Fit by AdaGrad on the cross-entropy; the rarer label weighs as much as the common one."""
    rng = np.random.default_rng(seed)
    model = QualityModel(0.0, np.zeros(2 * BUCKETS, np.float32), rng.normal(0, 0.05, (2 * BUCKETS, dimensions)).astype(np.float32))
    seen, seen_factors = np.full(2 * BUCKETS, 1e-2, np.float32), np.full((2 * BUCKETS, dimensions), 1e-2, np.float32)
    good = (labels == 1).sum()
    weight = np.where(labels == 1, len(labels) / 2 / max(good, 1), len(labels) / 2 / max(len(labels) - good, 1))
    for _ in range(epochs):
        for at in rng.permutation(len(rows)):
            found, values = rows[at]
            error = float(weight[at] * (model.raw(found, values) - labels[at]))
            own = model.factors[found]
            total = (own * values[:, None]).sum(axis=0)
            step = error * values + decay * model.weights[found]
            steps = error * values[:, None] * (total - own * values[:, None]) + decay * own
            # Two features of a text may share a number; each then moves it by its own step.
            np.add.at(seen, found, step ** 2)
            np.add.at(seen_factors, found, steps ** 2)
            np.add.at(model.weights, found, -rate * step / np.sqrt(seen[found]))
            np.add.at(model.factors, found, -rate * steps / np.sqrt(seen_factors[found]))
            model.offset -= rate * 0.1 * error
    return model


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap that tells the labels apart best, each label counting as a whole."""
    order = np.argsort(scores, kind="stable")
    scores, labels = scores[order], labels[order]
    bad_below = np.concatenate([[0], np.cumsum(labels == 0)]) / max((labels == 0).sum(), 1)
    good_below = np.concatenate([[0], np.cumsum(labels == 1)]) / max((labels == 1).sum(), 1)
    gaps = np.concatenate([[0.0], scores, [1.0]])
    # Among equally good gaps the widest one is the safest.
    at = np.lexsort((gaps[1:] - gaps[:-1], np.round(bad_below - good_below, 12)))[-1]
    return float(np.clip((gaps[at] + gaps[at + 1]) / 2, 0.05, 0.95))


def learn_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", metadata: tuple[str, ...] = (), per_label: int = 2500,
                  most_features: int = 10_000_000) -> QualityModel:
    """Train on at most ``per_label`` documents of each label, a fifth of which sets the threshold.

    They have at most ``most_features`` features a label, so that very long texts can't fill the memory of the
    process that trains. ``metadata`` names further columns of ``docs`` to learn from. Rows without an id, text or
    0/1 label teach nothing; without any such row every text scores the same.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    rows = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.col(c).alias(f"m{i}") for i, c in enumerate(metadata)])
    marks = marks.where("id is not null and label in (0, 1)").distinct().join(rows.select("id"), "id", "left_semi")
    chosen = materialize(labelled_sample(marks, "label", per_label))
    kind = docs.schema[id_col].dataType.simpleString()

    def row(doc, label, text, *more):
        found, values = features(text, more)
        return doc, label, len(found), found.tobytes(), values.tobytes()

    got = map_rows(rows.join(broadcast_if_small(chosen), "id"), ["id", "label", "text", *[f"m{i}" for i in range(len(metadata))]],
                   f"id {kind}, label int, n long, found binary, values binary", row)
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id", "found")
    got = got.withColumn("total", F.sum("n").over(order)).where(F.col("total") <= most_features).collect()
    got.sort(key=lambda r: (zlib.crc32(str(r["id"]).encode()), r["label"], r["found"]))
    samples = [(np.frombuffer(r["found"], np.int32), np.frombuffer(r["values"], np.float32)) for r in got]
    truth = np.array([r["label"] for r in got], float)
    spare = np.arange(len(got)) % 5 == 4
    model = train([s for s, out in zip(samples, spare, strict=True) if not out], truth[~spare])
    model.metadata = metadata
    if len(set(truth[spare])) == 2:
        model.threshold = best_threshold(
            np.array([model.raw(*s) for s, out in zip(samples, spare, strict=True) if out]), truth[spare])
    return model


def score_quality(docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col, score, predicted`` for every row; ``predicted`` is 1 from a score of 0.7.

    A null text scores like an empty one. ``docs`` needs the metadata columns that the model learned from;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       *[F.col(c).alias(f"m{i}") for i, c in enumerate(model.metadata)])

    def score(doc, text, *more):
        value = shared.value.score(text, more)
        return doc, value, int(value >= GOOD_AT)

    return map_rows(rows, rows.columns, "id " + kind + ", score double, predicted int", score).withColumnRenamed("id", id_col)
