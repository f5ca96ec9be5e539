"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.words import broadcast_if_small, labelled_sample, map_batches, map_rows
from carelens.sources.sinks import materialize

DIMENSIONS = 4096
UNKNOWN = "und"
# Text lengths in characters from which a language has a limit of its own: short texts lie farther from every centroid.
LENGTHS = [15, 30, 60, 125, 250, 500, 1000, 2000, 4000]
# Digits, punctuation and control characters read as a space.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's byte trigrams, hashed into a fixed number of dimensions."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS_ONLY) + b" ", np.uint8)
    data = data.astype(np.uint32)
    grams = ((data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77))) + data[2:] * np.uint32(0xC2B2AE3D)
    return np.bincount(grams >> np.uint32(20), minlength=DIMENSIONS)


@dataclass
class LanguageModel:
    """Centroids with their languages, term weights and the lowest similarity accepted for each of ``LENGTHS``."""

    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray

    def vector(self, text: str) -> np.ndarray:
        raw = np.sqrt(ngram_counts(text)) * self.weights
        return (raw / max(np.linalg.norm(raw), 1e-12)).astype(np.float32)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, similarity from 0 to 1, and whether the text is too far from every centroid."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        near = self.centroids @ self.vector(text)
        best = int(near.argmax())
        band = int(np.searchsorted(LENGTHS, len(text), side="right"))
        floor = self.floors[best, band - 1] if band else 0
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool(near[best] < floor)


def _own_similarities(model: LanguageModel, lang: str, text: str) -> list[tuple[int, float]]:
    """For each of ``LENGTHS`` that the text reaches: how near its start of that length, and all of it, are to ``lang``."""
    own = model.centroids[[name == lang for name in model.languages]]
    whole = float((own @ model.vector(text)).max())
    return [(band, near) for band, length in enumerate(LENGTHS) if length <= len(text)
            for near in (float((own @ model.vector(text[:length])).max()), whole)]


def _floors(similarities: dict[int, list[float]], least: int = 20) -> list[float]:
    """Half the similarity of the least typical hundredth at each length; with too few texts, that of the length before."""
    floors = [0.0]
    for band in range(len(LENGTHS)):
        near = similarities.get(band, [])
        floors.append(float(np.quantile(near, 0.01)) / 2 if len(near) >= least else floors[-1])
    return floors[1:]


def _cluster(vectors: np.ndarray, count: int, rounds: int = 20) -> np.ndarray:
    """Spherical k-means, started from vectors far from those already chosen."""
    centres = vectors.mean(axis=0, keepdims=True)
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.array([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c
                            for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres.astype(np.float32)


def learn_languages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 400, clusters: int = 4) -> LanguageModel:
    """Learn from the labelled rows of ``docs``.

    Document frequencies cover every row with a text; centroids are fitted on at
    most ``per_language`` documents of each language. Rows without an id, text
    or language teach no centroid; without any such row the model knows no
    language and calls every text ``und``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null")

    def present(batches):
        total, count = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                total += ngram_counts(text.as_py()) > 0
                count += 1
        yield pa.RecordBatch.from_pydict({"at": np.arange(-1, DIMENSIONS), "docs": np.concatenate([[count], total])})

    found = {r["at"]: r["docs"] for r in map_batches(rows.select("text"), present, "at long, docs long")
             .groupBy("at").agg(F.sum("docs").alias("docs")).collect()}
    held = np.array([found.get(i, 0) for i in range(DIMENSIONS)])
    weights = np.log((1 + found.get(-1, 0)) / (1 + held)) + 0.1
    model = LanguageModel([], weights, np.zeros((0, DIMENSIONS), np.float32), np.zeros((0, len(LENGTHS))))

    chosen = materialize(labelled_sample(rows.where("id is not null and lang is not null").select("id", "lang"),
                                         "lang", per_language))
    texts = materialize(rows.join(broadcast_if_small(chosen), ["id", "lang"]).select("lang", "text"))
    vectors = map_rows(texts, ["lang", "text"], "lang string, vector binary",
                       lambda lang, text: (lang, model.vector(text).tobytes()))
    sample: dict[str, list[np.ndarray]] = {}
    for lang, vector in vectors.collect():
        sample.setdefault(lang, []).append(np.frombuffer(vector, np.float32))
    if not sample:
        return model
    centroids = {lang: _cluster(np.array(own), clusters) for lang, own in sorted(sample.items())}
    model.languages = [lang for lang, centres in centroids.items() for _ in centres]
    model.centroids = np.vstack(list(centroids.values()))
    near: dict[str, dict[int, list[float]]] = {lang: {} for lang in centroids}
    for lang, found in map_rows(texts, ["lang", "text"], "lang string, found array<struct<band: int, near: double>>",
                                lambda lang, text: (lang, _own_similarities(model, lang, text))).collect():
        for band, value in found:
            near[lang].setdefault(band, []).append(value)
    floors = {lang: _floors(values) for lang, values in near.items()}
    model.floors = np.array([floors[lang] for lang in model.languages])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Return ``id_col, lang_pred, score, rejected`` for every row.

    ``lang_pred`` is ``und``, with score 0 and ``rejected``, for a text that is
    null or has no letter. ``rejected`` also marks texts too unlike every
    centroid. Equal similarities go to the language that sorts first.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs, [id_col, text_col], f"`{id_col}` {kind}, lang_pred string, score double, rejected boolean",
                    lambda doc, text: (doc, *model.predict(text)))
