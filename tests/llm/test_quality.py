"""The quality classifier: its pair term, and held-out rows that the tests make up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import queries
from carelens.llm.quality import QualityModel, learn_quality, score_quality


def test_score_adds_up_every_pair_of_features():
    rng = np.random.default_rng(1)
    model = QualityModel(0.3, rng.normal(size=20), rng.normal(size=(20, 4)))
    found, values = np.array([2, 5, 5, 11]), np.array([0.5, 1.0, 0.25, 2.0])
    pairs = sum(model.factors[found[a]] @ model.factors[found[b]] * values[a] * values[b] for a, b in combinations(range(4), 2))
    answer = 0.3 + model.weights[found] @ values + pairs
    assert model.raw(found, values) == pytest.approx(1 / (1 + np.exp(-answer)))


def made_up_documents(spark):
    """Good texts vary; bad ones repeat words, or come from a feed whose long texts alone are bad."""
    rnd, rows = random.Random(6), []
    for i in range(900):
        words, feed, bad = [f"w{rnd.randrange(400)}" for _ in range(rnd.randint(20, 200))], rnd.choice("xy"), i % 3 == 0
        if bad and i % 2:
            words = sorted(words[:5] * 30)
        elif bad:
            words, feed = words * (150 // len(words) + 1), "z"
        elif rnd.random() < 0.2:
            words, feed = words[:40], "z"
        rows.append((f"id{i}", " ".join(words), feed, int(not bad)))
    return spark.createDataFrame(rows, "doc_id string, text string, feed string, quality int")


def test_quality_of_held_out_texts(spark, odd_texts):
    docs = made_up_documents(spark)
    held = F.crc32("doc_id") % 3 == 0
    model = learn_quality(docs.where(~held), docs.where(~held).select("doc_id", "quality"), metadata=("feed",))
    found = score_quality(docs.where(held), model).join(docs, "doc_id")
    assert found.where("predicted = quality").count() >= 0.95 * found.count() > 200
    odd = spark.createDataFrame([(i, t, None) for i, t in enumerate(odd_texts)], "doc_id long, text string, feed string")
    got = score_quality(odd.selectExpr("*", "1 as id", "2 as score"), model).collect()
    assert len(got) == len(odd_texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None), (1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(2, 1), (None, 0), (1, None)], "doc_id long, quality int")
    got = score_quality(docs, learn_quality(docs, labels)).collect()
    assert len(got) == 3 and all(0 <= r.score <= 1 for r in got)
    assert score_quality(docs.limit(0), learn_quality(docs.limit(0), labels)).count() == 0


def test_job_returns_every_document(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = queries.document_quality(spark, folder)
    assert got.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = got.join(labels, "doc_id", "left").collect()
    assert len(rows) == len({r.doc_id for r in rows}) == 1000
    held = [r for r in rows if r.held_out and r.quality is not None]
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)
