"""Language-model scores on texts that the tests make up."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from carelens.llm import lm_scores
from carelens.llm.lm_scores import _totals, score_by_models, word_keys


def made_up(rnd, style):
    """Two styles share their words and differ in which word follows which."""
    words, at = [], rnd.randrange(50)
    for _ in range(rnd.randint(20, 60)):
        at = (at * (3 if style else 7) + rnd.randrange(3)) % 50
        words.append(f"w{at}")
    return " ".join(words)


def test_target_texts_score_lower_without_being_seen(spark):
    rnd = random.Random(2)
    rows = [(i, made_up(rnd, i % 2), "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    got = {r.doc_id: r for r in score_by_models(docs, docs.where("doc_id % 2 = 1 and doc_id < 400")).collect()}
    fresh = [i for i in got if i >= 400]
    assert max(got[i].score for i in fresh if i % 2) < min(got[i].score for i in fresh if not i % 2)
    assert all(abs(r.score - (r.target_loss - r.background_loss)) < 1e-9 for r in got.values())


def test_odd_rows(spark, odd_texts):
    rows = [*enumerate(odd_texts), (None, "a b"), (3, "one"), (3, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_by_models(docs, docs).collect()
    assert len(got) == len(rows)
    assert all(r.score == 0 for r in got if r.doc_id in (0, 1, 2))
    assert score_by_models(docs.limit(0), docs.limit(0)).count() == 0


def exact_scores(texts, target, weight=20):
    """The same models from plain dictionaries."""
    seen = Counter(w for t in texts for w in t.split())
    lines = [["<s>", *(w if seen[w] >= 3 else "?" for w in t.split())] for t in texts]
    entries = sum(n >= 3 for n in seen.values()) + 2
    out = []
    for at, line in enumerate(lines):
        loss = []
        for part in (target, range(len(lines))):
            others = [lines[i] for i in part if i != at]
            words = Counter(w for t in others for w in t)
            pairs = Counter(p for t in others for p in zip(t, t[1:], strict=False))
            total = sum(words.values())
            loss.append(sum(-math.log((pairs[a, b] + weight * (words[b] + 1) / (total + entries)) / (words[a] + weight))
                            for a, b in zip(line, line[1:], strict=False)) / (len(line) - 1))
        out.append(loss[0] - loss[1])
    return out


def test_every_word_and_pair_has_its_own_count(spark):
    rnd = random.Random(5)
    texts = [" ".join(f"w{int(rnd.paretovariate(0.5)) % 3000}" for _ in range(40)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    want = exact_scores(texts, range(20))
    for most in (0, 20, 1_000_000):
        got = {r.doc_id: r.score for r in score_by_models(docs, docs.where("doc_id < 20"), most=most).collect()}
        assert all(abs(got[i] - x) < 1e-9 for i, x in enumerate(want)), most


def test_many_words_do_not_share_counts(spark):
    many = spark.range(200).select(F.lit(False).alias("in_target"), F.concat_ws(" ", F.transform(
        F.sequence(F.col("id") * 10_000, F.col("id") * 10_000 + 9_999), lambda i: i.cast("string"))).alias("text"))
    assert _totals(many, word_keys).where("n = 1").count() == 2_000_000


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    monkeypatch.setattr(lm_scores, "BLOCK_WORDS", 100)
    rnd = random.Random(6)
    texts = [" ".join(f"w{int(rnd.paretovariate(0.5)) % 300}" for _ in range(40)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score for r in score_by_models(docs, docs.where("doc_id < 20"), most=50).collect()}
    assert all(abs(got[i] - x) < 1e-9 for i, x in enumerate(exact_scores(texts, range(20))))


def test_stores_less_than_the_texts(spark, monkeypatch):
    rnd = random.Random(7)
    texts = 2 * [" ".join(f"word{rnd.randrange(500)}" for _ in range(400)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    stored, own = [], lm_scores.materialize

    def measured(df):
        out = own(df)
        sizes = {"binary": F.length, "array": lambda c: 8 * F.size(c)}
        stored.append(out.agg(sum(F.sum(sizes.get(kind.split("<")[0], lambda c: F.lit(8))(c)) for c, kind in out.dtypes)).first()[0])
        return out

    monkeypatch.setattr(lm_scores, "materialize", measured)
    score_by_models(docs, docs.where("doc_id < 20"), most=1000).collect()
    assert sum(stored) < sum(map(len, texts)) / 2
