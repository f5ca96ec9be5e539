"""Stages of the corpus pipeline on rows with repeated and missing ids. All texts are made up."""

from __future__ import annotations

import random

from corpus_pipeline import known_languages, one_of_near_copies


def prose(rnd, syllables, words=60):
    return " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(words))


def test_a_rejected_text_takes_no_other_row_with_its_id(spark):
    rnd = random.Random(1)
    taught = [(i, prose(rnd, ["ba", "ko", "li", "mu", "na"]), "aa") for i in range(60)]
    docs = spark.createDataFrame([*taught, (5, prose(rnd, ["про", "ст", "ин"]), None)], "doc_id long, text string, lang string")
    assert sorted(known_languages(spark, docs, "").collect()) == taught


def test_one_copy_stays_whatever_the_ids(spark):
    rnd = random.Random(2)
    a, b, c, d, e = (prose(rnd, ["ba", "ko", "li", "mu", "na"]) for _ in range(5))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (4, e), (4, e + " end"), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = one_of_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    got = [tuple(r) for r in got.collect()]
    assert len(got) == 5 and {(1, a), (2, b), (3, c), (None, d)} < set(got)
    assert {i for i, text in got if text.startswith(e)} == {4}
