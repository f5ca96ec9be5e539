"""Language identification and toxicity on held-out rows that the tests make up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carelens.llm.language_id import identify_languages, learn_languages
from carelens.llm.toxicity import learn_toxicity, score_toxicity

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ba", "ko", "li", "mu", "na"], "bb": ["sch", "er", "ung", "ei", "ß"], "cc": ["про", "ст", "ин", "ка"]}


def prose(rnd, lang, words):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark, odd_texts):
    rnd = random.Random(3)
    rows = [(i, prose(rnd, lang := rnd.choice(["aa", "bb"]), rnd.randint(3, 200)), lang) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    held = [r for r in rows if r[0] % 2]
    assert sum(found[i].lang_pred == lang for i, _, lang in held) >= 0.98 * len(held)
    assert not any(found[i].rejected for i, *_ in rows)
    other = spark.createDataFrame([(1, prose(rnd, "cc", 300))], "doc_id long, text string")
    assert identify_languages(other, model).first().rejected
    odd = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts)], "doc_id long, text string, score string")
    got = sorted(identify_languages(odd, model).collect())
    assert len(got) == len(odd_texts) and [r.lang_pred for r in got[:3]] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got)


def test_short_texts_in_an_untaught_language_are_rejected(spark):
    # The made-up untaught language shares two of its four syllables with a taught one.
    rnd = random.Random(4)
    docs = spark.createDataFrame([(i, prose(rnd, "aa" if i % 2 else "bb", rnd.randint(3, 300)), "aa" if i % 2 else "bb")
                                  for i in range(400)], "doc_id long, text string, lang string")
    parts = ["ba", "ko", "ri", "tu"]
    new = [(i, " ".join("".join(rnd.choices(parts, k=rnd.randint(1, 4))) for _ in range(40))[:130]) for i in range(50)]
    model = learn_languages(docs)
    found = identify_languages(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    assert sum(r.rejected for r in found) >= 48
    assert not identify_languages(docs, model).where("rejected").count()


def test_language_model_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify_languages(none, learn_languages(none)).count() == 0
    one = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert identify_languages(one, learn_languages(one)).first().lang_pred == "und"


def test_toxicity_of_held_out_texts(spark, odd_texts):
    rnd = random.Random(5)
    rows = []
    for i in range(900):
        lang, toxic = rnd.choice(["aa", "bb"]), int(rnd.random() < 0.3)
        words = prose(rnd, lang, rnd.randint(5, 80)).split()
        for _ in range(rnd.randint(1, 3) * toxic):
            words.insert(rnd.randrange(len(words)), "zzwu" + rnd.choice(SYLLABLES[lang]))  # made-up insult
        rows.append((i, " ".join(words), lang, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    learnt = docs.where("doc_id % 3 > 0")
    languages = learn_languages(learnt)
    model = learn_toxicity(learnt, learnt.select("doc_id", "toxic"), languages)
    found = {r.doc_id: r for r in score_toxicity(docs, model, languages).collect()}
    held = [r for r in rows if r[0] % 3 == 0]
    assert sum(found[r[0]].predicted == r[3] for r in held) >= 0.95 * len(held)
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    got = score_toxicity(odd, model, languages).collect()
    assert len(got) == len(odd_texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # Two made-up insults; the second one is said only in texts whose ids have higher hashes than 2600 others.
    rnd = random.Random(6)
    ids = [r.id for r in spark.range(4000).orderBy(F.xxhash64("id")).collect()]
    said = [*["zzwuba"] * 2600, *["qqfiko"] * 400, *[None] * 1000]
    rows = [(i, f"{prose(rnd, 'aa', 3)} {word or prose(rnd, 'aa', 1)} {prose(rnd, 'aa', 3)}", int(word is not None), "aa")
            for i, word in zip(ids, said, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    languages = learn_languages(docs.limit(100))
    for several_tasks in ({}, {"task_rows": 2000}):
        found = score_toxicity(docs, learn_toxicity(docs, docs, languages, **several_tasks), languages).join(docs, "doc_id")
        assert found.where("predicted = 1 and text like '%qqfiko%'").count() >= 390
        assert found.where("predicted = 1 and toxic = 0").count() <= 10


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "aa"), (None, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    languages = learn_languages(docs)
    got = score_toxicity(docs, learn_toxicity(docs, labels, languages), languages).collect()
    assert len(got) == 2 and all(0 <= r.score <= 1 for r in got)
