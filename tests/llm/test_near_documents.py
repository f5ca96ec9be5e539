"""The n-gram join against a comparison of every pair."""

from __future__ import annotations

import random
import re

from carelens.llm.near_documents import near_document_groups


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(4, len(words))
        sets[doc] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()
    label = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 85 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


def made_up_rows(seed, odd):
    rnd = random.Random(seed)
    texts = list(odd) + ["w " * 30000]
    for _ in range(12):
        words = [rnd.choice(["The", "the", "of", "x", "kn", *map(str, range(400))]) for _ in range(rnd.randint(1, 120))]
        texts.append(" ".join(words))
        for _ in range(rnd.randint(0, 12)):
            copy = list(words)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(["new", "W" + str(rnd.random())])
            texts.append("\n".join(copy))
    rnd.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark, odd_texts):
    for seed in range(2):
        rows = made_up_rows(seed, odd_texts)
        docs = spark.createDataFrame([(d, t, "x", None) for d, t in rows],
                                     "doc_id long, text string, component_id string, n int")
        got = near_document_groups(docs).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


def test_repeated_rows_do_not_count_their_shingles_twice(spark):
    # Made-up texts: one takes a half from each of two documents that are stored twice.
    first, second = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    mixed = " ".join(first.split()[:30] + second.split()[:30])
    rows = [(1, first), (1, first), (2, second), (2, second), (3, mixed), (4, second + " end"), (4, "quite another text of its own")]
    got = near_document_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 2), (2, 2), (3, 3), (4, 2), (4, 2)]


def test_repeated_ids_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "a b c d e"), (3, None)]
    got = near_document_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == [(1, 1), (1, 1), (2, 1), (3, 3), (None, None)]
    none = near_document_groups(spark.createDataFrame([], "doc_id long, text string"))
    assert none.count() == 0
