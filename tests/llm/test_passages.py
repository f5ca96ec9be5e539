"""Passage removal against a comparison of every window."""

from __future__ import annotations

import random
import re

import pytest

from carelens.llm.passages import remove_repeated_passages


def brute_force(rows, width=13):
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in rows}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - width + 1):
            first.setdefault(tuple(words[doc][i:i + width]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - width + 1):
            if first[tuple(own[i:i + width])] < doc:
                gone.update(range(i, i + width))
        out[doc] = len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)
    return out


@pytest.mark.parametrize("slots", [1 << 16, 1 << 20])
def test_equals_brute_force(spark, odd_texts, slots):
    rnd = random.Random(slots)
    passages = [" ".join(str(rnd.randrange(500)) for _ in range(n)) for n in (12, 13, 14, 40, 90)]
    rows = list(enumerate(odd_texts))
    for i in range(120):
        parts = [rnd.choice([*passages, " ".join(str(rnd.randrange(500)) for _ in range(rnd.randrange(30)))])
                 for _ in range(rnd.randrange(6))]
        rows.append((100 + 3 * i, rnd.choice([" ", "\n\t"]).join(parts)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, own string").repartition(5)
    got = remove_repeated_passages(docs, slots=slots).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute_force(rows)


def test_repeated_ids_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(20)))
    rows = [(None, text), (2, text), (2, text), (3, text), (3, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), slots=1 << 16).collect()
    assert sorted(((r.doc_id, r.n_removed) for r in got), key=str) == [(2, 0), (2, 0), (3, 0), (3, 20), (None, 0)]
    none = remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), slots=1 << 16)
    assert none.count() == 0
