"""Ranked search against scoring every document, and against SQL."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest

from carelens.llm import lexical_search, queries
from carelens.llm.lexical_search import Block, Scores, best_in_block, search_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def rank_all(docs, items, k):
    """Score every document for every item; documents are (id, text)."""
    found = [(doc, Counter(words)) for doc, text in docs if (words := words_of(text))]
    total = sum(sum(words.values()) for _, words in found)
    held = Counter(term for _, words in found for term in words)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(words_of(text))
    out = []
    for item, own in asked.items():
        scores = []
        for doc, words in found:
            long = 10 + 90 * sum(words.values()) * len(found) // total
            score = sum(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * words[t] // (1000 * words[t] + 8 * long)) for t in own if t in words)
            scores += [(-score, doc is None, doc or 0)] if score else []
        out += [(item, rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


@pytest.mark.parametrize(("at_once", "block"), [(1_000_000, 1_000_000), (30, 200)])
def test_search_equals_scoring_every_document(spark, odd_texts, at_once, block):
    rnd = random.Random(2)
    vocabulary = ["The", "of", "é", "x1", *[f"w{i}" for i in range(80)]]
    odds = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = list(enumerate(odd_texts)) + [
        (100 + i, "-".join(rnd.choices(vocabulary, odds, k=rnd.randint(1, 60)))) for i in range(300)]
    docs += [docs[-1], (None, docs[-1][1]), (None, "of of"), *[(1000 + i, docs[20][1]) for i in range(40)]]
    items = [(i, " ".join(rnd.choices(vocabulary, k=rnd.randint(1, 12)))) for i in range(12)]
    items += [(1, "THE of"), (1, None), (None, "w5"), (50, ""), (51, "unheard"), (52, odd_texts[-1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as rank", "2 as score", "3 as item_id")
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "5 as doc_id", "'x' as query")
    found = search_documents(table, asked, terms_at_once=at_once, block_terms=block)
    assert in_order(map(tuple, found.collect())) == in_order(rank_all(docs, items, 10))


def test_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "one two"), ("a", "two one"), ("c", "three")], "doc_id string, text string")
    items = spark.createDataFrame([("q", "one")], "item_id string, text string")
    assert [(r.rank, r.doc_id) for r in search_documents(docs, items).orderBy("rank").collect()] == [(1, "a"), (2, "b")]
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_documents_out_of_reach_are_skipped(monkeypatch):
    # Term 0 is in every document, term 1 only in three; those already fill the result.
    found = [np.array([0] + [1] * (doc in (7, 70, 700)), np.int32) for doc in range(1000)]
    scores = Scores.of(Block.of(found, [10] * 1000), np.array([1, 5000]), 1000, 10_000)
    seen = []
    monkeypatch.setattr(lexical_search, "summed", lambda lists, own=lexical_search.summed: seen.append(own(lists)) or seen[-1])
    docs, sums = best_in_block(scores, np.array([0, 1]), 3, least=1_000_000)
    assert docs.tolist() == [7, 70, 700] and len(set(sums.tolist())) == 1
    assert max(len(docs) for _, docs, _ in seen) == 3


def test_job_matches_sql(spark, data_root):
    folder = data_root / "sf0.01"
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"create view {name} as select * from read_parquet('{folder / name}.parquet')")
    want = con.execute(Path(lexical_search.__file__).with_suffix(".sql").read_text())
    got = queries.benchmark_search(spark, str(folder))
    assert [d[0] for d in want.description] == got.columns
    assert sorted(want.fetchall()) == sorted(map(tuple, got.collect()))
