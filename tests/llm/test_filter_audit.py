"""The filter audit against running every order of the filters one after another."""

from __future__ import annotations

import random
from itertools import permutations
from pathlib import Path

import duckdb

from carelens.llm import filter_audit, queries
from carelens.llm.filter_audit import audit_filters, later_copies


def run_in_order(docs, labels):
    """Apply the five filters in each order; rows are (id, text, part)."""
    words = {i: (text or "").encode("utf-8", "surrogatepass").split() for i, (_, text, _) in enumerate(docs)}
    fails = {}
    for i, (doc, text, _) in enumerate(docs):
        text = text or ""
        copy = any(d is not None and doc is not None and d < doc and (t or "") == text for d, t, _ in docs)
        tests = {"A": len(words[i]) < 50, "B": 100 * len(set(words[i])) < 65 * len(words[i]),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text), "E": copy}
        fails[i] = {name for name, failed in tests.items() if failed}
    out = {}
    for part in {p or "" for *_, p in docs}:
        own = [i for i, (*_, p) in enumerate(docs) if (p or "") == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                removed = {i for i in left if name in fails[i]}
                left -= removed
                marks = [labels.get(docs[i][0], (0, 0)) for i in removed]
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in fails[i] for i in own) - len(removed),
                    sum(fails[i] == {name} for i in own), sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)]
    totals = {}
    for (part, order, step), row in out.items():
        key = part, order[step - 1]
        totals[key] = totals.get(key, 0) + row[1]
    return {(*key, *row, totals[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_audit_equals_running_every_order(spark, odd_texts):
    rnd = random.Random(1)
    # Made-up words, some of them shouted or marked, so that every filter has work.
    words = ["ab", "cd", "Ef", "GH", "x#", *[f"w{i}" for i in range(60)]]
    texts = [*odd_texts, *[" ".join(rnd.choices(words[:rnd.choice([4, 65])], k=rnd.randint(1, 120))) for _ in range(40)]]
    rows = [(i, rnd.choice(texts), rnd.choice(["s1", "s2", None])) for i in range(150)]
    rows += [(3, *rows[3][1:]), (None, texts[-1], "s1"), (None, None, None)]
    labels = {i: (rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 150, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    known = spark.createDataFrame([(i, *mark) for i, mark in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    crowded = docs.selectExpr("*", "1 as hash", "2 as part", "3 as n", "'x' as failed")
    assert {tuple(r) for r in audit_filters(crowded, known).collect()} == run_in_order(rows, labels)
    assert audit_filters(docs.limit(0), known).count() == 0


def test_large_groups_of_copies_are_split(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "GROUP", 10)
    docs = spark.range(500).selectExpr("id", "'' as part", "id % 2 as hash", "if(id = 77, 'c', string(id % 2)) as text")
    found = {r["id"] for r in later_copies(docs, docs.select("hash")).collect()}
    assert found == set(range(2, 500)) - {77}


def test_job_matches_sql(spark, data_root):
    folder = data_root / "sf0.01"
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"create view {name} as select * from read_parquet('{folder / name}.parquet')")
    want = con.execute(Path(filter_audit.__file__).with_suffix(".sql").read_text())
    got = queries.filter_audit(spark, str(folder))
    assert [d[0] for d in want.description] == got.columns
    assert sorted(want.fetchall()) == sorted(map(tuple, got.collect()))
