"""Benchmark overlap against a comparison of every window."""

from __future__ import annotations

import random
import re

from carelens.llm.benchmark_overlap import drop_benchmark_overlap, mark_benchmark_overlap


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(docs, items, width=10):
    windows = {}
    for item, text in items:
        own = words(text)
        n = min(width, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + n]), set()).update([] if item is None else [str(item)])
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if (items_here := windows.get(tuple(own[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= items_here
        out.append((doc, len(own), len(hit), sorted(found), bool(hit)))
    return out


def test_equals_brute_force(spark, odd_texts):
    rnd = random.Random(4)
    say = lambda n: " ".join(rnd.choice(["Éa", "b2", *map(str, range(60))]) for _ in range(n))
    items = [(i, say(rnd.choice([1, 3, 9, 10, 11, 12, 30, 50]))) for i in range(25)] + [(90, None), (91, " .,"), (None, "x y")]
    items += [(92, items[3][1]), (93, "la " * 15), (94, items[7][1] + " ! " + say(5))]
    docs = list(enumerate(odd_texts)) + [(None, items[4][1]), (None, "clean"), (7, items[4][1]), (7, items[4][1])]
    for i in range(150):
        parts = []
        for _ in range(rnd.randrange(5)):
            own = words(rnd.choice(items)[1])
            start = rnd.randrange(len(own)) if own else 0
            parts += [say(rnd.randrange(25)), " - ".join(own[start:start + rnd.randrange(8, 40)]).upper()]
        docs.append((100 + i, " ".join(parts)))
    docs.append((999, "La, " * 40))
    items.append((None, "an item without an id " * 3))
    docs.append((998, "Here: " + items[-1][1]))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_hit int").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in mark_benchmark_overlap(frame, bench).collect()]
    want = brute_force(docs, items)
    assert (998, 16, 15, [], True) in want
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = drop_benchmark_overlap(frame, bench)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((w[0] for w in want if not w[4]), key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = none.withColumnRenamed("doc_id", "item_id")
    assert mark_benchmark_overlap(none, bench).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert tuple(mark_benchmark_overlap(one, bench).first()) == (1, 2, 0, [], False)
