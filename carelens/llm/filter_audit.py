"""What each filter of a chain removes, for every order in which the filters could run.

A text is judged by all filters at once: which of them it fails decides what happens to it
in any order. Texts with the same failures are counted together, and the orders are worked
out from those few counts.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.words import broadcast_if_small, map_rows, split_words
from carelens.sources.sinks import materialize

# One letter for each filter, and the texts that fail it.
RULES = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "has_marks",
}
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"
# Copies of one text are compared in groups of about this many rows.
GROUP = 1000


def text_statistics(text: str | None) -> tuple[int, int, int, int, bool]:
    """Words, different words, capitals from A to Z, characters, and whether a mark occurs."""
    text = text or ""
    raw, words = text.encode("utf-8", "surrogatepass"), split_words(text)
    return (len(words), len(set(words)), len(raw) - len(raw.translate(None, CAPITALS)), len(text),
            len(raw.translate(None, MARKS)) < len(raw))


def later_copies(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Rows ``id, part, hash, text`` whose text a smaller id also has; ``hashes`` holds the hash of every row."""
    repeated = materialize(hashes.groupBy("hash").agg(F.ceil(F.count("*") / GROUP).alias("groups"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"))
    rows = rows.where("id is not null").join(broadcast_if_small(repeated), "hash")
    firsts = rows.groupBy("hash", "text").agg(F.min("id").alias("first"), F.max("groups").alias("groups"))
    firsts = firsts.select("hash", "text", "first", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("id"), "groups"))
    same = [rows[c] == firsts[c] for c in ("hash", "group", "text")]
    return rows.join(firsts, [*same, rows["id"] > firsts["first"]], "left_semi").select("id", "part", "hash")


def audit_filters(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source", good_col: str = "quality", toxic_col: str = "toxic",
                  rules: dict[str, str] | None = None, copies: str = "E") -> DataFrame:
    """Count what every step of every order of the filters keeps and removes, for each part of ``docs``.

    ``rules`` maps one letter to a condition over ``text_statistics``; the filter ``copies`` fails texts that
    a smaller id also has, anywhere in the table. Returns a row per part, order and step:

    * ``kept`` after the step, ``removed`` by it, and ``redundant``: failing its filter, but removed before;
    * ``unique_fails``: failing no other filter;
    * ``good_lost``, ``toxic_lost``: removed by the step and labelled 1;
    * ``shapley``: what its filter removes, added up over all orders.

    A null text counts as empty, a null part as ''. Rows without an id are counted, but are copies of nothing and
    have no label. Rows with equal id and text are no copies of each other. Of several labels for an id, any 1
    counts. Other columns are ignored; an empty table gives no rows.
    """
    rules = RULES if rules is None else rules
    letters = "".join(rules) + copies
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", "part", F.xxhash64("text").alias("hash"), "text")
    found = map_rows(rows, rows.columns, f"id {kind}, part string, hash long, n_words long, n_distinct long,"
                     " n_capitals long, n_chars long, has_marks boolean",
                     lambda doc, part, code, text: (doc, part, code, *text_statistics(text)))
    failed = sum((F.when(F.expr(rule), 1 << at).otherwise(0) for at, rule in enumerate(rules.values())), F.lit(0))
    facts = materialize(found.select("id", "part", "hash", failed.alias("failed")))

    same = later_copies(rows, facts.select("hash"))
    marks = facts.withColumn("n", F.lit(1)).union(same.select("*", F.lit(1 << len(rules)), F.lit(0)))
    judged = materialize(marks.groupBy("id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n")))

    is_one = [F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in ((good_col, "good"), (toxic_col, "toxic"))]
    known = judged.join(labels.groupBy(F.col(id_col).alias("id")).agg(*is_one), "id")
    counts = judged.select("part", "failed", "n", F.lit(0).alias("good"), F.lit(0).alias("toxic")).union(
        known.select("part", "failed", F.lit(0), F.col("good") * F.col("n"), F.col("toxic") * F.col("n")))
    counts = counts.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    return _orders(counts, letters)


def _orders(counts: DataFrame, letters: str) -> DataFrame:
    """Work out every step of every order from the rows ``part, failed, n, good, toxic``, one per set of failures."""
    def total(what: str, condition: str):
        return F.expr(f"aggregate(filter(sets, s -> {condition}), 0L, (sum, s) -> sum + {what})")

    plan = []
    for order in permutations(letters):
        bits = [1 << letters.index(name) for name in order]
        plan += [{"filter_order": "".join(order), "step": at + 1, "own": own, "before": sum(bits[:at])} for at, own in enumerate(bits)]
    plan = F.from_json(F.lit(json.dumps(plan)), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    steps = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    steps = steps.select("*", F.inline(plan))
    fails, is_left = "s.failed & own > 0", "s.failed & before = 0"
    return steps.select(
        "part", "filter_order", "step",
        total("s.n", f"{is_left} and s.failed & own = 0").alias("kept"),
        total("s.n", f"{is_left} and {fails}").alias("removed"),
        total("s.n", f"{fails} and s.failed & before > 0").alias("redundant"),
        total("s.n", "s.failed = own").alias("unique_fails"),
        total("s.good", f"{is_left} and {fails}").alias("good_lost"),
        total("s.toxic", f"{is_left} and {fails}").alias("toxic_lost"),
        # Of the filters that a text fails, each comes first in the same number of orders.
        total(f"s.n * ({factorial(len(letters))} div bit_count(s.failed))", fails).alias("shapley"))
