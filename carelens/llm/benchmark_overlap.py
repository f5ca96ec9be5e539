"""Finding benchmark passages inside documents by winnowed fingerprints, with DataFrame functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.words import broadcast_if_small
from carelens.sources.sinks import materialize

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of ASCII letters, digits and any other non-ASCII characters; A to Z in lower case."""
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), _BETWEEN_WORDS), "")


def _with_hashes(df: DataFrame, text_col: str) -> DataFrame:
    words = df.withColumn("words", plain_words(F.col(text_col)))
    return words.withColumn("h", F.expr("transform(words, w -> xxhash64(w))")).drop("words", text_col)


def _runs(width: int) -> Column:
    """Hash of the ``width`` words from each position on; null where fewer follow."""
    rest = ", ".join(f"get(h, i + {k})" for k in range(width))
    return F.expr(f"transform(h, (x, i) -> if(i + {width} <= size(h), xxhash64({width}, {rest}), null))")


def _fingerprints(df: DataFrame, width: int) -> DataFrame:
    """Winnowing: rows ``at, mark, near`` for the smallest run hash of every window of ``width`` words.

    Two texts that share a window share its mark. ``near`` holds the hashes of
    the windows around ``at``, the first of which starts ``size(near) - 1`` words before it.
    """
    # Outer explodes: Spark would push a plain one's test for empty arrays down and recompute them for each word.
    run = (width + 1) // 2
    span = width - run + 1
    here = [f"get(lowest, j - {span - 1 - k})" for k in range(span)]
    lowest = ", ".join(f"get(runs, i + {k})" for k in range(span))
    near = ", ".join(f"get(windows, j - {span - 1 - k})" for k in range(span))
    return (df.withColumn("windows", _runs(width)).withColumn("runs", _runs(run)).drop("h")
            .withColumn("lowest", F.expr(f"transform(runs, (x, i) -> if(get(windows, i) is null, null, least({lowest})))"))
            .withColumn("found", F.expr(f"""filter(transform(runs, (x, j) -> if(x = greatest({", ".join(here)}),
                named_struct('at', j, 'mark', x, 'near', array({near})), null)), x -> x is not null)"""))
            .drop("windows", "runs", "lowest").withColumn("found", F.explode_outer("found"))
            .select("*", "found.*").drop("found"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", width: int = 10) -> DataFrame:
    """Return ``id, text_hash, n_hit, items`` for each document that holds a window of a benchmark item.

    A window is ``width`` consecutive words of an item, or all of a shorter
    item. Winnowed marks find where to look, which misses no shared window;
    windows around those places are then compared themselves. ``n_hit`` counts the words
    inside such windows, ``items`` lists the items as sorted strings; items without
    an id count as well, but are not listed. Rows are told apart by id and text, so
    repeated and missing ids do no harm.
    """
    items = _with_hashes(benchmark.select(F.col(item_col).cast("string").alias("item"),
                                          F.col(item_text_col).alias("text")), "text").where("size(h) > 0")
    items = materialize(items)
    texts = _with_hashes(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                     F.col(text_col).alias("text")), "text")
    long = items.where(F.size("h") >= width)
    marks = broadcast_if_small(materialize(_fingerprints(long, width).select("mark").distinct()))
    near = _fingerprints(texts, width).join(marks, "mark", "left_semi")
    places = [near.select("id", "text_hash", F.lit(width).alias("length"), (F.col("at") - F.size("near") + 1).alias("first"),
                          F.posexplode_outer("near"))
              .select("id", "text_hash", "length", (F.col("first") + F.col("pos")).alias("start"), F.col("col").alias("window"))]
    windows = [long.select("item", F.explode_outer(_runs(width)).alias("window"))]
    # Items shorter than a window are too short to winnow: every run of their length is looked up.
    for (length,) in items.where(F.size("h") < width).select(F.size("h")).distinct().collect():
        windows.append(items.where(F.size("h") == length).select("item", F.explode_outer(_runs(length)).alias("window")))
        places.append(texts.select("id", "text_hash", F.lit(length).alias("length"),
                                   F.posexplode_outer(_runs(length)).alias("start", "window")))
    union = lambda parts: parts[0] if len(parts) == 1 else parts[0].union(union(parts[1:]))
    windows = materialize(union(windows).where("window is not null").distinct())
    known = broadcast_if_small(materialize(windows.select("window").distinct()))
    found = materialize(union(places).where("window is not null").join(known, "window", "left_semi").distinct())
    row = ["id", "text_hash"]
    hit = found.groupBy(*row).agg(F.sort_array(F.collect_list(
        F.struct("start", (F.col("start") + F.col("length")).alias("stop")))).alias("spans"))
    hit = hit.select(*row, F.expr("""aggregate(spans, named_struct('done', 0, 'n', 0L), (a, s) -> named_struct(
        'done', greatest(a.done, s.stop), 'n', a.n + greatest(0, s.stop - greatest(a.done, s.start))), a -> a.n)""")
                     .alias("n_hit"))
    named = found.select(*row, "window").distinct().join(broadcast_if_small(windows), "window").groupBy(*row).agg(
        F.sort_array(F.collect_set("item")).alias("items"))
    same = F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.text_hash") == F.col("b.text_hash"))
    return materialize(hit.alias("a").join(named.alias("b"), same).select("a.*", "items"))


def _matches(id_col: str, text_col: str) -> Column:
    return F.col(id_col).eqNullSafe(F.col("id")) & (F.xxhash64(text_col) == F.col("text_hash"))


def mark_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                           **options) -> DataFrame:
    """Return ``id_col, n_words, n_hit, items, contaminated`` for every row; null and empty texts have no words."""
    hits = benchmark_hits(docs, benchmark, id_col=id_col, text_col=text_col, **options)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("own"))
    return texts.join(broadcast_if_small(hits), _matches("doc", "own"), "left").select(
        F.col("doc").alias(id_col), F.coalesce(F.size(plain_words(F.col("own"))), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def drop_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                           **options) -> DataFrame:
    """The rows of ``docs`` that hold no window of a benchmark item."""
    hits = benchmark_hits(docs, benchmark, id_col=id_col, text_col=text_col, **options).select("id", "text_hash")
    return docs.join(broadcast_if_small(hits), _matches(id_col, text_col), "left_anti")
