"""Exact n-gram Jaccard join of documents, reported as connected groups.

Three facts keep the join small without losing a link:

* linked sets share most of their shingles, so a document with too few
  shingles that also occur elsewhere has no partner. This is tested first on
  the smallest fifth of each set (by hash) and then on whole sets;
* in an order from rare to common, linked sets share one of their first few
  shingles, so only documents connected through those can be linked;
* inside such a cluster, sets of similar size meet in blocks. Index lists of a
  block are read once per set, and a set that resembles the one before it only
  corrects that one's answers for the shingles that differ.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import carelens
from carelens.llm.hash_counts import may_repeat, repeated_items
from carelens.llm.words import broadcast_if_small, hash_runs, hash_words, map_rows, split_words
from carelens.operators.components import connected_components
from carelens.sources.sinks import materialize

BLOCK = 64


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a lower-cased text (A-Z only)."""
    hashes = hash_words([w.lower() for w in split_words(text)])
    if not len(hashes):
        return np.zeros(0, np.int64)
    return np.unique(hash_runs(hashes, min(width, len(hashes))).view(np.int64))


def _repeated(entries: DataFrame) -> DataFrame:
    """Shingles of ``(id, h)`` rows that more than one row holds, with that number."""
    return entries.groupBy("h").agg(F.count("*").alias("df")).where("df > 1")


def links_in_block(tokens: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Boolean matrix of linked sets; ``tokens`` may leave out shingles that no other set has."""
    count = len(tokens)
    _, flat = np.unique(np.concatenate(tokens), return_inverse=True)
    owner = np.repeat(np.arange(count), [len(t) for t in tokens])
    lists = np.argsort(flat, kind="stable")
    ends = np.cumsum(np.bincount(flat))
    starts = np.concatenate([[0], ends[:-1]])
    own = np.split(flat, np.cumsum([len(t) for t in tokens])[:-1])
    posting = owner[lists]

    def answers(ids: np.ndarray) -> np.ndarray:
        lengths = ends[ids] - starts[ids]
        at = np.repeat(starts[ids] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(posting[at], minlength=count)

    linked = np.zeros((count, count), bool)
    shared, before = np.zeros(count, np.int64), np.zeros(0, flat.dtype)
    for at in range(count):
        added = np.setdiff1d(own[at], before, assume_unique=True)
        gone = np.setdiff1d(before, own[at], assume_unique=True)
        if len(added) + len(gone) < len(own[at]):
            shared = shared + answers(added) - answers(gone)
        else:
            shared = answers(own[at])
        before = own[at]
        linked[at] = 100 * shared >= percent * (sizes[at] + sizes - shared)
    return linked


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest index it reaches."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, label, len(label)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def _linked_pairs(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Edges ``u, v`` that connect what is linked among sets ``id, tokens`` of a cluster ``id, n, cluster``."""
    rows = clusters.withColumn("band", F.floor(F.log("n") / math.log(100 / percent)).cast("int"))
    blocks = rows.groupBy("cluster", "band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    maps = blocks.groupBy("cluster").agg(
        F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("blocks"))
    # A linked set is at most one size band away; each pair of blocks in reach is one group.
    rows = rows.join(maps, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.element_at("blocks", F.col("band"))).cast("int"))
    meets = F.expr("""flatten(transform(array(band - 1, band, band + 1), b -> if(blocks[b] is null,
        cast(array() as array<struct<b1:int,i1:int,b2:int,i2:int>>),
        transform(sequence(0, blocks[b] - 1), j -> if(struct(band, block) <= struct(b, j),
            named_struct('b1', band, 'i1', block, 'b2', b, 'i2', j),
            named_struct('b1', b, 'i1', j, 'b2', band, 'i2', block))))))""")
    rows = rows.select("cluster", "id", "n", F.explode(meets).alias("pair")).join(sets, "id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n", "id"])
        ids = group["id"].to_numpy()
        label = smallest_linked(links_in_block(list(group["tokens"]), group["n"].to_numpy(), percent))
        moved = label != np.arange(len(label))
        return pd.DataFrame({"u": ids[moved], "v": ids[label[moved]]})

    return rows.groupBy("cluster", "pair").applyInPandas(compare, "u long, v long")


def near_document_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 4, percent: int = 85, head_percent: int = 20) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``id_col, n_shingles, component_id`` for every input row, where
    ``component_id`` is the smallest id reachable by links. Texts that are null
    or hold no word have an empty set and no links. Rows that share an id count
    as one document with the links of all of them; a null id is linked with
    nothing. Other columns are ignored. Sets are compared by 64-bit hashes.

    A cluster of near copies costs time in proportion to the square of its
    number of *different* texts, spread over blocks of 64; identical sets are
    merged before.
    """
    carelens.ship_to_executors(docs.sparkSession)

    def head(text):
        """Size and identity of a text's set, and its smallest shingles."""
        found = shingles(text, width)
        n = len(found)
        content = int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)
        return n, content, found[:max(-(-head_percent * n // 100), n + (-percent * n // 100) + 1) if n else 0]

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Most shingles occur once. Leaving those out here keeps them out of all shuffles.
    often = docs.sparkSession.sparkContext.broadcast(
        repeated_items(docs.where("id is not null").select("text"), lambda text: head(text)[2]))

    def known_head(doc, text):
        n, content, found = head(text)
        return doc, n, content, found[may_repeat(often.value, found)]

    heads = materialize(map_rows(docs, ["id", "text"], "id long, n long, content long, head array<long>", known_head))
    known = heads.where("id is not null").select("id", "n", "content")
    entries = heads.where("id is not null").select("id", F.explode("head").alias("h"))
    spare = (head_percent - (100 - percent)) / 100
    found = entries.join(_repeated(entries), "h").groupBy("id").agg(F.count("*").alias("found"))
    hopeful = materialize(known.join(found, "id").where(
        F.col("found") >= F.greatest(F.lit(1), F.ceil(F.lit(spare) * F.col("n") - 1e-6))).drop("found").distinct())
    firsts = materialize(hopeful.groupBy("content").agg(F.min("id").alias("first"), F.min("n").alias("n")))

    # From here on, sets stand for themselves: equal ones are one, and texts that share an id stay apart.
    chosen = broadcast_if_small(firsts.select(F.col("first").alias("id")).distinct())
    sets = materialize(map_rows(docs.join(chosen, "id", "left_semi"), ["text"], "id long, tokens array<long>",
                                lambda text: (head(text)[1], shingles(text, width))))
    entries = sets.select("id", F.explode("tokens").alias("h"))
    # One number names a shingle and puts rare ones first: up to 127 holders in the top byte, then its hash.
    code = F.shiftleft(F.least("df", F.lit(127)), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64("h"), 8))
    shared = entries.join(_repeated(entries), "h").groupBy("id").agg(F.sort_array(F.collect_set(code)).alias("tokens"))
    shared = materialize(shared.join(firsts.select(F.col("content").alias("id"), "n"), "id")
                         .where(100 * F.size("tokens") >= percent * F.col("n")))
    # Shingles without a second holder would come first of all; they are already left out.
    first_few = F.expr(f"slice(tokens, 1, cast(size(tokens) - ceil({percent} * n / 100) + 1 as int))")
    rare = shared.select("id", F.explode(first_few).alias("h"))
    near = connected_components(
        rare.join(rare.groupBy("h").agg(F.min("id").alias("low")), "h").select("id", "low"), "id", "low")
    clusters = shared.select("id", "n").join(near, F.col("id") == F.col("node")).select(
        "id", "n", F.col("component").alias("cluster"))
    edges = _linked_pairs(shared.select("id", "tokens"), clusters, percent)
    for end in ("u", "v"):
        edges = edges.join(firsts.select(F.col("content").alias(end), F.col("first").alias(f"{end}_id")), end)
    same = hopeful.join(firsts.select("content", "first"), "content").select("id", "first")
    groups = connected_components(edges.select("u_id", "v_id").union(same), "u_id", "v_id")
    return (heads.join(groups, heads["id"] == groups["node"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
