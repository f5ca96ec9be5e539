"""Exact ranked search for the words of many queries over all documents.

Documents are dealt into blocks, each with an index of the query terms it holds. In a block,
the short index lists of a query are added up first (term at a time). Their sums then act as
one more list beside the long ones, and documents are visited in the lists that could still
lift one into the result; the other lists are only asked about documents that are close
enough (document at a time). Bounds on what each list can add decide both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from carelens.llm.words import map_batches
from carelens.sources.sinks import materialize

# Lists that hold fewer than this share of a block's documents are short.
SHORT = 1 / 16
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters, with A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


@dataclass
class Block:
    """The documents of a block in the order of their ids, and where each term occurs among them."""

    lengths: np.ndarray
    numbers: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, found: list[np.ndarray], lengths: list[int]) -> Block:
        """From the number of every known term of each document, with repeats."""
        doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
        keys, times = np.unique(np.concatenate(found).astype(np.int64) * len(found) + doc, return_counts=True)
        numbers, sizes = np.unique(keys // len(found), return_counts=True)
        return cls(np.array(lengths, np.int64), numbers.astype(np.int32), np.cumsum(sizes, dtype=np.int64),
                   (keys % len(found)).astype(np.int32), times.astype(np.int32))

    def packed(self) -> list[bytes]:
        return [part.tobytes() for part in (self.lengths, self.numbers, self.ends, self.docs, self.times)]

    @classmethod
    def unpacked(cls, parts: list[bytes]) -> Block:
        return cls(*[np.frombuffer(part, kind) for part, kind in zip(parts, "q i q i i".split(), strict=True)])


@dataclass
class Scores:
    """What each index list of a block adds to the score of its documents."""

    block: Block
    parts: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, block: Block, weights: np.ndarray, total_docs: int, total_terms: int) -> Scores:
        long = 100 - 90 + 90 * block.lengths * total_docs // total_terms
        times = block.times.astype(np.int64)
        sizes = np.diff(block.ends, prepend=0)
        parts = 1_000_000_000 * times // (1000 * times + 8 * long[block.docs])
        parts *= np.repeat(weights[block.numbers], sizes)
        return cls(block, parts, np.maximum.reduceat(parts, block.ends - sizes) if len(sizes) else parts)

    def lists(self, query: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Bound, documents and scores of each term of ``query`` that the block holds."""
        at, ends = np.flatnonzero(np.isin(self.block.numbers, query)), self.block.ends
        return [(int(self.most[i]), self.block.docs[slice(ends[i - 1] if i else 0, ends[i])],
                 self.parts[slice(ends[i - 1] if i else 0, ends[i])]) for i in at.tolist()]


def summed(lists: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Add up several lists into one, which again has a bound."""
    if len(lists) == 1:
        return lists[0]
    docs = np.concatenate([docs for _, docs, _ in lists])
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    sums = np.add.reduceat(np.concatenate([parts for *_, parts in lists])[order], first)
    return int(sums.max()), docs[first], sums


def best_in_block(scores: Scores, query: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents of a block and their scores, best first; those below ``least`` may be missing."""
    lists = scores.lists(query)
    is_short = len(scores.block.lengths) * SHORT
    short = [entry for entry in lists if len(entry[1]) < is_short]
    lists = [entry for entry in lists if len(entry[1]) >= is_short] + ([summed(short)] if short else [])
    lists.sort(key=lambda entry: entry[0])
    reach = np.cumsum([bound for bound, *_ in lists])
    # A document found only in the lists before this one can't reach the result.
    start = int(np.searchsorted(reach, least))
    if start == len(lists):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    _, docs, sums = summed(lists[start:])
    for at in range(start - 1, -1, -1):
        close = sums + reach[at] >= least
        docs, sums = docs[close], sums[close]
        if not len(docs):
            break
        _, others, parts = lists[at]
        where = np.minimum(np.searchsorted(others, docs), len(others) - 1)
        sums = sums + parts[where] * (others[where] == docs)
    enough = sums >= least
    docs, sums = docs[enough], sums[enough]
    if len(sums) > k:
        enough = sums >= np.partition(sums, len(sums) - k)[len(sums) - k]
        docs, sums = docs[enough], sums[enough]
    order = np.lexsort((docs, -sums))[:k]
    return docs[order], sums[order]


def _index(docs: DataFrame, vocabulary: dict[bytes, int], most: int) -> DataFrame:
    """Store a row for each block of at most about ``most`` known terms: ids, packed index, documents and terms in all."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["id"].dataType
    ids_type = pa.list_(to_arrow_type(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, total_docs, total_terms = [], 0, 0, 0

        def row() -> pa.RecordBatch:
            held.sort(key=lambda doc: (doc[0] is None, doc[0] if doc[0] is not None else 0))
            packed = Block.of([f for *_, f in held], [n for _, n, _ in held]).packed() if held else []
            return pa.RecordBatch.from_arrays(
                [pa.array([[doc for doc, *_ in held]], ids_type), pa.array([packed], pa.list_(pa.binary())),
                 pa.array([total_docs], pa.int64()), pa.array([total_terms], pa.int64())], ["ids", "packed", "docs", "terms"])

        number = shared.value.get
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                words = terms(text.as_py())
                found = np.array([n for n in map(number, words) if n is not None], np.int32)
                total_docs, total_terms = total_docs + bool(words), total_terms + len(words)
                if len(found):
                    held.append((doc.as_py(), len(words), found))
                    size += len(found)
                if size >= most:
                    yield row()
                    held, size, total_docs, total_terms = [], 0, 0, 0
        if total_docs:
            yield row()

    return materialize(map_batches(docs, run, f"ids array<{kind.simpleString()}>, packed array<binary>, docs long, terms long"))


def _weights(index: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """Weight of each term by the share of documents with it, and the documents and terms of the whole table."""
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                if packed:
                    block = Block.unpacked(packed)
                    total[block.numbers] += np.diff(block.ends, prepend=0)
        yield pa.RecordBatch.from_pydict({"number": np.flatnonzero(total), "held": total[total > 0]})

    total_docs, total_terms = index.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    held = dict(map_batches(index.select("packed"), holders, "number long, held long").groupBy("number").agg(F.sum("held")).collect())
    weights = [math.floor(1000 * math.log((2 * total_docs + 2) / (2 * held.get(n, 0) + 1))) for n in range(size)]
    return np.array(weights, np.int64), total_docs, total_terms


def _search(docs: DataFrame, queries: list[tuple[object, list[bytes]]], query_type: str, k: int, most: int) -> DataFrame:
    """Rank ``docs`` for a few queries, given by their ids and different terms."""
    vocabulary = {term: n for n, term in enumerate(sorted({term for _, own in queries for term in own}))}
    index = _index(docs, vocabulary, most)
    weights, total_docs, total_terms = _weights(index, len(vocabulary))
    asked = [np.array(sorted(vocabulary[term] for term in own), np.int32) for _, own in queries]
    shared = docs.sparkSession.sparkContext.broadcast((asked, weights))
    doc_type = docs.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        best: list[list[tuple]] = [[] for _ in asked]
        for batch in batches:
            for ids, packed in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                if not packed:
                    continue
                scores = Scores.of(Block.unpacked(packed), weights, total_docs, total_terms)
                for at, query in enumerate(asked):
                    full = len(best[at]) == k
                    found, sums = best_in_block(scores, query, k, max(-best[at][-1][0], 1) if full else 1)
                    names = ids.values.take(pa.array(found)).to_pylist()
                    new = [(-score, name is None, name if name is not None else 0) for score, name in zip(sums.tolist(), names, strict=True)]
                    best[at] = sorted(best[at] + new)[:k] if new else best[at]
        rows = [(at, None if missing else name, -score) for at, own in enumerate(best) for score, missing, name in own]
        if rows:
            numbers, names, sums = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(names, to_arrow_type(doc_type)),
                                              pa.array(sums, pa.int64())], ["query", "id", "score"])

    found = map_batches(index.select("ids", "packed"), run, f"query int, id {doc_type.simpleString()}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(n, name) for n, (name, _) in enumerate(queries)], f"query int, name {query_type}")
    return found.join(F.broadcast(names), "query").select("name", "rank", "id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text", k: int = 10,
                     terms_at_once: int = 1_000_000, block_terms: int = 1_000_000) -> DataFrame:
    """Return the ``k`` best documents of each query: ``query_id_col, rank, id_col, score``.

    A document's score adds up, for each different term of the query, a weight that grows with the term's rarity
    times a saturating share that falls with the document's length (BM25 in whole numbers). Only scores above 0
    count; equal scores go to the smaller document id, and a missing id comes last.

    Rows of ``queries`` that share an id, or have none, are one query with the terms of all of them. Null texts have no
    terms. Every row of ``docs`` is a document of its own. Other columns are ignored.

    Queries are asked together, up to ``terms_at_once`` terms in each pass over the documents, so that what tasks
    receive stays small however many queries there are. ``block_terms`` bounds the memory for one index block.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = queries.schema[query_id_col].dataType

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(text.as_py()))) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], ["query", "terms"])

    asked = map_batches(queries.select(F.col(query_id_col).alias("query"), F.col(query_text_col).alias("text")), split,
                        f"query {kind.simpleString()}, terms array<binary>")
    asked = materialize(asked.select("query", F.explode("terms").alias("term")).distinct())
    passes = -(-asked.count() // terms_at_once)
    result = None
    for at in range(passes):
        own: dict[object, list[bytes]] = {}
        for query, term in asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == at).collect():
            own.setdefault(query, []).append(bytes(term))
        if own:
            found = _search(docs, list(own.items()), kind.simpleString(), k, block_terms)
            result = found if result is None else result.union(found)
    if result is None:
        result = docs.sparkSession.createDataFrame(
            [], f"name {kind.simpleString()}, rank int, id {docs.schema['id'].dataType.simpleString()}, score long")
    return result.toDF(query_id_col, "rank", id_col, "score")
