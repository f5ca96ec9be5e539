"""Scoring documents by how much better a target language model predicts them than a background one.

Plan
----
* Texts are read once. Tasks store their documents in blocks, in which each word is a small number.
* Words are counted over all blocks. Tasks share the counts of the most frequent ones; others are joined to the
  blocks that hold them.
* A block sends its different word pairs and their counts to slices of the hash range. A slice adds them up and tells
  each block what all others hold. So the shuffles carry each pair once a block, however often it occurs, and no text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.words import Memo, broadcast_if_small, hash_runs, map_batches
from carelens.sources.sinks import materialize

UNKNOWN, START = 0, 1
# A word seen less often shares one entry with all such words.
LEAST = 3
# Words and start marks after which a block is full; bounds the memory of a task.
BLOCK_WORDS = 1 << 20
_HASHES = Memo(xxhash.xxh64_digest)


def word_keys(text: str | None) -> np.ndarray:
    """A start mark, then the 64-bit hash of each lower-cased word."""
    words = text.lower().encode("utf-8", "surrogatepass").split() if text else []
    return np.concatenate([[START], np.frombuffer(_HASHES.joined(words), np.int64)])


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    both = np.stack([first, second], axis=1).ravel()
    return hash_runs(both.view(np.uint64) + np.uint64(1), 2)[::2].view(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes: all first ones, then all second ones and so on, as the high ones are mostly 0."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _repeats(values: np.ndarray) -> np.ndarray:
    """How often each value occurs among all."""
    at, _ = pd.factorize(values)
    return np.bincount(at)[at]


@dataclass
class Counts:
    """Background and target counts (two rows) of sorted keys."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, table: np.ndarray) -> Counts:
        """From rows of key, background count and target count."""
        table = table[np.argsort(table[:, 0])]
        return cls(table[:, 0].copy(), table[:, 1:].T.copy())

    def find(self, keys: np.ndarray, rest: list[int] | None = None) -> np.ndarray:
        """Counts of ``keys``, 0 where absent; ``rest`` lists key, background and target count of further keys."""
        if not len(self.keys):
            found = np.zeros((2, len(keys)), np.int64)
        else:
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.counts[:, at] * (self.keys[at] == keys)
        return found + Counts.of(np.array(rest, np.int64).reshape(-1, 3)).find(keys) if rest else found


class Block:
    """Documents of one kind (in the target or not) as one run of vocabulary entries; rare words share an entry."""

    def __init__(self, words: Counts, sizes: bytes, tokens: bytes, keys: bytes, rest: list[int] | None):
        self.sizes = np.frombuffer(sizes, np.int32)
        keys = np.frombuffer(keys, np.int64)
        self.word_counts = words.find(keys, rest)
        rare = self.word_counts[0] == 0
        self.word_counts[:, rare] = words.find(np.array([UNKNOWN]))
        entry = np.where(rare, rare.argmax(), np.arange(len(keys)))
        self.tokens = entry[_unpacked(tokens, np.int32, self.sizes.sum())]
        self.docs = np.repeat(np.arange(len(self.sizes)), self.sizes)
        # All but the start marks, each of which begins a document.
        said = np.ones(len(self.tokens), bool)
        said[self.sizes.cumsum() - self.sizes] = False
        self.said = np.flatnonzero(said)
        pairs_at, pairs = pd.factorize(self.tokens[self.said - 1] * len(keys) + self.tokens[self.said])
        ids = np.where(rare, UNKNOWN, keys)
        pairs = pair_keys(ids[pairs // len(keys)], ids[pairs % len(keys)])
        order = np.argsort(pairs.view(np.uint64))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        # The different pairs by rising hash, how often each occurs, and which one ends at each word.
        self.pairs, self.pairs_at = pairs[order], place[pairs_at]
        self.pair_counts = np.bincount(self.pairs_at, minlength=len(order))

    @classmethod
    def of(cls, words: Counts, row: dict) -> Block:
        return cls(words, *(row[c] for c in ("sizes", "tokens", "words", "rest")))

    def cuts(self, slices: int) -> np.ndarray:
        """Where each of so many equal slices of the hash range begins among the pairs, and the end."""
        bounds = np.array([(at << 64) // slices for at in range(1, slices)], np.uint64)
        return np.r_[0, np.searchsorted(self.pairs.view(np.uint64), bounds), len(self.pairs)]


@dataclass
class ModelPair:
    """A background and a target model over one vocabulary."""

    words: Counts
    totals: np.ndarray
    entries: int
    weight: float = 20.0

    def losses(self, block: Block, in_target: bool, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words of each document, and the mean target and background loss of a word in nats.

        ``elsewhere`` has the background and target counts of the block's pairs in all other blocks. A text's own
        counts are taken out first, so that no model has seen what it scores.
        """
        said, docs, count = block.said, block.docs, block.sizes - 1
        own_words = _repeats(docs * len(block.word_counts[0]) + block.tokens)
        own_pairs = _repeats(docs[said] * len(block.pairs) + block.pairs_at)
        loss = []
        for model, seen in ((1, in_target), (0, True)):
            words = np.maximum(block.word_counts[model][block.tokens] - seen * own_words, 0)
            both = (elsewhere[model] + seen * block.pair_counts)[block.pairs_at] - seen * own_pairs
            total = np.maximum(self.totals[model] - seen * block.sizes, 0)[docs[said]]
            alone = (words[said] + 1) / (total + self.entries)
            chance = (both + self.weight * alone) / (np.maximum(words[said - 1], both) + self.weight)
            loss.append(np.bincount(docs[said], -np.log(chance), len(count)) / np.maximum(count, 1))
        return count, *loss


def _long_batches(names: list[str], columns: list[np.ndarray], size: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(columns[0]), size):
        yield pa.RecordBatch.from_arrays([pa.array(c[start:start + size], pa.int64()) for c in columns], names)


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Store ``rows`` of ``in_target, id, text`` in blocks: ids, words a document, numbered words and their hashes."""
    def packed(good, held, kind):
        ids, keys = zip(*held, strict=True)
        tokens, words = pd.factorize(np.concatenate(keys))
        sizes = np.array([len(k) for k in keys], np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array([good]), pa.array([ids], pa.list_(kind)), pa.array([sizes.tobytes()]), pa.array([_packed(tokens.astype(np.int32))]),
             pa.array([words.tobytes()])], ["in_target", "ids", "sizes", "tokens", "words"])

    def run(batches):
        held, size, kind = {True: [], False: []}, {True: 0, False: 0}, None
        for batch in batches:
            kind = batch.schema.field("id").type
            for start in range(0, batch.num_rows, 256):
                for good, doc, text in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True):
                    held[good].append((doc, word_keys(text)))
                    size[good] += len(held[good][-1][1])
                    if size[good] >= BLOCK_WORDS:
                        yield packed(good, held[good], kind)
                        held[good], size[good] = [], 0
        for good, some in held.items():
            if some:
                yield packed(good, some, kind)

    kind = rows.schema["id"].dataType.simpleString()
    blocks = map_batches(rows.select("in_target", "id", "text"), run,
                         f"in_target boolean, ids array<{kind}>, sizes binary, tokens binary, words binary")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _words_of(sizes: bytes, tokens: bytes, words: bytes) -> np.ndarray:
    return np.frombuffer(words, np.int64)[_unpacked(tokens, np.int32, np.frombuffer(sizes, np.int32).sum())]


def _totals(rows: DataFrame, keys_of: Callable[..., np.ndarray], buffer: int = 1 << 21) -> DataFrame:
    """Stored ``key, n, good``: how often each key occurs in all rows and in those of the target.

    ``keys_of`` gets all columns but the first, ``in_target``. Tasks add up their keys before they send them.
    """
    def merged(held):
        at, keys = pd.factorize(np.concatenate([k for k, _ in held]))
        good = np.repeat([g for _, g in held], [len(k) for k, _ in held])
        return _long_batches(["key", "n", "good"], [keys, np.bincount(at), np.bincount(at, weights=good).astype(np.int64)])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for good, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append((keys_of(*values), good))
                size += len(held[-1][0])
                if size >= buffer:
                    yield from merged(held)
                    held, size = [], 0
        if size:
            yield from merged(held)

    found = map_batches(rows, run, "key long, n long, good long")
    return materialize(found.groupBy("key").agg(F.sum("n").alias("n"), F.sum("good").alias("good")))


def _frequent(table: DataFrame, most: int) -> tuple[np.ndarray, DataFrame | None]:
    """The at most ``most`` most frequent keys as an array, and a table of the others, if any."""
    sizes = sorted(map(tuple, table.groupBy("n").agg(F.count("*")).collect()), reverse=True)
    held = np.cumsum([size for _, size in sizes])
    fits = int((held <= most).sum())
    limit = sizes[fits - 1][0] if fits else (sizes[0][0] + 1 if sizes else 0)
    top = table.where(F.col("n") >= limit).select("key", "n", "good").toArrow()
    top = np.stack([c.to_numpy() for c in top.columns], axis=1).astype(np.int64).reshape(-1, 3)
    return top, table.where(F.col("n") < limit) if fits < len(sizes) else None


def _with_rest(blocks: DataFrame, rest: DataFrame | None, model) -> DataFrame:
    """Add to each block, as ``rest``, the counts from ``rest`` for those of its words that ``model`` doesn't hold."""
    if rest is None:
        return blocks.withColumn("rest", F.lit(None).cast("array<long>"))

    def run(batches):
        for batch in batches:
            for block, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys = np.frombuffer(words, np.int64)
                keys = keys[model.value.words.find(keys)[0] == 0]
                yield from _long_batches(["block", "key"], [np.full(len(keys), block), keys])

    # A block names a word once, so no key crowds a task.
    found = map_batches(blocks.select("block", "words"), run, "block long, key long").join(rest, "key")
    found = materialize(found.groupBy("block").agg(F.flatten(F.collect_list(F.array("key", "n", "good"))).alias("rest")))
    return blocks.join(found, "block", "left")


def _elsewhere(blocks: DataFrame, model, slices: int) -> DataFrame:
    """For each block and slice of the hash range, how often the block's pairs occur in all other blocks."""
    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                held = Block.of(model.value.words, row)
                cuts = held.cuts(slices)
                parts = [(at, slice(*cuts[at:at + 2])) for at in np.flatnonzero(np.diff(cuts))]
                if parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([at for at, _ in parts], pa.int32()), pa.array([row["block"]] * len(parts)), pa.array([row["in_target"]] * len(parts)),
                         pa.array([part.stop - part.start for _, part in parts], pa.int64()),
                         # Steps between sorted hashes are shorter than the hashes.
                         pa.array([_packed(np.diff(held.pairs[part], prepend=0)) for _, part in parts]),
                         pa.array([_packed(held.pair_counts[part]) for _, part in parts])],
                        ["slice", "block", "in_target", "size", "pairs", "n"])

    def add_up(rows: pa.Table) -> pa.Table:
        sizes = rows["size"].to_pylist()
        pairs = [_unpacked(p, np.int64, size).cumsum() for p, size in zip(rows["pairs"].to_pylist(), sizes, strict=True)]
        n = np.concatenate([_unpacked(c, np.int64, size) for c, size in zip(rows["n"].to_pylist(), sizes, strict=True)])
        at, _ = pd.factorize(np.concatenate(pairs))
        ends, counts = np.cumsum(sizes)[:-1], []
        for own in (n, n * np.repeat(rows["in_target"].to_numpy(), sizes)):
            others = np.bincount(at, own).astype(np.int64)[at] - own
            counts.append(pa.array([_packed(part) for part in np.split(others, ends)]))
        return pa.table([rows["slice"], rows["block"], *counts], ["slice", "block", "n", "good"])

    # All columns are taken, so that one shuffle of the blocks serves this step and the scoring.
    sent = map_batches(blocks, send, "slice int, block long, in_target boolean, size long, pairs binary, n binary")
    return sent.groupBy("slice").applyInArrow(add_up, "slice int, block long, n binary, good binary")


def score_by_models(docs: DataFrame, target_ids: DataFrame, *, id_col: str = "doc_id",
                    text_col: str = "text", most: int = 1_000_000) -> DataFrame:
    """Cross-entropy difference of every document between a target and a background model.

    ``target_ids`` names the documents that the target model learns from; the
    background model learns from all. Both are word-pair models with the same
    vocabulary and smoothing, counted over the whole corpus. Every word and pair has
    a count of its own: tasks share those of the ``most`` most frequent words, and
    all others are brought to the documents that hold them.

    Returns ``id_col, n_words, target_loss, background_loss, score`` for every
    row. ``score`` is the mean of the per-word loss differences: the lower, the
    closer the text is to the target. Texts that are null or without words score 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    good = target_ids.select(F.col(id_col).alias("good")).where("good is not null").distinct()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = _in_blocks(docs.join(broadcast_if_small(good), F.col("id") == F.col("good"), "left").select(
        F.col("good").isNotNull().alias("in_target"), "id", "text"))

    table = _totals(blocks.select("in_target", "sizes", "tokens", "words"), _words_of)
    known = (F.col("n") >= LEAST) & (F.col("key") != START)
    rare = ~known & (F.col("key") != START)
    sums = table.agg(*(F.coalesce(F.sum(F.when(which, F.col(c))), F.lit(0)) for which in (F.lit(True), rare, F.col("key") == START)
                       for c in ("n", "good")), F.count(F.when(known, 1))).first()
    top, rest = _frequent(table.where(known), most)
    words = Counts.of(np.vstack([top, [UNKNOWN, *sums[2:4]], [START, *sums[4:6]]]).astype(np.int64))
    model = docs.sparkSession.sparkContext.broadcast(ModelPair(words, np.array(sums[:2], np.float64), sums[6] + 2))

    blocks = _with_rest(blocks, rest, model)
    # A slice gets about as many pairs as two blocks hold, so its memory doesn't grow with the corpus.
    slices = max(64, blocks.count() // 2)

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        block = Block.of(model.value.words, row)
        sizes, found = np.diff(block.cuts(slices)), found.sort_by("slice")
        counts = [[_unpacked(c, np.int64, sizes[at]) for at, c in zip(found["slice"].to_pylist(), found[name].to_pylist(), strict=True)]
                  for name in ("n", "good")]
        elsewhere = np.array([np.concatenate([np.zeros(0, np.int64), *parts]) for parts in counts])
        count, target, background = model.value.losses(block, row["in_target"], elsewhere)
        return pa.table([rows["ids"].combine_chunks().flatten(), pa.array(count, pa.int64()), target, background, target - background],
                        [id_col, "n_words", "target_loss", "background_loss", "score"])

    return blocks.groupBy("block").cogroup(_elsewhere(blocks, model, slices).groupBy("block")).applyInArrow(
        score, f"`{id_col}` {kind}, n_words long, target_loss double, background_loss double, score double")
