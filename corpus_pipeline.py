"""From raw documents to clean training tokens: each stage reads what the one before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.benchmark_overlap import drop_benchmark_overlap
from carelens.llm.language_id import identify_languages, learn_languages
from carelens.llm.near_documents import near_document_groups
from carelens.llm.pieces import default_model, encode_texts
from carelens.llm.surrogates import replace_personal_data, surrogate_key
from carelens.llm.words import broadcast_if_small
from carelens.sources.sinks import checkpoint_root, materialize
from carelens.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, which tells rows apart by id and text: ids may repeat or be missing."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows with these keys."""
    return docs.join(broadcast_if_small(materialize(keys.select("row_key").distinct())), "row_key", "left_anti").select(docs.columns)


def _one_of_each_key(docs: DataFrame) -> DataFrame:
    repeated = materialize(docs.groupBy("row_key").count().where("count > 1").select("row_key"))
    if repeated.isEmpty():
        return docs
    repeated = broadcast_if_small(repeated)
    copies = docs.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return docs.join(repeated, "row_key", "left_anti").unionByName(copies)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents teach; null and letterless texts go."""
    model, docs = learn_languages(docs), _keyed(docs)
    found = identify_languages(docs, model, id_col="row_key")
    letters = F.col("text").rlike(r"\p{L}")
    return _without(docs.where(letters), found.where("rejected and lang_pred != 'und'")).drop("row_key")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 0.8 of its five-word shingles.

    Copies that share an id, or have none, count as documents of their own.
    """
    docs = _keyed(docs)
    groups = near_document_groups(docs, id_col="row_key", width=5, percent=80, head_percent=25)
    linked = materialize(groups.where("component_id != row_key").select("row_key", "component_id").distinct())
    members = linked.union(linked.select("component_id", "component_id").distinct())
    members = materialize(members.join(docs.select("row_key", "doc_id").distinct(), "row_key"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = members.groupBy("component_id").agg(F.min(order)["row_key"].alias("row_key"))
    gone = members.join(broadcast_if_small(materialize(kept.select("row_key"))), "row_key", "left_anti")
    return _one_of_each_key(_without(docs, gone)).drop("row_key")


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a ten-word passage of a benchmark item."""
    return drop_benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts."""
    return replace_personal_data(docs, surrogate_key(spark))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts into vocabulary pieces."""
    return encode_texts(docs, default_model())


STAGES = [
    ("language_id", known_languages),
    ("near_copies", one_of_near_copies),
    ("benchmark_passages", no_benchmark_passages),
    ("personal_data", no_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result is stored on shared storage before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
