"""One job per operator over the corpus tables of a source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.benchmark_overlap import mark_benchmark_overlap
from carelens.llm.chat_format import ChatTemplate, format_chats, formatted_text, learnt_text, read_turns
from carelens.llm.filter_audit import audit_filters
from carelens.llm.language_id import identify_languages, learn_languages
from carelens.llm.lexical_search import search_documents
from carelens.llm.lm_scores import score_by_models
from carelens.llm.near_documents import near_document_groups
from carelens.llm.near_vectors import near_vector_groups
from carelens.llm.passages import remove_repeated_passages
from carelens.llm.pieces import decode_texts, default_model, encode_texts
from carelens.llm.quality import learn_quality, score_quality
from carelens.llm.surrogates import replace_personal_data, surrogate_key
from carelens.llm.toxicity import learn_toxicity, score_toxicity
from carelens.sources.tables import read_table


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vocabulary pieces of every document, with a hash of the text that they decode to."""
    model = default_model()
    codes = encode_texts(read_table(spark, source_dir, "documents"), model)
    return decode_texts(codes, model).select(
        "doc_id", F.size("tokens").alias("n_tokens"), "tokens", F.sha2("text", 256).alias("decoded_sha256"))


def near_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with a 4-word-shingle Jaccard similarity of 0.85 or more."""
    return near_document_groups(read_table(spark, source_dir, "documents"))


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vector_groups(read_table(spark, source_dir, "embeddings"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items, and which items."""
    marked = mark_benchmark_overlap(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def surrogate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by consistent surrogates."""
    return replace_personal_data(read_table(spark, source_dir, "documents"), surrogate_key(spark)).select("doc_id", "text")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much better a model of the documents labelled as good predicts each document than a model of all."""
    good = read_table(spark, source_dir, "labels").where("quality = 1")
    return score_by_models(read_table(spark, source_dir, "documents"), good)


def without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier one holds, as counts and a hash."""
    return remove_repeated_passages(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % folds


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four of five folds."""
    docs = read_table(spark, source_dir, "documents")
    model = learn_languages(docs.where(_fold("doc_id", 5) != 0))
    return identify_languages(docs, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read turns and learnt text back from the result, as counts and hashes."""
    template = ChatTemplate()
    chats = format_chats(turns, template).select(
        "conv_id", "valid", formatted_text(F.col("segments")).alias("formatted"),
        learnt_text(F.col("segments"), template).alias("learnt"))
    chats = chats.select("*", read_turns(F.col("formatted"), template).alias("turns"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two of three folds."""
    docs = read_table(spark, source_dir, "documents")
    known = _fold("doc_id", 3) != 1
    languages = learn_languages(docs.where(known))
    model = learn_toxicity(docs.where(known), read_table(spark, source_dir, "labels").where(known), languages)
    return score_toxicity(docs, model, languages).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three of four folds."""
    docs = read_table(spark, source_dir, "documents")
    known = _fold("doc_id", 4) != 2
    model = learn_quality(docs.where(known), read_table(spark, source_dir, "labels").where(known), metadata=("n_chars",))
    return score_quality(docs, model).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove from each source, in each of their 120 orders."""
    return audit_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item by the words they share."""
    return search_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")).select(
        "item_id", "rank", F.col("doc_id").cast("long").alias("doc_id"), "score")
