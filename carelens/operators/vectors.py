"""Embedding tables: type normalisation and validation for cosine search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMS = 384

_INF = float("inf")


def vectorize(df: DataFrame, id_col: str = "patient_id", note_col: str = "note",
              vector_col: str = "embedding") -> DataFrame:
    """Keep id, note and the embedding as an array of doubles; no row added or removed."""
    return df.select(F.col(id_col), F.col(note_col),
                     F.col(vector_col).cast("array<double>").alias(vector_col))


def embedding_issue(vector_col: str = "embedding", dims: int = DIMS) -> Column:
    """Why a vector cannot take part in cosine search, or null when it can.

    The first reason that applies: ``null``; ``length`` (not exactly ``dims``
    elements, empty lists included); ``nonfinite`` (a null, NaN or infinite
    element); ``zero`` (every element 0). Scaled vectors pass.
    """
    v = F.col(vector_col)
    # Built-in array functions (code-generated) rather than per-element lambdas:
    # NaN sorts above every number, so a NaN or +inf shows up in the maximum.
    hi, lo = F.array_max(v), F.array_min(v)
    bad = ((F.size(F.array_compact(v)) != F.size(v)) | F.isnan(hi)
           | (hi == F.lit(_INF)) | (lo == F.lit(-_INF)))
    nonzero = (hi != F.lit(0.0)) | (lo != F.lit(0.0))
    return (F.when(v.isNull(), F.lit("null"))
            .when(F.size(v) != F.lit(dims), F.lit("length"))
            .when(bad, F.lit("nonfinite"))
            .when(~nonzero, F.lit("zero")))


def validate_embeddings(df: DataFrame, vector_col: str = "embedding",
                        dims: int = DIMS) -> DataFrame:
    """Add ``reason`` (null for a usable vector) and ``n_dims`` (null for a null vector)."""
    v = F.col(vector_col)
    return df.withColumns({
        "reason": embedding_issue(vector_col, dims),
        "n_dims": F.when(v.isNotNull(), F.size(v)).cast("int"),
    })


def valid_vectors(df: DataFrame, vector_col: str = "embedding", dims: int = DIMS) -> DataFrame:
    """Only rows whose vector passes validation; repeated rows are kept."""
    return df.where(embedding_issue(vector_col, dims).isNull())


def quarantine(df: DataFrame, id_col: str = "patient_id", vector_col: str = "embedding",
               dims: int = DIMS) -> DataFrame:
    """One row per failing input row: id, reason and list length."""
    return (validate_embeddings(df, vector_col, dims)
            .where(F.col("reason").isNotNull())
            .select(F.col(id_col), "reason", "n_dims"))
