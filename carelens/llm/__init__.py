"""Preparing language-model training text and vectors: dedup, filtering, safety, tokens."""
