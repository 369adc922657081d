"""Helpers for joining decisions computed on narrow tables back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, min_by, struct, xxhash64


def document_key() -> Column:
    """Build a non-null join key that identifies documents even with null or duplicate ``doc_id``."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def min_document_key(key_col: str) -> Column:
    """Return an aggregate that selects the document key with the smallest id, nulls last."""
    return min_by(key_col, struct(isnull(f"{key_col}.doc_id"), key_col))


def join_decisions(documents: DataFrame, decisions: DataFrame) -> tuple[DataFrame, str]:
    """Left join decisions to ``documents``, using a column name that avoids collisions.

    ``decisions`` must have a ``decision`` column and at most one row per ``document`` key. Returns
    the joined DataFrame and the new column's name. Decisions scale with the corpus, so they are
    never broadcast. The join key includes the id, so duplicate texts don't cause skew.
    """
    decision_col = "decision"
    while any(column.lower().startswith(decision_col) for column in documents.columns):
        decision_col = f"_{decision_col}"
    join_key = f"{decision_col}_key"
    decisions = (
        decisions.select("document", "decision")
        .toDF(join_key, decision_col)
        .hint("merge")
    )
    return (
        documents.withColumn(join_key, document_key())
        .join(decisions, join_key, "left")
        .drop(join_key),
        decision_col,
    )
