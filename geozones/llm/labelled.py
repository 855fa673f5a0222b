"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold from 0 for each id, by the CRC-32 of its text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    learn_from: Column, rows: int) -> DataFrame:
    """``(doc, text, label)`` for at most ``rows`` labelled documents, chosen by a hash of their id.

    Rows without a label, or outside ``learn_from``, are never used.
    """
    chosen = labels.where(learn_from & F.col(label_col).isin(0, 1)) \
        .select(F.col(id_col).alias("doc"), F.col(label_col).cast("double").alias("label")) \
        .orderBy(F.xxhash64("doc"), "doc").limit(rows)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc")  # bounded by ``rows``
