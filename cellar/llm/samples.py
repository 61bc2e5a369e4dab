"""Bounded, repeatable samples of texts for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def in_fold(modulus: int, remainder: int) -> Column:
    """True for the rows of one fold: the CRC-32 of doc_id, written as text, modulo ``modulus``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def sample_texts(docs: DataFrame, picked: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` rows of ``picked`` (doc_id and labels), chosen by a hash of doc_id.

    The chosen ids number ``rows`` at most, so they are broadcast to the scan of ``docs`` instead
    of shuffling every text. Null texts count as empty.
    """
    chosen = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
