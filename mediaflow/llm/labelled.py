"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(labels: DataFrame, label_col: str, id_col: str, max_rows: int) -> DataFrame:
    """``id`` and ``label`` (0 or 1) of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    Rows with a null id or label are left out, and repeated ids keep their largest label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)")
    return known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_rows)
