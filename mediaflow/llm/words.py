"""Words of UTF-8 text, split at byte level.

Working on bytes keeps splitting in C: lower-casing touches A-Z only, and every
byte of a non-ASCII character is above 0x7F, so such characters never split.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaflow.functions.batches import portions
from mediaflow.llm.tokens import release_tokenizer

_KEPT = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_KEPT).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs without ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes; null reads as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def keyed_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text of each row, named ``id`` and ``text`` (as bytes)."""
    return docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, so that memory does not grow with the rows of a batch.

    A tokenizer that an earlier task left in the Python worker is freed first.
    """
    release_tokenizer()
    yield from portions(batches, column, most)
