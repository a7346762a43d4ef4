"""Reading corpus tables and handing texts to Python workers in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.sources.tables import table_path

# Characters of text worked on together in a Python worker. It bounds the
# worker's memory; a longer single text is worked on alone, and whole.
PIECE_CHARS = 4_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Corpus table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def whole_text(column: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def pieces(texts: pa.Array, limit: int = PIECE_CHARS) -> Iterator[list[str]]:
    """Split an Arrow column of texts into lists of about ``limit`` characters, in order."""
    piece, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if piece and size + len(text) > limit:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    if piece:
        yield piece
