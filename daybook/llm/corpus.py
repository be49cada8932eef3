"""Corpus table access and the row keys used by operators that compare documents.

``doc_id`` should be unique, but this is not required. Documents are identified and ordered by the
composite key (``id``, ``variant``), where ``variant`` is a hash of the text:

- Rows with the same id and text are one document, and each row gets that document's result.
- Rows with the same id but different texts are distinct, in an arbitrary but deterministic order.
- Null ids sort last. Null text is treated as empty.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.blocks import Columns

ROW_KEY_COLUMNS = ["id", "variant"]
ROW_KEY_SCHEMA = "id bigint, variant bigint"

_NULL_SENTINEL = (1 << 63) - 1


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from the source directory."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def encode_null_key(key: Column) -> Column:
    """Cast a key to a non-null bigint, using the maximum value as a sentinel for null."""
    return F.coalesce(key.cast("bigint"), F.lit(_NULL_SENTINEL))


def decode_null_key(key: Column) -> Column:
    """Convert the sentinel back to null. Inverse of ``encode_null_key``."""
    return F.when(key != _NULL_SENTINEL, key)


def to_keyed_documents(documents: DataFrame) -> DataFrame:
    """Return ``id``, ``variant`` and all columns nested in ``document`` to avoid name clashes."""
    return documents.select(
        encode_null_key(F.col("doc_id")).alias("id"),
        F.xxhash64("text").alias("variant"),
        F.struct("*").alias("document"),
    )


def to_keyed_texts(documents: DataFrame) -> DataFrame:
    """Return ``id``, ``variant`` and ``text`` for each row."""
    return to_keyed_documents(documents).select(*ROW_KEY_COLUMNS, "document.text")


def take_row_keys(block: pa.RecordBatch, row_indices: np.ndarray) -> Columns:
    """Return the block's ``id`` and ``variant`` values at the given row indices."""
    return {name: block[name].to_numpy()[row_indices] for name in ROW_KEY_COLUMNS}


def to_valid_utf8(text: Column | str) -> Column:
    """Return valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))
