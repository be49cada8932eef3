"""Running NumPy code on Spark columns, in blocks of about a megabyte of text.

Working arrays are many times the size of their text. Blocks keep a task's memory small; a longer
text is a block of its own. The JVM and the worker each hold several Arrow batches at a time, so
a session that sets no limit on their size is given ``BATCH_BYTES`` in place of Spark's 64 MB.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.ragged import lengths_to_bounds
from daybook.sources.package import ship_package

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 7 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Columns by name, each a NumPy array, an Arrow array or a list.
Columns = Mapping[str, Any]


def iter_block_slices(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive slices of a column of texts or lists, each of at most ``size`` or one row."""
    measure = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    ends = lengths_to_bounds(measure(column).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(column):
        stop = max(
            start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def ddl_to_arrow_schema(fields: str) -> pa.Schema:
    """The Arrow form of a schema given in Spark's DDL."""
    return to_arrow_schema(StructType.fromDDL(fields))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """The columns that the schema names, in its order and types."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def block_udf(
    function: Callable[..., Columns], fields: str, size: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """A Spark function that gives each row a struct of ``fields``.

    ``function`` takes a block of each argument, cut by the size of the first, and returns one
    value per row and field.
    """
    schema = ddl_to_arrow_schema(fields)

    def apply(*arguments: pa.Array) -> pa.Array:
        parts = [
            to_record_batch(
                function(*[argument[rows] for argument in arguments]), schema
            )
            for rows in iter_block_slices(arguments[0], size)
        ]
        _release_memory()
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    apply.__name__ = _get_function_name(function)
    _configure_session(SparkSession.active())
    return F.arrow_udf(apply, StructType.fromDDL(fields))


def map_blocks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    fields: str,
    by: str = "text",
) -> DataFrame:
    """Turn each block of rows, cut by the size of column ``by``, into any number of new rows."""
    schema = ddl_to_arrow_schema(fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in iter_block_slices(batch[by]):
                yield to_record_batch(function(batch[some]), schema)

    apply.__name__ = _get_function_name(function)
    return map_batches(rows, apply, fields)


def map_batches(
    rows: DataFrame, function: Callable, fields: str | StructType
) -> DataFrame:
    """``mapInArrow`` for a function that uses this library."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    apply.__name__ = _get_function_name(function)
    _configure_session(rows.sparkSession)
    return rows.mapInArrow(apply, fields)


def _configure_session(spark: SparkSession) -> None:
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _release_memory() -> None:
    """Hand freed memory back, which a worker would otherwise keep for as long as it lives."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _get_function_name(function: Callable) -> str:
    """What Spark's plans call a function, or the function behind a partial one."""
    return getattr(function, "func", function).__name__.lstrip("_")
