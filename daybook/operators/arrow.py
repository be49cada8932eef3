"""Helpers for operators that iterate over Arrow batches in Python tasks."""

import pyarrow as pa
from pyspark import cloudpickle

from daybook import operators

# Pickle operator functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(operators)


def integers(batch: pa.RecordBatch, column_name: str) -> list[int | None]:
    """Convert an integer column to a list via NumPy, which is much faster than ``to_pylist``."""
    column = batch[column_name]
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()
