"""Test helpers for building small tables, running SQL on them and comparing results."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from daybook.schemas import REQUESTS, STORED_TABLES

INPUT_TABLES = (*STORED_TABLES, REQUESTS)
NOON = datetime(2025, 9, 6, 12)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(2,1)": pa.decimal128(2, 1),
}


def make_request(seq, kind, called_at=NOON, **arguments):
    """Build a request log row. By default, requests arrive in ``seq`` order."""
    arguments.setdefault("received_at", called_at + timedelta(seconds=seq))
    return {"seq": seq, "kind": kind, "called_at": called_at, **arguments}


def write_tables(directory, **tables):
    """Write all input tables to Parquet from tuple or dict rows. Omitted tables are empty."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        rows = [
            row if isinstance(row, dict) else dict(zip(table.columns, row))
            for row in tables.pop(table.name, [])
        ]
        schema = pa.schema(
            [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{directory}/{table.name}.parquet"
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(directory)


def run_sql(directory, query):
    """Run a DuckDB query on the input tables in ``directory`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{directory}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(query).to_arrow_table()


def to_tuples(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def to_multiset(result, *columns):
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(result if isinstance(result, list) else to_tuples(result, *columns))


def assert_tables_equal(actual, expected, ordered=False):
    """Assert that two Arrow tables have the same columns, types and rows."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    unexpected = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (list(unexpected)[:3], list(missing)[:3]) == ([], [])
    if ordered:
        assert to_tuples(actual) == to_tuples(expected)


def make_shuffled_df(spark, rows, schema):
    """Create a DataFrame with the rows in a reproducible random order."""
    return spark.createDataFrame(random.Random(0).sample(list(rows), len(rows)), schema)
