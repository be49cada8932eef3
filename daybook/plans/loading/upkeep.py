"""Single-table maintenance jobs and the full export of all tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.joins import union_by_name
from daybook.plans.loading.loads import decide_load_requests, append_accepted_rows
from daybook.plans.loading.raw_rows import (
    get_input_fields,
    read_raw_rows,
    validate_raw_rows,
    cast_raw_rows,
)
from daybook.schemas import DOMAINS, PART_MONTH, TABLES, Table
from daybook.session import run_concurrently
from daybook.sources.folders import resolve_output_folder
from daybook.sources.ledger import CommitLog
from daybook.sources.output import Changes, mark_finished, publish, partition_by_month
from daybook.sources.tables import PARENT, Backlog, Source, Tables


def read_table(
    spark: SparkSession, source: Source, table: str = "treatments"
) -> DataFrame:
    """Read a full table, including columns added beyond its declared schema."""
    return Tables(spark, source).in_full(table)


def preview_raw_rows(
    spark: SparkSession, source: Source, table: str = "patients"
) -> DataFrame:
    """Return a table's well-formed raw rows cast to its schema, with invalid values as null."""
    spec = TABLES[table]
    well_formed = read_raw_rows(Tables(spark, source), spec).where(
        F.col("members").isNotNull()
    )
    return cast_raw_rows(well_formed, spec).select(
        "seq", *[field.name for field in get_input_fields(spec)]
    )


def complete_raw_rows(
    spark: SparkSession, source: Source, table: str = "shop_orders"
) -> DataFrame:
    """Return a table's valid raw rows as an insert would store them, with defaults applied."""
    tables = Tables(spark, source)
    spec = TABLES[table]
    accepted = validate_raw_rows(read_raw_rows(tables, spec), spec, tables).where(
        F.isnull("reason")
    )
    return accepted.select("seq", *[field.name for field in get_input_fields(spec)])


def table_after_load(
    spark: SparkSession, source: Source, table: str = "doctors"
) -> DataFrame:
    """Return a table with its valid raw rows appended, without writing it."""
    tables = Backlog(spark, source)
    spec = TABLES[table]
    return append_accepted_rows(tables, spec, decide_load_requests(tables, spec))


def add_column(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: str = "appointments",
    column: str = "bill_id",
    column_type: str = "bigint",
    parent: str | None = None,
) -> DataFrame:
    """Add a column that is null in all existing rows, then write and return the table.

    If ``parent`` is set, the column becomes a foreign key to that table. The constraint is stored
    in the column metadata and enforced by foreign key checks and on publish.
    """
    df = Tables(spark, source).in_full(table)
    if column.lower() in map(str.lower, df.columns):
        raise ValueError(f"{table} already has a column {column}")
    fk_metadata = {PARENT: TABLES[parent].name} if parent else {}
    extended_df = df.select(
        "*", F.lit(None).cast(column_type).alias(column, metadata=fk_metadata)
    )
    return publish(spark, output, Changes(whole={table: extended_df}))[table]


def write_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: str = "shop_orders",
) -> DataFrame:
    """Write a table partitioned by month and return the data read back from the output."""
    df = _prepare_for_export(Tables(spark, source), TABLES[table])
    return publish(spark, output, Changes(whole={table: df}))[table]


def _prepare_for_export(tables: Tables, table: Table) -> DataFrame:
    return partition_by_month(tables.as_stored(table), table)


def export_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the stored tables unchanged to a folder per domain, partitioning dated ones by month.

    Returns the row count and id range per table and month, read back from the export. A later
    export to the same ``output`` supersedes this one in ``read_export`` once it is complete.
    """
    tables = Tables(spark, source)
    version = CommitLog(spark, resolve_output_folder(spark, output)).attempt()
    export_tasks = [
        partial(_export_domain, tables, domain, version) for domain in DOMAINS
    ]
    summary = (
        union_by_name(run_concurrently(spark, *export_tasks))
        .groupBy("domain_name", "table_name", PART_MONTH)
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
    mark_finished(spark, version)
    return summary


def _export_domain(tables: Tables, domain: str, version: str) -> DataFrame:
    """Write one domain's stored tables and read back the id and month of every row."""
    stored_tables = [table for table in DOMAINS[domain] if table.stored]
    changes = Changes(
        whole={
            table.name: _prepare_for_export(tables, table) for table in stored_tables
        }
    )
    published = publish(tables.spark, f"{version}/{domain}", changes)
    return union_by_name(
        published[table.name].select(
            F.lit(domain).alias("domain_name"),
            F.lit(table.name).alias("table_name"),
            PART_MONTH,
            F.col(table.key).alias("id"),
        )
        for table in stored_tables
    )


def read_export(spark: SparkSession, output: str) -> Tables:
    """Read the tables from the latest complete export in ``output``."""
    latest = CommitLog(spark, output).folders()[-1:]
    return Tables(
        spark, [f"{version}/{domain}" for version in latest for domain in DOMAINS]
    )
