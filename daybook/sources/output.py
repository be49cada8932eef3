"""Write a job's table changes to a dedicated output folder."""

import logging
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.times import month_of
from daybook.schemas import PART_KIND, PART_MONTH, Table
from daybook.session import run_concurrently
from daybook.sources.folders import (
    FINISHED,
    STARTED,
    list_names,
    resolve_output_folder,
    touch,
)
from daybook.sources.tables import ADDED, UPDATED, WHOLE

log = logging.getLogger(__name__)

NO_MONTH = "none"


@dataclass
class Changes:
    """A job's output: full tables and appends keyed by name, and upserts keyed by table."""

    whole: dict[str, DataFrame] = field(default_factory=dict)
    added: dict[str, DataFrame] = field(default_factory=dict)
    updated: dict[Table, DataFrame] = field(default_factory=dict)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write all tables to a new or empty folder. Existing data is never overwritten."""
        if list_names(spark, folder):
            raise FileExistsError(f"output folder {folder} is not empty")
        touch(spark, f"{folder}/{STARTED}")
        entries = {
            **{name + WHOLE: df for name, df in self.whole.items()},
            **{name + ADDED: df for name, df in self.added.items()},
            **{table.name + UPDATED: df for table, df in self.updated.items()},
        }
        log.info("writing %s to %s", ", ".join(entries), folder)
        writes = [
            partial(_write, df, f"{folder}/{entry}") for entry, df in entries.items()
        ]
        run_concurrently(spark, *writes)


@dataclass
class PublishedTables:
    """Reads the full tables of published changes by name."""

    spark: SparkSession
    folder: str
    changes: Changes

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(self.changes.whole[name].schema)
        return reader.parquet(f"{self.folder}/{name}{WHOLE}")


def publish(
    spark: SparkSession, output: str | None, changes: Changes
) -> PublishedTables:
    """Write and commit the changes to ``output``, or to a new path under the shared folder."""
    folder = resolve_output_folder(spark, output)
    changes.write(spark, folder)
    mark_finished(spark, folder)
    return PublishedTables(spark, folder, changes)


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write the commit marker indicating that every table in the folder is complete."""
    touch(spark, f"{folder}/{FINISHED}")
    log.info("finished %s", folder)


def partition_by_month(rows: DataFrame, table: Table) -> DataFrame:
    """Add the month partition column, using 'none' for rows without a date."""
    if table.dated_by is None:
        return rows.withColumn(PART_MONTH, F.lit(NO_MONTH))
    month = F.coalesce(month_of(table.dated_by), F.lit(NO_MONTH))
    # Unlike repartitioning by month, a rebalance splits a skewed month across several tasks.
    return rows.withColumn(PART_MONTH, month).hint("rebalance", PART_MONTH)


def _write(rows: DataFrame, path: str) -> None:
    partition_cols = [name for name in (PART_KIND, PART_MONTH) if name in rows.columns]
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_cols or None)
