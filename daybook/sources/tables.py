"""Read tables with their declared schemas."""

import os
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.schemas import (
    ARGUMENTS,
    LONG_TEXT_COLUMNS,
    PART_KIND,
    PART_MONTH,
    TABLES,
    Field,
    Table,
)
from daybook.sources.folders import FINISHED, STARTED, list_finished_steps, list_names

# A folder of tables, or a sequence of folders layered in order from oldest to newest.
Source = str | os.PathLike | Sequence[str]

# Table path suffixes for a full snapshot, rows to append, and rows to upsert by key.
WHOLE = ".parquet"
ADDED = ".added.parquet"
UPDATED = ".updated.parquet"

# Column metadata key that names the parent table referenced by an extra foreign key column.
PARENT = "parent"


class TableLayer(NamedTuple):
    """One table's full snapshot, appends or upserts within a single folder."""

    folder: str
    table: str
    ending: str

    @property
    def path(self) -> str:
        """Path to the layer's Parquet data."""
        return f"{self.folder}/{self.table}{self.ending}"


class Tables:
    """A merge-on-read view of the base tables with job outputs applied in order.

    Job inputs are immutable. A job that only appends to a table or updates a few rows writes
    just that delta, and reading both folders together reconstructs the full table.
    """

    def __init__(self, spark: SparkSession, source: Source, *outputs: str):
        source_folders = [source] if isinstance(source, str | os.PathLike) else source
        self.spark = spark
        self._entries = {}
        for folder in (*source_folders, *outputs):
            self._entries |= _list_layers(spark, os.fspath(folder))
        self.folders = list(self._entries)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(TABLES[name])

    def __contains__(self, name: str) -> bool:
        return any(self._paths(TABLES[name]).values())

    def read(self, table: Table, *extra_fields: Field) -> DataFrame:
        """Read a table's latest full snapshot and apply subsequent appends and upserts.

        The result has the declared columns plus any requested ``extra_fields``.
        """
        paths = self._paths(table)
        extended_table = table.extended(*extra_fields)
        if table.stored and not paths[WHOLE]:
            raise FileNotFoundError(
                f"no {table.name}{WHOLE} in {', '.join(self.folders)}"
            )
        df = self._scan(extended_table, *paths[WHOLE])
        if paths[ADDED]:
            df = df.union(self._scan(extended_table, *paths[ADDED]))
        if paths[UPDATED]:
            df = upsert(table, df, self._latest_versions(table, paths[UPDATED]))
        for field in extra_fields:
            if field.parent:
                df = df.withMetadata(field.name, {PARENT: field.parent})
        return df

    def in_full(self, table: Table | str) -> DataFrame:
        """Read a table for rewriting, including all extra columns (null in older rows)."""
        table = TABLES[table] if isinstance(table, str) else table
        return self.read(table, *self.added_fields(table))

    def added_fields(self, table: Table) -> list[Field]:
        """Return the fields found in a table's files but not in its declared schema."""
        seen = {name.lower() for name in (*table.columns, PART_KIND, PART_MONTH)}
        extra_fields = []
        for column in self._stored_columns(table, WHOLE, ADDED):
            if column.name.lower() not in seen:
                seen.add(column.name.lower())
                data_type = column.dataType.simpleString()
                parent = column.metadata.get(PARENT)
                extra_fields.append(Field(column.name, data_type, parent=parent))
        return extra_fields

    def create_views(self) -> None:
        """Register the declared tables as temporary views for Spark SQL queries."""
        for table in TABLES.values():
            if table.name in self or not table.stored:
                self.in_full(table).createOrReplaceTempView(table.name)

    def as_stored(self, table: Table) -> DataFrame:
        """Like ``in_full``, but keep each column's original type unless a file has widened it."""
        df = self.in_full(table)
        for field in table.fields:
            if field.widens_to and all(
                column.dataType.simpleString() == field.type
                for column in self._stored_columns(table, WHOLE, ADDED, UPDATED)
                if column.name == field.name
            ):
                df = df.withColumn(field.name, F.col(field.name).cast(field.type))
        return df

    def deliveries(self, *kinds: str) -> DataFrame:
        """Return request log rows of the given kinds, including duplicates."""
        return self["requests"].where(F.col("kind").isin(*kinds))

    def requests(self, *kinds: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Return deduplicated requests of the given kinds.

        ``columns`` defaults to all of their argument columns except long text.
        """
        return _deduplicate_requests(self.deliveries(*kinds), kinds, columns)

    def logged(self, *kinds: str) -> DataFrame:
        """Like ``deliveries``, but empty if the log is missing, e.g. in a standalone run output."""
        return (
            self.deliveries(*kinds)
            if "requests" in self
            else self._scan(TABLES["requests"])
        )

    def pending(self, *kinds: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Return deduplicated ``logged`` requests that have no outcome yet."""
        return self.undecided(
            _deduplicate_requests(self.logged(*kinds), kinds, columns)
        )

    def with_long_text(self, requests: DataFrame, kind: str) -> DataFrame:
        """Join the long text column onto requests of one kind, so the text is shuffled only here."""
        texts = self.deliveries(kind).select("seq", LONG_TEXT_COLUMNS[kind]).dropna()
        return requests.join(texts.dropDuplicates(["seq"]), "seq", "left")

    def undecided(self, requests: DataFrame) -> DataFrame:
        """Filter out requests that already have an outcome."""
        if "outcomes" not in self:
            return requests
        return requests.join(self["outcomes"], "seq", "left_anti")

    def last_id(self, name: str) -> int:
        """Return a table's maximum key, or 0 if it is empty."""
        table = TABLES[name]
        if name not in self and not table.stored:
            return 0
        return self.read(table).agg(F.max(table.key)).first()[0] or 0

    def logged_id(self, name: str) -> Column:
        """Return a request's provisional row ID in a table, used until a run assigns one.

        The ID is ``seq``, offset as needed to exceed the table's maximum key.
        """
        if name not in self or "requests" not in self:
            return F.col("seq")
        max_id = self[name].select(F.max(TABLES[name].key)).scalar()
        min_seq = self["requests"].select(F.min("seq")).scalar()
        return F.col("seq") + F.greatest(max_id + 1 - min_seq, F.lit(0))

    def parts(self) -> list[TableLayer]:
        """Return the table layers in all folders, oldest first."""
        return [
            TableLayer(folder, name, dot + suffix)
            for folder, entries in self._entries.items()
            for name, dot, suffix in (entry.partition(".") for entry in entries)
            if dot + suffix in (WHOLE, ADDED, UPDATED)
        ]

    def _paths(self, table: Table) -> dict[str, list[str]]:
        """Return a table's current snapshot, append and upsert paths by suffix, newest first."""
        paths = {WHOLE: [], ADDED: [], UPDATED: []}
        for layer in reversed(self.parts()):
            if layer.table == table.name and not paths[WHOLE]:
                paths[layer.ending].append(layer.path)
        return paths

    def _stored_columns(self, table: Table, *suffixes: str) -> list:
        paths = [path for suffix in suffixes for path in self._paths(table)[suffix]]
        return [
            column for path in paths for column in self.spark.read.parquet(path).schema
        ]

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        if not paths:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins to it.
            return self.spark.read.schema(table.schema).parquet().limit(0)
        columns = [f"`{name}`" for name in table.columns]
        return self.spark.read.schema(table.schema).parquet(*paths).selectExpr(*columns)

    def _latest_versions(
        self, table: Table, paths_newest_first: Sequence[str]
    ) -> DataFrame:
        if len(paths_newest_first) == 1:
            return self._scan(table, *paths_newest_first)
        versions = [
            self._scan(table, path).withColumn("age", F.lit(age))
            for age, path in enumerate(paths_newest_first)
        ]
        value_cols = [name for name in table.columns if name not in table.identity]
        return (
            reduce(DataFrame.union, versions)
            .groupBy(*table.identity)
            .agg(*[F.min_by(name, "age").alias(name) for name in value_cols])
        )


class Backlog(Tables):
    """A view of the current tables that skips requests that already have an outcome.

    The optional ``only`` predicate further filters the requests.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        *outputs: str,
        only: Column | None = None,
    ):
        super().__init__(spark, source, *outputs)
        self._only = only

    def deliveries(self, *kinds: str) -> DataFrame:
        """Return log rows of the given kinds that match ``only``, with or without an outcome."""
        df = super().deliveries(*kinds)
        return df if self._only is None else df.where(self._only)

    def requests(self, *kinds: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Return deduplicated requests of the given kinds that no earlier run has processed."""
        return self.undecided(super().requests(*kinds, columns=columns))


def _deduplicate_requests(
    df: DataFrame, kinds: Sequence[str], columns: Sequence[str] | None
) -> DataFrame:
    if columns is None:
        arg_cols = (name for kind in kinds for name in ARGUMENTS[kind])
        columns = dict.fromkeys(
            name for name in arg_cols if name not in LONG_TEXT_COLUMNS.values()
        )
    # Use a literal for a single kind to keep the column out of the shuffle.
    kind_col = F.lit(kinds[0]).alias("kind") if len(kinds) == 1 else "kind"
    return df.select("seq", kind_col, *columns).distinct()


def _list_layers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """List the entries of a table folder, or of each committed step if it is a commit log."""
    entries = list_names(spark, folder)
    if STARTED in entries and FINISHED not in entries:
        raise OSError(f"{folder} is the output of a job that has not finished")
    if any(entry.endswith(WHOLE) for entry in entries):
        return {folder: entries}
    step_folders = list_finished_steps(spark, folder).values()
    if not step_folders:
        raise FileNotFoundError(f"no tables in {folder}")
    return {path: list_names(spark, path) for path in step_folders}


def upsert(table: Table, target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target`` by the table's key.

    Updated rows keep their existing values in columns outside the declared schema.
    """
    updates = updates.select(table.columns)
    if extra_cols := [name for name in target.columns if name not in table.columns]:
        updates = updates.join(
            target.select(*table.identity, *extra_cols), table.identity, "left"
        )
    return target.join(updates, table.identity, "left_anti").unionByName(updates)
