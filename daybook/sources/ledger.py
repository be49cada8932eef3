"""A commit log of numbered output folders that become visible only once committed."""

from pyspark.sql import SparkSession

from daybook.operators.joins import union_by_name
from daybook.sources.folders import (
    list_finished_steps,
    generate_step_name,
    parse_step_range,
)
from daybook.sources.output import Changes
from daybook.sources.tables import ADDED, TableLayer, Tables, upsert

# Compaction interval in steps. Compacting earlier steps limits how many folders readers open.
REWRITE_EVERY = 10


class CommitLog:
    """Tracks the steps of a recurring job: increments, micro-batches or versions.

    Each attempt at a step writes to its own folder, ``<step_id>-<attempt>``. Readers see only
    folders marked finished, so a step's tables are committed atomically and a failed attempt
    needs no cleanup before a retry. Only one writer process is supported at a time.

    Every tenth step compacts the last ten, every hundredth the last hundred, and so on.
    A reader therefore opens at most nine folders per digit of the latest step ID.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def finished(self) -> dict[int, str]:
        """Return the committed folders not superseded by compaction, by ascending step ID."""
        return list_finished_steps(self.spark, self.folder)

    def folders(self) -> list[str]:
        """Return the folders from ``finished`` as a list."""
        return list(self.finished().values())

    def next_step(self) -> int:
        """Return the ID following the last committed step, or 0 if there is none."""
        return max(self.finished(), default=-1) + 1

    def attempt(self, step_id: int | None = None) -> str:
        """Return a unique folder path for an attempt at ``step_id``, by default the next step."""
        step_id = self.next_step() if step_id is None else step_id
        return f"{self.folder}/{generate_step_name(step_id, step_id)}"

    def write_step(self, step_id: int, snapshot: Tables, changes: Changes) -> str:
        """Write a step's changes on top of ``snapshot`` and return its folder.

        The step is not committed until the folder is marked finished.
        """
        start_id = step_id + 1 - _count_steps_to_compact(step_id)
        prior_layers = [
            layer
            for layer in snapshot.parts()
            if layer.folder.startswith(f"{self.folder}/")
            and parse_step_range(layer.folder).stop > start_id
        ]
        rewritten_tables = {*changes.whole, *(table.name for table in changes.updated)}
        layers_to_merge = [
            layer for layer in prior_layers if layer.table not in rewritten_tables
        ]
        # Skip compaction if earlier steps overwrote or upserted a table this one does not rewrite.
        if any(layer.ending != ADDED for layer in layers_to_merge):
            start_id = step_id
        if start_id < step_id:
            changes = self._merged(changes, snapshot, layers_to_merge)
        folder = f"{self.folder}/{generate_step_name(step_id, start_id)}"
        changes.write(self.spark, folder)
        return folder

    def _merged(
        self, changes: Changes, snapshot: Tables, append_layers: list[TableLayer]
    ) -> Changes:
        """Compact the changes: turn upserts into full tables and prepend earlier appended rows."""
        overwrites = dict(changes.whole)
        appends = dict(changes.added)
        for table, df in changes.updated.items():
            overwrites[table.name] = upsert(table, snapshot.in_full(table), df)
        for name in {layer.table for layer in append_layers}:
            paths = [layer.path for layer in append_layers if layer.table == name]
            df = self.spark.read.parquet(*paths, mergeSchema=True)
            appends[name] = (
                union_by_name([df, appends[name]]) if name in appends else df
            )
        return Changes(overwrites, appends)


def _count_steps_to_compact(step_id: int) -> int:
    """Return the highest power of ``REWRITE_EVERY`` that divides ``step_id``, or 1 for step 0."""
    num_steps = 1
    while step_id and step_id % (num_steps * REWRITE_EVERY) == 0:
        num_steps *= REWRITE_EVERY
    return num_steps
