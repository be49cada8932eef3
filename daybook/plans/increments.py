"""Incremental processing of the request log, with crash recovery."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from daybook.operators.ranges import balanced_range_predicates
from daybook.sources.folders import resolve_output_folder
from daybook.sources.ledger import CommitLog
from daybook.sources.output import Changes, mark_finished
from daybook.sources.tables import Backlog, Source, Tables


class IncrementalJob:
    """Applies requests of the given kinds incrementally, persisting all state in ``output``.

    ``apply`` receives each increment's backlog and returns its changes, including the
    ``outcomes``. A request is pending until a committed increment contains its outcome, so no
    request is applied twice and late-arriving requests are picked up by the next run.

    A run with multiple increments first calls the optional ``prepare`` hook to do their shared
    work once. It returns keyword arguments for ``apply``, which are reused only within that run.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        kinds: Sequence[str],
        apply: Callable[..., Changes],
        prepare: Callable[[Tables], Mapping[str, object]] | None = None,
    ):
        self.spark = spark
        self.source = source
        self.ledger = CommitLog(spark, resolve_output_folder(spark, output))
        self.kinds = kinds
        self.apply = apply
        self.prepare = prepare

    def tables(self) -> Tables:
        """Return the tables as of the latest committed increment."""
        return Tables(self.spark, self.source, *self.ledger.folders())

    def run(self, increments: int) -> None:
        """Apply all pending requests, in up to the given number of increments."""
        predicates = self._plan(increments)
        apply_kwargs = (
            self.prepare(self.tables()) if self.prepare and len(predicates) > 1 else {}
        )
        for predicate in predicates:
            mark_finished(self.spark, self._write(predicate, **apply_kwargs))

    def run_with_a_stop(self, increments: int = 3) -> None:
        """Simulate a worst-case crash, between write and commit, and recover from it.

        The first increment is committed. The second writes all its tables but is not
        committed, and the job then restarts from the state in the output folder.
        """
        predicates = self._plan(increments)
        for predicate in predicates[:1]:
            mark_finished(self.spark, self._write(predicate))
        for predicate in predicates[1:2]:
            self._write(predicate)
        self.run(increments - 1)

    def _plan(self, increments: int) -> list[Column]:
        """Return predicates that split the pending requests into consecutive ``seq`` ranges."""
        backlog = Backlog(self.spark, self.source, *self.ledger.folders())
        ranges = balanced_range_predicates(
            backlog.requests(*self.kinds, columns=[]), F.col("seq"), increments
        )
        return [in_range & F.col("kind").isin(*self.kinds) for in_range in ranges]

    def _write(self, predicate: Column, **apply_kwargs: object) -> str:
        backlog = Backlog(
            self.spark, self.source, *self.ledger.folders(), only=predicate
        )
        step_number = self.ledger.next_step()
        return self.ledger.write_step(
            step_number, backlog, self.apply(backlog, **apply_kwargs)
        )
