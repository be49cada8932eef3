"""Run streaming jobs, applying each micro-batch exactly once as a step in a commit log.

Streams keep their state in their output tables rather than in Spark's state store. Totals are
lifetime aggregates and late data is never dropped, so a watermark could never evict any state.
Stateful plans also run without adaptive query execution, which would send all rows for a hot
key to one task. Each step instead uses the same operators as the equivalent batch job.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.times import seconds_between
from daybook.operators.ranges import balanced_range_predicates
from daybook.schemas import REQUESTS, Table
from daybook.sources.feeds import Feed
from daybook.sources.folders import resolve_output_folder, parse_step_range
from daybook.sources.ledger import CommitLog
from daybook.sources.output import Changes, mark_finished, publish
from daybook.sources.tables import Source, Tables


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over incoming rows of ``table``, optionally filtered by request ``kinds``.

    ``step`` computes changes from a micro-batch and the current tables. ``columns`` selects its
    input columns, and ``opening`` returns the initial tables to write before the first batch.
    """

    table: Table
    step: Callable[[DataFrame, Tables], Changes]
    kinds: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()
    opening: Callable[[Tables], Changes] | None = None

    def start(
        self,
        spark: SparkSession,
        source: Source,
        feed_folder: str,
        output: str,
        **trigger,
    ) -> StreamingQuery:
        """Start or resume the stream on ``feed_folder``, reading static tables from ``source``.

        Stops once all available data is processed, unless given a trigger like ``processingTime``.
        """
        commit_log = CommitLog(spark, output)
        if self.opening and not commit_log.finished():
            publish(spark, commit_log.attempt(0), self.opening(Tables(spark, source)))
        commits = commit_log.folders()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            step_id = batch_id + 1
            if not any(step_id in parse_step_range(path) for path in commits):
                tables = Tables(spark, source, *commits)
                folder = commit_log.write_step(
                    step_id, tables, self.step(batch, tables)
                )
                mark_finished(spark, folder)
                uncompacted = [
                    path
                    for path in commits
                    if parse_step_range(path)[-1] not in parse_step_range(folder)
                ]
                commits[:] = [*uncompacted, folder]

        return (
            self._relevant(Feed(spark, feed_folder, self.table).stream())
            .select(*self.columns or self.table.columns)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def tables(self, spark: SparkSession, source: Source, output: str) -> Tables:
        """Return the tables as of the last committed micro-batch."""
        return Tables(spark, source, *CommitLog(spark, output).folders())

    def replay(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        num_deliveries: int,
    ) -> Tables:
        """Replay the stored table as a stream in arrival order and return the resulting tables.

        The stream stops after each delivery and resumes from its checkpoint for the next.
        Rerunning with the same ``output`` delivers all undelivered rows, regardless of age.
        """
        output = resolve_output_folder(spark, output)
        feed = Feed(spark, f"{output}/feed", self.table)
        df = self._relevant(Tables(spark, source).read(self.table))
        arrival_col = self._arrival()
        if feed.has_deliveries():
            self.start(spark, source, feed.folder, output).awaitTermination()
            df = df.join(feed.delivered(), self.table.key, "left_anti")
        for delivery in feed.prepare(
            df, balanced_range_predicates(df, arrival_col, num_deliveries)
        ):
            feed.release(delivery)
            self.start(spark, source, feed.folder, output).awaitTermination()
        return self.tables(spark, source, output)

    def _relevant(self, df: DataFrame) -> DataFrame:
        """Filter by kind and select the step's columns plus the key, kind and arrival columns."""
        if self.kinds:
            df = df.where(F.col("kind").isin(*self.kinds))
        required_cols = {
            *(self.columns or self.table.columns),
            self.table.key,
            "kind",
            "received_at",
        }
        return df.select([name for name in self.table.columns if name in required_cols])

    def _arrival(self) -> Column:
        if self.table is REQUESTS:
            return seconds_between(F.lit("1970-01-01"), F.col("received_at")).cast(
                "bigint"
            )
        return F.col(self.table.key)


def deduplicate_requests(batch: DataFrame, processed: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop requests whose ``seq`` is already in ``processed``."""
    return batch.distinct().join(
        filter_to_key_range(processed, batch, "seq").select("seq"), "seq", "left_anti"
    )


def filter_to_key_range(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the batch's key range so the scan can skip row groups outside it."""
    min_key, max_key = (batch.select(agg_fn(key)).scalar() for agg_fn in (F.min, F.max))
    return df.where(F.col(key).between(min_key, max_key))
