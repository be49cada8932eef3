"""Streaming ingestion of the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.schemas import REQUESTS, Table
from daybook.sources.output import Changes
from daybook.sources.tables import Source, Tables
from daybook.streaming.job import StreamJob, deduplicate_requests

LANDED_REQUESTS = Table("landed_requests", *REQUESTS.fields)


def _ingest_requests(batch: DataFrame, tables: Tables) -> Changes:
    return Changes(
        added={
            LANDED_REQUESTS.name: deduplicate_requests(
                batch, tables.read(LANDED_REQUESTS)
            )
        }
    )


REQUEST_INTAKE = StreamJob(REQUESTS, _ingest_requests)


def stream_request_intake(
    spark: SparkSession, source: Source, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Ingest each request exactly once, regardless of late or duplicate delivery.

    Returns counts of ingested requests and of those over an hour late, by kind and call date.
    """
    requests = REQUEST_INTAKE.replay(spark, source, output, deliveries).read(
        LANDED_REQUESTS
    )
    is_late = F.col("received_at") > F.col("called_at") + F.expr("INTERVAL 1 HOUR")
    return requests.groupBy(
        "kind", F.col("called_at").cast("date").alias("call_date")
    ).agg(
        F.count("*").alias("request_count"),
        F.count_if(is_late).alias("late_count"),
        F.max("seq").alias("last_seq"),
    )
