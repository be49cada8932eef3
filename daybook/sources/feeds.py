"""File-based streaming sources that receive a table's rows one delivery at a time."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.schemas import Table
from daybook.sources.folders import list_names, rename

_DELIVERY_PREFIX = "delivery-"


class Feed:
    """A landing folder for one table, where each delivery is a subfolder of Parquet files."""

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.spark = spark
        self.folder = folder
        self.table = table

    def deliver(self, df: DataFrame) -> None:
        """Stage and publish the DataFrame as a single delivery."""
        for staged_path in self.prepare(df, [F.lit(True)]):
            self.release(staged_path)

    def prepare(self, df: DataFrame, conditions: Sequence[Column]) -> list[str]:
        """Stage one delivery per matched condition in a single pass and return their paths.

        Staged deliveries are not visible to streams until they are released.
        """
        if not conditions:
            return []
        delivery_id = F.coalesce(
            *[F.when(cond, f"{i:06d}") for i, cond in enumerate(conditions)]
        )
        staging_folder = f"{self.folder}/_prepared-{uuid.uuid4().hex}"
        df.withColumn("number", delivery_id).write.parquet(
            staging_folder, partitionBy="number"
        )
        names = list_names(self.spark, staging_folder)
        return [
            f"{staging_folder}/{name}" for name in names if name.startswith("number=")
        ]

    def release(self, staged_path: str) -> None:
        """Publish a staged delivery. A single rename exposes its files to streams atomically."""
        rename(
            self.spark,
            staged_path,
            f"{self.folder}/{_DELIVERY_PREFIX}{uuid.uuid4().hex}",
        )

    def has_deliveries(self) -> bool:
        """Return whether any delivery has been published."""
        return any(
            name.startswith(_DELIVERY_PREFIX)
            for name in list_names(self.spark, self.folder)
        )

    def delivered(self) -> DataFrame:
        """Read all published deliveries as a batch DataFrame."""
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame with the table's declared schema."""
        return self._load(self.spark.readStream)

    def _load(self, reader) -> DataFrame:
        return reader.schema(self.table.schema).parquet(
            self.folder, recursiveFileLookup=True
        )
