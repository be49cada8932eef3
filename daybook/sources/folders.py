"""Staging in the shared working folder, and file system operations that Spark's readers lack."""

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Empty marker files written to a job's output before the first table and after the last.
STARTED, FINISHED = "_STARTED", "_FINISHED"

_STEP_NAME = re.compile(r"(?P<number>\d+)-[0-9a-f]+(-from-(?P<first>\d+))?")
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Scratch tables are mostly hashes, where attempting dictionary encoding takes a third of the time.
_SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on one machine may leave the setting out. It gets a temporary folder, which
    goes when the process ends.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    current = sc.getCheckpointDir() or ""
    if configured:
        fs, path = _get_filesystem_and_path(spark, configured)
        if not current.startswith(f"{fs.makeQualified(path).toString().rstrip('/')}/"):
            sc.setCheckpointDir(configured)
    elif not current:
        temp_folder = _create_temp_folder(sc.master)
        sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="daybook-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so it survives executor loss.

    Preserves partitioning and row order within each partition.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    Unlike ``materialize``, this loses partitioning and row order. It enables column pruning and
    gives Spark accurate size statistics in time to broadcast a small table without shuffling
    the other side of a join.
    """
    return _write_and_read(df, get_shared_folder(df.sparkSession))


def stage_with_subset(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Like ``stage``, but return both the full DataFrame and the subset matching ``condition``.

    The subset gets its own partition, so it is scanned separately and has accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{get_shared_folder(spark)}/stage-{uuid.uuid4().hex}"
    df.withColumn("set_apart", condition).write.parquet(path, partitionBy="set_apart")
    reader = spark.read.schema(df.schema)
    subset_path = f"{path}/set_apart=true"
    staged = reader.parquet(path).drop("set_apart")
    return staged, (
        reader.parquet(subset_path) if exists(spark, subset_path) else staged.limit(0)
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write two output partitions concurrently, avoiding a sort."""
    previous_value = spark.conf.get(_MAX_FILE_WRITERS_SETTING)
    # Spark falls back to sorting as soon as this many files are open.
    spark.conf.set(_MAX_FILE_WRITERS_SETTING, max(int(previous_value), 3))
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_SETTING, previous_value)


def stage_compressed(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Like ``stage``, but with stronger compression and immediate shuffle file cleanup."""
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return _write_and_read(
            df, folder or get_shared_folder(spark), **_SCRATCH_OPTIONS
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _write_and_read(df: DataFrame, folder: str, **options: str) -> DataFrame:
    path = f"{folder}/stage-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager for a temporary folder of large intermediate tables, deleted on exit.

    Limits a multi-step job's disk usage to that of its largest step rather than the sum of all.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> "Scratch":
        fs, path = _get_filesystem_and_path(self._spark, self._folder)
        fs.mkdirs(path)
        return self

    def __exit__(self, *_) -> None:
        fs, path = _get_filesystem_and_path(self._spark, self._folder)
        fs.delete(path, True)

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage the DataFrame until the context exits and delete its shuffle files immediately."""
        return stage_compressed(df, self._folder)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    # Fetch the listing as a single string to avoid a JVM round trip per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def generate_step_name(step_id: int, start_id: int) -> str:
    """Generate a unique folder name for the changes of steps ``start_id`` through ``step_id``."""
    return f"{step_id:010d}-{uuid.uuid4().hex[:12]}" + (
        f"-from-{start_id}" if start_id < step_id else ""
    )


def parse_step_range(folder: str) -> range:
    """Return the range of step IDs a folder covers, which is empty if it is not a step folder."""
    match = _STEP_NAME.fullmatch(folder.rpartition("/")[2])
    if not match:
        return range(0)
    return range(int(match["first"] or match["number"]), int(match["number"]) + 1)


def list_finished_steps(spark: SparkSession, folder: str) -> dict[int, str]:
    """Return the fewest committed subfolders that cover each step once, by ascending step ID."""
    steps, covered_from = {}, math.inf
    for name in reversed(list_names(spark, folder)):
        step_ids = parse_step_range(name)
        if (
            step_ids
            and step_ids[-1] < covered_from
            and exists(spark, f"{folder}/{name}/{FINISHED}")
        ):
            steps[step_ids[-1]], covered_from = f"{folder}/{name}", step_ids[0]
    return dict(reversed(steps.items()))


def exists(spark: SparkSession, name: str) -> bool:
    """Return whether the file or folder exists."""
    fs, path = _get_filesystem_and_path(spark, name)
    return fs.exists(path)


def touch(spark: SparkSession, name: str) -> None:
    """Create an empty file, which is atomic on any file system."""
    write_bytes(spark, name, b"")


def write_bytes(spark: SparkSession, name: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, name)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def resolve_uri(spark: SparkSession, name: str) -> str:
    """Resolve a path to its fully qualified URI in this session, including the scheme."""
    fs, path = _get_filesystem_and_path(spark, name)
    return fs.makeQualified(path).toUri().toASCIIString()


def rename(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a file or folder within the same file system."""
    fs, path = _get_filesystem_and_path(spark, name)
    if not fs.rename(path, _get_filesystem_and_path(spark, new_name)[1]):
        raise OSError(f"could not rename {name} to {new_name}")


def _get_filesystem_and_path(spark: SparkSession, name: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
