"""Ship this package to the executors so they only need its dependencies installed."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from daybook.sources.folders import resolve_uri, get_shared_folder, write_bytes

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_applications = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors. Repeat calls in an application are no-ops."""
    sc = spark.sparkContext
    if sc in _shipped_applications:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_shared_folder(spark)}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(resolve_uri(spark, path))
    _shipped_applications.add(sc)
