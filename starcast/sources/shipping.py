"""Distribution of the library to Python workers."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from starcast.sources.scratch import get_application_folder

_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in Python workers, whether or not it is installed there."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        # If the package is not a directory, it was already submitted as an archive.
        if context.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        target = get_application_folder(spark) / f"{package_dir.name}-modules.zip"
        target.create(buffer.getvalue())
        context.addPyFile(str(target))
        _shipped_app_ids.add(context.applicationId)
