"""Distribute this package to executors, so that it only needs to be installed on the driver."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from reelmart.storage.files import TemporaryFolder
from reelmart.storage.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_lock = Lock()
_shipped_to = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package into the shared folder and add it to the executors' Python path, once per application."""
    with _lock:
        # A package imported from an archive was already distributed with the application.
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_location = TemporaryFolder(spark, get_shared_folder(spark)).child(
            f"{_PACKAGE_DIR.name}-modules.zip"
        )
        zip_location.create(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.uri)
        _shipped_to.add(spark.sparkContext)
