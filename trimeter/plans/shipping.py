"""Makes this package importable in the executors' Python workers, whether or not it is installed there."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from trimeter.plans.scratch import new_scratch_path
from trimeter.sinks.files import write_bytes

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "trimeter-modules.zip"
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has then already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'modules')}/{_ARCHIVE_NAME}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
