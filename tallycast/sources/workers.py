"""Setup that lets a session's Python workers run this package's code."""

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallycast.sources.scratch import new_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 4 << 20

_configured_app_ids: set[str] = set()
_lock = threading.Lock()


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size in bytes, unless already set.

    Python workers use several times a batch's size in memory, all of it outside the JVM heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _MAX_ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    with _lock:
        # If the package is not a directory, it was submitted as an archive that Spark distributes.
        if sc.applicationId not in _configured_app_ids and _PACKAGE_DIR.is_dir():
            folder = new_scratch_folder(spark, "code")
            zip_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
            folder.write_bytes(zip_name, _zip_package())
            sc.addPyFile(str(folder / zip_name))
            _configured_app_ids.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(path.relative_to(_PACKAGE_DIR.parent)), path.read_bytes()
            )
    return buffer.getvalue()
