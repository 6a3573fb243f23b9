"""Distribute this package to the executors so that Python workers can import it."""

import io
import uuid
import zipfile
from contextlib import closing
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from bargain_radar.sources.scratch import ScratchFolder

_shipped_contexts: WeakSet = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and ship them to the executors, once per application.

    Skipped if the package was imported from an archive, as `--py-files` has already distributed it.
    """
    package_dir = Path(__file__).resolve().parent
    with _lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        target = ScratchFolder(spark, "code", outlives_scope=True) / archive_name
        with closing(target.file_system.create(target.hadoop_path)) as stream:
            stream.write(buffer.getvalue())
        spark.sparkContext.addPyFile(
            str(target.file_system.makeQualified(target.hadoop_path))
        )
        _shipped_contexts.add(spark.sparkContext)
