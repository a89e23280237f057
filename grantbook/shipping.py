"""Distribute this package to the executors, for jobs that run Python code on them."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from grantbook.sources.files import Location
from grantbook.sources.scratch import scratch_path

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the package source to all current and future executors, once per application.

    The archive is staged in the shared directory. If the package was itself imported from an
    archive, it was submitted with ``--py-files`` and is already on the executors.
    """
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, f"{scratch_path(spark, package_dir.name)}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.address())
    _shipped_app_ids.add(app_id)
