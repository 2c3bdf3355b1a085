"""Distribute the library to executors that do not have it installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from siltline.frames import new_scratch_dir
from siltline.storage import Storage

_PACKAGE = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on Python workers. No-op if it was already shipped or submitted as a zip file."""
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module_path in _PACKAGE.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(_PACKAGE.parent).as_posix(),
                module_path.read_bytes(),
            )
    parent_dir, _, name = new_scratch_dir(spark, _PACKAGE.name).rpartition("/")
    storage = Storage(spark, parent_dir)
    storage.publish(f"{name}.zip", buffer.getvalue())
    sc.addPyFile(storage.locate(f"{name}.zip"))
    _shipped_contexts.add(sc)
