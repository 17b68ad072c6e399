"""Make the library importable in Spark's Python workers, wherever the driver found it."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the library's modules to the executors, once for each application. Workers then import
    them by name, so vocabularies stay loaded from one task to the next."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    library = Path(__file__).resolve().parents[1]
    target = os.path.join(tempfile.mkdtemp(prefix="candor-"), "candor.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for module in sorted(library.rglob("*.py")):
            archive.write(module, module.relative_to(library.parent))
    context.addPyFile(target)
    _shipped.add(context.applicationId)
