"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import lru_cache

from pyspark.sql import SparkSession

import tidewater


@lru_cache(maxsize=None)
def _archive() -> str:
    package = os.path.dirname(os.path.abspath(tidewater.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tidewater-package-"), "tidewater")
    return shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package))


@lru_cache(maxsize=8)
def _shipped(application_id: str) -> None:
    SparkSession.active().sparkContext.addPyFile(_archive())


def ship_package(spark: SparkSession) -> None:
    """Send the package to all executors once per application, as if given with --py-files."""
    _shipped(spark.sparkContext.applicationId)
