"""Running this package's Arrow functions in Spark tasks."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame

_PACKAGE = Path(__file__).parents[1]


@cache
def _ship(context: SparkContext) -> tempfile.TemporaryDirectory:
    """Send the package to the executors of an application, which need no installation then.

    Executors that join later fetch it too, so the archive stays until this process ends.
    """
    folder = tempfile.TemporaryDirectory()
    archive = shutil.make_archive(f"{folder.name}/{_PACKAGE.name}", "zip", _PACKAGE.parent, _PACKAGE.name)
    context.addPyFile(archive)
    return folder


def shipped(df: DataFrame) -> DataFrame:
    """``df``, with this package at hand in every task that runs a Python function on it."""
    _ship(df.sparkSession.sparkContext)
    return df
