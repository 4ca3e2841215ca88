"""What the Python workers of the executors share: this package's code, and one cache each."""

from __future__ import annotations

import gc
import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")
_SHIPPED: set[str] = set()
_REMEMBERED: dict[tuple, object] = {}


def remembered(make: Callable[..., T], *given) -> T:
    """``make(*given)``, kept by this worker for later tasks until something else is asked for.

    A worker outlives its tasks and serves every operator in turn, so it keeps one thing only.
    """
    key = (make, *given)
    if key not in _REMEMBERED:
        forget()
        _REMEMBERED[key] = make(*given)
    return _REMEMBERED[key]


def forget() -> None:
    """Free what this worker has remembered, for operators that need the memory themselves."""
    if _REMEMBERED:
        _REMEMBERED.clear()
        gc.collect()  # What is remembered may refer to itself, and would stay until some later collection.


def ship(spark: SparkSession) -> None:
    """Send the package's code to the executors through Spark, once for each application.

    A package that itself runs from an archive was given to Spark as such and is left alone.
    """
    context, package = spark.sparkContext, Path(__file__).parent.parent
    if context.applicationId in _SHIPPED or not package.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="cardledger-code-")) / "cardledger-workers.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)
