"""Distribute the library to executors for the few jobs whose tasks run its Python code."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from gaugeline.files import FileSystem
from gaugeline.workspace import new_output_path

_PACKAGE = Path(__file__).parent
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and make it importable on executors, once per SparkContext.

    This is a no-op when running from a zip file, which `spark-submit` has already distributed.
    """
    if spark.sparkContext in _contexts_with_library or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE.parent).as_posix(),
                module_path.read_bytes(),
            )
    uri = f"{new_output_path(spark, 'library')}.zip"
    FileSystem(spark, uri).create(uri, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(uri)
    _contexts_with_library.add(spark.sparkContext)
