"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tillstream.errors import ConfigurationError
from tillstream.session import is_local
from tillstream.sources import files

SHARED_DIR_OPTION = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    configured_dir = spark.conf.get(SHARED_DIR_OPTION, None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise ConfigurationError(
                f"set {SHARED_DIR_OPTION} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def allocate_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return an unused path under the shared directory and register it for deletion at process exit."""
    scratch_dir = files.OwnFolder(spark, get_shared_dir(spark), label)
    atexit.register(_try_delete_dir, scratch_dir)
    return scratch_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Spark recomputes partitions lost with an executor."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _try_delete_dir(folder: files.OwnFolder) -> None:
    with suppress(Py4JError, OSError):
        folder.discard()


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillstream-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
