"""Shared storage for DataFrame checkpoints and default job output."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from loadwright.errors import ConfigurationError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that lasts as long as the process. A cluster
    without it is refused, because files on one machine would be lost with that machine.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise ConfigurationError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            folder = _create_temp_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _create_temp_folder() -> str:
    temp_folder = tempfile.mkdtemp(prefix="loadwright-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder
