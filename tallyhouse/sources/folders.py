"""Directory utilities for any Hadoop-compatible file system."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Ensures that concurrent actions resolve the same shared directory.
_SHARED_FOLDER_LOCK = threading.Lock()


class Folder:
    """Hadoop FileSystem wrapper for listing a directory and reading or writing small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def entries(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._path)

    def last_change(self) -> tuple[int, int] | None:
        """Return the path's modification time and size, or None if it does not exist."""
        if not self._files.exists(self._path):
            return None
        status = self._files.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def read_text(self, name: str) -> str:
        """Return the content of a UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` instead of overwriting."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data that must survive executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory, which is deleted on exit. The directory is also used for Spark's own
    checkpoints unless a checkpoint directory is already set.
    """
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_target(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if set, or a unique path under the shared directory for an ad hoc run."""
    return target or f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"
