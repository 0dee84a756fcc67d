"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark import SparkContext

_SUCCESS_MARKER = "_SUCCESS"


def _resolve_path(sc: SparkContext, path: str):
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def list_child_names(sc: SparkContext, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(sc, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_write_complete(sc: SparkContext, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker_path = _resolve_path(sc, f"{folder}/{_SUCCESS_MARKER}")
    return fs.exists(marker_path)


def get_folder_size(sc: SparkContext, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_path(sc, folder)
    return fs.getContentSummary(hadoop_path).getLength()


class TemporaryFolder:
    """A randomly named temporary folder created under ``parent``."""

    def __init__(self, sc: SparkContext, parent: str):
        self.path = f"{parent.rstrip('/')}/conceptspace-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(sc, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder and its contents for deletion when the JVM exits."""
        self._system.deleteOnExit(self._location)
