"""Folder operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re
from collections.abc import Sequence
from os.path import commonprefix
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._path_class(str(path))
        self._system = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(jvm_path).toString().rstrip("/")

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._system.exists(self._entry(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, excluding those Spark treats as hidden."""
        if not self.has(subfolder):
            return []
        statuses = self._system.listStatus(self._entry(subfolder))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, subfolder: str, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_path = self._entry(f"{subfolder}/_{uuid4().hex}")
        target = f"{subfolder}/{name}"
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(target) or not self._system.rename(temp_path, self._entry(target)):
            raise FileExistsError(self.child(target))

    def _entry(self, name: str):
        return self._path_class(self.child(name))


class ManagedFolder(Folder):
    """A folder with a unique random name. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/rookledger-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path_class(self.path), True)


def path_of(uri: str) -> str:
    """Convert a Spark file URI to the path format used by ``Folder``."""
    return unquote(uri).replace(":///", ":/", 1)


def without_globbing(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def paths_to_glob(paths: Sequence[str]) -> str:
    """Build a glob matching exactly these paths, which must be on the same file system."""
    parent = commonprefix(paths).rpartition("/")[0]
    names = [
        without_globbing(path[len(parent) + 1 :]).replace(",", r"\,") for path in paths
    ]
    if any("/" in name for name in names):
        # Hadoop expands alternatives containing "/" before matching, consuming one escape level.
        names = [re.sub(r"\\(.)", r"\\\\\\\1", name) for name in names]
    return f"{without_globbing(parent)}/{{{','.join(names)}}}"
