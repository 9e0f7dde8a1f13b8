"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        unqualified = self._path_type(str(path))
        self._files = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.uri = f"{self.uri.rstrip('/')}/{name}"
        child._path = self._path_type(child.uri)
        return child

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self.exists() and not self._files.mkdirs(self._path):
            raise OSError(f"Cannot create {self.uri}")

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def rename_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Cannot rename {self.uri} to {target.uri}")

    def last_note(self) -> str | None:
        """Return the text of the latest manifest in the folder, or None if there is none."""
        if not (names := self.names()):
            return None
        stream = self._files.open((self / names[-1])._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_note(self, version: int, text: str) -> None:
        """Atomically write a versioned manifest file, failing if that version already exists."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self / f"{version:012d}")
