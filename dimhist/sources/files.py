"""Basic file operations for tables, on any file system Spark is configured for."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the path of ``name`` within this folder."""
        return f"{self.path}/{name}"

    def full_path(self) -> str:
        """Return the fully qualified path, independent of working directory and default FS."""
        return self._fs.makeQualified(self._locate()).toString()

    def scheme(self) -> str:
        """Return the URI scheme, such as ``hdfs``, resolving ViewFS mounts to their targets."""
        path = self._fs.makeQualified(self._locate())
        if path.toUri().getScheme() == "viewfs":
            while not self._fs.exists(path):
                path = path.getParent()
            path = self._fs.resolvePath(path)
        return path.toUri().getScheme()

    def has(self, name: str) -> bool:
        """Return whether the file or folder ``name`` exists."""
        return self._fs.exists(self._locate(name))

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        entries = self._fs.listStatus(self._locate()) if self.has("") else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._fs.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. The file must not already exist."""
        with closing(self._fs.create(self._locate(name), False)) as stream:
            stream.write(text.encode())

    def _locate(self, name: str = ""):
        return self._new_path(self.path_of(name))


class ManagedFolder(Folder):
    """A folder with a unique random name. Only managed folders can be moved or deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4()}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def move_to(self, path: str) -> bool:
        """Rename this folder to ``path``, returning ``False`` if that path already exists.

        Renaming onto an existing folder either fails or nests this folder inside it, leaving the
        existing files unchanged. Among concurrent writers, exactly one avoids both outcomes.
        """
        if self._fs.rename(self._locate(), self._new_path(path)):
            self.path = f"{path}/{self.name}"
            return not self._fs.exists(self._locate())
        if self._fs.exists(self._new_path(path)):
            return False
        raise OSError(f"could not rename {self.path} to {path}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._locate(), True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application exits."""
        self._fs.mkdirs(self._locate())
        self._fs.deleteOnExit(self._locate())
