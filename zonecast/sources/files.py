"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from functools import cache, cached_property

from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _java_class(name: str):
    return getattr(SparkContext._jvm, name)


class Folder:
    """Hadoop path wrapper for listing directories and storing small files alongside Spark output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _location(self):
        return _java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        """Return a child path, which need not exist."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._location)

    def create(self) -> Folder:
        """Create the directory and its parents if they are missing."""
        self._system.mkdirs(self._location)
        return self

    def temporary_child(self, name: str) -> Folder:
        """Create a new subdirectory that is deleted when the application exits."""
        child = self.child(name)
        if child.exists():
            raise FileExistsError(child.path)
        self._system.deleteOnExit(child.create()._location)
        return child

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        statuses = self._system.listStatus(self._location) if self.exists() else []
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string, "{a,b}", to keep the number of Py4J calls constant.
        paths = _java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = _java_class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``. The rename is atomic on hierarchical file systems."""
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from this directory."""
        stream = self._system.open(self.child(name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a new UTF-8 file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a new file by writing to a temporary file and renaming it."""
        temp_file = self.child(f".{name}.draft")
        stream = self._system.create(temp_file._location)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self.child(name))
