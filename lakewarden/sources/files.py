"""Directory listing, small-file I/O and renames on any Hadoop-compatible file system."""

from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a shared disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy(self)
        child._path = self._path_class(f"{self}/{name}")
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._file_system.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._file_system.mkdirs(self._path)

    def children(self) -> list["SharedPath"]:
        """Return this directory's entries, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return [self / entry.getPath().getName() for entry in entries]

    def data_files(self) -> dict[str, int]:
        """Recursively list the files Spark would read, mapping each relative path to its size in bytes."""
        sizes = {}
        for entry in self._file_system.listStatus(self._path) if self.exists() else []:
            if (name := entry.getPath().getName()).startswith(("_", ".")):
                continue
            if entry.isFile():
                sizes[name] = entry.getLen()
            else:
                sizes |= {
                    f"{name}/{subpath}": size
                    for subpath, size in (self / name).data_files().items()
                }
        return sizes

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._file_system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Create or replace a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or replace a small file."""
        with closing(self._file_system.create(self._path, True)) as stream:
            stream.write(content)

    def move_to(self, target: "SharedPath") -> None:
        """Move the file or directory to `target`, which must not already exist."""
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete the path recursively. Use only for working directories that the caller created in this run."""
        self._file_system.delete(self._path, True)
