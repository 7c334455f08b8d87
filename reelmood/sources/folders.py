"""Directory operations on any file system that Spark can write to."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession


class Folder:
    """A path accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._location)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        with Folder(self.spark, self.path.rpartition("/")[0]).staging() as staging_file:
            stream = self._file_system.create(staging_file._location)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            if not staging_file.commit_as(self):
                raise FileExistsError(self.path)

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._location)

    def create_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system.deleteOnExit(self._location)

    def add(
        self, name: str, writer: DataFrameWriter, subdirs: Iterable[str] = ()
    ) -> bool:
        """Write the subdirectory ``name`` atomically. If it already exists, leave it unchanged and return False.

        The given ``subdirs`` are created inside it even if the writer produces no data for them.
        """
        with self.staging() as staging_dir:
            writer.save(staging_dir.path)
            for subdir in subdirs:
                (staging_dir / subdir).create()
            return staging_dir.commit_as(self / name)

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique hidden staging path in this directory, deleting any uncommitted data on exit."""
        staging_path = self / f"_staging-{uuid4().hex}"
        try:
            yield staging_path
        finally:
            staging_path.discard()

    def commit_as(self, target: "Folder") -> bool:
        """Rename this path to ``target``. Return False if it already exists, e.g. from an earlier attempt."""
        if target.exists():
            return False
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}")
        return True

    def discard(self) -> None:
        """Delete this path recursively. Use only on paths the caller created during this run."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
