"""Directory operations on any file system supported by the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

# Hidden directory where superseded files are archived.
REPLACED_DIR = "_replaced"


class Folder:
    """A Hadoop path that may or may not exist. Supports listing and writing, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._files = self._files
        return child

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    @cached_property
    def _location(self):
        return _java_class(self.spark, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, for use as a SQL location."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._location)
        paths = _java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return sorted(
            path.rpartition("/")[2] for path in java_paths_to_list(self.spark, paths)
        )

    def set_aside(self, name: str) -> None:
        """Archive a superseded entry under :data:`REPLACED_DIR`, hiding it from readers of this folder."""
        self._rename(self / name, self / f"{REPLACED_DIR}/{name}")

    def _rename(self, source: Folder, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(
                f"{target.path} already exists; is a second job writing to the same table?"
            )
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(source._location, target._location):
            raise OSError(f"could not rename {source.path} to {target.path}")


class OwnedFolder(Folder):
    """A uniquely named folder under ``parent``.

    It can only contain output from the current process, so it is the only folder type that supports deletion.
    """

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._files = parent._files

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist."""
        self._rename(self, target)
        self.path, self._location = target.path, target._location

    def move_entry(self, name: str, target: Folder) -> None:
        """Rename one entry of the folder to ``target``, which must not exist."""
        self._rename(self / name, target)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self.create()
        self._files.deleteOnExit(self._location)


def java_paths_to_list(spark: SparkSession, java_paths) -> list[str]:
    """Convert a Java array of paths to a list, fetching them as one string to avoid a JVM round trip per path."""
    return (
        _java_class(spark, "scala.Predef")
        .genericWrapArray(java_paths)
        .mkString("\n")
        .splitlines()
    )


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
