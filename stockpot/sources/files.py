"""Folder operations on any file system that Spark supports (local, HDFS, object stores)."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path wrapper exposing the file system operations that jobs need beyond DataFrame reads and writes."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        """The parent folder."""
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def children(self) -> list["Folder"]:
        """Return the folder's entries sorted by name, or an empty list if it does not exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return [
            self / name
            for name in sorted(
                entry.getPath().getName() for entry in file_system.listStatus(path)
            )
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        file_system, path = self.hadoop()
        return file_system.getContentSummary(path).getLength()

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        file_system, path = self.hadoop()
        if not file_system.mkdirs(path):
            raise OSError(f"could not create {self.path}")
        return self

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        file_system, path = self.hadoop()
        if not file_system.rename(path, target.hadoop()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
