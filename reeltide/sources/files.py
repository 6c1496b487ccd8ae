"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def is_mounted(self) -> bool:
        """Return True for a local disk or network mount, and False for HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted relative paths matching a glob, or [] if the directory does not exist."""
        # Join the paths into one string in the JVM: a streaming table can have thousands of parts.
        statuses = self._system.globStatus((self / pattern)._location)
        apache = self.spark._jvm.org.apache
        joined_paths = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        root = self._system.makeQualified(self._location).toString()
        return sorted(f",{joined_paths[1:-1]}".split(f",{root}/")[1:])

    def create(self) -> None:
        if not self._system.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._system.create((self / name)._location, False).close()

    def move_to(self, target: Folder) -> None:
        """Rename the directory. An existing target is never overwritten."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")
        # If a concurrent writer has just created the target, Hadoop moves the directory *into* it.
        if (target / self._location.getName()).exists():
            raise OSError(f"another writer took {target.path}")
