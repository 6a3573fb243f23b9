"""A minimal wrapper around the Hadoop FileSystem API, for any storage that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> Folder:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list for a missing folder."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_bytes(self) -> int:
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def rename_to(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
