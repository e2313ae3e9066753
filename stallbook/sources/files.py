"""Read and write small metadata files on any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Snappy, Spark's default, has no entropy coding and so compresses key columns poorly.
DENSE_CODEC = "zstd"


class Folder:
    """A local, HDFS or object store folder, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subfolder: str) -> list[str]:
        """Return a subfolder's sorted non-hidden entry names, or an empty list if it is missing."""
        path = self._locate(subfolder)
        if not self._files.exists(path):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name, in sort order, that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._locate(pattern))
        return matches[-1].getPath().getName() if matches else None

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._locate(name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder inside ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/stallbook-{uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._made)
        self._files.delete(self._made, True)
