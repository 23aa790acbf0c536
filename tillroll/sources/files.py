"""File utilities for any Hadoop-compatible file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if the path already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.path)


class TemporaryFolder(HadoopPath):
    """A new, randomly named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillroll-{uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def new_folder_path(parent: str, prefix: str) -> str:
    """Generate a random directory path and register it as owned by this run, so it can be deleted later."""
    _owned_folders.add(path := f"{parent}/{prefix}-{uuid4().hex[:8]}")
    return path


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a directory that this run registered with ``new_folder_path``. Any other path is ignored."""
    if path not in _owned_folders:
        return False
    folder = HadoopPath(spark, path)
    return folder._system.delete(folder._path, True)
