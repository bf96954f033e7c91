"""Directory listing and small control file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory addressed by a path or URI such as ``hdfs://...``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those that Spark treats as hidden."""
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a file in this directory without overwriting an existing one."""
        temp_file = self / f".{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename_to(self / name)

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def rename_to(self, target: "Location") -> None:
        """Rename this file, raising ``FileExistsError`` if the target exists or the rename fails."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{target.uri} was written by another job")


class UniqueFolder(Location):
    """A directory with a unique random name. It holds no unrelated data, so only this class supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
