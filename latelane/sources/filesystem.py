"""Basic file operations for any storage that Spark supports. No delete operations are provided."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._store.makeQualified(self._path(path)).toString()

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
        statuses = self._store.listStatus(self._path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return (
            sorted(
                f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
            )
            if len(paths)
            else []
        )

    def stamp(self, path: str) -> tuple[int, int]:
        """Return the total size and modification time of a file or directory."""
        hadoop_path = self._path(path)
        size_bytes = self._store.getContentSummary(hadoop_path).getLength()
        return size_bytes, self._store.getFileStatus(hadoop_path).getModificationTime()

    def write_text(self, path: str, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        self.rewrite_text(f"{path}.draft", text)
        if not self._store.rename(self._path(f"{path}.draft"), self._path(path)):
            raise OSError(f"Could not create {path}.")

    def rewrite_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._store.create(self._path(path))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self, directory: str) -> None:
        self._store.mkdirs(self._path(directory))
