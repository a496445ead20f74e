"""Directory listings and small metadata files, on any Hadoop file system configured in Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory at a Spark-readable path. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves identically on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    @property
    def location(self) -> str:
        """The fully qualified path without URI escaping, as Spark's readers and writers expect."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def read(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        final_path = self._new_path(self._path, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, final_path):
            raise FileExistsError(final_path.toString())


class OwnedFolder(Folder):
    """A uniquely named directory that contains only this run's files. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent_dir}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self, subdir: str = ".") -> None:
        """Recursively delete the directory or one of its subdirectories."""
        self._system.delete(self._new_path(self._path, subdir), True)

    def move_up(self, relative_path: str, new_name: str) -> None:
        """Move a file to the parent directory as `new_name`, without its local file system checksum file."""
        fs = (
            self._system.getRawFileSystem()
            if self._system.getUri().getScheme() == "file"
            else self._system
        )
        if not fs.rename(
            self._new_path(self._path, relative_path),
            self._new_path(self._path.getParent(), new_name),
        ):
            raise OSError(f"could not move {self.path}/{relative_path} to {new_name}")
