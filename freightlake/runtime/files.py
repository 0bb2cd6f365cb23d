"""File system operations that DataFrame readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession

_STAGING = "_staging"


class Folder:
    """A folder on any Hadoop-compatible file system. Names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for non-Spark readers and writers."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def child(self, name: str) -> str:
        """Return the full path of a child file or folder."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Check whether the named child exists, or the folder itself if no name is given."""
        return self._fs.exists(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """List the base names of all paths matching a glob pattern, in order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        staging_name = self.draft_name()
        stream = self._fs.create(self._locate(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(staging_name, name)

    def draft_name(self) -> str:
        """Return a unique staging name, ignored by Spark readers, for an in-progress write."""
        return f"{_STAGING}/{uuid4().hex}"

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or folder. The destination must not already exist."""
        destination = self._locate(new_name)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination):
            raise FileExistsError(
                f"{self.child(new_name)} was created by another writer"
            )
        if not self._fs.rename(self._locate(name), destination):
            raise OSError(
                f"could not rename {self.child(name)} to {self.child(new_name)}"
            )

    def set_aside(self, name: str) -> None:
        """Archive superseded content under ``_replaced``, where it is retained until expired."""
        self.rename(name, f"_replaced/{name.lstrip('_')}-{uuid4().hex}")

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._locate(pattern)) or []


class TemporaryFolder(Folder):
    """A newly created, uniquely named folder that is removed when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/freightlake-{uuid4().hex}")
        self._fs.mkdirs(self._locate(""))
        self._fs.deleteOnExit(self._locate(""))

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.cancelDeleteOnExit(self._locate(""))
        self._fs.delete(self._locate(""), True)
