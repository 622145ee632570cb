"""File operations for committing output on any file system that Spark can write to."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._handle = getattr(self._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries unaware of Hadoop's default file system."""
        return self._fs.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._handle)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._handle)

    def names(self) -> list[str]:
        """Return the sorted child names, excluding those that Spark's readers treat as hidden."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._handle)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size of the file at this path, in bytes."""
        return self._fs.getFileStatus(self._handle).getLen()

    def staging(self) -> "Folder":
        """Return a unique hidden child path for staging output before it is published."""
        return self / f"_staging-{uuid.uuid4().hex}"

    def publish_as(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not exist yet."""
        if target.exists() or not self._fs.rename(self._handle, target._handle):
            raise FileExistsError(
                f"could not publish {target.path}; is another writer running?"
            )

    def remove(self) -> None:
        """Recursively delete this folder. Only use on folders the caller created in this run."""
        self._fs.delete(self._handle, True)

    def read_json(self, name: str) -> dict:
        """Read a small JSON file from this folder."""
        stream = self._fs.open((self / name)._handle)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Atomically create a small JSON file in this folder."""
        staging_file = self.staging()
        stream = self._fs.create(staging_file._handle, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        staging_file.publish_as(self / name)
