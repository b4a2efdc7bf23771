"""A thin wrapper over the Hadoop FileSystem API, for file operations on any file system that Spark supports."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path to a file or directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, URL-encoded to match Spark's file listings."""
        return (
            self._files.makeQualified(self._hadoop_path).toUri().toString().rstrip("/")
        )

    @property
    def local_path(self) -> str | None:
        """The decoded absolute path without a scheme, or None if it is not on the local file system."""
        uri = self._files.makeQualified(self._hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def read_start(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes of content, decompressing if the file extension indicates a codec."""
        codec_factory = getattr(
            self._spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._spark._jsc.hadoopConfiguration()).getCodec(
            self._hadoop_path
        )
        with closing(self._files.open(self._hadoop_path)) as stream:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    num_bytes
                )
            )

    def move_to(self, target: Location) -> None:
        """Move this directory to ``target``, failing if the target already exists."""
        self._files.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def create_marker(self) -> None:
        """Create an empty marker file at this path, failing if it already exists."""
        self._files.create(self._hadoop_path, False).close()

    def create_temporary_folder(self) -> None:
        """Create a new directory at this path that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._hadoop_path)
        self._files.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths created by the current run."""
        self._files.delete(self._hadoop_path, True)
