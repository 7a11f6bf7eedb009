"""Read and write small metadata files on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class Folder:
    """A directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files, self._root = resolve_hadoop_path(spark, path)

    def names(self, subdir: str = ".", last: int | None = None) -> list[str]:
        """List the non-hidden entries of `subdir` in sorted order, optionally only the `last` N."""
        entries = self._files.globStatus(self._root.suffix(f"/{subdir}/[^._]*")) or ()
        indices = range(len(entries))
        return [
            entries[index].getPath().getName()
            for index in (indices[-last:] if last else indices)
        ]

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._root.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        target_path = self._root.suffix(f"/{name}")
        temp_path = target_path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another writer has created {self.path}/{name}.")
