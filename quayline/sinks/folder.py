"""Path operations on any Hadoop-compatible file system: local, HDFS or an object store."""

import os
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper for the file operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """This path as a Hadoop `Path` object."""
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop `FileSystem` for this path."""
        return self.hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self.file_system.globStatus((self / pattern).hadoop_path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def create(self) -> None:
        """Create this directory and any missing parents."""
        self.file_system.mkdirs(self.hadoop_path)

    def touch(self) -> None:
        """Create an empty file at this path."""
        self.file_system.create(self.hadoop_path, False).close()

    def write_text(self, text: str) -> None:
        """Write `text` to this path atomically by renaming a temporary file, so readers never see a partial write."""
        tmp_file = Folder(self._spark, f"{self.path}.{uuid4().hex}")
        # Use the raw file system locally, as a checksum sidecar could not be renamed atomically with the file.
        local = self.file_system.getUri().getScheme() == "file"
        stream = (
            self.file_system.getRawFileSystem() if local else self.file_system
        ).create(tmp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if local:
            os.replace(
                tmp_file.hadoop_path.toUri().getPath(),
                self.hadoop_path.toUri().getPath(),
            )
            return
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self.file_system.getUri(), self.file_system.getConf()
        )
        context.rename(tmp_file.hadoop_path, self.hadoop_path, options)

    def read_line(self) -> str:
        """Return the first line of the ASCII file at this path."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return stream.readLine()
        finally:
            stream.close()

    def date_by_name(self, pattern: str) -> int:
        """Set increasing modification times on the matching files in name order, and return the file count."""
        files = sorted(
            self.file_system.globStatus((self / pattern).hadoop_path),
            key=lambda file: str(file.getPath()),
        )
        min_mtime = min(file.getModificationTime() for file in files)
        for index, file in enumerate(files):
            self.file_system.setTimes(file.getPath(), min_mtime + 1000 * index, -1)
        mtimes = [
            self.file_system.getFileStatus(file.getPath()).getModificationTime()
            for file in files
        ]
        if mtimes != sorted(set(mtimes)):
            raise OSError(
                f"the file system of {self.path} cannot set modification times"
            )
        return len(files)

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to `target`, which must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")
