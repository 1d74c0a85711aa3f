"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

import uuid

from pyspark.sql import SparkSession


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of all files under ``paths``. No content is read."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digest_expr = (
        "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    )
    return files_df.selectExpr(digest_expr).first()[0]


class FileSystemDirectory:
    """A directory on local disk, HDFS or an object store. Intended for metadata, not bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        paths = (
            self._hadoop.FileUtil.stat2Paths(self._fs.globStatus(self._child(pattern)))
            or []
        )
        return sorted(
            paths[i].toString().removeprefix(f"{self.path}/") for i in range(len(paths))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. It must not already exist."""
        target = self._child(name)
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def move_in(self, source: str, name: str) -> None:
        """Move a fully written file on the same file system to ``name``, which must not exist."""
        target = self._child(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path_class(source), target
        ):
            raise OSError(f"{source} could not be moved to {self.path}/{name}")

    def remove_file(self, name: str) -> None:
        """Delete a single file, which the caller must have written in the current run."""
        if not self._fs.delete(self._child(name), False):
            raise OSError(f"{self.path}/{name} could not be removed")

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        child = self._child(name)
        if self._fs.exists(child):
            raise FileExistsError(f"{self.path}/{name} exists already")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()
