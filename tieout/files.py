"""Access to individual files on shared storage.

Spark's readers and writers handle tables. Commit records, uploads and reports are single files with
fixed names, which those APIs can neither address individually nor replace atomically. The driver
accesses them through Spark's Hadoop client. Python tasks have no such client, so they use Arrow's.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_AUXILIARY_FILE_PATTERN = re.compile(
    r"\.draft-[0-9a-f]{32}|\..+\.crc|.+\._COPYING_|_SUCCESS"
)


class SharedFolder:
    """Driver-side access to the directory at ``path``, on any filesystem that Spark supports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._storage = root.getFileSystem(sc._jsc.hadoopConfiguration())
        self._root = self._storage.makeQualified(root)

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._storage.exists(self._hadoop_path(self._root, name))

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the lexicographically last glob match, or None."""
        matches = self._storage.globStatus(self._hadoop_path(self._root, pattern))
        return matches[-1].getPath().getName() if matches else None

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._storage.open(self._hadoop_path(self._root, name))) as stream:
            return stream.readAllBytes()

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        target_path = self._hadoop_path(self._root, name)
        temp_path = self._hadoop_path(self._root, _make_temp_path(name))
        with closing(self._storage.create(temp_path, False)) as stream:
            stream.write(content)
        if self._storage.exists(target_path) or not self._storage.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def for_tasks(self) -> "TaskFolder":
        """Return a serializable handle to this directory for use in Python tasks."""
        uri = self._root.toUri()
        scheme, root = uri.getScheme(), uri.getPath()
        if scheme == "file":
            return TaskFolder(fs.LocalFileSystem(), root)
        arrow_uri = (
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{uri.getAuthority()}{quote(root)}"
        )
        return TaskFolder(*fs.FileSystem.from_uri(arrow_uri))


class TaskFolder:
    """A directory on an Arrow filesystem. All paths are relative to it."""

    def __init__(self, filesystem: fs.FileSystem, root: str) -> None:
        self._tree = fs.SubTreeFileSystem(root, filesystem)

    def entries(self, path: str = "", recursive: bool = False) -> list[fs.FileInfo]:
        """List the entries under ``path``, excluding checksum, marker and temporary files."""
        file_infos = self._tree.get_file_info(
            fs.FileSelector(path, recursive=recursive)
        )
        return [
            entry
            for entry in file_infos
            if not _AUXILIARY_FILE_PATTERN.fullmatch(entry.base_name)
        ]

    def has_file(self, path: str) -> bool:
        """Return whether a file exists at ``path``."""
        return self._tree.get_file_info(path).is_file

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for reading."""
        return self._tree.open_input_file(path)

    def make(self, path: str = "") -> None:
        """Create a directory if it does not exist. Defaults to the root directory."""
        self._tree.base_fs.create_dir(self._tree.base_path + path)

    @contextmanager
    def replacing(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and move it to ``path`` once it is complete.

        Readers see the old or the new content, never a partial write, even if the task is retried.
        """
        temp_path = _make_temp_path(path)
        self.make(posixpath.dirname(path))
        with self._tree.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._tree.move(temp_path, path)


def foreach_partition_arrow(
    df: DataFrame, action: Callable[[Iterable[pa.RecordBatch]], None]
) -> None:
    """Like ``foreachPartition``, but over Arrow batches. The action must be idempotent."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        return iter(())

    df.mapInArrow(process_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


def _make_temp_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
