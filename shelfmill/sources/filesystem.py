"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_MAX_SMALL_FILE_BYTES = 16 << 20
_COPY_BUFFER_BYTES = 1 << 20


class FileEntry(NamedTuple):
    name: str
    size: int


class FileSystem:
    """Wrapper for the file system containing ``path``, using the session's Hadoop config and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def entries(self, folder: str) -> list[FileEntry]:
        """List the non-hidden files and folders in ``folder``. Return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        listing = (
            FileEntry(s.getPath().getName(), s.getLen())
            for s in self._fs.listStatus(self._path(folder))
        )
        return sorted(
            entry for entry in listing if not entry.name.startswith(("_", "."))
        )

    def read_small_file(self, path: str) -> str:
        hadoop_path = self._path(path)
        if not self._fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        if self._fs.getFileStatus(hadoop_path).getLen() > _MAX_SMALL_FILE_BYTES:
            raise ValueError(f"{path} is larger than {_MAX_SMALL_FILE_BYTES} bytes")
        stream = self._fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_small_file(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Fail if the target exists, rather than overwriting or moving into it."""
        self.refuse_existing(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def refuse_existing(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")

    def can_concatenate(self, path: str) -> bool:
        return self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def splice(self, sources: Sequence[str], target: str) -> None:
        """Concatenate ``sources`` in order into the new file ``target``. The source files may be removed.

        No data is copied if the file system supports native concat. Otherwise, bytes stream through a small buffer.
        """
        if len(sources) == 1 or sources and self.can_concatenate(target):
            if sources[1:]:
                self.concatenate(sources[0], sources[1:])
            self.rename(sources[0], target)
            return
        with closing(
            self._fs.create(self._path(target), False, _COPY_BUFFER_BYTES)
        ) as output_stream:
            for source in sources:
                with closing(
                    self._fs.open(self._path(source), _COPY_BUFFER_BYTES)
                ) as input_stream:
                    input_stream.transferTo(output_stream)

    def concatenate(self, target: str, sources: Sequence[str]) -> None:
        """Move the blocks of ``sources`` to the end of ``target``. HDFS concat requires all files in one folder."""
        paths = self._gateway.new_array(self._path, len(sources))
        for index, source in enumerate(sources):
            self.rename(source, f"{target}-{index}")
            paths[index] = self._path(f"{target}-{index}")
        self._fs.concat(self._path(target), paths)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a folder in ``parent`` that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def work_folder(self, beside: str) -> Iterator[str]:
        """Yield a new hidden staging folder next to ``beside`` and delete it on exit, even after a failure."""
        parent = self._fs.makeQualified(self._path(beside)).getParent()
        folder = self._path(parent, f"_pending-{uuid.uuid4().hex}")
        self._fs.mkdirs(folder)
        try:
            yield folder.toString()
        finally:
            self._fs.delete(folder, True)

    @contextmanager
    def publish(self, path: str) -> Iterator[str]:
        """Yield a staging path that is renamed to ``path`` only if the block succeeds."""
        self.refuse_existing(path)
        with self.work_folder(beside=path) as folder:
            yield f"{folder}/draft"
            self.rename(f"{folder}/draft", path)
