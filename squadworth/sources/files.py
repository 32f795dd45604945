"""File identification within a scan, and basic file operations on any storage Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    split,
)

# Spark pushes a file ID filter down to the file listing, so pruned files are never opened.
FILE = "_file"
FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
FILTER_BITS = 2**18


def might_contain_file(file_id: Column, files: DataFrame) -> Column:
    """Test whether ``file_id`` may be in the ``FILE`` column of ``files``, with no false negatives.

    A fixed-size bitmap avoids collecting the file list. Each file adds ``1 / FILTER_BITS`` to the false positive rate.
    """
    word_index = pmod(shiftright(FILE, 6), FILTER_BITS // 64)
    bit_mask = expr(f"shiftleft(1L, int({FILE} & 63))")
    words = dict(files.groupBy(word_index).agg(bit_or(bit_mask)).collect())
    if not words:
        return lit(False)
    bitmap = split(
        lit(",".join(str(words.get(i, 0)) for i in range(FILTER_BITS // 64))), ","
    ).cast("array<long>")
    word = get(bitmap, pmod(shiftright(file_id, 6), FILTER_BITS // 64).cast("int"))
    return bit_get(word, file_id.bitwiseAND(63).cast("int")) == 1


class Folder:
    """A directory on a Hadoop-compatible file system. All names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._to_path(self._root, name)

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        """Return whether an existing path is a file rather than a directory."""
        return self._system.getFileStatus(self._child(name)).isFile()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"another writer created {self._child(name).toString()} first"
            )

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named temporary directory, yield its path and delete it on exit."""
        temp_dir = self._child(f"temporary-{uuid.uuid4().hex}")
        if self._system.exists(temp_dir) or not self._system.mkdirs(temp_dir):
            raise OSError(f"can't create {temp_dir.toString()}")
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)
