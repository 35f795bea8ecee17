"""Directory listing and small metadata file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    is_folder: bool


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for local disk, HDFS and object stores."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def entries(self, directory: str, pattern: str = "*") -> Iterator[FileEntry]:
        """Yield entries matching `pattern` in arbitrary order, skipping those hidden to Spark.

        Entries are fetched lazily, so a partial listing of a very large directory is cheap.
        """
        fs, hadoop_path = self._resolve(directory)
        if fs.exists(hadoop_path):
            statuses = fs.listStatusIterator(hadoop_path)
            while statuses.hasNext():
                status = statuses.next()
                name = status.getPath().getName()
                if name[0] not in "._" and fnmatchcase(name, pattern):
                    yield FileEntry(name, status.isDirectory())

    def any_entry(self, directory: str) -> str | None:
        """Return the path of any visible entry, or None if the directory is empty or missing."""
        return next(
            (f"{directory}/{entry.name}" for entry in self.entries(directory)), None
        )

    def first_line(self, path: str, encoding: str = "UTF-8") -> str | None:
        """Read the first line of a possibly compressed text file. Return None if it is empty."""
        fs, hadoop_path = self._resolve(path)
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._settings).getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            decompressed = codec.createInputStream(stream) if codec else stream
            io = self._jvm.java.io
            return io.BufferedReader(
                io.InputStreamReader(decompressed, encoding)
            ).readLine()
        finally:
            stream.close()

    def write_line(self, path: str, line: str) -> None:
        """Atomically create a single-line file. The file must not already exist."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(f"{line}\n", "utf-8"))
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        fs, src_path = self._resolve(src)
        dst_path = self._path_class(dst)
        if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
            raise OSError(f"cannot rename {src} to {dst}")

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
